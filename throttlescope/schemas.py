"""Typed schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The seventeen record fields, in the order of a probe record line.
RECORD_FIELDS = [
    ("ip", T.StringType()),
    ("date_test", T.TimestampNTZType()),
    ("server", T.StringType()),
    ("client_version", T.IntegerType()),
    ("sleeptime", T.DecimalType(4, 2)),
    ("upshaper", T.BooleanType()),
    ("minupburstsize", T.IntegerType()),
    ("maxupburstsize", T.IntegerType()),
    ("upshapingrate", T.IntegerType()),
    ("downshaper", T.BooleanType()),
    ("mindownburstsize", T.IntegerType()),
    ("maxdownburstsize", T.IntegerType()),
    ("downshapingrate", T.IntegerType()),
    ("upmedianrate", T.IntegerType()),
    ("downmedianrate", T.IntegerType()),
    ("upcapacity", T.DecimalType(10, 2)),
    ("downcapacity", T.DecimalType(10, 2)),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]
RECORD_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RECORD_FIELDS])

# Test history: the record fields plus the archive the test came from.
HISTORY_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("archive", T.StringType())])
HISTORY_COLUMNS = RECORD_COLUMNS + ["archive"]

# Wide analysis table, in export order.
FACT_COLUMNS = (
    ["ip", "date_test", "local_date_test"]
    + RECORD_COLUMNS[2:]
    + ["data_quality", "country_code", "country_name", "as_number", "country_code_as", "isp_id", "isp_name"]
)
_FACT_EXTRA = {
    "local_date_test": T.TimestampNTZType(),
    "data_quality": T.IntegerType(),
    "country_code": T.StringType(),
    "country_name": T.StringType(),
    "as_number": T.LongType(),
    "country_code_as": T.StringType(),
    "isp_id": T.LongType(),
    "isp_name": T.StringType(),
}
FACT_SCHEMA = T.StructType(
    [T.StructField(c, dict(RECORD_FIELDS).get(c) or _FACT_EXTRA[c]) for c in FACT_COLUMNS]
)

# Columns appended by the weekly ingest, in its output order.
INGEST_COLUMNS = ["archive", "file_name"] + RECORD_COLUMNS + ["local_date_test", "data_quality"]

INGEST_SCHEMA = T.StructType(
    [T.StructField("archive", T.StringType()), T.StructField("file_name", T.StringType()), *RECORD_SCHEMA.fields]
    + [T.StructField(c, _FACT_EXTRA[c]) for c in ("local_date_test", "data_quality")])

# The ledger: paths of the archives that runs have finished.
LEDGER_SCHEMA = T.StructType([T.StructField("path", T.StringType())])

LOCATION_CACHE_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("loc_id", T.IntegerType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("region_name", T.StringType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

# Names of the five shaping measures of a report, in report order.
REPORT_RATES = [
    "up_shape_rate",
    "down_shape_rate",
    "up_or_down_shape_rate",
    "up_speed_reduction_rate",
    "down_speed_reduction_rate",
]
