"""Loads the delivered address, time-zone and ISP files into typed dimension tables.

The files are comma-separated without a header. Those with text quote it, double inner quotes, and leave a NULL empty and unquoted, so that empty text, line
breaks, outer spaces and the code ``NA`` survive. Some begin with preamble lines. The two ISP files quote nothing: an ISP's name is
the rest of its line, and the earliest line of a key counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import writers
from .lines import in_file_order, read_lines

#: Stands for a field without quotes and characters while a file is read; it can't be typed into one.
_NOTHING = "\x00NULL\x00"


@dataclass(frozen=True)
class Layout:
    """Columns of a file in its order, lines before the first row, whether text may hold line breaks, and the column whose earliest row counts."""

    columns: str
    preamble: int = 0
    text: bool = True
    key: str | None = None


LAYOUTS = {
    "country_ranges": Layout("begin_ip string, end_ip string, begin_ip_num long, end_ip_num long, country_code string, country_name string"),
    "city_blocks": Layout("begin_ip_num long, end_ip_num long, loc_id int", preamble=2, text=False),
    "city_locations": Layout("loc_id int, country_code string, region_code string, city_name string, postal_code string, latitude decimal(7,4), "
                             "longitude decimal(7,4), metro_code int, area_code string", preamble=2),
    "region_names": Layout("country_code string, region_code string, region_name string"),
    "country_zones": Layout("id long, country_code string, country_code_3 string, country_name string, latitude decimal(7,4), longitude decimal(7,4), "
                            "currency string, timezone string", preamble=2),
    "isp_asn": Layout("isp_id long, as_number long", key="as_number"),
    "isp_names": Layout("isp_id long, isp_name string", key="isp_id"),
}


def _after_preamble(spark: SparkSession, path: str, rows: DataFrame, lines: int) -> DataFrame:
    """Rows without those of the first ``lines`` lines. Blank lines give no row, so only the others are looked for."""
    first = read_lines(spark, path).select("value", "_metadata.file_block_start", F.monotonically_increasing_id().alias("id")).orderBy("file_block_start", "id").limit(lines)
    full = first.where("trim(value) <> ''").count()
    rows = in_file_order(rows)
    gone = [r["line_no"] for r in rows.select("line_no").orderBy("line_no").limit(full).collect()]  # no more than the preamble has lines
    return rows.where(F.col("line_no") > gone[-1]) if gone else rows


def read_quoted(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """A file with quoted text. A value that does not fit its column stops the load."""
    schema = T._parse_datatype_string(layout.columns)
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    rows = (spark.read.schema(texts).option("nullValue", _NOTHING).option("emptyValue", "").option("quote", '"').option("escape", '"')
            .option("lineSep", "\n").option("multiLine", layout.text).csv(path))
    if layout.preamble:
        rows = _after_preamble(spark, path, rows, layout.preamble)
    return rows.select(*[_converted(f) for f in schema])


def _converted(field: T.StructField) -> F.Column:
    text = F.col(field.name)
    if field.dataType == T.StringType():
        return text
    value = text.try_cast(field.dataType)
    refused = F.raise_error(F.concat(F.lit(f"{field.name} can't hold "), text)).cast(field.dataType)
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(refused).alias(field.name)


def read_isp_file(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """A file of two unquoted fields, with ``line_no``; the second field is all after the first comma, and NULL if that is nothing."""
    schema = T._parse_datatype_string(layout.columns)
    cut = F.instr("value", ",")
    fields = F.when(cut > 0, F.expr("left(value, instr(value, ',') - 1)")).otherwise(F.col("value")), F.when(cut > 0, F.expr("nullif(substr(value, instr(value, ',') + 1), '')"))
    rows = in_file_order(read_lines(spark, path)).where("value <> ''")
    rows = rows.select("line_no", *[field.alias(f.name) for f, field in zip(schema, fields)]).select("line_no", *[_converted(f) for f in schema])
    others = [c for c in rows.columns if c != layout.key]
    first = rows.groupBy(layout.key).agg(F.min(F.struct(*others)).alias("first"))
    return first.select(*[F.col(c) if c == layout.key else F.col(f"first.{c}") for c in rows.columns])


def load_dimensions(spark: SparkSession, files: dict[str, str], root: str) -> dict[str, DataFrame]:
    """Loads delivered files, one path for each dimension's name, and stores each as the newest snapshot under ``root``.

    Returns the stored tables. Repeated rows all load, but of the ISP files only the first line of each AS number and of each ISP.
    """
    for name, path in files.items():
        layout = LAYOUTS[name]
        read = read_isp_file if layout.key else read_quoted
        writers.replace_snapshot(read(spark, path, layout), f"{root}/{name}")
    return {name: writers.current_snapshot(spark, f"{root}/{name}") for name in files}
