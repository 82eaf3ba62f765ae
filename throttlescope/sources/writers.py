"""Sinks: report files, record CSVs, the compressed wide export, rejects and snapshots.

Writers are distributed: every task writes its own part file, and a "file" of
the output is the folder of its parts (each part carries the header).  Text
exports spell nulls as ``NULL`` and quote only where a field needs it.
"""

from __future__ import annotations

import time
import uuid
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import RECORD_COLUMNS, RECORD_SCHEMA
from . import fs

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Refused items filed by reason, in ``reason=<name>/`` folders."""
    rejects.write.partitionBy("reason").parquet(path)


def write_reports(report: DataFrame, path: str, slices: dict[str, list[str]]) -> None:
    """One semicolon file with header for each combination of the ``slices`` columns' values, in a new or empty folder.

    One job writes all slices that have rows. A slice without rows gets a file too, so readers always find the same files. ``report`` should be a stored table.
    """
    def written(rows: DataFrame):
        return (rows.write.option("sep", ";").option("header", True).option("nullValue", "NULL")
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("timestampNTZFormat", TS_FORMAT))

    if fs.list_dirs(report.sparkSession, path):
        raise FileExistsError(f"{path} already holds reports")
    full = {tuple(map(str, row)) for row in report.select(*slices).distinct().collect()}  # no more than the slices' combinations
    written(report.repartition(*slices)).mode("append").partitionBy(*slices).csv(path)
    for values in product(*slices.values()):
        if tuple(map(str, values)) not in full:
            folder = "/".join(f"{k}={v}" for k, v in zip(slices, values))
            written(report.drop(*slices).limit(0).coalesce(1)).csv(f"{path}/{folder}")


# ---------------------------------------------------------------- clean record CSV

def _record_text(name: str, dtype) -> F.Column:
    c = F.col(name)
    if name == "date_test":
        text = F.concat(F.lit('"'), F.date_format(c, TS_FORMAT), F.lit('"'))
    elif name in ("ip", "server"):
        text = F.concat(F.lit('"'), c, F.lit('"'))
    elif name in ("upshaper", "downshaper"):
        text = F.when(c, F.lit('"TRUE"')).when(~c, F.lit('"FALSE"'))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("NULL")).alias("clientversion" if name == "client_version" else name)


def write_clean_records(records: DataFrame, path: str) -> None:
    """Comma CSV with header (version column spelled ``clientversion``): strings and flags quoted, bare NULL.

    Fields are formatted in Spark and written with quoting switched off, so the
    output is exactly the record grammar.
    """
    cols = [_record_text(f.name, f.dataType) for f in RECORD_SCHEMA.fields]
    (records.select(*cols).write.option("header", True).option("quote", "")
     .option("escape", "").csv(path))


def read_clean_records(spark: SparkSession, path: str) -> DataFrame:
    """Reads the clean-record CSV back with the typed 17-field schema."""
    raw = (spark.read.option("header", True).option("nullValue", "NULL").option("quote", '"')
           .option("timestampNTZFormat", TS_FORMAT)
           .schema(RECORD_SCHEMA).option("enforceSchema", True).csv(path))
    return raw.select(*RECORD_COLUMNS)


# ---------------------------------------------------------------- wide export

def export_fact(fact: DataFrame, path: str) -> None:
    """gzip semicolon text with header; NULL for nulls; empty strings and special fields quoted."""
    (fact.write.option("sep", ";").option("header", True)
     .option("nullValue", "NULL").option("emptyValue", '""').option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", TS_FORMAT).option("compression", "gzip").csv(path))


def read_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads an export back: header, ';', ``NULL`` for nulls; ``NA`` stays a string."""
    return (spark.read.schema(schema).option("sep", ";").option("header", True)
            .option("nullValue", "NULL").option("emptyValue", "").option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", TS_FORMAT).option("multiLine", True).csv(path))


# ---------------------------------------------------------------- snapshots

def replace_snapshot(df: DataFrame, root: str) -> str:
    """Writes a new version of a snapshot; it becomes current once its write has committed.

    Versions are named by write time, and readers take the newest committed one
    (``current_snapshot``), so the version being read is never overwritten and a
    failed refresh leaves the previous snapshot current.
    """
    version = f"{root.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return version


def current_snapshot(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest committed version of a snapshot."""
    versions = fs.complete_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(versions[-1])
