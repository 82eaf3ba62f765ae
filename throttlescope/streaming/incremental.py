"""Incremental jobs with Structured Streaming.

Each job reads its input as a file stream, keeps its progress in a checkpoint
folder and writes through an idempotent ``foreachBatch`` sink: a micro-batch
that is replayed after a failure overwrites exactly the output it wrote the
first time, so a restart never double counts.  No watermark is set: tests and
archives may arrive arbitrarily late and are always counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.quality import DEFAULT_RULES
from ..operators import enrich, reports
from ..operators.records import grade_quality
from ..plans.ingest import ingest_archives
from ..schemas import ARCHIVE_SCHEMA, HISTORY_SCHEMA, INGEST_COLUMNS, INGEST_SCHEMA
from ..sources import fs


BATCH_SIZE = 64 * 1024**3  # bytes of input files in one micro-batch


def table_stream(spark: SparkSession, path: str, schema, batch_size: int = BATCH_SIZE) -> DataFrame:
    """A Parquet table (a folder, or one file inside a folder) read as a stream of new files, up to ``batch_size`` bytes at a time."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_size)
    jfs, jpath = fs._fs_path(spark, path)
    if jfs.exists(jpath) and not jfs.getFileStatus(jpath).isDirectory():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _run(stream_writer, checkpoint: str, available_now: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _overwrite_batch(df: DataFrame, path: str, batch_id: int, extra_partitions: tuple[str, ...] = ()) -> None:
    """Writes one micro-batch into its own ``batch_id`` partition, replacing a replayed attempt."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *extra_partitions).parquet(path))


# ---------------------------------------------------------------- daily counts

def stream_daily_tests(spark: SparkSession, tests_path: str, checkpoint: str, out_path: str,
                       batch_size: int = BATCH_SIZE, available_now: bool = True):
    """Daily test counts and shaping sums kept in streaming state, rewritten whole each batch."""
    tests = table_stream(spark, tests_path, HISTORY_SCHEMA, batch_size)
    daily = tests.groupBy(F.to_date("date_test").alias("day")).agg(
        F.count(F.lit(1)).alias("tests"),
        F.sum(F.col("upshaper").cast("int")).alias("up_t"), F.count("upshaper").alias("up_n"),
        F.sum(F.col("downshaper").cast("int")).alias("down_t"), F.count("downshaper").alias("down_n"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    return _run(daily.writeStream.outputMode("complete").foreachBatch(sink), checkpoint, available_now)


def read_daily_tests(spark: SparkSession, out_path: str) -> DataFrame:
    d = spark.read.parquet(out_path)
    return d.select("day", F.col("tests").cast("bigint").alias("tests"),
                    F.try_divide(F.col("up_t").cast("double"), F.col("up_n").cast("double")).alias("up_rate"),
                    F.try_divide(F.col("down_t").cast("double"), F.col("down_n").cast("double")).alias("down_rate"))


# ---------------------------------------------------------------- country report

def stream_ip_partials(spark: SparkSession, tests_path: str, checkpoint: str, partials_path: str,
                       batch_size: int = BATCH_SIZE, available_now: bool = True, rules=DEFAULT_RULES):
    """Per-IP partial sums of each micro-batch's ungraded tests, one partition per batch."""
    tests = table_stream(spark, tests_path, HISTORY_SCHEMA, batch_size)

    def sink(batch: DataFrame, batch_id: int) -> None:
        ungraded = grade_quality(batch, rules).filter(F.col("data_quality").isNull())
        _overwrite_batch(reports.ip_partials(ungraded), partials_path, batch_id)

    return _run(tests.writeStream.foreachBatch(sink), checkpoint, available_now)


def country_report_from_partials(spark: SparkSession, partials_path: str, country_ranges: DataFrame) -> DataFrame:
    """The all-time ungraded country report from the accumulated per-IP partials."""
    parts = spark.read.parquet(partials_path).drop("batch_id")
    merged = reports.merge_partials(parts)
    located = enrich.locate_country(merged.select("ip").withColumn("ip_num", enrich.ip_to_num("ip")),
                                    country_ranges)
    return reports.order_country_report(reports.country_report(reports.ip_means_exact(merged), located))


# ---------------------------------------------------------------- archives

def stream_ingest_archives(spark: SparkSession, archives: DataFrame, checkpoint: str, out_path: str,
                           country_ranges: DataFrame, zones: DataFrame, available_now: bool = True):
    """Ingests archives as they arrive; each batch's records and rejects land in its own partition.

    ``archives`` is a streaming DataFrame of (path, content).  Archives whose path was
    already ingested by an earlier batch are skipped, so a re-delivered archive
    contributes once, while archives of one name in two folders both count.
    """
    rows_path, rejects_path = f"{out_path}/rows", f"{out_path}/rejects"
    taken_path = f"{out_path}/archives"

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("path", "content").dropDuplicates(["path"])
        if fs.exists(spark, taken_path):
            done = spark.read.schema("path string, batch_id int").parquet(taken_path).filter(F.col("batch_id") != batch_id)
            new = new.join(done, "path", "left_anti")
        result = ingest_archives(spark, new, country_ranges, zones)
        _overwrite_batch(result.rows, rows_path, batch_id)
        _overwrite_batch(result.rejects, rejects_path, batch_id, ("reason",))
        _overwrite_batch(new.select("path"), taken_path, batch_id)

    return _run(archives.writeStream.foreachBatch(sink), checkpoint, available_now)


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(INGEST_SCHEMA).parquet(f"{out_path}/rows").select(*INGEST_COLUMNS)


ARCHIVE_STREAM_SCHEMA = ARCHIVE_SCHEMA
