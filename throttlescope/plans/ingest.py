"""The weekly ingest: pending archives to graded, localized test records.

The run takes every archive not yet in the ledger through unpacking, log
classification, parsing, record validation, grading and time localization.  It
returns the rows to append and, when given a store folder, also

* adds them to the history (Parquet partitioned by test month, by column
  name, skipping archives already present),
* files every refused item under ``reason=...``,
* registers new IPs in the location cache and locates their country,
* lists IPs that still need an AS lookup,
* rebuilds the country and ISP report grids, and
* last, adds all finished archives (corrupt ones too) to the ledger.

A run that is stopped earlier has added no test and can be started again; at most the location cache already knows its IPs.

Record files kept from earlier runs enter the same history through ``backfill_history``; ``reprocess_archives`` parses finished
archives anew and replaces their tests, and ``reconcile_archives`` compares the history with its archives.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.network import ip_to_num
from ..functions.records import typed_record_columns
from ..functions.sizing import broadcast_if_small, materialize
from ..operators import enrich, reports
from ..operators.logs import DEFAULT_ARCHIVE_TAG, classify_logs, parse_log_fields
from ..operators.records import grade_quality, load_record_lines, record_line_rejects
from ..schemas import (HISTORY_COLUMNS, HISTORY_SCHEMA, INGEST_COLUMNS, INGEST_SCHEMA, LEDGER_SCHEMA, LOCATION_CACHE_SCHEMA,
                       RECORD_COLUMNS)
from ..sources import archives as arch
from ..sources import fs, writers


def archive_name(path: str) -> Column:
    """The last segment of an archive's path, under which the history keeps its tests."""
    return F.substring_index(path, "/", -1)


def pending_paths(archives: DataFrame, ledger: DataFrame) -> DataFrame:
    """Paths of the listed archives that are not in the ledger (exact, whole path)."""
    return archives.select("path").join(ledger.select("path").distinct(), "path", "left_anti")


def pending_archives(archives: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed archives that are not in the ledger. Only paths are compared with it, so contents are not shuffled."""
    paths = materialize(pending_paths(archives, ledger))
    return archives.join(broadcast_if_small(paths), "path", "left_semi")


@dataclass
class IngestBatch:
    """What one ingest run produced."""

    rows: DataFrame       # records to append (INGEST_COLUMNS)
    rejects: DataFrame    # reason, archive, file_name
    warnings: DataFrame   # archive, file_name, direction of unsupported verdict syntax
    finished: DataFrame   # archive paths taken by the run


def parse_archives(archives: DataFrame, archive_tag: str = DEFAULT_ARCHIVE_TAG):
    """Unpacks and parses archives: (fields with validity, typed-ok flag), corrupt rejects, outcomes."""
    unpacked = materialize(arch.unpack_archives(archives))
    logs = unpacked.filter(F.col("status") == "ok").select("archive", "file_name", "text")
    classified = classify_logs(logs)
    fields = parse_log_fields(classified.filter(F.col("outcome") == "ok"), archive_tag)
    typed, ok = typed_record_columns(F.when(F.col("valid"), F.col("line")))
    parsed = fields.select("archive", "file_name", "valid", "up_unsupported", "down_unsupported",
                           F.struct(*typed, ok.alias("convertible")).alias("__rec")) \
        .select("archive", "file_name", "valid", "up_unsupported", "down_unsupported", "__rec.*")
    return parsed, arch.corrupt_archives(unpacked), classified.select("archive", "file_name", "outcome")


def grade_and_localize(spark: SparkSession, tests: DataFrame, country_ranges: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds the quality grade and, where the country and its zone are known, the local time."""
    ips = tests.select("ip").distinct().withColumn("ip_num", ip_to_num("ip"))
    located = enrich.locate_country(ips, country_ranges)
    return enrich.localize_time(grade_quality(tests), located, enrich.country_zone(spark, zones))


def ingest_archives(spark: SparkSession, archives: DataFrame, country_ranges: DataFrame, zones: DataFrame,
                    archive_tag: str = DEFAULT_ARCHIVE_TAG) -> IngestBatch:
    """Parses, validates, grades and localizes the logs of ``archives`` (path, content)."""
    parsed, corrupt, outcomes = parse_archives(archives, archive_tag)
    parsed = materialize(parsed)
    skipped = outcomes.filter(F.col("outcome") != "ok").select(
        F.col("outcome").alias("reason"), "archive", "file_name")
    invalid = parsed.filter(~F.col("valid")).select(F.lit("invalid_record").alias("reason"), "archive", "file_name")
    bad = parsed.filter(F.col("valid") & ~F.col("convertible")).select(
        F.lit("bad_value").alias("reason"), "archive", "file_name")
    rejects = corrupt.unionByName(skipped).unionByName(invalid).unionByName(bad)
    good = parsed.filter(F.col("valid") & F.col("convertible")).select("archive", "file_name", *RECORD_COLUMNS)
    rows = grade_and_localize(spark, good, country_ranges, zones).select(*INGEST_COLUMNS)
    warnings = parsed.filter(F.col("up_unsupported") | F.col("down_unsupported")).select(
        "archive", "file_name",
        F.when(F.col("up_unsupported") & F.col("down_unsupported"), "both")
        .when(F.col("up_unsupported"), "upstream").otherwise("downstream").alias("direction"))
    return IngestBatch(rows=rows, rejects=rejects, warnings=warnings, finished=archives.select("path"))


# ---------------------------------------------------------------- the store

RUN_FIELD = T.StructField("run", T.StringType())  # the run a row was written by, from its folder's name
REPLACED_SCHEMA = T.StructType([T.StructField("archive", T.StringType()), RUN_FIELD])
REPORT_SLICES = {"dimension": ["country", "isp"], **reports.GRID_SLICES}


@dataclass
class Store:
    """A test history that grows run by run.

    The tests and the ledger it began with stay where they are. Under ``root``, each run adds ``<kind>/run=<id>`` folders, its ledger
    last. A run counts once its ledger is complete: what a stopped run left is never read, and its archives are still pending.
    """

    root: str
    tests: DataFrame
    ledger: DataFrame

    def folder(self, kind: str, run: str = "") -> str:
        return f"{self.root.rstrip('/')}/{kind}" + (f"/run={run}" if run else "")

    def runs(self) -> list[str]:
        """Finished runs, oldest first."""
        return [path.rsplit("run=", 1)[1] for path in fs.complete_versions(self.tests.sparkSession, self.folder("ledger"), "run=")]

    def added(self, kind: str, schema: T.StructType, runs: list[str]) -> DataFrame:
        """What ``runs`` added of one kind."""
        spark = self.tests.sparkSession
        if not runs:
            return spark.createDataFrame([], schema)
        reader = spark.read.schema(schema).option("basePath", self.folder(kind))
        return reader.parquet(*[self.folder(kind, run) for run in runs]).select(*schema.names)

    def history(self, *unfinished: str) -> DataFrame:
        """The tests it began with and those of finished runs (and of the ``unfinished`` ones named), without those that a later run replaced."""
        runs = [*self.runs(), *unfinished]
        spark = self.tests.sparkSession
        folders = fs.list_dirs(spark, self.folder("replaced"))
        replacing = [run for run in runs if f"run={run}" in folders]
        if not replacing:
            return self.tests.select(*HISTORY_COLUMNS).unionByName(self.added("records", HISTORY_SCHEMA, runs))
        last = self.added("replaced", REPLACED_SCHEMA, replacing).groupBy("archive").agg(F.max("run").alias("replaced_by"))
        tests = (self.tests.select(*HISTORY_COLUMNS, F.lit("").alias("run"))
                 .unionByName(self.added("records", T.StructType([*HISTORY_SCHEMA, RUN_FIELD]), runs)))
        kept = tests.join(broadcast_if_small(last), "archive", "left").filter("replaced_by IS NULL OR run >= replaced_by")
        return kept.select(*HISTORY_COLUMNS)

    def finished_archives(self) -> DataFrame:
        return self.ledger.select("path").unionByName(self.added("ledger", LEDGER_SCHEMA, self.runs()))


def new_run() -> str:
    """A name for a run that sorts after those of earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def open_store(root: str, tests: DataFrame, ledger: DataFrame, country_ranges: DataFrame) -> Store:
    """The store under ``root`` of a history and ledger; a new one gets a cache of the history's IPs and their countries."""
    store = Store(root, tests, ledger)
    if not fs.complete_versions(tests.sparkSession, store.folder("locations")):
        seed_location_cache(tests, country_ranges, store.folder("locations"))
    return store


def unseen_archives(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Rows of ``batch`` from archives that the history does not hold, so that a batch taken twice adds nothing.

    The history is scanned for the batch's few archive names, and not shuffled.
    """
    names = materialize(batch.select("archive").distinct())
    held = materialize(history.select("archive").join(broadcast_if_small(names), "archive", "left_semi").distinct())
    return batch.join(broadcast_if_small(held), "archive", "left_anti")


def write_records(records: DataFrame, path: str) -> None:
    """Test records by month. Each month's rows are gathered first, in as many files as their size asks for."""
    month = F.date_format("date_test", "yyyy-MM")
    (records.select(*HISTORY_COLUMNS, month.alias("test_month")).hint("rebalance", F.col("test_month"))
     .write.partitionBy("test_month").parquet(path))


# ---------------------------------------------------------------- location cache

def update_location_cache(spark: SparkSession, root: str, batch: DataFrame, country_ranges: DataFrame) -> DataFrame:
    """Registers the batch's unseen IPs and locates cache rows that still lack a country.

    The merged cache is written as a new snapshot version, never over the one being
    read; located rows are carried over untouched.  Returns the registered IPs.
    """
    cache = writers.current_snapshot(spark, root, LOCATION_CACHE_SCHEMA)
    registered = materialize(enrich.register_ips(batch, cache))
    merged = enrich.fill_cache_countries(cache.unionByName(registered), country_ranges)
    writers.replace_snapshot(merged, root)
    return registered


def seed_location_cache(history: DataFrame, country_ranges: DataFrame, root: str) -> None:
    """A location cache holding the distinct IPs of a history, located by country."""
    empty = enrich.register_ips(history, history.sparkSession.createDataFrame([], LOCATION_CACHE_SCHEMA))
    writers.replace_snapshot(enrich.fill_cache_countries(empty, country_ranges), root)


# ---------------------------------------------------------------- the run

def report_grid(tests: DataFrame, country_ranges: DataFrame, whois: DataFrame, isp: DataFrame, as_of: str) -> DataFrame:
    """Every slice of the country and ISP reports on a history."""
    graded = grade_quality(tests)
    return reports.combined_grid(reports.country_report_grid(graded, country_ranges, as_of),
                                 reports.isp_report_grid(graded, enrich.ip_isp(whois, isp), as_of))


def weekly_ingest(spark: SparkSession, archives: DataFrame, store: Store, country_ranges: DataFrame,
                  zones: DataFrame, whois: DataFrame, isp: DataFrame, as_of: str,
                  archive_tag: str = DEFAULT_ARCHIVE_TAG, rebuild_reports: bool = True) -> DataFrame:
    """Takes the pending archives into ``store`` and returns their records. With nothing pending, nothing is written."""
    pending = pending_archives(archives, store.finished_archives())
    if pending.select("path").isEmpty():
        return spark.createDataFrame([], INGEST_SCHEMA)
    run = new_run()
    batch = ingest_archives(spark, pending, country_ranges, zones, archive_tag)
    rows = materialize(batch.rows)
    write_records(unseen_archives(rows, store.history()), store.folder("records", run))
    writers.write_rejects(batch.rejects, store.folder("rejects", run))
    batch.warnings.write.parquet(store.folder("warnings", run))
    update_location_cache(spark, store.folder("locations"), rows, country_ranges)
    history = store.history(run)
    enrich.pending_asn_ips(history, whois).write.parquet(store.folder("pending_asn", run))
    if rebuild_reports:
        report_grid(history, country_ranges, whois, isp, as_of).write.parquet(store.folder("grid", run))
        writers.write_reports(spark.read.parquet(store.folder("grid", run)), store.folder("reports", run), REPORT_SLICES)
    batch.finished.write.parquet(store.folder("ledger", run))  # from here on the run counts
    return rows


BACKFILL_SCHEMA = T.StructType([f for f in INGEST_SCHEMA if f.name != "file_name"])


def backfill_history(spark: SparkSession, lines: DataFrame, store: Store, country_ranges: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds the tests of kept record lines (archive, line_no, line) to ``store`` and returns them, graded and with local times.

    Archives that the history holds are skipped whole, so that a second run adds nothing. Lines that are refused go to ``rejected_lines``, by reason.
    The ledger of finished archives does not change, as the lines don't tell where their archives lie.
    """
    new = materialize(unseen_archives(lines, store.history()))
    if new.isEmpty():
        return spark.createDataFrame([], BACKFILL_SCHEMA)
    run = new_run()
    rows = materialize(grade_and_localize(spark, load_record_lines(new), country_ranges, zones).select(*BACKFILL_SCHEMA.names))
    write_records(rows, store.folder("records", run))
    writers.write_rejects(record_line_rejects(new), store.folder("rejected_lines", run))
    update_location_cache(spark, store.folder("locations"), rows, country_ranges)
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(store.folder("ledger", run))  # from here on the run counts
    return rows


def reprocess_archives(spark: SparkSession, archives: DataFrame, store: Store, country_ranges: DataFrame, zones: DataFrame,
                       archive_tag: str = DEFAULT_ARCHIVE_TAG) -> None:
    """Parses the finished ones of ``archives`` anew, as after a change of the parser, and replaces their tests in ``store``.

    The run stores the new tests and the names of the archives they replace; older tests of these archives no longer count once the run
    does, so that a stop midway neither loses nor doubles a test, and no other test is written again. Archives that can't be
    unpacked keep the tests they have. The ledger does not change, and the reports follow with the next weekly run.
    """
    paths = materialize(archives.select("path").join(store.finished_archives().distinct(), "path", "left_semi"))
    if paths.isEmpty():
        return
    run = new_run()
    batch = ingest_archives(spark, archives.join(broadcast_if_small(paths), "path", "left_semi"), country_ranges, zones, archive_tag)
    writers.write_rejects(batch.rejects, store.folder("rejects", run))
    corrupt = broadcast_if_small(batch.rejects.filter(F.col("reason") == "corrupt_archive").select("archive").distinct())
    names = paths.select(archive_name("path").alias("archive")).distinct().join(corrupt, "archive", "left_anti")
    names.write.parquet(store.folder("replaced", run))
    rows = materialize(batch.rows.join(corrupt, "archive", "left_anti"))
    write_records(rows, store.folder("records", run))
    batch.warnings.write.parquet(store.folder("warnings", run))
    update_location_cache(spark, store.folder("locations"), rows, country_ranges)
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(store.folder("ledger", run))  # from here on the run counts


def reconcile_archives(archives: DataFrame, store: Store, archive_tag: str = DEFAULT_ARCHIVE_TAG) -> DataFrame:
    """Per archive name, the tests that the finished ones of ``archives`` yield (``expected``) against those in the history (``loaded``).

    ``paths`` counts the finished archives of that name and ``listed`` tells whether ``archives`` still has one. Otherwise ``expected``
    is unknown, and so is ``missing``, which is negative where the history holds too many tests.
    """
    finished = store.finished_archives().distinct()
    known = archives.join(finished, "path", "left_semi")
    parsed, _, _ = parse_archives(known, archive_tag)

    def counts(rows: DataFrame, **given) -> DataFrame:
        columns = {"paths": F.lit(0), "listed": F.lit(False), "expected": F.lit(0), "loaded": F.lit(0)} | given
        return rows.groupBy("archive").agg(*[(F.max(c) if name == "listed" else F.sum(c)).alias(name) for name, c in columns.items()])

    one = F.lit(1)
    parts = (counts(finished.select(archive_name("path").alias("archive")), paths=one)
             .unionByName(counts(known.select(archive_name("path").alias("archive")), listed=F.lit(True)))
             .unionByName(counts(parsed.filter(F.col("valid") & F.col("convertible")), expected=one))
             .unionByName(counts(store.history(), loaded=one)))
    total = parts.groupBy("archive").agg(F.sum("paths").alias("paths"), F.max("listed").alias("listed"),
                                         F.sum("expected").alias("expected"), F.sum("loaded").alias("loaded"))
    return (total.withColumn("expected", F.when(F.col("listed"), F.col("expected")))
            .withColumn("missing", F.col("expected") - F.col("loaded")))


def current_reports(spark: SparkSession, store: Store, country_ranges: DataFrame, whois: DataFrame, isp: DataFrame,
                    as_of: str) -> DataFrame:
    """The report slices that the last run wrote, or those of the history where it wrote none."""
    runs = store.runs()
    if runs and fs.exists(spark, store.folder("grid", runs[-1])):
        return spark.read.parquet(store.folder("grid", runs[-1]))
    return report_grid(store.history(), country_ranges, whois, isp, as_of)
