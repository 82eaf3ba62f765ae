"""Round trips of the writers, idempotent history appends and restartable streams."""

import os

import pytest
from pyspark.sql import functions as F

from compare import compare
from throttlescope.operators import enrich, reports
from throttlescope.operators.records import grade_quality
from throttlescope.plans import ingest
from throttlescope.schemas import FACT_SCHEMA, RECORD_COLUMNS
from throttlescope.sources import writers
from throttlescope.streaming import incremental


def _tables(spark, d, *names):
    return [spark.read.parquet(f"{d}/{n}.parquet") for n in names]


def test_clean_records_round_trip(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    archives, ranges, zones = _tables(spark, d, "probe_archives", "country_ranges", "country_zones")
    rows = ingest.ingest_archives(spark, archives, ranges, zones).rows.select(*RECORD_COLUMNS)
    writers.write_clean_records(rows, f"{scratch}/clean")
    header = [open(os.path.join(f"{scratch}/clean", f)).readline().strip()
              for f in os.listdir(f"{scratch}/clean") if f.endswith(".csv")]
    assert header and all(h.split(",")[3] == "clientversion" for h in header)
    back = writers.read_clean_records(spark, f"{scratch}/clean")
    assert not compare([tuple(r) for r in rows.collect()], [tuple(r) for r in back.collect()])


def test_export_round_trip_keeps_odd_text(spark, scratch):
    # Made-up rows carrying the awkward text an export must preserve.
    fact = spark.createDataFrame([
        ("192.0.2.1", None, "NA", "Namibia", "Cable #1; \"fast\" ", "Çà"),
        ("192.0.2.2", 3, "", None, None, "line\nbreak"),
    ], "ip string, data_quality int, country_code string, country_name string, isp_name string, server string")
    full = fact
    for f in FACT_SCHEMA.fields:
        if f.name not in fact.columns:
            full = full.withColumn(f.name, F.lit(None).cast(f.dataType))
    full = full.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields])
    writers.export_fact(full, f"{scratch}/fact")
    back = writers.read_export(spark, f"{scratch}/fact", FACT_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)


@pytest.fixture()
def weekly(spark, data_root, scratch):
    """A new store, and a function that runs the weekly batch on it (or on another store)."""
    d = f"{data_root}/sf0.001"
    tests, archives, ledger, ranges, zones, whois, asn, names = _tables(
        spark, d, "probe_tests", "probe_archives", "archive_ledger", "country_ranges", "country_zones",
        "whois_lines", "isp_asn", "isp_names")
    first = ingest.open_store(f"{scratch}/store", tests, ledger, ranges)

    def run(store=first, **options):
        return ingest.weekly_ingest(spark, archives, store, ranges, zones, enrich.parse_whois(whois), enrich.isp_map(asn, names),
                                    "2015-07-01 00:00:00", **options)
    return first, run


def _files(folder):
    return sorted(os.path.join(path, name) for path, _, names in os.walk(folder) for name in names)


def test_archives_of_the_history_are_not_appended_again(spark, data_root, scratch, weekly):
    store, run = weekly
    before = store.history().count()
    added = run(rebuild_reports=False).count()
    assert added > 0 and store.history().count() == before + added
    # The same archives are pending for a store that knows the tests but not the ledger of the first.
    again = ingest.open_store(f"{scratch}/again", store.history(), store.ledger, _tables(spark, f"{data_root}/sf0.001", "country_ranges")[0])
    assert run(again, rebuild_reports=False).count() == added
    assert again.history().count() == before + added


def test_weekly_run_without_pending_archives_writes_nothing(weekly):
    store, run = weekly
    assert run().count() > 0
    assert len([f for f in _files(store.folder("reports")) if f.endswith(".csv")]) == 24
    files = _files(store.root)
    assert run().count() == 0
    assert _files(store.root) == files


def test_stopped_weekly_run_can_be_repeated(monkeypatch, weekly):
    store, run = weekly
    before = store.history().count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "update_location_cache", stop)  # after records and rejects are written
        with pytest.raises(RuntimeError, match="stopped"):
            run(rebuild_reports=False)
    assert store.runs() == [] and store.history().count() == before
    added = run(rebuild_reports=False).count()
    assert len(store.runs()) == 1 and store.history().count() == before + added


def test_streamed_country_report_survives_restart(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    src = f"{scratch}/src"
    tests = spark.read.parquet(f"{d}/probe_tests.parquet")
    os.makedirs(src)
    pieces = [tests.filter(F.abs(F.hash("ip", "date_test")) % 3 == i) for i in range(3)]
    ranges = spark.read.parquet(f"{d}/country_ranges.parquet")
    ckpt, parts = f"{scratch}/ckpt", f"{scratch}/partials"
    for i, piece in enumerate(pieces):
        # One new file per run; every run restarts the query from the same checkpoint.
        piece.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/stage{i}")
        name = [f for f in os.listdir(f"{scratch}/stage{i}") if f.endswith(".parquet")][0]
        os.link(f"{scratch}/stage{i}/{name}", f"{src}/part{i}.parquet")
        incremental.stream_ip_partials(spark, src, ckpt, parts)
    streamed = incremental.country_report_from_partials(spark, parts, ranges)
    batch = reports.country_shaping_report(grade_quality(tests), ranges)
    assert not compare([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])


def test_streamed_daily_counts_survive_restart(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    src = f"{scratch}/src"
    os.makedirs(src)
    tests = spark.read.parquet(f"{d}/probe_tests.parquet")
    for i in range(2):
        tests.filter(F.abs(F.hash("ip", "date_test")) % 2 == i).coalesce(1).write.parquet(f"{scratch}/stage{i}")
        name = [f for f in os.listdir(f"{scratch}/stage{i}") if f.endswith(".parquet")][0]
        os.link(f"{scratch}/stage{i}/{name}", f"{src}/part{i}.parquet")
        incremental.stream_daily_tests(spark, src, f"{scratch}/ckpt", f"{scratch}/daily")
    got = incremental.read_daily_tests(spark, f"{scratch}/daily")
    want = tests.groupBy(F.to_date("date_test").alias("day")).agg(
        F.count(F.lit(1)).alias("tests"), F.avg(F.col("upshaper").cast("int")).alias("up_rate"),
        F.avg(F.col("downshaper").cast("int")).alias("down_rate"))
    assert not compare([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_streamed_archives_ingest_each_archive_once(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    archives, ranges, zones = _tables(spark, d, "probe_archives", "country_ranges", "country_zones")
    src = f"{scratch}/archives"
    archives.coalesce(1).write.parquet(f"{scratch}/stage")
    name = [f for f in os.listdir(f"{scratch}/stage") if f.endswith(".parquet")][0]
    os.makedirs(src)
    os.link(f"{scratch}/stage/{name}", f"{src}/a.parquet")
    for _ in range(2):
        stream = incremental.table_stream(spark, src, incremental.ARCHIVE_STREAM_SCHEMA)
        incremental.stream_ingest_archives(spark, stream, f"{scratch}/ckpt", f"{scratch}/out", ranges, zones)
    got = incremental.read_ingested(spark, f"{scratch}/out")
    want = ingest.ingest_archives(spark, archives, ranges, zones).rows
    assert not compare([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_archives_of_one_name_in_two_folders_both_count(spark, data_root, scratch):
    archives = spark.read.parquet(f"{data_root}/sf0.001/probe_archives.parquet").limit(3)
    ranges, zones = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("country_ranges", "country_zones"))
    for folder in ("first", "second"):  # arrive one after the other
        archives.withColumn("path", F.concat(F.lit(f"{folder}/"), F.element_at(F.split("path", "/"), -1))).write.mode("append").parquet(f"{scratch}/in")
        stream = incremental.table_stream(spark, f"{scratch}/in", incremental.ARCHIVE_STREAM_SCHEMA)
        incremental.stream_ingest_archives(spark, stream, f"{scratch}/ckpt", f"{scratch}/out", ranges, zones)
    counts = incremental.read_ingested(spark, f"{scratch}/out").groupBy("archive", "file_name").count()
    assert counts.count() > 0 and counts.where("count <> 2").count() == 0
