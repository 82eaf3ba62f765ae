"""Grading rules, range lookups and report arithmetic on small hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from throttlescope.operators import enrich, reports
from throttlescope.operators.records import grade_quality
from throttlescope.schemas import HISTORY_SCHEMA

T0 = dt.datetime(2014, 3, 30, 1, 30)


def _test_row(**kw):
    """A base test (made up for the tests) that no rule grades, with fields overridden by ``kw``."""
    row = dict(ip="192.0.2.7", date_test=T0, server="mlab1-par01", client_version=3, sleeptime=Decimal("1.00"),
               upshaper=True, minupburstsize=500, maxupburstsize=600, upshapingrate=400, downshaper=False,
               mindownburstsize=None, maxdownburstsize=None, downshapingrate=None, upmedianrate=None,
               downmedianrate=7900, upcapacity=Decimal("1000.00"), downcapacity=Decimal("8000.50"),
               archive="a.tgz")
    row.update(kw)
    return tuple(row[f.name] for f in HISTORY_SCHEMA.fields)


GRADING = [
    ({}, None),
    ({"upshapingrate": 21}, None), ({"upshapingrate": 20}, 1), ({"upshapingrate": 6}, 1), ({"upshapingrate": 5}, 2),
    ({"upshapingrate": 1000}, 2),
    ({"upcapacity": Decimal("299999.99")}, None), ({"upcapacity": Decimal("300000.00")}, 1),
    ({"downcapacity": Decimal("6000.00"), "downmedianrate": 4000}, None),
    ({"downcapacity": Decimal("6000.00"), "downmedianrate": 3999}, 1),
    ({"downcapacity": Decimal("6000.00"), "downmedianrate": 3000}, 1),
    ({"downcapacity": Decimal("6000.00"), "downmedianrate": 2999}, 2),
    ({"downcapacity": Decimal("6000.00"), "downmedianrate": 9000}, None),
    ({"downcapacity": Decimal("6000.00"), "downmedianrate": 9001}, 1),
    ({"downcapacity": Decimal("6000.00"), "downmedianrate": 12000}, 1),
    ({"downcapacity": Decimal("6000.00"), "downmedianrate": 12001}, 2),
    ({"date_test": dt.datetime(2008, 12, 31, 23, 59, 59)}, 2),
    ({"upshapingrate": None, "downmedianrate": None, "upcapacity": None, "downcapacity": None}, None),
    ({"upcapacity": Decimal("0.00")}, 2),
]


def test_grading_boundaries(spark):
    df = spark.createDataFrame([_test_row(**kw, ip=f"10.0.0.{i}") for i, (kw, _) in enumerate(GRADING)],
                               HISTORY_SCHEMA)
    got = {r["ip"]: r["data_quality"] for r in grade_quality(df).collect()}
    for i, (_, expected) in enumerate(GRADING):
        assert got[f"10.0.0.{i}"] == expected, GRADING[i]


def test_range_lookup_bounds_and_nesting(spark):
    ranges = spark.createDataFrame(
        [(65530, 65540, "AA", "Outer"), (65535, 65536, "BB", "Inner"), (4294967295, 4294967295, "ZZ", "Top")],
        "begin_ip_num long, end_ip_num long, country_code string, country_name string")
    ips = spark.createDataFrame([("0.0.255.249",), ("0.0.255.250",), ("0.0.255.255",), ("0.1.0.4",), ("0.1.0.5",),
                                 ("255.255.255.255",), ("1.2.3.999",), ("1.2.3",), ("01.2.3.4",)], "ip string")
    got = {r["ip"]: (r["ip_num"], r["country_code"])
           for r in enrich.locate_country(ips.withColumn("ip_num", enrich.ip_to_num("ip")), ranges).collect()}
    assert got["0.0.255.249"] == (65529, None)
    assert got["0.0.255.250"] == (65530, "AA")
    assert got["0.0.255.255"] == (65535, "BB")
    assert got["0.1.0.4"] == (65540, "AA")
    assert got["0.1.0.5"] == (65541, None)
    assert got["255.255.255.255"] == (4294967295, "ZZ")
    assert got["1.2.3.999"] == (None, None) and got["1.2.3"] == (None, None)
    assert got["01.2.3.4"] == (16909060, None)


def _report(spark, rows):
    df = grade_quality(spark.createDataFrame(rows, HISTORY_SCHEMA))
    ranges = spark.createDataFrame([(0, 4294967295, "XX", "Testland")],
                                   "begin_ip_num long, end_ip_num long, country_code string, country_name string")
    return reports.country_shaping_report(df, ranges).collect()


def test_mean_of_per_ip_means(spark):
    rows = [_test_row(ip="a", upshaper=v, upshapingrate=400 if v else None, minupburstsize=None if not v else 500,
                      maxupburstsize=None if not v else 600) for v in (True, False, False)]
    rows.append(_test_row(ip="b"))
    (r,) = _report(spark, rows)
    assert r["up_shape_rate"] == Decimal("0.667") and r["number_ip"] == 2 and r["number_tests"] == 4


def test_repeating_an_ips_tests_leaves_rates_unchanged(spark, data_root):
    tests = spark.read.parquet(f"{data_root}/sf0.001/probe_tests.parquet")
    busiest = tests.groupBy("ip").count().orderBy(F.desc("count")).first()["ip"]
    doubled = tests.unionByName(tests.filter(F.col("ip") == busiest))
    ranges = spark.read.parquet(f"{data_root}/sf0.001/country_ranges.parquet")
    cols = ["country_code"] + reports.REPORT_RATES + ["number_ip"]
    once = reports.country_shaping_report(grade_quality(tests), ranges).select(*cols).collect()
    twice = reports.country_shaping_report(grade_quality(doubled), ranges).select(*cols).collect()
    assert sorted(map(tuple, once), key=str) == sorted(map(tuple, twice), key=str)


def test_tiers_nest(spark, data_root):
    tests = grade_quality(spark.read.parquet(f"{data_root}/sf0.001/probe_tests.parquet"))
    ranges = spark.read.parquet(f"{data_root}/sf0.001/country_ranges.parquet")
    grid = reports.country_report_grid(tests, ranges, "2015-07-01 00:00:00")
    totals = {(r["period"], r["tier"]): r["n"] for r in
              grid.groupBy("period", "tier").agg(F.sum("number_tests").alias("n")).collect()}
    for period in ("all", "6_months", "3_months"):
        seq = [totals.get((period, t), 0) for t in ("good", "ungraded", "doubtful", "all")]
        assert seq == sorted(seq)
    assert totals[("all", "all")] == tests.count()
    assert totals[("all", "all")] >= totals[("6_months", "all")] >= totals[("3_months", "all")]


@pytest.mark.parametrize("as_of,months,cut", [("2014-05-31 10:00:00", 3, dt.datetime(2014, 2, 28, 10, 0))])
def test_period_cutoff_clamps_to_month_end(spark, as_of, months, cut):
    label = "3_months" if months == 3 else "6_months"
    got = spark.range(1).select(reports.period_cutoffs(as_of)[label].alias("c")).first()["c"]
    assert got == cut


def test_range_lookup_without_broadcast_gives_same_rows(spark, data_root):
    ranges = spark.read.parquet(f"{data_root}/odd/country_ranges.parquet")
    ips = enrich.distinct_ips(spark.read.parquet(f"{data_root}/odd/probe_tests.parquet"))
    payload = ["country_code", "country_name"]
    small = enrich.range_lookup(ips, "ip", "ip_num", ranges, "begin_ip_num", "end_ip_num", payload)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = enrich.range_lookup(ips, "ip", "ip_num", ranges, "begin_ip_num", "end_ip_num", payload,
                                       broadcast_rows=1)
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, shuffled.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert sorted(map(tuple, small.collect()), key=str) == got


def test_buckets_stay_few_and_small(spark):
    """Made-up ranges, dense in one place and wide elsewhere: no range lies in over two buckets, and no bucket holds many."""
    dense = [(i * 16, i * 16 + 15) for i in range(20000)]
    wide = [(i << 24, (i + 1 << 24) - 1) for i in range(1, 200)]
    ranges = spark.createDataFrame(dense + wide + [(0, 2**32 - 1)], "__b long, __e long")
    buckets = enrich.range_buckets(ranges)
    assert buckets.count() <= 2 * ranges.count()
    assert buckets.groupBy("__bits", "__bucket").count().agg(F.max("count")).first()[0] <= 17


def test_report_files_cover_empty_slices(spark, scratch):
    from glob import glob

    from throttlescope.sources import writers

    report = spark.createDataFrame([("all", "good", "FR", 1)], "period string, tier string, country_code string, tests int")
    writers.write_reports(report, scratch, reports.GRID_SLICES)
    files = {path.split("/")[-3] + "/" + path.split("/")[-2]: open(path).read() for path in glob(f"{scratch}/*/*/*.csv")}
    assert len(files) == 12 and files.pop("period=all/tier=good") == "country_code;tests\nFR;1\n"
    assert set(files.values()) == {"country_code;tests\n"}


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_range_lookup_matches_brute_force(spark, seed):
    import random

    rng = random.Random(seed)
    ranges = []
    for i in range(150):
        begin = rng.randrange(0, 2**32 - 1)
        width = rng.choice([0, 1, 255, 4095, 65535, rng.randrange(0, 2**24)])
        ranges.append((begin, min(2**32 - 1, begin + width), f"C{i % 40}", f"Name {i % 40}"))
    ranges += [(b, e, "NEST", "Nested") for b, e, *_ in rng.sample(ranges, 10)]
    probes = [rng.randrange(0, 2**32) for _ in range(400)]
    probes += [b for b, *_ in ranges[:50]] + [e for _, e, *_ in ranges[:50]] + [e + 1 for _, e, *_ in ranges[:20]]
    keys = spark.createDataFrame([(f"k{i}", n) for i, n in enumerate(probes)], "ip string, ip_num long")
    rdf = spark.createDataFrame(ranges, "begin_ip_num long, end_ip_num long, country_code string, country_name string")
    got = {r["ip"]: r["country_code"] for r in enrich.range_lookup(
        keys, "ip", "ip_num", rdf, "begin_ip_num", "end_ip_num", ["country_code", "country_name"]).collect()}
    for i, n in enumerate(probes):
        holding = [(e - b, b, c, nm) for b, e, c, nm in ranges if b <= n <= e]
        assert got[f"k{i}"] == (min(holding)[2] if holding else None)
