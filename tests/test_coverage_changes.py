"""Changes of shaping, clusters of ISPs, and the archives behind a history, on small made-up rows and by brute force."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import compare
from throttlescope.functions import distributions as dist
from throttlescope.operators.changes import isp_shaping_changes
from throttlescope.operators.clusters import ward_clusters
from throttlescope.plans import ingest
from throttlescope.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA

AS_OF = "2015-07-01 00:00:00"


def _tests(spark, rows):
    """Graded tests (ip, date, either direction shaped) with harmless values elsewhere."""
    full = [{"ip": ip, "date_test": dt.datetime.fromisoformat(day), "upshaper": shaped, "downshaper": False, "archive": "a"} for ip, day, shaped in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in HISTORY_COLUMNS) for r in full], HISTORY_SCHEMA).withColumn("data_quality", F.lit(None).cast("int"))


def _isps(spark, rows):
    return spark.createDataFrame([(ip, 1, country, dt.date(2010, 1, 1), isp, f"ISP {isp}") for ip, isp, country in rows],
                                 "ip string, as_number long, country_code_as string, alloc_date date, isp_id long, isp_name string")


def test_changes_weigh_each_ip_the_same(spark):
    before = [("a", "2015-01-01", False), ("b", "2015-03-31 23:59:59", True), ("c", "2015-02-01", False)]
    recent = [("a", "2015-04-01", True), ("b", "2015-06-01", True), ("b", "2015-06-02", False), ("c", "2015-07-02", True)]
    lone = [("d", "2015-02-01", True), ("d", "2015-05-01", False), ("e", "2015-05-01", True), ("f", "2014-12-31", True), ("f", "2015-05-01", True)]
    equal = [(ip, day, True) for ip in "gh" for day in ("2015-02-01", "2015-05-01")]
    isps = _isps(spark, [*[(ip, 1, None) for ip in "abc"], ("d", 2, "DK"), ("e", 3, "DK"), ("f", 4, "DK"), ("g", 5, "DK"), ("h", 5, "DK")])
    for times in (1, 3):
        repeated = [row for row in recent if row[0] == "b"] * times + [row for row in recent if row[0] != "b"]
        got = {r.isp_id: r for r in isp_shaping_changes(_tests(spark, before + repeated + lone + equal), isps, AS_OF).collect()}
        assert set(got) == {1, 2, 5}  # the others have no test in one of the periods
        row, x, y = got[1], np.array([0, 1, 0]), np.array([1, 0.5, 1])
        parts = x.var(ddof=1) / 3, y.var(ddof=1) / 3
        t = (y.mean() - x.mean()) / math.sqrt(sum(parts))
        freedom = sum(parts) ** 2 / sum(p ** 2 / 2 for p in parts)
        assert (row.ips_before, row.ips_recent, row.country_code) == (3, 3, None)
        assert np.allclose([row.rate_before, row.rate_recent, row.change, row.t], [x.mean(), y.mean(), y.mean() - x.mean(), t])
        assert math.isclose(row.p_value, dist.t_two_sided_p(t, freedom))
        assert (got[2].change, got[2].t, got[2].p_value) == (-1.0, None, None)
        assert (got[5].change, got[5].t, got[5].p_value) == (0.0, None, None)


def _greedy_ward(points, clusters):
    """One merge at a time, each the one that least raises the sum of squares."""
    def squares(members):
        return ((points[members] - points[members].mean(axis=0)) ** 2).sum()

    groups = [[i] for i in range(len(points))]
    while len(groups) > clusters:
        _, a, b = min((squares(p + q) - squares(p) - squares(q), i, j) for i, p in enumerate(groups) for j, q in enumerate(groups) if i < j)
        groups[a] += groups.pop(b)
    return sorted(map(sorted, groups))


@pytest.mark.parametrize("size", [3, 5, 6, 40])
def test_clusters_are_those_of_single_merges(spark, size):
    points = np.random.default_rng(size).normal(size=(size, 3))
    names = [None, *[f"isp {i:02d}" for i in range(1, size)]]
    rows = [(name, *map(float, point)) for name, point in zip(names, points)]
    got = ward_clusters(spark.createDataFrame(rows[::-1], "isp_name string, x double, y double, z double"), "isp_name", 5).collect()
    want = _greedy_ward(points, 5)
    for r in got:
        members = want[r.cluster - 1]
        place = names.index(r.isp_name)
        assert place in members and r.size == len(members)
        assert math.isclose(r.distance, np.linalg.norm(points[place] - points[members].mean(axis=0)), abs_tol=1e-12)
    assert len(got) == size


def test_clusters_of_equal_missing_and_no_rows(spark):
    schema = "isp_name string, x double, y double"
    equal = ward_clusters(spark.createDataFrame([(f"isp {i}", None, 0.0) for i in range(9)], schema), "isp_name", 5).collect()
    assert {r.cluster for r in equal} == {1, 2, 3, 4, 5} and all(r.distance == 0 for r in equal)
    assert ward_clusters(spark.createDataFrame([], schema), "isp_name", 5).collect() == []


@pytest.fixture()
def faulty(spark, data_root, scratch):
    """A store whose finished archives lack their median rates, the tests it should hold instead, and a function that mends it."""
    archives, ranges, zones = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("probe_archives", "country_ranges", "country_zones"))
    right = ingest.ingest_archives(spark, archives, ranges, zones).rows.select(*HISTORY_COLUMNS)
    broken = right.withColumn("upmedianrate", F.lit(None).cast("int")).withColumn("downmedianrate", F.lit(None).cast("int"))
    other = _tests(spark, [("192.0.2.1", "2015-01-01", True)] * 2).select(*HISTORY_COLUMNS)
    bad = archives.select("path").limit(1).withColumn("content", F.lit(b"not an archive"))
    # The unreadable archive keeps what the history holds under its name.
    name = bad.first()["path"].rsplit("/", 1)[-1]
    given = archives.join(bad, "path", "left_anti").unionByName(bad)
    store = ingest.open_store(f"{scratch}/store", broken.unionByName(other), archives.select("path"), ranges)
    want = right.filter(F.col("archive") != name).unionByName(broken.filter(F.col("archive") == name)).unionByName(other)
    return store, want, given, lambda: ingest.reprocess_archives(spark, given, store, ranges, zones)


def _same(a, b):
    return not compare([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])


def test_archives_parsed_anew_replace_their_tests(monkeypatch, faulty):
    store, want, _, mend = faulty
    before = store.history()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "update_location_cache", stop)  # after the new tests are written
        with pytest.raises(RuntimeError, match="stopped"):
            mend()
    assert _same(store.history(), before)
    ledger = store.finished_archives().count()
    for _ in range(2):
        mend()
        assert _same(store.history(), want)
    assert store.finished_archives().count() == ledger


def test_history_is_compared_with_its_archives(spark, faulty):
    store, _, given, _ = faulty
    listed = {r["path"].rsplit("/", 1)[-1] for r in given.select("path").collect()}
    unreadable = given.filter(F.col("content") == b"not an archive").first()["path"].rsplit("/", 1)[-1]
    twice = next(r["archive"] for r in store.tests.filter(F.col("archive") != unreadable).select("archive").collect() if r["archive"] in listed)
    store.tests = store.tests.unionByName(store.tests.filter(F.col("archive") == twice))
    rows = {r.archive: r for r in ingest.reconcile_archives(given, store).collect()}
    assert set(rows) == listed | {"a"} and sum(r.loaded for r in rows.values()) == store.history().count()
    assert (rows["a"].paths, rows["a"].listed, rows["a"].expected, rows["a"].loaded, rows["a"].missing) == (0, False, None, 2, None)
    assert rows[unreadable].expected == 0 and rows[unreadable].missing == -rows[unreadable].loaded
    assert rows[twice].missing == -rows[twice].expected < 0
    assert all(r.missing == 0 for name, r in rows.items() if name not in ("a", unreadable, twice))
