"""Order statistics, reliability figures and tests, checked against brute force on small rows."""

import math
import random

import numpy as np
import pytest

from throttlescope.functions import distributions as dist
from throttlescope.operators import order_stats, profiles, reliability, stats


def _quantile7(xs, p):
    xs = sorted(xs)
    h = 1 + (len(xs) - 1) * p
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo - 1] + (h - lo) * (xs[hi - 1] - xs[lo - 1])


def test_quantiles_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for g in ("a", "b", None):
        n = rng.randint(1, 300)
        rows += [(g, float(rng.choice([0, -3.5, 1e-9, 7, 7, 7, 1e6]) + rng.randint(0, 20))) for _ in range(n)]
    rows += [("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {(r["g"], r["p"]): r["q"] for r in order_stats.quantiles(df, ["g"], "x", probs).collect()}
    for g in ("a", "b", None):
        xs = [x for k, x in rows if k == g]
        for p in probs:
            assert got[(g, p)] == pytest.approx(_quantile7(xs, p), rel=1e-12, abs=1e-12)
    assert not any(k[0] == "c" for k in got)


def test_published_examples(spark):
    fact = spark.createDataFrame([(float(v), float(v), float(v), float(v)) for v in (1, 2, 4, 10, 50)],
                                 "upcapacity double, downcapacity double, minupburstsize double, maxupburstsize double")
    fact = fact.selectExpr("*", "cast(null as double) as mindownburstsize", "cast(null as double) as maxdownburstsize",
                           "cast(null as boolean) as upshaper", "cast(null as boolean) as downshaper")
    summary = {r["measure"]: r for r in profiles.distribution_summary(fact).collect()}
    dec = summary["upcapacity"]["deciles"]
    assert dec[1] == pytest.approx(1.4) and dec[5] == pytest.approx(4) and dec[9] == pytest.approx(34)
    assert summary["down_burst"]["n"] == 0 and summary["down_burst"]["mean"] is None
    trimmed = {r["measure"]: r["trimmed_mean"] for r in profiles.trimmed_mean(fact).collect()}
    assert trimmed["upcapacity"] == pytest.approx(16 / 3)


def test_reliability_examples(spark):
    rows = []
    for ip, (t, f) in {"a": (3, 1), "b": (0, 4), "c": (2, 2), "d": (1, 3)}.items():
        rows += [(ip, True, False)] * t + [(ip, False, False)] * f + [(ip, None, None)]
    fact = spark.createDataFrame(rows, "ip string, upshaper boolean, downshaper boolean")
    rates = reliability.ip_error_rates(fact, min_tests=4)
    got = {r["ip"]: r["error_rate"] for r in rates.collect()}
    assert got == {"a": 0.25, "b": 0.0, "c": 0.5, "d": 0.25}
    interval = reliability.error_rate_interval(rates).first()
    assert interval["mean"] == pytest.approx(0.25)
    assert interval["high"] - interval["mean"] == pytest.approx(0.200038, abs=1e-6)
    verdicts = {r["ip"]: (r["t_adj"], r["f_adj"], r["majority"]) for r in reliability.majority_verdicts(rates).collect()}
    assert verdicts["c"] == (3, 1, True)
    cm = reliability.confusion_matrix(reliability.majority_verdicts(rates)).first()
    assert (cm["tp"], cm["fn"], cm["tn"], cm["fp"]) == (6, 2, 7, 1)
    assert cm["correction"] == pytest.approx(0.0625)
    hist = {r["bin"]: r["count"] for r in reliability.error_rate_histogram(rates).collect()}
    assert hist[1] == 1 and hist[5] == 2 and hist[10] == 1 and sum(hist.values()) == 4


def test_capacity_histogram_binning(spark):
    fact = spark.createDataFrame([(0.0, None), (10.0, None), (10.01, None), (20.0, None), (-1.0, None)],
                                 "upcapacity double, downcapacity double")
    got = {r["bin"]: r["count"] for r in profiles.capacity_histogram(fact, 2, 20, 20).where("measure = 'upcapacity'").collect()}
    assert got == {1: 2, 2: 1}


def test_calendar_example(spark):
    daily = spark.createDataFrame([("2014-01-05", 3)], "day string, tests long").selectExpr("to_date(day) day", "tests")
    grid = profiles.calendar_grid(daily).collect()
    assert len(grid) == 365
    (day,) = [r for r in grid if r["value"] is not None]
    assert day["weekday"] == 0 and day["week"] == 2


def _two_samples(spark, seed=3):
    rng = random.Random(seed)
    rows = [(bool(s), float(round(rng.gauss(100 + 30 * s, 20 + 10 * s)))) for s in (0, 1) for _ in range(60)]
    rows += [(None, 5.0), (True, None)]
    df = spark.createDataFrame([(s, c, s, c) for s, c in rows],
                               "upshaper boolean, upcapacity double, downshaper boolean, downcapacity double")
    x = [c for s, c in rows if s is False and c is not None]
    y = [c for s, c in rows if s is True and c is not None]
    return df, x, y


def test_rank_sum_and_ks_match_brute_force(spark):
    df, x, y = _two_samples(spark)
    pooled = sorted(x + y)
    ranks = {}
    for v in set(pooled):
        idx = [i + 1 for i, p in enumerate(pooled) if p == v]
        ranks[v] = sum(idx) / len(idx)
    w = sum(ranks[v] for v in x) - len(x) * (len(x) + 1) / 2
    got = {r["direction"]: r for r in stats.rank_sum_test(df).collect()}
    assert got["up"]["w"] == pytest.approx(w)
    d = max(abs(sum(a <= v for a in x) / len(x) - sum(b <= v for b in y) / len(y)) for v in pooled)
    ks = {r["direction"]: r for r in stats.ks_test(df).collect()}
    assert ks["up"]["d"] == pytest.approx(d)


def test_t_and_f_tests_match_formulas(spark):
    df, x, y = _two_samples(spark)
    nx, ny = len(x), len(y)
    vx, vy = np.var(x, ddof=1), np.var(y, ddof=1)
    t = (np.mean(x) - np.mean(y)) / math.sqrt(vx / nx + vy / ny)
    got = {(r["direction"], r["method"]): r for r in stats.t_test(df).collect()}
    assert got[("up", "welch")]["t"] == pytest.approx(t)
    f = {r["direction"]: r for r in stats.variance_ratio_test(df).collect()}
    assert f["up"]["f"] == pytest.approx(vx / vy)


def test_distribution_functions_against_tables():
    assert dist.t_two_sided_p(2.228138851986274, 10) == pytest.approx(0.05, rel=1e-9)
    assert dist.t_quantile(0.975, 10) == pytest.approx(2.228138851986274, rel=1e-9)
    assert dist.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert dist.chi2_sf(11.070497693516351, 5) == pytest.approx(0.05, rel=1e-9)
    assert dist.f_cdf(3.325834530413011, 5, 10) == pytest.approx(0.95, rel=1e-9)
    assert dist.normal_cdf(1.959963984540054) == pytest.approx(0.975, rel=1e-12)
    assert dist.ks_p_value(1.3580986393225505) == pytest.approx(0.05, rel=1e-6)
    assert dist.f_sf(3.325834530413011, 5, 10) == pytest.approx(0.05, rel=1e-9)
    assert dist.normal_two_sided_p(1.959963984540054) == pytest.approx(0.05, rel=1e-12)
    assert 0 < dist.normal_two_sided_p(12.0) < 1e-30 and 0 < dist.f_sf(80.0, 50, 40) < 1e-20


def test_fisher_matches_enumeration():
    a, b, c, d = 3, 1, 1, 3
    r1, c1, n = a + b, a + c, a + b + c + d
    probs = {x: math.comb(r1, x) * math.comb(n - r1, c1 - x) / math.comb(n, c1)
             for x in range(max(0, r1 + c1 - n), min(r1, c1) + 1)}
    expected = sum(p for p in probs.values() if p <= probs[a] * (1 + 1e-7))
    assert dist.fisher_exact_p(a, b, c, d) == pytest.approx(expected, rel=1e-12)
    assert dist.fisher_exact_p(40, 12, 9, 33) == pytest.approx(
        sum(p for p in [math.comb(52, x) * math.comb(42, 49 - x) / math.comb(94, 49) for x in range(7, 50)]
            if p <= math.comb(52, 40) * math.comb(42, 9) / math.comb(94, 49) * (1 + 1e-7)), rel=1e-9)


def test_box_stats_match_brute_force(spark):
    rng = random.Random(11)
    vals = [float(rng.randint(1, 9000)) for _ in range(101)] + [99999.0]
    fact = spark.createDataFrame([(True, v, None, None) for v in vals],
                                 "upshaper boolean, upcapacity double, downshaper boolean, downcapacity double")
    (r,) = profiles.box_stats(fact).collect()
    xs = sorted(v for v in vals if v < 10000)
    n, m = len(xs), math.ceil(len(xs) / 2)
    lower = (xs[(m + 1) // 2 - 1] + xs[math.ceil((m + 1) / 2) - 1]) / 2
    upper = (xs[n - m + (m + 1) // 2 - 1] + xs[n - m + math.ceil((m + 1) / 2) - 1]) / 2
    assert (r["n"], r["lower_hinge"], r["upper_hinge"]) == (n, lower, upper)
    iqr = upper - lower
    assert r["whisker_low"] == min(v for v in xs if v >= lower - 1.5 * iqr)
    assert r["whisker_high"] == max(v for v in xs if v <= upper + 1.5 * iqr)
    assert r["outliers"] == sum(v < r["whisker_low"] or v > r["whisker_high"] for v in xs)


def test_kernel_density_matches_numpy(spark):
    rng = random.Random(2)
    vals = [float(rng.randint(100, 5000)) for _ in range(200)]
    fact = spark.createDataFrame([(v,) for v in vals] + [(None,)], "upcapacity double")
    rows = sorted(stats.kernel_density(fact).collect(), key=lambda r: r["point"])
    xs = np.array(vals)
    sd = xs.std(ddof=1)
    q1, q3 = _quantile7(vals, 0.25), _quantile7(vals, 0.75)
    h = 0.9 * min(sd, (q3 - q1) / 1.34) * len(xs) ** -0.2
    assert rows[0]["bandwidth"] == pytest.approx(h)
    grid = np.linspace(xs.min() - 3 * h, xs.max() + 3 * h, 512)
    dens = np.exp(-0.5 * ((grid[:, None] - xs[None, :]) / h) ** 2).sum(axis=1) / (len(xs) * h * math.sqrt(2 * math.pi))
    assert len(rows) == 512
    assert np.allclose([r["density"] for r in rows], dens, rtol=1e-6, atol=1e-15)


def test_approximate_deciles_are_within_rank_bound(spark, data_root):
    from pyspark.sql import functions as F

    from throttlescope.plans import jobs

    d = f"{data_root}/sf0.01"
    got = jobs.capacity_quantiles_approx_job(spark, d).collect()
    from throttlescope.operators.records import grade_quality

    tests = grade_quality(spark.read.parquet(f"{d}/probe_tests.parquet"))
    kept = tests.filter(F.col("data_quality").isNull() | (F.col("data_quality") == 0))
    located = {r["ip"]: r["country_code"] for r in jobs.locate_country_job(spark, d).collect()}
    values = {}
    for r in kept.select("ip", "upcapacity", "downcapacity").collect():
        for direction in ("up", "down"):
            v = r[f"{direction}capacity"]
            if v is not None:
                values.setdefault((located[r["ip"]], direction), []).append(float(v))
    assert {(r["country_code"], r["direction"]) for r in got} == set(values)
    for r in got:
        xs = sorted(values[(r["country_code"], r["direction"])])
        n = len(xs)
        assert r["n"] == n
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_capacity_by_verdict_matches_exact_decimals(spark, data_root):
    from decimal import ROUND_HALF_UP, Decimal

    from throttlescope.plans import common, jobs

    d = f"{data_root}/odd"
    got = {(r["direction"], r["shaped"]): r for r in jobs.capacity_by_verdict_job(spark, d).collect()}
    rows = common.analysis_rows(common.tables(spark, d)).select(
        "upshaper", "downshaper", "upcapacity", "downcapacity").collect()
    groups = {}
    for r in rows:
        for direction in ("up", "down"):
            flag, cap = r[f"{direction}shaper"], r[f"{direction}capacity"]
            if flag is not None and cap is not None:
                groups.setdefault((direction, flag), []).append(cap)
    assert set(got) == set(groups)
    tenth = Decimal("0.1")
    for key, xs in groups.items():
        xs = sorted(xs)
        n = len(xs)
        median = xs[n // 2] if n % 2 else (xs[n // 2 - 1] + xs[n // 2]) / 2
        mean = sum(xs) / Decimal(n)
        assert got[key]["n"] == n
        assert got[key]["median_capacity"] == median.quantize(tenth, rounding=ROUND_HALF_UP)
        assert got[key]["mean_capacity"] == mean.quantize(tenth, rounding=ROUND_HALF_UP)


def test_chi_square_and_correlation_tests_on_data(spark, data_root):
    from throttlescope.plans import common, jobs

    d = f"{data_root}/odd"
    rows = common.analysis_rows(common.tables(spark, d)).select(
        "upshaper", "downshaper", "upcapacity", "downcapacity").collect()
    cells = {}
    for r in rows:
        if r["upshaper"] is not None and r["downshaper"] is not None:
            cells[(r["downshaper"], r["upshaper"])] = cells.get((r["downshaper"], r["upshaper"]), 0) + 1
    n = sum(cells.values())
    stat = 0.0
    for (dn, up), o in cells.items():
        e = sum(v for (a, _), v in cells.items() if a == dn) * sum(v for (_, b), v in cells.items() if b == up) / n
        diff = abs(o - e)
        stat += (diff - min(0.5, diff)) ** 2 / e
    chi = jobs.chi_square_test_job(spark, d).first()
    assert chi["df"] == 1 and chi["statistic"] == pytest.approx(stat, rel=1e-9)
    assert chi["p_value"] == pytest.approx(math.erfc(math.sqrt(stat / 2)), rel=1e-6)
    pairs = np.array([(float(r["upcapacity"]), float(r["downcapacity"])) for r in rows
                      if r["upcapacity"] is not None and r["downcapacity"] is not None])
    r = np.corrcoef(pairs[:, 0], pairs[:, 1])[0, 1]
    got = jobs.correlation_test_job(spark, d).first()
    k = len(pairs)
    assert got["n"] == k and got["r"] == pytest.approx(r, rel=1e-9)
    assert got["t"] == pytest.approx(r * math.sqrt((k - 2) / (1 - r * r)), rel=1e-9)
    half = 1.959963984540054 / math.sqrt(k - 3)
    assert got["low"] == pytest.approx(math.tanh(math.atanh(r) - half), rel=1e-9)
    assert got["high"] == pytest.approx(math.tanh(math.atanh(r) + half), rel=1e-9)
