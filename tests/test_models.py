"""Models against NumPy fits of the same rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from throttlescope.operators import models


def test_capacity_model_matches_least_squares(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(300):
        server = rng.choice(["a-1", "b-2", "c-3"])
        up = rng.random() < 0.4
        version = rng.randint(1, 5)
        cap = 500 + 80 * version - 120 * up + {"a-1": 0, "b-2": 40, "c-3": -70}[server] + rng.gauss(0, 30)
        rows.append((server, up, version, round(cap, 2)))
    # The extra row has no server, so the fit leaves it out.
    fact = spark.createDataFrame(rows + [(None, True, 1, 5.0)],
                                 "server string, upshaper boolean, client_version int, upcapacity double")
    got = {r["term"]: r["coefficient"] for r in models.capacity_model(fact).collect()}
    servers = ["b-2", "c-3"]
    x = np.array([[1.0, float(u), *[float(s == t) for t in servers], float(v)] for s, u, v, _ in rows])
    y = np.array([c for *_, c in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    names = ["intercept", "upshaper", "server=b-2", "server=c-3", "client_version"]
    for name, b in zip(names, beta):
        assert got[name] == pytest.approx(b, rel=1e-7, abs=1e-7)


def test_capacity_model_reports_collinear_terms_as_null(spark):
    rows = [("a", False, 1, 100.0), ("a", True, 1, 80.0), ("a", False, 1, 104.0), ("b", False, 1, 150.0),
            ("b", True, 1, 120.0)]
    fact = spark.createDataFrame(rows, "server string, upshaper boolean, client_version int, upcapacity double")
    got = {r["term"]: r["coefficient"] for r in models.capacity_model(fact).collect()}
    assert got["client_version"] is None and got["intercept"] is not None


def _irls(x, successes, trials, iterations=50):
    beta = np.zeros(x.shape[1])
    for _ in range(iterations):
        mu = 1 / (1 + np.exp(-(x @ beta)))
        w = trials * mu * (1 - mu)
        z = x @ beta + (successes - trials * mu) / np.maximum(w, 1e-300)
        beta = np.linalg.solve(x.T @ (w[:, None] * x), x.T @ (w * z))
    return beta


def test_shaping_model_matches_numpy_irls(spark):
    rng = random.Random(9)
    rows = []
    for ip in range(60):
        up_cap, down_cap = rng.uniform(100, 2000), rng.uniform(500, 9000)
        version, sleep = rng.randint(1, 5), rng.uniform(1, 9)
        p = 1 / (1 + math.exp(-(-1 + 0.0004 * up_cap - 0.0001 * down_cap + 0.1 * version)))
        for _ in range(rng.randint(2, 12)):
            up = bool(rng.random() < p)
            rows.append((f"10.0.0.{ip}", up, False, up_cap, down_cap, version, sleep))
    fact = spark.createDataFrame(rows, "ip string, upshaper boolean, downshaper boolean, upcapacity double, "
                                       "downcapacity double, client_version int, sleeptime double")
    got = {r["term"]: r["coefficient"] for r in models.shaping_model(fact).collect()}
    per_ip = {}
    for ip, up, _, uc, dc, v, s in rows:
        e = per_ip.setdefault(ip, [0, 0, uc, dc, v, s])
        e[0] += up
        e[1] += 1
    table = np.array(list(per_ip.values()), dtype=float)
    x = np.column_stack([np.ones(len(table)), table[:, 2:]])
    beta = _irls(x, table[:, 0], table[:, 1])
    for name, b in zip(["intercept"] + models.SHAPING_PREDICTORS, beta):
        assert got[name] == pytest.approx(b, rel=1e-5, abs=1e-8)


def test_isp_factor_model_matches_numpy_irls(spark):
    rng = random.Random(12)
    rows = []
    effect = {"Alpha Net": 0.0, "Beta Cable ": 0.8, "Gamma": -0.5, "Tiny": 0.3}
    for ip in range(120):
        isp = rng.choice(["Alpha Net", "Beta Cable ", "Gamma", "Tiny"] if ip < 117 else ["Tiny"])
        up_cap, down_cap = rng.uniform(100, 2000), rng.uniform(500, 9000)
        version, sleep = rng.randint(1, 5), rng.uniform(1, 9)
        p = 1 / (1 + math.exp(-(-0.5 + 0.0003 * up_cap + effect[isp])))
        for _ in range(rng.randint(10, 20) if isp != "Tiny" else 1):
            rows.append((f"10.1.{ip}.1", isp, bool(rng.random() < p), False, up_cap, down_cap, version, sleep))
    fact = spark.createDataFrame(rows, "ip string, isp_name string, upshaper boolean, downshaper boolean, "
                                       "upcapacity double, downcapacity double, client_version int, sleeptime double")
    big = sorted({r[1] for r in rows if sum(1 for q in rows if q[1] == r[1]) > 300})
    unnamed = fact.limit(400).withColumn("isp_name", F.lit(None).cast("string"))  # a large ISP without a name is left out
    got = {r["term"]: r["coefficient"] for r in models.shaping_model_big_isps(fact.unionByName(unnamed), min_tests=300).collect()}
    per_ip = {}
    for ip, isp, up, _, uc, dc, v, s in rows:
        if isp in big:
            e = per_ip.setdefault(ip, [isp, 0, 0, uc, dc, v, s])
            e[1] += up
            e[2] += 1
    vals = list(per_ip.values())
    x = np.array([[1.0, *e[3:], *[float(e[0] == b) for b in big[1:]]] for e in vals])
    beta = _irls(x, np.array([e[1] for e in vals], float), np.array([e[2] for e in vals], float))
    names = ["intercept"] + models.SHAPING_PREDICTORS + [f"isp={b}" for b in big[1:]]
    assert set(got) == set(names)
    for name, b in zip(names, beta):
        assert got[name] == pytest.approx(b, rel=1e-5, abs=1e-8)


def test_isp_profiles_are_z_scores(spark):
    rows = [("A", 100.0, 1000.0, True, False, 10, 20, 50, None, None, None),
            ("A", 300.0, 3000.0, False, False, None, None, None, None, None, None),
            ("B", 50.0, 800.0, True, True, 4, 6, 20, 100, 140, 300),
            ("C", 900.0, 9000.0, True, True, 30, 50, 600, 700, 900, 5000),
            ("D", 10.0, 100.0, False, False, None, None, None, None, None, None)]
    fact = spark.createDataFrame(rows, "isp_name string, upcapacity double, downcapacity double, upshaper boolean, "
                                       "downshaper boolean, minupburstsize int, maxupburstsize int, upshapingrate int, "
                                       "mindownburstsize int, maxdownburstsize int, downshapingrate int")
    got = {r["isp_name"]: r for r in models.isp_profiles(fact).collect()}
    assert set(got) == {"B", "C"}
    ups = np.array([50.0, 900.0])
    z = (ups - ups.mean()) / ups.std(ddof=1)
    assert got["B"]["z_upcapacity"] == pytest.approx(z[0]) and got["C"]["z_upcapacity"] == pytest.approx(z[1])
    assert got["B"]["z_upshaper"] is None


def test_country_model_reproduces_each_country(spark):
    rng = random.Random(4)
    rows = []
    for ip in range(120):
        country = ["AT", "BE", "CH", "DK", None][ip % 5]
        means = rng.uniform(100, 2000), rng.uniform(500, 9000), rng.randint(1, 5), rng.uniform(1, 9)
        chance = {"AT": 0.3, "BE": 0.6, "CH": 0.5, "DK": 1.0, None: 0.5}[country]
        rows += [(f"10.0.0.{ip}", country, rng.random() < chance, False, *means) for _ in range(rng.randint(2, 9))]
    fact = spark.createDataFrame(rows, "ip string, country_code string, upshaper boolean, downshaper boolean, upcapacity double, "
                                       "downcapacity double, client_version int, sleeptime double")
    got = {r["term"]: r["coefficient"] for r in models.shaping_model_by_country(fact).collect()}
    # DK only ever shapes, so no estimate exists; AT is the baseline.
    assert list(got) == ["intercept", *models.SHAPING_PREDICTORS, "country=BE", "country=CH"]
    for country in ("AT", "BE", "CH"):
        tests = [r for r in rows if r[1] == country]
        linear = [got["intercept"] + got.get(f"country={country}", 0.0)
                  + sum(got[p] * v for p, v in zip(models.SHAPING_PREDICTORS, r[4:])) for r in tests]
        assert sum(1 / (1 + math.exp(-x)) for x in linear) == pytest.approx(sum(r[2] for r in tests), rel=1e-6)


def _made_up_fact(spark, seed, isps, chance):
    rng = random.Random(seed)
    rows = []
    for ip in range(160):
        isp, up_cap, version = isps[ip % len(isps)], rng.uniform(100, 2000), rng.randint(1, 5)
        rows += [(f"10.2.{ip}.1", isp, rng.random() < chance(isp, up_cap), False, up_cap, 3 * up_cap + rng.uniform(0, 900), version, rng.uniform(1, 9)) for _ in range(12)]
    return spark.createDataFrame(rows, "ip string, isp_name string, upshaper boolean, downshaper boolean, upcapacity double, downcapacity double, client_version int, sleeptime double")


def test_terms_without_an_estimate_are_null(spark):
    """An ISP that always shapes, or never, has no estimate; the others are those of a model without it."""
    often = {"Always": 1.0, "Never": 0.0}
    chance = lambda isp, cap: often.get(isp, 0.3 if isp == "Mixed" else 0.6)
    model = lambda fact: {r.term: r.coefficient for r in models.shaping_model_big_isps(fact, min_tests=10).collect()}
    fact = _made_up_fact(spark, 5, ["A first", "Always", "Mixed", "Never"], chance)
    found, without = model(fact), model(fact.where("isp_name in ('A first', 'Mixed')"))
    assert found.pop("isp=Always") is None and found.pop("isp=Never") is None
    assert found == pytest.approx(without) and None not in found.values()
    found = model(fact.where("isp_name <> 'A first'"))  # the baseline always shapes
    assert [t for t, c in found.items() if c is None] == ["intercept", "isp=Mixed", "isp=Never"]


def test_a_measure_that_tells_all_apart_has_no_estimate(spark):
    fact = _made_up_fact(spark, 6, ["One"], lambda isp, cap: float(cap > 1000))
    found = {r.term: r.coefficient for r in models.shaping_model(fact).collect()}
    assert found["intercept"] is None and found["upcapacity"] is None


def test_thousands_of_isps(spark):
    """At the estimates, the expected number of shaped tests of every ISP is the one seen."""
    isps = 4200
    fact = spark.range(isps * 12).selectExpr(
        "concat('ip', id div 3) as ip", "concat('isp', lpad(id div 12, 4, '0')) as isp_name", "id % 3 = 0 or id % 12 = 1 as upshaper", "false as downshaper",
        "100 + abs(hash(id div 3, 1)) % 1900 / 1.0 as upcapacity", "500 + abs(hash(id div 3, 2)) % 8500 / 1.0 as downcapacity",
        "1 + abs(hash(id div 3, 3)) % 5 as client_version", "1 + abs(hash(id div 3, 4)) % 800 / 100.0 as sleeptime")
    found = {r.term: r.coefficient for r in models.shaping_model_big_isps(fact, min_tests=10).collect()}
    assert len(found) == 5 + isps - 1 and None not in found.values()
    tests = fact.toPandas()
    linear = found["intercept"] + tests.isp_name.map(lambda name: found.get(f"isp={name}", 0.0)) + sum(found[c] * tests[c].astype(float) for c in models.SHAPING_PREDICTORS)
    expected = (1 / (1 + np.exp(-linear))).groupby(tests.isp_name).sum()
    assert np.allclose(expected, 5, atol=1e-6)


def test_measures_that_only_vary_between_isps(spark):
    """Such a measure takes the place of the last ISP that it tells from the first; all estimates still reproduce each ISP."""
    fact = _made_up_fact(spark, 8, ["A", "B", "C", "D"], lambda isp, cap: 0.3 + 0.1 * "ABCD".index(isp)).withColumn("client_version", F.when(F.col("isp_name").isin("B", "C"), 2).otherwise(1))
    found = {r.term: r.coefficient for r in models.shaping_model_big_isps(fact, min_tests=10).collect()}
    assert [t for t, c in found.items() if c is None] == ["isp=C"]
    linear = found["intercept"] + sum(F.col(c) * found[c] for c in models.SHAPING_PREDICTORS)
    for name in "BD":
        linear = linear + F.when(F.col("isp_name") == name, found[f"isp={name}"]).otherwise(0.0)
    ips = models.ip_shaping_table(fact, ["isp_name"])
    expected = F.sum((F.col("successes") + F.col("failures")) / (1 + F.exp(-linear)))
    for r in ips.groupBy("isp_name").agg(expected.alias("expected"), F.sum("successes").alias("seen")).collect():
        assert r.expected == pytest.approx(r.seen, rel=1e-6)
