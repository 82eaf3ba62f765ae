"""Statistical tests on the analysis set.

Spark reduces the rows to sufficient statistics (cell counts, means and
variances, rank sums, distribution distances); the p-value is then a scalar step
on those few numbers, and the one-row answer is returned as a DataFrame.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import distributions as dist
from . import order_stats as os_
from .profiles import capacity_correlation, stack_directions


def _one_row(df: DataFrame, schema: str, rows: list[tuple]) -> DataFrame:
    return df.sparkSession.createDataFrame(rows, schema)


# ---------------------------------------------------------------- verdict tables

def pearson_residuals(fact: DataFrame) -> DataFrame:
    """Observed and expected counts and Pearson residuals of the down x up verdict table."""
    both = fact.filter(F.col("downshaper").isNotNull() & F.col("upshaper").isNotNull())
    cells = both.groupBy("downshaper", "upshaper").agg(F.count(F.lit(1)).alias("observed"))
    # Every combination of the values seen in each margin (at most 2 x 2).
    grid = cells.agg(F.collect_set("downshaper").alias("d"), F.collect_set("upshaper").alias("u")) \
        .select(F.explode("d").alias("downshaper"), "u").select("downshaper", F.explode("u").alias("upshaper"))
    full = grid.join(cells, ["downshaper", "upshaper"], "left").fillna(0, ["observed"])
    # Margins by windows over the (at most four) cells.
    rt = F.sum("observed").over(Window.partitionBy("downshaper"))
    ct = F.sum("observed").over(Window.partitionBy("upshaper"))
    total = F.sum("observed").over(Window.partitionBy())
    expected = rt * ct / total
    return full.select("downshaper", "upshaper", F.col("observed").cast("bigint").alias("observed"),
                       expected.alias("expected"),
                       ((F.col("observed") - expected) / F.sqrt(expected)).alias("residual"))


def chi_square_test(residuals: DataFrame) -> DataFrame:
    """Chi-square test of independence; Yates' continuity correction for a 2 x 2 table."""
    cells = residuals.select("downshaper", "upshaper", "observed", "expected").collect()
    r = len({c["downshaper"] for c in cells})
    k = len({c["upshaper"] for c in cells})
    yates = r == 2 and k == 2
    stat = 0.0
    for c in cells:
        diff = abs(c["observed"] - c["expected"])
        if yates:
            diff -= min(0.5, diff)
        stat += diff * diff / c["expected"] if c["expected"] else 0.0
    df = (r - 1) * (k - 1)
    p = dist.chi2_sf(stat, df) if df > 0 else None
    return _one_row(residuals, "statistic double, df int, p_value double",
                    [(stat if cells else None, df, p)])


def fisher_exact_test(residuals: DataFrame) -> DataFrame:
    """Fisher's exact test of the 2 x 2 verdict table, with the sample odds ratio."""
    got = {(c["downshaper"], c["upshaper"]): int(c["observed"])
           for c in residuals.select("downshaper", "upshaper", "observed").collect()}
    a, b = got.get((False, False), 0), got.get((False, True), 0)
    c, d = got.get((True, False), 0), got.get((True, True), 0)
    odds = (a * d) / (b * c) if b * c else None
    p = dist.fisher_exact_p(a, b, c, d) if a + b + c + d else None
    return _one_row(residuals, "a bigint, b bigint, c bigint, d bigint, odds_ratio double, p_value double",
                    [(a, b, c, d, odds, p)])


# ---------------------------------------------------------------- two-sample capacity tests

def _samples(fact: DataFrame) -> DataFrame:
    """(direction, shaped, capacity): x is shaped = false, y is shaped = true; NULLs dropped."""
    return stack_directions(fact).filter(F.col("capacity").isNotNull()) \
        .withColumn("capacity", F.col("capacity").cast("double"))


def _moments(fact: DataFrame) -> dict:
    rows = (_samples(fact).groupBy("direction", "shaped")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("capacity").alias("mean"),
                 F.var_samp("capacity").alias("var")).collect())
    return {(r["direction"], r["shaped"]): (r["n"], r["mean"], r["var"]) for r in rows}


def t_test(fact: DataFrame) -> DataFrame:
    """Welch and pooled two-sample t tests of capacity without (x) versus with (y) shaping."""
    m = _moments(fact)
    out = []
    for d in ("up", "down"):
        nx, mx, vx = m.get((d, False), (0, None, None))
        ny, my, vy = m.get((d, True), (0, None, None))
        for method in ("welch", "pooled"):
            t = df_ = p = low = high = None
            if nx >= 2 and ny >= 2 and vx is not None and vy is not None:
                diff = mx - my
                if method == "welch":
                    se2 = vx / nx + vy / ny
                    df_ = se2 ** 2 / ((vx / nx) ** 2 / (nx - 1) + (vy / ny) ** 2 / (ny - 1)) if se2 > 0 else None
                else:
                    df_ = float(nx + ny - 2)
                    sp = ((nx - 1) * vx + (ny - 1) * vy) / df_
                    se2 = sp * (1.0 / nx + 1.0 / ny)
                if se2 > 0 and df_:
                    se = math.sqrt(se2)
                    t = diff / se
                    p = dist.t_two_sided_p(t, df_)
                    q = dist.t_quantile(0.975, df_)
                    low, high = diff - q * se, diff + q * se
            out.append((d, method, int(nx), int(ny), mx, my, t, df_, p, low, high))
    schema = ("direction string, method string, nx bigint, ny bigint, mean_x double, mean_y double, "
              "t double, df double, p_value double, low double, high double")
    return _one_row(fact, schema, out)


def variance_ratio_test(fact: DataFrame) -> DataFrame:
    """F test of var(x) / var(y), two-sided."""
    m = _moments(fact)
    out = []
    for d in ("up", "down"):
        nx, _, vx = m.get((d, False), (0, None, None))
        ny, _, vy = m.get((d, True), (0, None, None))
        f = p = None
        if vx is not None and vy:
            f = vx / vy
            lower, upper = dist.f_cdf(f, nx - 1, ny - 1), dist.f_sf(f, nx - 1, ny - 1)
            p = min(1.0, 2.0 * min(lower, upper))
        out.append((d, f, int(nx) - 1 if nx else None, int(ny) - 1 if ny else None, p))
    return _one_row(fact, "direction string, f double, df1 bigint, df2 bigint, p_value double", out)


def _pooled_ranks(fact: DataFrame) -> DataFrame:
    """Per direction and distinct pooled value: counts in x and y and cumulative counts."""
    s = _samples(fact)
    counts = s.groupBy("direction", F.col("capacity").alias("value")).agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(~F.col("shaped")).alias("cx"),
        F.count_if(F.col("shaped")).alias("cy"))
    cum, _ = os_.cumulative_counts(os_.materialize(counts), ["direction"])
    return cum


def rank_sum_test(fact: DataFrame) -> DataFrame:
    """Wilcoxon rank-sum test (mid-ranks, tie and continuity corrections, normal approximation)."""
    cum = _pooled_ranks(fact)
    mid = F.col("cum_prev") + (F.col("c") + 1) / 2.0
    rows = cum.groupBy("direction").agg(
        F.sum(F.col("cx") * mid).alias("rx"), F.sum("cx").alias("nx"), F.sum("cy").alias("ny"),
        F.sum(F.col("c").cast("double") ** 3 - F.col("c")).alias("ties")).collect()
    got = {r["direction"]: r for r in rows}
    out = []
    for d in ("up", "down"):
        r = got.get(d)
        w = z = p = None
        if r is not None and r["nx"] and r["ny"]:
            nx, ny = float(r["nx"]), float(r["ny"])
            w = r["rx"] - nx * (nx + 1) / 2.0
            diff = w - nx * ny / 2.0
            n = nx + ny
            sigma = math.sqrt(nx * ny / 12.0 * (n + 1 - r["ties"] / (n * (n - 1))))
            if sigma > 0:
                z = (diff - 0.5 * (1 if diff > 0 else -1 if diff < 0 else 0)) / sigma
                p = dist.normal_two_sided_p(z)
        out.append((d, w, z, p))
    return _one_row(fact, "direction string, w double, z double, p_value double", out)


def ks_test(fact: DataFrame) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance and asymptotic p-value, per direction."""
    s = _samples(fact)
    counts = os_.materialize(s.groupBy("direction", F.col("capacity").alias("value")).agg(
        F.count_if(~F.col("shaped")).alias("c"), F.count_if(F.col("shaped")).alias("cy")))
    # Cumulative x counts come from the shared helper; y counts run alongside as c_total - x.
    both = counts.withColumn("c_all", F.col("c") + F.col("cy"))
    x_cum, _ = os_.cumulative_counts(both.select("direction", "value", "c"), ["direction"])
    all_cum, _ = os_.cumulative_counts(both.select("direction", "value", F.col("c_all").alias("c")), ["direction"])
    j = x_cum.select("direction", "value", F.col("cum").alias("fx")).join(
        all_cum.select("direction", "value", F.col("cum").alias("fa")), ["direction", "value"])
    tot = counts.groupBy("direction").agg(F.sum("c").alias("nx"), F.sum("cy").alias("ny"))
    j = j.join(F.broadcast(tot), "direction")
    gap = F.abs(F.col("fx") / F.col("nx") - (F.col("fa") - F.col("fx")) / F.col("ny"))
    rows = j.groupBy("direction").agg(F.max(gap).alias("d"), F.first("nx").alias("nx"),
                                      F.first("ny").alias("ny")).collect()
    got = {r["direction"]: r for r in rows}
    out = []
    for d in ("up", "down"):
        r = got.get(d)
        dd = p = None
        if r is not None and r["nx"] and r["ny"]:
            dd = float(r["d"])
            lam = dd * math.sqrt(r["nx"] * r["ny"] / (r["nx"] + r["ny"]))
            p = dist.ks_p_value(lam)
        out.append((d, dd, p))
    return _one_row(fact, "direction string, d double, p_value double", out)


def correlation_test(fact: DataFrame) -> DataFrame:
    """t statistic of Pearson's r with a two-sided p-value and a Fisher-z 95% interval."""
    row = capacity_correlation(fact).collect()[0]
    n, r = row["n"], row["r"]
    t = df_ = p = low = high = None
    if r is not None and n >= 4:
        df_ = n - 2
        if abs(r) < 1:
            t = r * math.sqrt((n - 2) / (1 - r * r))
            p = dist.t_two_sided_p(t, df_)
            z, half = math.atanh(r), dist.Z_975 / math.sqrt(n - 3)
            low, high = math.tanh(z - half), math.tanh(z + half)
        else:
            t, p, low, high = math.copysign(math.inf, r), 0.0, r, r
    return _one_row(fact, "n bigint, r double, t double, df bigint, p_value double, low double, high double",
                    [(n, r, t, df_, p, low, high)])


def kernel_density(fact: DataFrame, value: str = "upcapacity", points: int = 512, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density on an equally spaced grid, bandwidth by Silverman's rule.

    The values are collapsed to one stored table of (value, count) rows, which all figures are read from; each
    task then adds its rows' kernel contributions at every grid point with NumPy (``mapInPandas``), and the
    per-task grids are summed by Spark.
    """
    import numpy as np
    import pandas as pd

    counts = os_.materialize(os_.value_counts(fact.select(F.col(value).cast("double").alias("x")), [], "x"))
    x, c = F.col("value"), F.col("c")
    stats = counts.agg(F.sum(c).alias("n"), (F.sum(x * c) / F.sum(c)).alias("mean"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n = stats["n"]
    if not n:
        return _one_row(fact, "point int, x double, density double, bandwidth double", [])
    squares = counts.agg(F.sum(c * (x - stats["mean"]) ** 2).alias("s")).first()["s"]
    sd = math.sqrt(squares / (n - 1)) if n > 1 and stats["lo"] < stats["hi"] else 0.0
    everything = counts.withColumn("all", F.lit(0))
    cum, totals = os_.cumulative_counts(everything, ["all"])
    q = {r["p"]: r["q"] for r in os_.quantiles_from_cum(cum, totals, ["all"], [0.25, 0.75]).collect()}
    iqr = q[0.75] - q[0.25]
    # Without any spread all values are equal, and the width follows their size.
    spread = (min(sd, iqr / 1.34) if iqr > 0 else sd) or abs(stats["lo"]) or 1.0
    h = 0.9 * spread * n ** (-0.2)
    grid = np.linspace(stats["lo"] - cut * h, stats["hi"] + cut * h, points)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))

    def contrib(batches):
        for b in batches:
            xs, cs = b["value"].to_numpy(), b["c"].to_numpy(dtype=float)
            acc = np.zeros(points)
            for i in range(0, len(xs), 256):
                u = (grid[None, :] - xs[i:i + 256, None]) / h
                acc += (cs[i:i + 256, None] * np.exp(-0.5 * u * u)).sum(axis=0)
            yield pd.DataFrame({"point": np.arange(1, points + 1, dtype=np.int32), "s": acc})

    sums = counts.mapInPandas(contrib, "point int, s double").groupBy("point").agg(F.sum("s").alias("s"))
    grid_df = fact.sparkSession.createDataFrame(
        [(i + 1, float(x)) for i, x in enumerate(grid)], "point int, x double")
    return (grid_df.join(sums, "point", "left")
            .select("point", "x", (F.coalesce("s", F.lit(0.0)) * norm).alias("density"),
                    F.lit(h).alias("bandwidth")))
