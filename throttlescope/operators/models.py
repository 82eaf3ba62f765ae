"""Models of capacity and shaping.

Least squares is solved from sufficient statistics: Spark sums the cross
products of the design per category in one aggregation, and the small normal
equations are solved on the driver, dropping (NULL) terms that are linear
combinations of earlier ones.  Logistic models use iteratively reweighted least
squares, with successes and failures per IP as a weighted proportion: that of
Spark ML (``GeneralizedLinearRegression``) for a few predictors.  With a factor of
many levels each step sums the rows of every level, so that its work grows with the
rows and not with the number of levels too.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sizing import materialize
from .profiles import burst_midpoint, combined_flag

ALIAS_TOL = 1e-7


def _estimable(xtx: np.ndarray, tol: float = ALIAS_TOL) -> list[int]:
    """Columns kept in order: a column whose part not explained by earlier kept columns is negligible is dropped."""
    kept: list[int] = []
    for j in range(xtx.shape[0]):
        if xtx[j, j] <= 0:
            continue
        if kept:
            a = xtx[np.ix_(kept, kept)]
            b = xtx[kept, j]
            resid = xtx[j, j] - b @ np.linalg.solve(a, b)
        else:
            resid = xtx[j, j]
        if resid > tol * xtx[j, j]:
            kept.append(j)
    return kept


def _solve(xtx: np.ndarray, xty: np.ndarray) -> list[float | None]:
    kept = _estimable(xtx)
    coef: list[float | None] = [None] * len(xty)
    if kept:
        beta = np.linalg.solve(xtx[np.ix_(kept, kept)], xty[kept])
        for k, j in enumerate(kept):
            coef[j] = float(beta[k])
    return coef


def capacity_model(fact: DataFrame) -> DataFrame:
    """OLS of upcapacity on an intercept, upshaper, server indicators (first server is baseline), client_version."""
    rows = fact.filter(F.col("upcapacity").isNotNull() & F.col("upshaper").isNotNull()
                       & F.col("server").isNotNull() & F.col("client_version").isNotNull())
    y = F.col("upcapacity").cast("double")
    u = F.col("upshaper").cast("double")
    v = F.col("client_version").cast("double")
    sums = rows.groupBy("server").agg(
        F.count(F.lit(1)).alias("n"), F.sum(u).alias("u"), F.sum(v).alias("v"), F.sum(u * v).alias("uv"),
        F.sum(v * v).alias("vv"), F.sum(y).alias("y"), F.sum(u * y).alias("uy"), F.sum(v * y).alias("vy")
    ).collect()  # one row per server
    servers = sorted(r["server"] for r in sums)
    others = servers[1:]
    terms = ["intercept", "upshaper"] + [f"server={s}" for s in others] + ["client_version"]
    p = len(terms)
    xtx, xty = np.zeros((p, p)), np.zeros(p)
    iv = p - 1
    for r in sums:
        n, su, sv, suv, svv = float(r["n"]), float(r["u"]), float(r["v"]), float(r["uv"]), float(r["vv"])
        sy, suy, svy = float(r["y"]), float(r["uy"]), float(r["vy"])
        xtx[0, 0] += n
        xtx[0, 1] += su
        xtx[1, 1] += su
        xtx[0, iv] += sv
        xtx[1, iv] += suv
        xtx[iv, iv] += svv
        xty[0] += sy
        xty[1] += suy
        xty[iv] += svy
        if r["server"] in others:
            j = 2 + others.index(r["server"])
            xtx[0, j] += n
            xtx[1, j] += su
            xtx[j, j] += n
            xtx[j, iv] += sv
            xty[j] += sy
    xtx = np.triu(xtx) + np.triu(xtx, 1).T
    coef = _solve(xtx, xty) if sums else [None] * p
    return fact.sparkSession.createDataFrame(list(zip(terms, coef)), "term string, coefficient double")


SHAPING_PREDICTORS = ["upcapacity", "downcapacity", "client_version", "sleeptime"]


def ip_shaping_table(fact: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Per IP: successes and failures of the combined verdict and mean predictors."""
    flag = combined_flag()
    per_ip = fact.groupBy("ip", *extra).agg(
        F.count_if(flag).alias("successes"), F.count_if(~flag).alias("failures"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in SHAPING_PREDICTORS])
    ok = F.col("successes") + F.col("failures") > 0
    for c in SHAPING_PREDICTORS:
        ok = ok & F.col(c).isNotNull()
    return per_ip.filter(ok)


#: A standard error beyond this (for a predictor's spread as the unit) means that the likelihood grows without end along the term.
ENDLESS_ERROR = 1e4


def _fit_logistic(table: DataFrame, features: list[str]) -> list[float | None]:
    """Binomial GLM by IRLS: proportion of successes weighted by the number of trials.

    Where predictors tell successes and failures apart without exception, the terms involved have no estimate and are None; the others are as if
    those rows were left out.
    """
    data = (table.withColumn("trials", (F.col("successes") + F.col("failures")).cast("double"))
            .withColumn("label", F.col("successes") / F.col("trials")))
    data = VectorAssembler(inputCols=features, outputCol="features").transform(data)
    glm = GeneralizedLinearRegression(family="binomial", link="logit", weightCol="trials", maxIter=100,
                                      tol=1e-10, regParam=0.0, fitIntercept=True)
    model = glm.fit(data)
    spreads = data.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(features)]).first()
    *errors, intercept_error = model.summary.coefficientStandardErrors
    sure = [error * max(spread, 1e-9) < ENDLESS_ERROR for error, spread in zip(errors, spreads)]
    return [float(c) if ok else None for c, ok in zip([model.intercept, *model.coefficients], [intercept_error < ENDLESS_ERROR * 10, *sure])]


def shaping_model(fact: DataFrame) -> DataFrame:
    """Logistic regression of per-IP shaped/unshaped counts on mean capacities, version and sleep time."""
    table = ip_shaping_table(fact)
    coef = _fit_logistic(table, SHAPING_PREDICTORS)
    terms = ["intercept"] + SHAPING_PREDICTORS
    return fact.sparkSession.createDataFrame(list(zip(terms, coef)), "term string, coefficient double")


def shaping_model_big_isps(fact: DataFrame, min_tests: int = 1000) -> DataFrame:
    """The shaping model over ISPs with more than ``min_tests`` rows, with the ISP as a factor.

    Tests of an ISP without a name are left out.
    """
    big = fact.filter(F.col("isp_name").isNotNull()).groupBy("isp_name").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > min_tests)
    rows = fact.join(F.broadcast(big.select("isp_name")), "isp_name", "left_semi")
    return _shaping_model_by(ip_shaping_table(rows, ["isp_name"]), "isp_name", "isp")


def shaping_model_by_country(fact: DataFrame) -> DataFrame:
    """The shaping model with the country as a factor.

    Left out are IPs without a country, and countries whose IPs saw only shaping or none at all, as those have no finite estimate.
    """
    table = materialize(ip_shaping_table(fact.filter(F.col("country_code").isNotNull()), ["country_code"]))
    mixed = table.groupBy("country_code").agg(F.sum("successes").alias("s"), F.sum("failures").alias("f")).filter("s > 0 and f > 0")
    return _shaping_model_by(table.join(F.broadcast(mixed.select("country_code")), "country_code"), "country_code", "country")


def _shaping_model_by(table: DataFrame, factor: str, label: str) -> DataFrame:
    """The shaping model of a table of IPs with a further categorical predictor, whose first level is the baseline.

    A level that saw only shaping, or none, has no finite estimate. Its rows then say nothing on the other terms and are left out. If that is
    the baseline, neither the intercept nor the levels, which are relative to it, have estimates.
    """
    table = materialize(table)
    is_mixed = (F.col("s") > 0) & (F.col("f") > 0)
    levels = materialize(table.groupBy(factor).agg(F.sum("successes").alias("s"), F.sum("failures").alias("f"), *[F.avg(c).alias(f"mean_{c}") for c in SHAPING_PREDICTORS]))
    lowest, first, last = levels.agg(F.min(factor), F.min(F.when(is_mixed, F.col(factor))), F.max(F.when(is_mixed, F.col(factor)))).first()
    found: dict[str, float | None] = {}
    others = levels.select(factor, F.lit(None).cast("double").alias("coefficient"))
    if first is not None:
        mixed = levels.where(is_mixed)
        rows = table.join(mixed.drop("s", "f"), factor)
        moments = _moments(rows, [F.lit(1.0), *map(F.col, SHAPING_PREDICTORS)])
        used = [SHAPING_PREDICTORS[j - 1] for j in _estimable(moments) if j > 0]
        if used or first != last:
            found, fitted = _fit_logistic_by(rows, mixed, factor, first, used)
            others = levels.select(factor).join(fitted, factor, "left")
    if lowest != first:
        found["intercept"] = None
        others = others.withColumn("coefficient", F.lit(None).cast("double"))
    plain = table.sparkSession.createDataFrame([(i, "", t, found.get(t)) for i, t in enumerate(["intercept", *SHAPING_PREDICTORS])], "no int, level string, term string, coefficient double")
    others = others.where(F.col(factor) != F.lit(lowest)).select(F.lit(len(SHAPING_PREDICTORS) + 1).alias("no"), F.col(factor).alias("level"), F.concat(F.lit(f"{label}="), factor).alias("term"), "coefficient")
    return plain.unionByName(others).orderBy("no", "level").select("term", "coefficient")


def _moments(rows: DataFrame, columns: list) -> np.ndarray:
    """The sums of the products of all pairs of columns."""
    k = len(columns)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    return _symmetric(k, rows.agg(F.count(F.lit(1)), *[F.sum(columns[i] * columns[j]) for i, j in pairs]).first()[1:])


def _symmetric(k: int, upper) -> np.ndarray:
    out = np.zeros((k, k))
    out[np.triu_indices(k)] = upper
    return np.triu(out) + np.triu(out, 1).T


def _dot(columns: list, weights) -> Column:
    return sum((c * F.lit(float(w)) for c, w in zip(columns, weights)), F.lit(0.0))


def _fit_logistic_by(rows: DataFrame, levels: DataFrame, factor: str, first: str, predictors: list[str]) -> tuple[dict[str, float | None], DataFrame]:
    """Binomial GLM with an intercept for each level of a factor, by Newton's method.

    Given the slopes, the intercept of a level depends on its own rows alone. So one row of sums per level is all that a step needs, and only their totals,
    a few numbers per predictor, leave Spark. Levels must have both successes and failures; ``rows`` and ``levels`` hold the levels' means.
    Returns the coefficients of the intercept (that of level ``first``) and the predictors, and those of the levels relative to the first.
    """
    k = len(predictors)
    spread = np.array(rows.agg(F.count(F.lit(1)), *[F.stddev_pop(c) for c in predictors]).first()[1:], float)
    means = [F.col(f"mean_{c}") / F.lit(float(s)) for c, s in zip(predictors, spread)]
    z = [F.col(f"z{i}") for i in range(k)]
    rows = materialize(rows.select(factor, "successes", "failures", *[(F.col(c) / F.lit(float(s)) - m).alias(f"z{i}") for i, (c, s, m) in enumerate(zip(predictors, spread, means))]))

    # Combinations of predictors that vary only between levels: for each, the last level that it tells from the first is not a term of its own.
    within, axes = np.linalg.eigh(_moments(rows, z) / rows.count())
    free, tied = axes[:, within > ALIAS_TOL], axes[:, within <= ALIAS_TOL]
    at_first = np.array(levels.where(F.col(factor) == F.lit(first)).select(F.lit(0.0), *means).first()[1:], float)
    dropped, apart, left = [], np.zeros((0, k)), tied
    while left.shape[1]:
        gaps = [F.abs(_dot(means, v) - F.lit(float(at_first @ v))) for v in left.T]
        told = levels.where(F.greatest(*gaps, F.lit(0.0)) > ALIAS_TOL).agg(F.max(F.struct(factor, *[m.alias(f"m{i}") for i, m in enumerate(means)]))).first()[0]
        if told is None:
            break
        dropped.append(told[0])
        apart = np.vstack([apart, np.array(told[1:], float) - at_first])
        left = left @ np.linalg.svd(apart[-1:] @ left)[2][1:].T

    slopes, move, best = np.zeros(k), np.zeros(k), -np.inf
    state = levels.select(factor, F.log(F.col("s") / F.col("f")).alias("at"), F.lit(0.0).alias("move"))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    for _ in range(100):
        eta = F.col("at") + _dot(z, slopes)
        p, q = 1 / (1 + F.exp(-eta)), 1 / (1 + F.exp(eta))
        likelihood = -(F.col("successes") * F.greatest(-eta, F.lit(0.0)) + F.col("failures") * F.greatest(eta, F.lit(0.0)) + (F.col("successes") + F.col("failures")) * F.log1p(F.exp(-F.abs(eta))))
        weighed = rows.join(state, factor).select("*", ((F.col("successes") + F.col("failures")) * p * q).alias("w"), (F.col("successes") * q - F.col("failures") * p).alias("r"), likelihood.alias("l"))
        sums = materialize(weighed.groupBy(factor, "at", "move").agg(
            F.greatest(F.sum("w"), F.lit(1e-300)).alias("w"), F.sum("r").alias("r"), F.sum("l").alias("l"), *[F.sum(F.col("w") * z[i]).alias(f"w{i}") for i in range(k)],
            *[F.sum(F.col("r") * z[i]).alias(f"r{i}") for i in range(k)], *[F.sum(F.col("w") * z[i] * z[j]).alias(f"w{i}_{j}") for i, j in pairs]))
        mean = [F.col(f"w{i}") / F.col("w") for i in range(k)]
        total, gain, *rest = sums.agg(F.sum("l"), F.sum(F.col("r") * F.col("r") / F.col("w")), *[F.sum(F.col(f"r{i}") - F.col("r") * mean[i]) for i in range(k)],
                                      *[F.sum(F.col(f"w{i}_{j}") - F.col(f"w{i}") * mean[j]) for i, j in pairs]).first()
        if total < best - 1e-9 * abs(best):  # the last step went too far
            slopes, move = slopes - move / 2, move / 2
            state = sums.select(factor, (F.col("at") - F.col("move") / 2).alias("at"), (F.col("move") / 2).alias("move"))
            continue
        best, gradient = total, np.array(rest[:k])
        curves, turned = np.linalg.eigh(free.T @ _symmetric(k, rest[k:]) @ free)
        curves, turned = np.maximum(curves, 1e-300), free @ turned
        ends = curves > ENDLESS_ERROR ** -2.0
        move = turned[:, ends] @ (turned[:, ends].T @ gradient / curves[ends])
        if gain + gradient @ move < 1e-16:
            break
        slopes = slopes + move
        step = (F.col("r") - _dot([F.col(f"w{i}") for i in range(k)], move)) / F.col("w")
        state = sums.select(factor, (F.col("at") + step).alias("at"), step.alias("move"))

    fitted = sums.join(levels, factor).select(factor, "at", "w", *[m.alias(f"m{i}") for i, m in enumerate(means)], *[m.alias(f"e{i}") for i, m in enumerate(mean)])
    base = fitted.where(F.col(factor) == F.lit(first)).first()
    onto = np.eye(k)
    if dropped:  # the slopes along tied combinations follow from levels that are as the first
        at = {r[factor]: r["at"] - base["at"] for r in fitted.where(F.col(factor).isin(dropped)).collect()}
        along = tied @ np.linalg.pinv(apart @ tied)
        onto = onto - along @ apart
        slopes = onto @ slopes + along @ np.array([at[name] for name in dropped])
    errors = turned / np.sqrt(curves)  # times its transpose: the covariances of the slopes
    m, e = ([F.col(f"{c}{i}") for i in range(k)] for c in "me")
    base_m, base_e = (np.array([base[f"{c}{i}"] for i in range(k)], float) for c in "me")
    sure = np.sqrt(((onto @ errors) ** 2).sum(axis=1)) < ENDLESS_ERROR
    found = {c: float(b / s) if ok else None for c, b, s, ok in zip(predictors, slopes, spread, sure)}
    intercept = base["at"] - base_m @ slopes
    found["intercept"] = float(intercept) if 1 / base["w"] + (((base_m @ onto + base_e) @ errors) ** 2).sum() < (10 * ENDLESS_ERROR) ** 2 else None
    variance = 1 / F.col("w") + F.lit(1 / base["w"])
    for v in errors.T:
        off = _dot(m, onto @ v) + _dot(e, v) - F.lit(float(base_m @ onto @ v + base_e @ v))
        variance = variance + off * off
    known = (variance < ENDLESS_ERROR ** 2) & ~F.col(factor).isin(dropped)
    return found, fitted.select(factor, F.when(known, F.col("at") - _dot(m, slopes) - F.lit(float(intercept))).alias("coefficient"))


PROFILE_MEANS = ["upcapacity", "downcapacity", "upshaper", "downshaper", "up_burst", "down_burst",
                 "upshapingrate", "downshapingrate"]


def _profile_exprs() -> dict:
    """The eight profile measures: capacities, verdicts as 1/0, burst midpoints, shaping rates."""
    out = {k: F.col(k).cast("double") for k in PROFILE_MEANS}
    out["up_burst"] = burst_midpoint("up")
    out["down_burst"] = burst_midpoint("down")
    return out


def isp_profiles(fact: DataFrame) -> DataFrame:
    """Eight per-ISP means, ISPs with any missing mean dropped, each z-scored across ISPs."""
    means = fact.groupBy("isp_name").agg(*[F.avg(e).alias(k) for k, e in _profile_exprs().items()]).dropna(
        subset=list(PROFILE_MEANS))
    every = Window.partitionBy()  # over one row per ISP
    cols = []
    for k in PROFILE_MEANS:
        sd = F.stddev_samp(k).over(every)
        z = F.when((F.count(F.lit(1)).over(every) >= 2) & (sd > 0), (F.col(k) - F.avg(k).over(every)) / sd)
        cols.append(z.alias(f"z_{k}"))
    return means.select("isp_name", *cols)


def isp_tree(fact: DataFrame, max_depth: int = 8, seed: int = 7) -> DataFrame:
    """Decision tree predicting an IP's ISP from its standardized shaping and capacity profile.

    Per IP, the eight profile means are z-scored with the means and deviations over
    all IPs; the tree is trained on the IPs and evaluated on them.  Returns per ISP
    the number of IPs and the share whose ISP the tree predicts correctly.
    """
    per_ip = fact.groupBy("ip", "isp_name").agg(*[F.avg(e).alias(k) for k, e in _profile_exprs().items()])
    per_ip = per_ip.fillna(0.0, subset=["up_burst", "down_burst", "upshapingrate", "downshapingrate"])
    per_ip = per_ip.dropna(subset=list(PROFILE_MEANS) + ["isp_name"])
    stats = per_ip.agg(*[F.avg(k).alias(f"m_{k}") for k in PROFILE_MEANS],
                       *[F.stddev_samp(k).alias(f"s_{k}") for k in PROFILE_MEANS]).collect()[0]
    feats = []
    for k in PROFILE_MEANS:
        sd = stats[f"s_{k}"] or 1.0
        per_ip = per_ip.withColumn(f"z_{k}", (F.col(k) - F.lit(stats[f"m_{k}"] or 0.0)) / F.lit(sd))
        feats.append(f"z_{k}")
    indexed = StringIndexer(inputCol="isp_name", outputCol="label").fit(per_ip)
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(indexed.transform(per_ip))
    model = DecisionTreeClassifier(maxDepth=max_depth, seed=seed).fit(data)
    pred = model.transform(data)
    return (pred.groupBy("isp_name").agg(
        F.count(F.lit(1)).alias("ips"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
        .withColumn("tree_depth", F.lit(model.depth)))
