"""Profiles of the analysis set: counts over time, verdict tables, capacity distributions.

Every function takes analysis rows (wide-table rows graded good or ungraded) and
returns a small result.  Order statistics go through ``order_stats`` so that no
group is ever sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import order_stats as os_


def _spark(df: DataFrame):
    return df.sparkSession


def combined_flag() -> Column:
    """True if either direction is shaped, false if both are not, else NULL."""
    return F.col("upshaper") | F.col("downshaper")


def burst_midpoint(direction: str) -> Column:
    return (F.col(f"min{direction}burstsize") + F.col(f"max{direction}burstsize")) / 2.0


def with_analysis_columns(df: DataFrame) -> DataFrame:
    """Adds upordownshaper and the burst midpoints of each direction."""
    return (df.withColumn("upordownshaper", combined_flag())
            .withColumn("up_burst", burst_midpoint("up"))
            .withColumn("down_burst", burst_midpoint("down")))


def _distinct_with_null(col: str) -> Column:
    """Distinct values, where a NULL, if present, counts as one more."""
    return (F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))).cast("bigint")


def overview(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.to_date(F.min("date_test")).alias("first_date"), F.to_date(F.max("date_test")).alias("last_date"),
        F.count(F.lit(1)).alias("number_tests"),
        _distinct_with_null("ip").alias("number_ips"),
        _distinct_with_null("country_code").alias("number_countries"),
        _distinct_with_null("isp_name").alias("number_isps"),
        _distinct_with_null("server").alias("number_servers"),
    )


def tests_per_day(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.to_date("date_test").alias("day")).agg(F.count(F.lit(1)).alias("tests"))


def tests_per_week(fact: DataFrame) -> DataFrame:
    """Tests per week; a week starts on the Monday on or before the test's UTC date."""
    day = F.to_date("date_test")
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    return fact.groupBy(monday.alias("week_start")).agg(F.count(F.lit(1)).alias("tests"))


def shaping_crosstab(fact: DataFrame) -> DataFrame:
    """Down x up verdicts as percentages of all rows (rows with a NULL flag only in the total)."""
    cells = fact.groupBy("downshaper", "upshaper").agg(F.count(F.lit(1)).alias("tests"))
    total = F.sum("tests").over(Window.partitionBy())  # over at most nine cells
    return (cells.withColumn("percent", F.col("tests") * 100.0 / total)
            .filter(F.col("downshaper").isNotNull() & F.col("upshaper").isNotNull()))


def daily_shaping_rates(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.to_date("date_test").alias("day")).agg(
        F.avg(F.col("upshaper").cast("int")).alias("up_rate"),
        F.avg(F.col("downshaper").cast("int")).alias("down_rate"),
        F.count(F.lit(1)).alias("tests"))


def hourly_shaping_rates(fact: DataFrame) -> DataFrame:
    return (fact.filter(F.col("local_date_test").isNotNull())
            .groupBy(F.hour("local_date_test").alias("hour")).agg(
                F.avg(combined_flag().cast("int")).alias("either_rate"),
                F.avg(F.col("upshaper").cast("int")).alias("up_rate"),
                F.avg(F.col("downshaper").cast("int")).alias("down_rate"),
                F.count(F.lit(1)).alias("tests")))


def stack(fact: DataFrame, key: str, items: dict[str, dict[str, Column]], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per test and item, from a single pass over the tests: the item's name as ``key``, its columns, and the ``keep`` columns."""
    rows = [F.struct(F.lit(name).alias(key), *[c.alias(alias) for alias, c in columns.items()]) for name, columns in items.items()]
    return fact.select(*keep, F.inline(F.array(*rows)))


def stack_directions(fact: DataFrame, up_limit=None, down_limit=None) -> DataFrame:
    """(direction, shaped, capacity) rows: each test once per direction, NULL flags dropped."""
    out = stack(fact, "direction", {d: {"shaped": F.col(f"{d}shaper"), "capacity": F.col(f"{d}capacity")} for d in ("up", "down")})
    out = out.filter(F.col("shaped").isNotNull())
    for direction, limit in (("up", up_limit), ("down", down_limit)):
        if limit is not None:
            out = out.filter((F.col("direction") != direction) | (F.col("capacity") < limit))
    return out


def capacity_by_verdict(fact: DataFrame) -> DataFrame:
    """Median and mean capacity per direction and verdict, rounded half up to one decimal."""
    stacked = stack_directions(fact)
    groups = ["direction", "shaped"]
    cum, totals = os_.ranked_rows(stacked, groups, "capacity")
    med = os_.quantiles_from_cum(cum, totals, groups, [0.5])
    mean = F.try_divide(F.col("total"), F.col("n").cast("decimal(20,0)"))
    out = os_.join_on_groups(totals.select(*groups, "n", mean.alias("mean")),
                             med.select(*groups, F.col("q").alias("median")), groups)
    return out.select(*groups, F.col("n").cast("bigint").alias("n"),
                      F.round(F.col("median"), 1).cast("decimal(12,1)").alias("median_capacity"),
                      F.round(F.col("mean"), 1).cast("decimal(12,1)").alias("mean_capacity"))


def support_and_medians(fact: DataFrame, groups: list[str], names: tuple[str, ...] = ()) -> DataFrame:
    """number_ip, number_tests, median_up and median_down of each group, and the least of each column in ``names``.

    The tests are read once: their IPs and both capacities are counted together in one stored table, from which
    all figures come. A NULL group is one of its own; a median without any capacity is NULL.
    """
    nothing = F.lit(None)
    items = {"ip": {"ip": F.col("ip"), "value": nothing.cast("decimal(10,2)")}}
    items |= {d: {"ip": nothing.cast("string"), "value": F.col(f"{d}capacity")} for d in ("up", "down")}
    counts = os_.materialize(stack(fact, "kind", items, (*groups, *names)).groupBy(*groups, "kind", "ip", "value").agg(
        F.count(F.lit(1)).alias("c"), *[F.min(name).alias(name) for name in names]))
    support = counts.filter(F.col("kind") == "ip").groupBy(*groups).agg(
        *[F.min(name).alias(name) for name in names], F.count("ip").alias("number_ip"), F.sum("c").cast("bigint").alias("number_tests"))
    values = counts.filter(F.col("value").isNotNull()).select(*groups, "kind", "value", "c")
    cum, totals = os_.cumulative_counts(values, [*groups, "kind"])
    medians = os_.quantiles_from_cum(cum, totals, [*groups, "kind"], [0.5]).groupBy(*groups).agg(*[
        F.max(F.when(F.col("kind") == d, F.col("q").cast("double"))).alias(f"median_{d}") for d in ("up", "down")])
    return os_.join_on_groups(support, medians, groups, "left")


def capacity_by_country(fact: DataFrame, min_ips: int = 50, min_tests: int = 100,
                        excluded: tuple[str, ...] = ("A1", "A2")) -> DataFrame:
    """Median capacities per well-supported geo country."""
    known = fact.filter(F.col("country_code").isNotNull() & ~F.col("country_code").isin(*excluded))
    return (support_and_medians(known, ["country_code"])
            .filter((F.col("number_ip") > min_ips) & (F.col("number_tests") > min_tests))
            .select("country_code", "median_up", "median_down", "number_ip", "number_tests"))


def capacity_by_isp(fact: DataFrame) -> DataFrame:
    """Median capacities, IPs and tests per ISP and AS country; an ISP's AS numbers are pooled, and no group is too small to be listed."""
    return support_and_medians(fact, ["isp_id", "country_code_as"], ("isp_name",)).select(
        "isp_id", "isp_name", F.col("country_code_as").alias("country_code"), "median_up", "median_down", "number_ip", "number_tests")


MEASURES = ("up_burst", "down_burst", "upcapacity", "downcapacity")


def stack_measures(fact: DataFrame) -> DataFrame:
    """(measure, value) rows for burst midpoints and capacities; NULL values dropped."""
    items = {m: {"value": F.col(m).cast("double")} for m in MEASURES}
    return stack(with_analysis_columns(fact), "measure", items).filter(F.col("value").isNotNull())


def _measure_spine(df: DataFrame) -> DataFrame:
    return _spark(df).createDataFrame([(m,) for m in MEASURES], "measure string")


DECILES = [i / 10 for i in range(11)]


def distribution_summary(fact: DataFrame) -> DataFrame:
    """Per measure: n, mean, median and the 11 deciles (type-7 interpolation), from one pass."""
    stacked = stack_measures(fact)
    cum, totals = os_.ranked_rows(stacked, ["measure"], "value")
    q = os_.quantiles_from_cum(cum, totals, ["measure"], DECILES)
    dec = (q.groupBy("measure").agg(F.sort_array(F.collect_list(F.struct("p", "q"))).alias("pq"))
           .select("measure", F.transform("pq", lambda s: s["q"].cast("double")).alias("deciles"),
                   F.filter("pq", lambda s: s["p"] == 0.5)[0]["q"].cast("double").alias("median")))
    stats = totals.select("measure", "n", (F.col("total") / F.col("n")).alias("mean"))
    out = _measure_spine(fact).join(stats, "measure", "left").join(dec, "measure", "left")
    return out.select("measure", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "median", "deciles")


def trimmed_mean(fact: DataFrame, trim: float = 0.2) -> DataFrame:
    """Mean after dropping floor(n * trim) values from each end, per measure."""
    stacked = stack_measures(fact)
    cum, totals = os_.ranked_rows(stacked, ["measure"], "value")
    g = F.floor(F.col("n") * trim)
    bounds = totals.select("measure", "n", g.alias("g"))
    j = cum.join(F.broadcast(bounds), "measure")
    keep = F.greatest(F.lit(0), F.least(F.col("cum"), F.col("n") - F.col("g")) - F.greatest(F.col("cum_prev"), F.col("g")))
    agg = j.groupBy("measure").agg((F.sum(F.col("value") * keep) / F.sum(keep)).alias("trimmed_mean"),
                                   F.first("n").alias("n"))
    out = _measure_spine(fact).join(agg, "measure", "left")
    return out.select("measure", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "trimmed_mean")


def capacity_histogram(fact: DataFrame, bins: int = 29, up_upper: int = 20000, down_upper: int = 120000) -> DataFrame:
    """Capacities per direction in equal bins over [0, upper): right-closed, the first including 0; empty bins count 0."""
    uppers = {"upcapacity": up_upper, "downcapacity": down_upper}

    def bin_of(value: Column, upper: int) -> Column:
        return F.when((value >= 0) & (value < upper), F.greatest(F.lit(1), F.ceil(value * bins / F.lit(upper)).cast("int")))

    counts = (stack(fact, "measure", {m: {"bin": bin_of(F.col(m), upper)} for m, upper in uppers.items()})
              .filter(F.col("bin").isNotNull()).groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count")))
    spine = _spark(fact).range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"), F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(float(u)).alias("upper")) for m, u in uppers.items()])))
    return spine.join(F.broadcast(counts), ["measure", "bin"], "left").select(
        "measure", "bin", ((F.col("bin") - 1) * F.col("upper") / bins).alias("lower"),
        (F.col("bin") * F.col("upper") / bins).alias("upper_edge"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def capacity_correlation(fact: DataFrame) -> DataFrame:
    """Pearson r of up and down capacity over complete pairs; NULL if n < 2 or a column is constant."""
    pairs = fact.filter(F.col("upcapacity").isNotNull() & F.col("downcapacity").isNotNull()).select(
        F.col("upcapacity").cast("double").alias("x"), F.col("downcapacity").cast("double").alias("y"))
    sx, sy = F.stddev_samp("x"), F.stddev_samp("y")
    return pairs.agg(F.count(F.lit(1)).alias("n"),
                     F.try_divide(F.covar_samp("x", "y"), sx * sy).alias("r"),
                     sx.alias("__sx"), sy.alias("__sy")) \
        .select("n", F.when((F.col("__sx") > 0) & (F.col("__sy") > 0), F.col("r")).alias("r"))


def calendar_grid(daily: DataFrame, value: str = "tests") -> DataFrame:
    """Pads daily values to whole calendar years (NULL on missing days) with calendar fields."""
    span = daily.agg(F.year(F.min("day")).alias("y0"), F.year(F.max("day")).alias("y1"))
    days = span.select(F.explode(F.sequence(F.make_date("y0", F.lit(1), F.lit(1)),
                                            F.make_date("y1", F.lit(12), F.lit(31)))).alias("day"))
    out = days.join(daily.select("day", F.col(value).alias("value")), "day", "left")
    dow = F.dayofweek("day")
    return out.select(
        "day", F.col("value").cast("bigint").alias("value"), (dow - 1).alias("weekday"),
        (F.floor((F.dayofyear("day") + 7 - dow) / 7) + 1).cast("int").alias("week"),
        F.year("day").alias("year"), F.month("day").alias("month"), F.dayofyear("day").alias("day_of_year"))


def ecdf(fact: DataFrame) -> DataFrame:
    """Per direction and distinct capacity: values <= it and their share of the direction."""
    stacked = stack(fact, "direction", {d: {"capacity": F.col(f"{d}capacity")} for d in ("up", "down")})
    cum, totals = os_.ranked_rows(stacked, ["direction"], "capacity")
    j = cum.join(F.broadcast(totals), "direction")
    return j.select("direction", F.col("value").cast("decimal(10,2)").alias("value"),
                    F.col("cum").cast("bigint").alias("cum_count"),
                    (F.col("cum") / F.col("n")).alias("fraction"))


def box_stats(fact: DataFrame, up_limit: int = 10000, down_limit: int = 100000) -> DataFrame:
    """Tukey box-plot numbers of capacity per direction and verdict."""
    stacked = stack_directions(fact, up_limit, down_limit).filter(F.col("capacity").isNotNull())
    groups = ["direction", "shaped"]
    cum, totals = os_.ranked_rows(stacked, groups, "capacity")
    m = F.ceil(F.col("n") / 2)
    pos = totals.select(
        *groups, "n",
        F.floor((m + 1) / 2).cast("bigint").alias("l1"), F.ceil((m + 1) / 2).cast("bigint").alias("l2"),
        (F.col("n") - m + F.floor((m + 1) / 2)).cast("bigint").alias("u1"),
        (F.col("n") - m + F.ceil((m + 1) / 2)).cast("bigint").alias("u2"),
        F.floor((F.col("n") + 1) / 2).cast("bigint").alias("m1"),
        F.ceil((F.col("n") + 1) / 2).cast("bigint").alias("m2"))
    ranks = None
    for c in ("l1", "l2", "u1", "u2", "m1", "m2"):
        part = pos.select(*groups, F.col(c).alias("k"))
        ranks = part if ranks is None else ranks.union(part)
    vals = os_.values_at_ranks(cum, groups, ranks.distinct())
    got = pos
    for c in ("l1", "l2", "u1", "u2", "m1", "m2"):
        v = vals.select(*groups, F.col("k").alias(c), F.col("value").cast("double").alias("v_" + c))
        got = got.join(v, [*groups, c], "left")
    got = got.select(*groups, "n",
                     ((F.col("v_l1") + F.col("v_l2")) / 2).alias("lower_hinge"),
                     ((F.col("v_m1") + F.col("v_m2")) / 2).alias("median"),
                     ((F.col("v_u1") + F.col("v_u2")) / 2).alias("upper_hinge"))
    iqr = F.col("upper_hinge") - F.col("lower_hinge")
    fences = got.withColumn("lo_f", F.col("lower_hinge") - 1.5 * iqr).withColumn("hi_f", F.col("upper_hinge") + 1.5 * iqr)
    v = F.col("value").cast("double")
    j = cum.join(F.broadcast(fences.select(*groups, "lo_f", "hi_f")), groups)
    wh = j.groupBy(*groups).agg(
        F.min(F.when(v >= F.col("lo_f"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("hi_f"), v)).alias("whisker_high"))
    out = fences.join(wh, groups)
    j2 = cum.join(F.broadcast(out.select(*groups, "whisker_low", "whisker_high")), groups)
    outl = j2.groupBy(*groups).agg(
        F.sum(F.when((v < F.col("whisker_low")) | (v > F.col("whisker_high")), F.col("c")).otherwise(0))
        .cast("bigint").alias("outliers"))
    return out.join(outl, groups).select(*groups, F.col("n").cast("bigint").alias("n"), "whisker_low",
                                         "lower_hinge", "median", "upper_hinge", "whisker_high", "outliers")


def capacity_quantiles_approx(tests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles per (country_code, direction) with mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded summary per group and merges summaries
    across tasks, so the rank error is at most n / accuracy whatever the data size.
    """
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    items = {d: {"v": F.col(f"{d}capacity").cast("double")} for d in ("up", "down")}
    stacked = stack(tests, "direction", items, ("country_code",)).filter(F.col("v").isNotNull())
    agg = stacked.groupBy("country_code", "direction").agg(
        F.percentile_approx("v", probs, accuracy).alias("qs"), F.count(F.lit(1)).alias("n"))
    return agg.select("country_code", "direction",
                      F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("qs").alias("value")))
                      .alias("z"), "n") \
        .select("country_code", "direction", F.col("z.q").alias("q"), F.col("z.value").alias("value"), "n")
