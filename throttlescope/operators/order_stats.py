"""Exact order statistics without sorting a whole group in one task.

Values are first collapsed to (group, value, count) rows with a partial
aggregation.  Each value then gets an order-preserving bucket (64 per doubling
of magnitude); bucket totals are small, so a window over them yields each
bucket's rank offset, while running sums *inside* a (group, bucket) give ranks
within it.  Offset plus running sum is the exact cumulative count of every
distinct value, computed in parallel across buckets.  Medians, deciles, hinges,
trimmed means, ECDFs, rank sums and Kolmogorov-Smirnov distances all read from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sizing import broadcast_if_small, materialize

BUCKETS_PER_DOUBLING = 64


def order_bucket(value: Column) -> Column:
    """A long that never decreases as ``value`` grows: sign, then magnitude in 1/64 octaves."""
    v = value.cast("double")
    mag = F.floor(F.log2(F.abs(v)) * BUCKETS_PER_DOUBLING)
    return (F.when(v > 0, F.lit(200000) + mag)
            .when(v < 0, F.lit(-200000) - mag)
            .otherwise(F.lit(0))).cast("bigint")


def value_counts(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """(groups..., value, c): how often each non-NULL value occurs per group."""
    return (df.select(*groups, F.col(value).alias("value")).filter(F.col("value").isNotNull())
            .groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("c")))


def join_on_groups(left: DataFrame, right: DataFrame, groups: list[str], how: str = "inner",
                   extra: Column | None = None, right_prefix: str = "__r_") -> DataFrame:
    """Join on group columns with NULL-safe equality (a NULL group is a real group)."""
    r = right
    for g in groups:
        r = r.withColumnRenamed(g, right_prefix + g)
    # Unqualified names only: both sides often share lineage, where qualified
    # references can resolve to the same side.
    cond = F.lit(True)
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(right_prefix + g))
    if extra is not None:
        cond = cond & extra
    out = left.join(r, cond, how)
    return out.drop(*[right_prefix + g for g in groups])


def cumulative_counts(counts: DataFrame, groups: list[str]) -> tuple[DataFrame, DataFrame]:
    """Adds ``cum`` (values <= this one) and ``cum_prev`` (values below) to value counts.

    ``counts`` is read twice, so it should be a stored table. Returns (rows, totals) where totals holds (groups..., n, total) per group: the number
    of values and their sum.
    """
    cnt = counts.withColumn("__b", order_bucket(F.col("value")))
    buckets = cnt.groupBy(*groups, "__b").agg(F.sum("c").alias("__bt"))
    before = Window.partitionBy(*groups).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("__off", F.coalesce(F.sum("__bt").over(before), F.lit(0)))
    inside = Window.partitionBy(*groups, "__b").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cnt = cnt.withColumn("__cin", F.sum("c").over(inside))
    rows = join_on_groups(cnt, buckets.select(*groups, F.col("__b").alias("__bb"), "__off"), groups,
                          extra=F.col("__b") == F.col("__bb"))
    rows = (rows.withColumn("cum", F.col("__off") + F.col("__cin"))
            .withColumn("cum_prev", F.col("cum") - F.col("c"))
            .drop("__b", "__bb", "__off", "__cin"))
    rows = materialize(rows)
    # Group totals come from the stored rows: n values and their sum (for means).
    totals = rows.groupBy(*groups).agg(F.sum("c").alias("n"), F.sum(F.col("value") * F.col("c")).alias("total"))
    return rows, totals


def values_at_ranks(cum: DataFrame, groups: list[str], ranks: DataFrame) -> DataFrame:
    """For (groups..., k) rows with 1 <= k <= n, the k-th smallest value: (groups..., k, value).

    ``ranks`` is small (a few per group) and is broadcast after a size check.
    """
    return join_on_groups(cum.select(*groups, "value", "cum", "cum_prev"), broadcast_if_small(ranks), groups,
                          extra=(F.col("cum_prev") < F.col("k")) & (F.col("k") <= F.col("cum"))) \
        .select(*[F.col(g) for g in groups], "k", "value")


def quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float]) -> DataFrame:
    """Sample quantiles by linear interpolation at position 1 + (n - 1) p: (groups..., p, q, n)."""
    if not groups:
        keyed = df.withColumn("__all", F.lit(0))
        return quantiles(keyed, ["__all"], value, probs).drop("__all")
    cum, totals = ranked_rows(df, groups, value)
    return quantiles_from_cum(cum, totals, groups, probs)


def quantiles_from_cum(cum: DataFrame, totals: DataFrame, groups: list[str], probs: list[float]) -> DataFrame:
    # Positions in exact decimal arithmetic, so a median of decimals is itself exact.
    ps = F.array(*[F.lit(str(p)).cast("decimal(12,10)") for p in probs])
    pos = totals.withColumn("p", F.explode(ps)).withColumn("h", F.lit(1) + (F.col("n") - 1) * F.col("p"))
    pos = pos.withColumn("lo", F.floor("h").cast("bigint")).withColumn("hi", F.ceil("h").cast("bigint"))
    ranks = pos.select(*groups, F.col("lo").alias("k")).union(pos.select(*groups, F.col("hi").alias("k"))).distinct()
    vals = values_at_ranks(cum, groups, ranks)
    lo = vals.withColumnRenamed("k", "lo").withColumnRenamed("value", "x_lo")
    hi = vals.withColumnRenamed("k", "hi").withColumnRenamed("value", "x_hi")
    return _finish_quantiles(pos, lo, hi, groups)


def _finish_quantiles(pos: DataFrame, lo: DataFrame, hi: DataFrame, groups: list[str]) -> DataFrame:
    a = join_on_groups(pos, lo.withColumnRenamed("lo", "__lo"), groups, extra=F.col("lo") == F.col("__lo"))
    a = join_on_groups(a, hi.withColumnRenamed("hi", "__hi"), groups, extra=F.col("hi") == F.col("__hi"))
    x_lo, x_hi = F.col("x_lo"), F.col("x_hi")
    q = x_lo + (F.col("h") - F.col("lo")) * (x_hi - x_lo)
    return a.select(*groups, F.col("p").cast("double").alias("p"), q.alias("q"), "n")


def ranked_rows(df: DataFrame, groups: list[str], value: str) -> tuple[DataFrame, DataFrame]:
    """Value counts with cumulative counts, and group totals, for a column of ``df``, which is read once."""
    return cumulative_counts(materialize(value_counts(df, groups, value)), groups)
