"""Shaping reports: per-IP means, then unweighted means of them per country or ISP.

A report rate is a *mean of per-IP means*, so an IP that tests a thousand times
weighs as much as one that tests once.  The work is organised around mergeable
per-IP partial sums: tests are first reduced to one row per IP and slice key
(map-side partial aggregation makes even a very busy IP cost one row per task),
and every report, grid slice or streaming update is computed from those partials.

Rates are computed in ``decimal(38,18)`` and rounded half up to three decimals
once, at the end, so ties do not depend on floating-point summation order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.quality import TIER_LIMIT, TIERS, quality_rank
from ..functions.sizing import materialize
from ..schemas import REPORT_RATES

EXACT = "decimal(38,18)"
COUNT_DEC = "decimal(20,0)"
RATE_TYPE = "decimal(18,3)"
PERIODS = {"all": None, "6_months": 6, "3_months": 3}
GRID_SLICES = {"period": list(PERIODS), "tier": list(TIERS)}

# Partial sums that merge by addition (and min/max for the dates).
_SUM_PARTS = ["n", "up_t", "up_n", "down_t", "down_n", "either_t", "either_n",
              "upred_s", "upred_n", "downred_s", "downred_n"]


def _reduction(capacity: str, rate: str) -> Column:
    """(capacity - shaping rate) / capacity, for tests with both values and a non-zero capacity."""
    cap = F.col(capacity).cast("decimal(38,20)")
    return F.when(F.col(rate).isNotNull() & (F.col(capacity) != 0),
                  (cap - F.col(rate)) / F.col(capacity)).cast(EXACT)


def partial_columns() -> list[Column]:
    up = F.col("upshaper").cast("int")
    down = F.col("downshaper").cast("int")
    either = F.when(up.isNotNull() & down.isNotNull(), F.greatest(up, down))
    upred = _reduction("upcapacity", "upshapingrate")
    downred = _reduction("downcapacity", "downshapingrate")
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(up).cast("bigint").alias("up_t"), F.count(up).alias("up_n"),
        F.sum(down).cast("bigint").alias("down_t"), F.count(down).alias("down_n"),
        F.sum(either).cast("bigint").alias("either_t"), F.count(either).alias("either_n"),
        F.sum(upred).alias("upred_s"), F.count(upred).alias("upred_n"),
        F.sum(downred).alias("downred_s"), F.count(downred).alias("downred_n"),
        F.min("date_test").alias("first_ts"), F.max("date_test").alias("last_ts"),
    ]


def ip_partials(tests: DataFrame, keys: list = ()) -> DataFrame:
    """One row of mergeable sums per (ip, *keys)."""
    return tests.groupBy("ip", *keys).agg(*partial_columns())


def merge_partials(partials: DataFrame, keys: list = ()) -> DataFrame:
    """Adds up partial rows that share (ip, *keys)."""
    aggs = [F.sum(c).alias(c) for c in _SUM_PARTS]
    aggs += [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    return partials.groupBy("ip", *keys).agg(*aggs)


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast(COUNT_DEC) if num is not None else num, den.cast(COUNT_DEC)).cast(EXACT)


def ip_means_exact(partials: DataFrame, keys: list = ()) -> DataFrame:
    """Per-IP means (decimal) from merged partials: the five rates, tests and date span."""
    rates = {
        "up_shape_rate": _ratio(F.col("up_t"), F.col("up_n")),
        "down_shape_rate": _ratio(F.col("down_t"), F.col("down_n")),
        "up_or_down_shape_rate": _ratio(F.col("either_t"), F.col("either_n")),
        "up_speed_reduction_rate": F.try_divide(F.col("upred_s"), F.col("upred_n").cast(COUNT_DEC)).cast(EXACT),
        "down_speed_reduction_rate": F.try_divide(F.col("downred_s"), F.col("downred_n").cast(COUNT_DEC)).cast(EXACT),
    }
    return partials.select(
        "ip", *keys, *[rates[r].alias(r) for r in REPORT_RATES],
        F.col("n").alias("number_tests"),
        F.to_date("first_ts").alias("begin_date"), F.to_date("last_ts").alias("end_date"))


def per_ip_means(tests: DataFrame) -> DataFrame:
    """Per IP: shaping and speed-reduction means (double), test count and date span."""
    means = ip_means_exact(ip_partials(tests))
    return means.select("ip", *[F.col(r).cast("double").alias(r) for r in REPORT_RATES],
                        "number_tests", "begin_date", "end_date")


def group_means(ip_means: DataFrame, group: list, carried: tuple[str, ...] = ()) -> DataFrame:
    """Unweighted mean over IPs of each per-IP rate, rounded half up to 3 decimals.

    ``carried`` columns are constant within a group (a name of the group's key) and are
    kept with ``min``, in the same aggregation.
    """
    aggs = [F.min(c).alias(c) for c in carried]
    for r in REPORT_RATES:
        mean = F.try_divide(F.sum(r), F.count(r).cast(COUNT_DEC))
        aggs.append(F.round(mean, 3).cast(RATE_TYPE).alias(r))
    aggs += [F.count(F.lit(1)).alias("number_ip"), F.sum("number_tests").cast("bigint").alias("number_tests"),
             F.min("begin_date").alias("begin_date"), F.max("end_date").alias("end_date")]
    return ip_means.groupBy(*group).agg(*aggs)


REPORT_TAIL = REPORT_RATES + ["number_ip", "number_tests", "begin_date", "end_date"]


def country_report(ip_means: DataFrame, located: DataFrame, slice_keys: list = ()) -> DataFrame:
    """Per country (unlocated IPs form the NULL group) from per-IP means and IP locations."""
    loc = located.select("ip", "country_code", "country_name")
    joined = ip_means.join(loc, "ip", "left")
    out = group_means(joined, [*slice_keys, "country_code"], carried=("country_name",))
    return out.select(*slice_keys, "country_code", "country_name", *REPORT_TAIL)


def order_country_report(report: DataFrame) -> DataFrame:
    return report.orderBy(F.asc_nulls_first("country_code"))


def isp_report(ip_means: DataFrame, slice_keys: list = (), by_country: bool = True) -> DataFrame:
    """Per (ISP, AS country) from per-IP means that carry isp_id, isp_name and country_code_as.

    ``by_country=False`` pools an ISP over countries and reports the smallest country code.
    """
    if by_country:
        out = group_means(ip_means, [*slice_keys, "isp_id", "country_code_as"], carried=("isp_name",))
    else:
        out = group_means(ip_means, [*slice_keys, "isp_id"], carried=("isp_name", "country_code_as"))
    return out.select(*slice_keys, "isp_id", "isp_name", F.col("country_code_as").alias("country_code"),
                      *REPORT_TAIL)


def order_isp_report(report: DataFrame) -> DataFrame:
    return report.orderBy(F.asc_nulls_first("country_code"), F.asc_nulls_first("up_or_down_shape_rate"),
                          F.asc("isp_id"))


# ---------------------------------------------------------------- the 3 x 4 grid

def period_cutoffs(as_of: str | _dt.datetime) -> dict[str, Column]:
    """Inclusive start of each period: ``as_of`` minus 3 or 6 calendar months (clamped to month end)."""
    stamp = as_of if isinstance(as_of, str) else as_of.strftime("%Y-%m-%d %H:%M:%S")
    return {p: F.expr(f"timestamp_ntz'{stamp}' - interval {m} months")
            for p, m in PERIODS.items() if m is not None}


def slice_flags(tests: DataFrame, as_of) -> DataFrame:
    """Adds the keys that decide a test's slices: quality rank and period membership."""
    cut = period_cutoffs(as_of)
    return (tests.withColumn("__rank", quality_rank("data_quality"))
            .withColumn("__in6", F.col("date_test") >= cut["6_months"])
            .withColumn("__in3", F.col("date_test") >= cut["3_months"]))


def _slices(extra_ok: Column | None = None) -> Column:
    """The (period, tier) slices a partial row belongs to, as an array to explode."""
    items = []
    for period in PERIODS:
        for tier in TIERS:
            cond = F.col("__rank") <= TIER_LIMIT[tier]
            if period == "6_months":
                cond = cond & F.col("__in6")
            elif period == "3_months":
                cond = cond & F.col("__in3")
            if extra_ok is not None and tier in ("good", "ungraded"):
                cond = cond & F.coalesce(extra_ok, F.lit(False))
            items.append(F.when(cond, F.struct(F.lit(period).alias("period"), F.lit(tier).alias("tier"))))
    return F.filter(F.array(*items), lambda s: s.isNotNull())


def locate_partials(parts: DataFrame, country_ranges: DataFrame) -> DataFrame:
    """Country of each IP of a partials table (its distinct IPs are far fewer than the tests)."""
    from .enrich import distinct_ips, locate_country

    return locate_country(distinct_ips(parts), country_ranges)


def country_report_grid(graded: DataFrame, country_ranges: DataFrame, as_of) -> DataFrame:
    """The country report for 3 periods x 4 cumulative tiers, from one scan of the tests.

    Tests are reduced to partial sums per (ip, quality rank, period flags) first and
    stored; the IPs are located from those partials, and only their few rows per IP
    are fanned out to the (overlapping) slices.
    """
    parts = materialize(ip_partials(slice_flags(graded, as_of), ["__rank", "__in6", "__in3"]))
    located = locate_partials(parts, country_ranges)
    fanned = parts.withColumn("__s", F.explode(_slices())).select("*", "__s.period", "__s.tier")
    merged = merge_partials(fanned, ["period", "tier"])
    means = ip_means_exact(merged, ["period", "tier"])
    return country_report(means, located, ["period", "tier"])


def isp_report_grid(graded: DataFrame, ipisp: DataFrame, as_of) -> DataFrame:
    """The ISP report for 3 periods x 4 tiers; the allocation-date filter binds the two strictest tiers.

    Partials are kept per test day so the filter ``day >= alloc_date`` can be applied
    after joining the (much smaller) partials to the per-IP AS records.
    """
    flagged = slice_flags(graded, as_of).withColumn("__day", F.to_date("date_test"))
    parts = ip_partials(flagged, ["__rank", "__in6", "__in3", "__day"])
    parts = parts.join(ipisp.select("ip", "isp_id", "isp_name", "country_code_as", "alloc_date"), "ip", "inner")
    allocated = F.col("__day") >= F.col("alloc_date")
    fanned = parts.withColumn("__s", F.explode(_slices(allocated))).select("*", "__s.period", "__s.tier")
    keys = ["period", "tier", "isp_id", "isp_name", "country_code_as"]
    means = ip_means_exact(merge_partials(fanned, keys), keys)
    return isp_report(means, ["period", "tier"])


def isp_shaping_report(graded: DataFrame, ipisp: DataFrame) -> DataFrame:
    """All-time ISP report over ungraded tests dated on or after their AS allocation date."""
    tests = graded.filter(F.col("data_quality").isNull()).withColumn("__day", F.to_date("date_test"))
    parts = ip_partials(tests, ["__day"])
    parts = (parts.join(ipisp.select("ip", "isp_id", "isp_name", "country_code_as", "alloc_date"), "ip", "inner")
             .filter(F.col("__day") >= F.col("alloc_date")))
    keys = ["isp_id", "isp_name", "country_code_as"]
    means = ip_means_exact(merge_partials(parts, keys), keys)
    return order_isp_report(isp_report(means))


def country_shaping_report(graded: DataFrame, country_ranges: DataFrame) -> DataFrame:
    """All-time country report over ungraded tests (data_quality NULL), ordered by country.

    One scan of the tests: per-IP partials are stored and the IPs located from them.
    """
    tests = graded.filter(F.col("data_quality").isNull())
    parts = materialize(ip_partials(tests))
    means = ip_means_exact(parts)
    return order_country_report(country_report(means, locate_partials(parts, country_ranges)))


def monthly_country_report(graded: DataFrame, country_ranges: DataFrame) -> DataFrame:
    """The country report of each calendar month by itself, over ungraded tests: month (its first day), country and rates."""
    tests = graded.filter(F.col("data_quality").isNull() & F.col("date_test").isNotNull())
    parts = materialize(ip_partials(tests, [F.trunc("date_test", "month").alias("month")]))
    report = country_report(ip_means_exact(parts, ["month"]), locate_partials(parts, country_ranges), ["month"])
    return report.select("month", "country_code", *REPORT_RATES, "number_ip", "number_tests")


def percent_table(report: DataFrame, keys: list[str], min_ips: int, min_tests: int,
                  excluded: tuple[str, ...] = ("A1",), country: str = "country_code") -> DataFrame:
    """Printed table: well-supported rows, rates x100 (1 decimal kept), combined rate first."""
    kept = report.filter((F.col("number_ip") > min_ips) & (F.col("number_tests") > min_tests)
                         & F.col(country).isNotNull() & ~F.col(country).isin(*excluded))
    order = ["up_or_down_shape_rate", "up_shape_rate", "down_shape_rate",
             "up_speed_reduction_rate", "down_speed_reduction_rate"]
    return kept.select(*keys, *[(F.col(r) * 100).cast("decimal(18,1)").alias(r) for r in order],
                       "number_ip", "number_tests")


def combined_grid(country: DataFrame, isp: DataFrame) -> DataFrame:
    """Country and ISP grids in one table: dimension, period, tier, isp_id, country_code, name, measures."""
    c = country.select(F.lit("country").alias("dimension"), "period", "tier",
                       F.lit(None).cast("bigint").alias("isp_id"), "country_code",
                       F.col("country_name").alias("name"), *REPORT_TAIL)
    i = isp.select(F.lit("isp").alias("dimension"), "period", "tier", "isp_id", "country_code",
                   F.col("isp_name").alias("name"), *REPORT_TAIL)
    return c.unionByName(i)
