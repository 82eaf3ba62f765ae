"""Change of shaping between two periods, with a test of its significance."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import distributions as dist
from ..session import ship_package
from .reports import COUNT_DEC, ip_means_exact, ip_partials, merge_partials, period_cutoffs

NO_CHANGE = 1e-12  # smaller differences of two means are rounding


@F.pandas_udf(T.DoubleType())
def _two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) or pd.isna(b) else dist.t_two_sided_p(a, b) for a, b in zip(t, df)], dtype="float64")


def isp_shaping_changes(graded: DataFrame, ipisp: DataFrame, as_of: str) -> DataFrame:
    """Per ISP and AS country, the share of shaped connections in the last three months before ``as_of`` against the three before.

    Ungraded tests on or after the AS allocation count, as in the ISP report, and each IP weighs the same. Welch's t test compares the
    IPs' rates; ``t`` and ``p_value`` are NULL where a period has one IP or no period has differing rates. ISPs without a rate in
    both periods are left out.
    """
    cut = period_cutoffs(as_of)
    tests = (graded.filter(F.col("data_quality").isNull() & (F.col("date_test") >= cut["6_months"]))
             .withColumn("recent", F.col("date_test") >= cut["3_months"]).withColumn("day", F.to_date("date_test")))
    keys = ["recent", "isp_id", "isp_name", "country_code_as"]
    parts = ip_partials(tests, ["recent", "day"]).join(ipisp.drop("as_number"), "ip").filter(F.col("day") >= F.col("alloc_date"))
    rates = ip_means_exact(merge_partials(parts, keys), keys).withColumnRenamed("up_or_down_shape_rate", "rate").filter("rate IS NOT NULL")

    figures = []
    for period, inside in (("before", ~F.col("recent")), ("recent", F.col("recent"))):
        rate = F.when(inside, F.col("rate"))
        # Equal rates have no variance, which floating-point sums would not always show.
        spread = F.when(F.min(rate) < F.max(rate), F.var_samp(rate.cast("double"))).otherwise(0.0)
        figures += [F.count(rate).alias(f"ips_{period}"), F.try_divide(F.sum(rate), F.count(rate).cast(COUNT_DEC)).cast("double").alias(f"rate_{period}"),
                    F.try_divide(spread, F.count(rate)).alias(f"e_{period}")]
    table = rates.groupBy("isp_id", "country_code_as").agg(F.min("isp_name").alias("isp_name"), *figures).filter("ips_before > 0 AND ips_recent > 0")

    change = F.col("rate_recent") - F.col("rate_before")
    error = F.col("e_before") + F.col("e_recent")
    testable = (F.col("ips_before") > 1) & (F.col("ips_recent") > 1) & (error > 0)
    freedom = F.try_divide(error * error, sum(F.try_divide(F.col(f"e_{p}") ** 2, F.col(f"ips_{p}") - 1) for p in ("before", "recent")))
    ship_package(graded.sparkSession)
    return (table.withColumn("change", F.when(F.abs(change) < NO_CHANGE, 0.0).otherwise(change))
            .withColumn("t", F.when(testable, F.col("change") / F.sqrt(error))).withColumn("df", F.when(testable, freedom))
            .select("isp_id", "isp_name", F.col("country_code_as").alias("country_code"), "ips_before", "ips_recent",
                    "rate_before", "rate_recent", "change", "t", _two_sided_p("t", "df").alias("p_value")))
