"""What the statistics leave out: tests by the reason they are not analysed, and AS numbers that still lack an ISP.

Tests are counted per IP first, so that joins see one row per IP, however often it tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import broadcast_if_small


def analysis_coverage(graded: DataFrame, located: DataFrame, whois: DataFrame, isp: DataFrame) -> DataFrame:
    """Per country, the tests by what became of them, and the shaping rates of tests with and without a known ISP.

    A test counts once, under the first that applies: absurd, doubtful, no_as (no AS number is known for its IP), no_isp (its AS number
    maps to no ISP), analysed. Rates are per test and NULL without a test whose verdict is known. Unlocated IPs form the NULL group.
    """
    shaped = F.col("upshaper") | F.col("downshaper")
    grade = F.coalesce("data_quality", F.lit(0))
    per_ip = graded.groupBy("ip").agg(
        F.count(F.lit(1)).alias("tests"), F.count_if(grade == 2).alias("absurd"), F.count_if(grade == 1).alias("doubtful"),
        F.count_if(grade < 1).alias("usable"), F.count_if((grade < 1) & shaped).alias("shaped"),
        F.count_if((grade < 1) & shaped.isNotNull()).alias("judged"))
    mapped = broadcast_if_small(isp.select("as_number").distinct().withColumn("mapped", F.lit(True)))
    known = whois.filter(F.col("as_number").isNotNull()).join(mapped, "as_number", "left").select(
        "ip", F.when(F.col("mapped"), "analysed").otherwise("no_isp").alias("state"))
    rows = (per_ip.join(located.select("ip", "country_code"), "ip", "left").join(known, "ip", "left")
            .fillna("no_as", ["state"]))

    def total(column: str, *states: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("state").isin(*states), F.col(column))), F.lit(0))

    def rate(*states: str) -> Column:
        return F.try_divide(total("shaped", *states).cast("double"), total("judged", *states))

    return rows.groupBy("country_code").agg(
        *[F.sum(c).alias(c) for c in ("tests", "absurd", "doubtful")],
        *[total("usable", state).alias(state) for state in ("no_as", "no_isp", "analysed")],
        rate("analysed").alias("analysed_rate"), rate("no_as", "no_isp").alias("unmapped_rate"))


def unmapped_as_numbers(tests: DataFrame, whois: DataFrame, isp: DataFrame) -> DataFrame:
    """AS numbers of tested IPs without an ISP name, most tested first, with the names and countries of their AS records."""
    per_ip = tests.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    records = whois.filter(F.col("as_number").isNotNull()).join(broadcast_if_small(isp), "as_number", "left").filter(F.col("isp_name").isNull())
    return (per_ip.join(records, "ip").groupBy("as_number", "isp_id")
            .agg(F.sort_array(F.collect_set("as_name")).alias("as_names"), F.sort_array(F.collect_set("country_code")).alias("country_codes"),
                 F.count(F.lit(1)).alias("number_ip"), F.sum("n").alias("number_tests"))
            .select("as_number", "isp_id", "as_names", "country_codes", "number_ip", "number_tests")
            .orderBy(F.desc("number_tests"), "as_number"))
