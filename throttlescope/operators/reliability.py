"""Detector reliability: how often the shaping detector disagrees with itself per IP.

Frequent testers (50 or more analysis tests) are repeated measurements of one
connection, so the minority share of their verdicts estimates the detector's
error rate.  The combined verdict is true if either direction is shaped, false
if neither is, else NULL; NULL verdicts count toward the minimum only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.distributions import Z_975
from .profiles import combined_flag, stack


def keep_frequent(fact: DataFrame, key: str = "ip", min_count: int = 50) -> DataFrame:
    """Keys with at least ``min_count`` rows: (key, tests)."""
    return (fact.groupBy(key).agg(F.count(F.lit(1)).alias("tests"))
            .filter(F.col("tests") >= min_count))


def ip_error_rates(fact: DataFrame, min_tests: int = 50) -> DataFrame:
    """Per frequent IP: tests, true and false verdicts, minority share min(t, f) / (t + f)."""
    flag = combined_flag()
    per_ip = fact.groupBy("ip").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(flag).alias("t"),
        F.count_if(~flag).alias("f"))
    per_ip = per_ip.filter(F.col("tests") >= min_tests)
    return per_ip.withColumn(
        "error_rate", F.try_divide(F.least("t", "f").cast("double"), (F.col("t") + F.col("f")).cast("double")))


def error_rate_interval(rates: DataFrame, z: float = Z_975) -> DataFrame:
    """IP count, mean error rate and its normal 95% interval."""
    r = rates.filter(F.col("error_rate").isNotNull())
    sd = F.stddev_samp("error_rate")
    agg = r.agg(F.count(F.lit(1)).alias("n"), F.avg("error_rate").alias("mean"), sd.alias("sd"))
    half = F.lit(z) * F.col("sd") / F.sqrt(F.col("n"))
    ok = F.col("n") >= 2
    return agg.select("n", "mean", F.when(ok, F.col("sd")).alias("sd"),
                      F.when(ok, F.col("mean") - half).alias("low"), F.when(ok, F.col("mean") + half).alias("high"))


def error_rate_histogram(rates: DataFrame, bins: int = 10, upper: float = 0.5) -> DataFrame:
    """Per-IP error rates in equal right-closed bins over [0, upper] (exact integer binning)."""
    scale = int(round(bins / upper))
    r = rates.filter(F.col("error_rate").isNotNull())
    a, b = F.least("t", "f"), F.col("t") + F.col("f")
    bin_ = F.greatest(F.lit(1), ((a * scale + b - 1) / b).cast("long").cast("int"))
    counts = r.groupBy(bin_.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = rates.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return spine.join(F.broadcast(counts), "bin", "left").select(
        "bin", ((F.col("bin") - 1) / float(scale)).alias("lower"), (F.col("bin") / float(scale)).alias("upper_edge"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def majority_verdicts(rates: DataFrame) -> DataFrame:
    """Majority verdict per IP; a tie moves one test from false to true."""
    r = rates.filter(F.col("t") + F.col("f") > 0)
    tie = F.col("t") == F.col("f")
    r = r.select("ip", F.when(tie, F.col("t") + 1).otherwise(F.col("t")).alias("t_adj"),
                 F.when(tie, F.col("f") - 1).otherwise(F.col("f")).alias("f_adj"))
    r = r.withColumn("majority", F.col("t_adj") > F.col("f_adj"))
    per_verdict = r.groupBy("majority").agg(F.count(F.lit(1)).alias("ips_with_verdict"))
    return r.join(F.broadcast(per_verdict), "majority").select("ip", "t_adj", "f_adj", "majority", "ips_with_verdict")


def confusion_matrix(verdicts: DataFrame) -> DataFrame:
    """Verdicts scored against the majority: counts, shares of all tests and FN - FP share."""
    maj = F.col("majority")
    agg = verdicts.agg(
        F.sum(F.when(maj, F.col("t_adj")).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(maj, F.col("f_adj")).otherwise(0)).cast("bigint").alias("fn"),
        F.sum(F.when(~maj, F.col("f_adj")).otherwise(0)).cast("bigint").alias("tn"),
        F.sum(F.when(~maj, F.col("t_adj")).otherwise(0)).cast("bigint").alias("fp"))
    total = F.col("tp") + F.col("fn") + F.col("tn") + F.col("fp")
    shares = {c: F.try_divide(F.col(c).cast("double"), total.cast("double")).alias(c + "_share")
              for c in ("tp", "fn", "tn", "fp")}
    out = agg.select("tp", "fn", "tn", "fp", *shares.values())
    return out.withColumn("correction", F.col("fn_share") - F.col("fp_share"))


def detector_reliability(fact: DataFrame, min_tests: int = 50, z: float = Z_975) -> DataFrame:
    """Error rate, its interval and the confusion with the majority, for the upload and the download verdict by themselves.

    Tests are reduced to two counts per IP and direction first. A direction without verdicts has zero counts and NULL rates.
    """
    flags = {d: F.col(f"{d}shaper") for d in ("up", "down")}
    per_ip = fact.groupBy("ip").agg(
        F.count(F.lit(1)).alias("tests"), *[F.count_if(flag).alias(f"{d}_t") for d, flag in flags.items()],
        *[F.count_if(~flag).alias(f"{d}_f") for d, flag in flags.items()]).filter(F.col("tests") >= min_tests)
    verdicts = stack(per_ip, "direction", {d: {"t": F.col(f"{d}_t"), "f": F.col(f"{d}_f")} for d in flags}).filter("t + f > 0")
    tie = (F.col("t") == F.col("f")).cast("int")
    judged = verdicts.select("direction", (F.least("t", "f") / (F.col("t") + F.col("f"))).alias("error"),
                             (F.col("t") >= F.col("f")).alias("shaped"), (F.col("t") + tie).alias("t"), (F.col("f") - tie).alias("f"))

    def total(column: str, shaped: bool) -> Column:
        return F.sum(F.when(F.col("shaped") == shaped, F.col(column)).otherwise(0))

    sums = judged.groupBy("direction").agg(
        F.count(F.lit(1)).alias("ips"), F.avg("error").alias("mean_error"), F.stddev_samp("error").alias("sd"),
        F.count_if("shaped").alias("shaped_ips"), total("t", True).alias("tp"), total("f", True).alias("fn"),
        total("t", False).alias("fp"), total("f", False).alias("tn"))
    spine = fact.sparkSession.createDataFrame([(d,) for d in flags], "direction string")
    counts = ["ips", "shaped_ips", "tp", "fn", "fp", "tn"]
    half = F.when(F.col("ips") >= 2, z * F.col("sd") / F.sqrt("ips"))
    return spine.join(sums, "direction", "left").fillna(0, counts).select(
        "direction", "ips", "mean_error", (F.col("mean_error") - half).alias("low"), (F.col("mean_error") + half).alias("high"),
        "shaped_ips", "tp", "fn", "fp", "tn",
        F.try_divide((F.col("fn") - F.col("fp")).cast("double"), F.expr("tp + fn + fp + tn")).alias("correction"))
