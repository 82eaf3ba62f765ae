"""Plausibility rules that grade a test, and the cumulative quality tiers.

``data_quality`` is 0 good, NULL ungraded, 1 doubtful, 2 absurd.  NULL is a real
level that sits between 0 and 1 when tiers are formed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the grading rules (rates and capacities in Kbps)."""

    doubtful_up_max: int = 20        # upload capacity, median or shaping rate <= this
    doubtful_down_max: int = 35      # download capacity, median or shaping rate <= this
    doubtful_capacity_min: int = 300000  # either capacity >= this
    absurd_up_max: int = 5
    absurd_down_max: int = 10
    first_year: int = 2009           # tests before this year are absurd
    # median/capacity must lie in [num/den, den/num]; doubtful uses 2/3..3/2, absurd 1/2..2
    doubtful_ratio: tuple[int, int] = (2, 3)
    absurd_ratio: tuple[int, int] = (1, 2)


DEFAULT_RULES = QualityRules()


def _fires(cond: Column) -> Column:
    """A rule on a NULL value does not fire."""
    return F.coalesce(cond, F.lit(False))


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | _fires(c)
    return out


def _ratio_outside(median: Column, capacity: Column, num: int, den: int) -> Column:
    """median/capacity outside [num/den, den/num], compared exactly by cross-multiplying."""
    return (median * den < capacity * num) | (median * num > capacity * den)


def doubtful_condition(rules: QualityRules = DEFAULT_RULES) -> Column:
    up = [F.col("upcapacity"), F.col("upmedianrate"), F.col("upshapingrate")]
    down = [F.col("downcapacity"), F.col("downmedianrate"), F.col("downshapingrate")]
    n, d = rules.doubtful_ratio
    return _any(
        [c <= rules.doubtful_up_max for c in up]
        + [c <= rules.doubtful_down_max for c in down]
        + [F.col("upcapacity") >= rules.doubtful_capacity_min, F.col("downcapacity") >= rules.doubtful_capacity_min]
        + [_ratio_outside(F.col("upmedianrate"), F.col("upcapacity"), n, d),
           _ratio_outside(F.col("downmedianrate"), F.col("downcapacity"), n, d)]
    )


def absurd_condition(rules: QualityRules = DEFAULT_RULES) -> Column:
    up = [F.col("upcapacity"), F.col("upmedianrate"), F.col("upshapingrate")]
    down = [F.col("downcapacity"), F.col("downmedianrate"), F.col("downshapingrate")]
    n, d = rules.absurd_ratio
    return _any(
        [c <= rules.absurd_up_max for c in up]
        + [c <= rules.absurd_down_max for c in down]
        + [_ratio_outside(F.col("upmedianrate"), F.col("upcapacity"), n, d),
           _ratio_outside(F.col("downmedianrate"), F.col("downcapacity"), n, d)]
        + [F.col("upcapacity") <= F.col("upshapingrate"), F.col("downcapacity") <= F.col("downshapingrate")]
        + [F.year("date_test") < rules.first_year]
    )


def quality_grade(prior: Column | None = None, rules: QualityRules = DEFAULT_RULES) -> Column:
    """2 if any absurd rule fires, else 1 if any doubtful rule fires, else ``prior``."""
    prior = F.lit(None).cast("int") if prior is None else prior
    return (
        F.when(absurd_condition(rules), F.lit(2))
        .when(doubtful_condition(rules), F.lit(1))
        .otherwise(prior)
        .cast("int")
    )


# Cumulative tiers: a test of rank r belongs to every tier whose limit is >= r.
TIERS = ("good", "ungraded", "doubtful", "all")
TIER_LIMIT = {"good": 0, "ungraded": 1, "doubtful": 2, "all": 3}


def quality_rank(quality: Column | str = "data_quality") -> Column:
    """Order of the quality levels: 0 -> 0, NULL -> 1, 1 -> 2, 2 -> 3."""
    q = F.col(quality) if isinstance(quality, str) else quality
    return F.when(q.isNull(), F.lit(1)).when(q == 0, F.lit(0)).when(q == 1, F.lit(2)).otherwise(F.lit(3))


def in_tier(tier: str, quality: Column | str = "data_quality") -> Column:
    return quality_rank(quality) <= TIER_LIMIT[tier]


def is_analysis_row(quality: Column | str = "data_quality") -> Column:
    """Rows of the analysis set: graded good or left ungraded."""
    return in_tier("ungraded", quality)
