"""Record lines: validation against the record grammar, typed loading and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.quality import DEFAULT_RULES, QualityRules, quality_grade
from ..functions.records import is_valid_record_line, typed_record_columns
from ..functions.sizing import materialize
from ..schemas import HISTORY_COLUMNS, RECORD_COLUMNS


def validate_record_lines(lines: DataFrame) -> DataFrame:
    """archive, line_no, valid: does the whole line have the 17-field record shape."""
    return lines.select("archive", "line_no", is_valid_record_line("line").alias("valid"))


def rejected_record_lines(lines: DataFrame) -> DataFrame:
    """Lines failing the grammar, unchanged; repeated bad lines each keep their row."""
    return lines.filter(~is_valid_record_line("line")).select("archive", "line_no", "line")


def _typed_lines(lines: DataFrame) -> DataFrame:
    """Typed fields of valid lines plus ``__ok`` (every field converted)."""
    valid = lines.filter(is_valid_record_line("line"))
    typed, ok = typed_record_columns("line")
    rec = valid.select("archive", "line_no", F.struct(*typed, ok.alias("__ok")).alias("__rec"))
    return rec.select("archive", "line_no", "__rec.*")


def load_record_lines(lines: DataFrame) -> DataFrame:
    """Typed staging rows of valid lines whose fields all convert (a real date, ints that fit)."""
    return _typed_lines(lines).filter(F.col("__ok")).drop("__ok")


def record_line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: archive, line_no, line, reason (invalid_grammar or bad_value)."""
    bad_grammar = rejected_record_lines(lines).withColumn("reason", F.lit("invalid_grammar"))
    typed = _typed_lines(lines).filter(~F.col("__ok")).select("archive", "line_no")
    bad_value = (lines.join(typed, ["archive", "line_no"], "left_semi")
                 .withColumn("reason", F.lit("bad_value")))
    return bad_grammar.unionByName(bad_value)


def grade_quality(tests: DataFrame, rules: QualityRules = DEFAULT_RULES, prior: str | None = None) -> DataFrame:
    """Adds data_quality: 2 absurd, else 1 doubtful, else the prior grade (NULL by default)."""
    prior_col = F.col(prior) if prior else None
    return tests.withColumn("data_quality", quality_grade(prior_col, rules))


def mark_repeat_testers(tests: DataFrame, min_tests: int = 3, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Grading variant: IPs with at least ``min_tests`` tests start as good (0).

    The per-IP count is an aggregate joined back on ``ip`` (partial counts are
    combined before the shuffle, so a very busy IP costs one row per task).  It is stored
    first, which lets adaptive execution split the busy IPs' tests in the join.
    """
    counts = tests.groupBy("ip").agg(F.count(F.lit(1)).alias("__n"))
    marked = tests.join(materialize(counts), "ip", "left").withColumn(
        "__prior", F.when(F.col("__n") >= min_tests, F.lit(0)).cast("int"))
    return grade_quality(marked, rules, prior="__prior").drop("__n", "__prior").select(
        *tests.columns, "data_quality")


def distinct_tests(history: DataFrame) -> DataFrame:
    """One row per test: rows equal in every record field (NULL equals NULL) are copies, whichever archives they came from."""
    return history.groupBy(*RECORD_COLUMNS).agg(F.min("archive").alias("archive")).select(*HISTORY_COLUMNS)
