"""Size-checked broadcasting.

A side is broadcast only after its row count has been measured and found under a
limit; otherwise it is returned unchanged and the planner (with adaptive
execution) chooses a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a dimension-sized side is broadcast.  At a few hundred bytes per
# row this keeps broadcasts well under Spark's 8 GB ceiling and typical executor memory.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` as a Parquet table in the shared checkpoint folder and reads it back.

    Used for intermediate tables read several times in one job (per-IP partials,
    value counts, parsed logs): the plan above them is computed once, is not re-planned,
    and a lost executor does not force its recomputation.  A written table is computed
    in a single pass, unlike a reliable RDD checkpoint, which evaluates its input twice.
    """
    from ..session import new_work_dir

    path = new_work_dir(df.sparkSession, "stage")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
