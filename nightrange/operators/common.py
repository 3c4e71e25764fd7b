"""Small shared DataFrame helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table broadcast to every task (estimated bytes).
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes and column statistics)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES,
                       bound_by: list[DataFrame] | None = None) -> DataFrame:
    """Broadcast ``df`` only when its estimated size is at most ``max_bytes``.

    The estimate is the one Spark's planner uses (an upper bound for scans of
    stored tables and their filters); no job runs. ``bound_by`` names source
    tables whose total size bounds ``df`` (for example a lookup derived from a
    checklist with at most one row per entry), since join estimates inflate.
    Larger or unknown sizes are returned unchanged, so the planner uses a
    shuffle join (and adaptive execution may still broadcast from measured sizes).
    """
    size = sum(estimated_bytes(b) for b in bound_by) if bound_by else estimated_bytes(df)
    return F.broadcast(df) if size <= max_bytes else df


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; the right side's key columns are dropped."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])
