"""Join helpers that keep broadcasts, and what one task holds, bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast; above it the planner shuffles (and adaptive
# execution may still broadcast from runtime sizes).
BROADCAST_MAX_ROWS = 1_000_000

# Rows that a task gets at most, on average, when a table is dealt out by a key.
ROWS_PER_TASK = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast for ``df`` only after checking it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged so the planner falls back to a shuffled join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def dealt_by(df: DataFrame, column: str, rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``column`` to as many tasks as they need.

    Adaptive execution sizes tasks by compressed bytes, and ids compress so well that one task would get
    ten million of them. A table that is small enough for one task is left to it.
    """
    return df.repartition(rows // ROWS_PER_TASK + 1, column) if rows > ROWS_PER_TASK else df


def has_rows(df: DataFrame) -> bool:
    """True when ``df`` has at least one row; stops at the first row found."""
    return len(df.limit(1).collect()) > 0
