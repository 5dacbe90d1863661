"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow lookup side that may be shipped to every task.
DEFAULT_BROADCAST_ROWS = 250_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows; otherwise leave the
    join to a shuffle, where adaptive execution splits skewed partitions."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
