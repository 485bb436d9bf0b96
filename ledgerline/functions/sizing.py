"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a small dimension-like side only up to this many rows.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows (counted).

    Above the bound the side is left to a shuffle join, where AQE may still
    pick a broadcast from runtime sizes and split skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
