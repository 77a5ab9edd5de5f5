"""Join helpers: null-safe keys and size-checked broadcasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows; a larger
# one is joined by shuffle (and AQE may still broadcast it from runtime sizes).
BROADCAST_MAX_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if the side is proven small, else ``df`` unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stops early on a
    large table.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_on(left: DataFrame, right: DataFrame, pairs) -> Column:
    """Join condition ``left.a <=> right.b`` for each (a, b) pair."""
    return reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in pairs])
