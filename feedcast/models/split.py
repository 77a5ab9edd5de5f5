"""Reproducible train/held-out split.

A row's side depends only on its values and the seed (a 64-bit hash), never on
partitioning or task order, so a rerun or a recomputed task after an executor
loss puts every row on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RESOLUTION = 1_000_000


def split_draw(df: DataFrame, seed: int) -> Column:
    """A uniform draw in [0, 1) per row, from the hash of its values and the seed."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in df.columns])
    return F.pmod(h, F.lit(_RESOLUTION)) / F.lit(float(_RESOLUTION))


def hash_split(df: DataFrame, seed: int = 42, train_share: float = 0.7, col: str = "split") -> DataFrame:
    """Add ``col`` = 'train' (chance ``train_share``) or 'test'."""
    return df.withColumn(col, F.when(split_draw(df, seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test")))


def time_split(df: DataFrame, holdout_from: int, time_col: str = "timestamp", col: str = "split") -> DataFrame:
    """Add ``col`` = 'test' for rows at or after ``holdout_from`` (epoch seconds), else 'train'.

    Unlike the hash split, neighbouring readings never land on both sides, so
    the held-out metric is not flattered by near-duplicates.
    """
    held_out = F.col(time_col) >= F.lit(int(holdout_from))
    return df.withColumn(col, F.when(held_out, F.lit("test")).otherwise(F.lit("train")))
