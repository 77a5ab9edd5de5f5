"""Sliding-window smoothing of a measure per entity.

Windows are ``[s, s + size)`` for every ``s`` that is a multiple of the slide,
so with 5-minute windows sliding every minute each reading lies in five
windows. A window row carries the mean of the measure's non-null values, the
measure of the window's earliest reading as ``first_<measure>``, and other
columns copied from that earliest reading.

Batch plan: the windowed aggregate touches only the key, the time and the
measure (a fixed-width hash aggregate on five copies of three columns); the
earliest reading's wide columns are then fetched with one equi-join on
(key, timestamp) against de-duplicated readings. Wide text columns are never
copied five times.

Stream plan: a watermarked windowed aggregate that keeps the earliest reading
with ``min_by`` in the state store; in append mode a window is emitted once,
when the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcast.feeds import SLIDE_SECONDS, WINDOW_SECONDS
from feedcast.functions.calendar import event_time


def _window(size: int, slide: int):
    return F.window(F.col("_event_time"), f"{size} seconds", f"{slide} seconds")


def sliding_average(df: DataFrame, key: str, measure: str, time_col: str = "timestamp",
                    carry=(), size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS,
                    lateness: int | None = None) -> DataFrame:
    """One row per key and window holding at least one reading.

    Columns: key, window_start, window_end, measure (mean), ``first_<measure>``,
    time_col (of the earliest reading) and ``carry`` (from the earliest reading).
    On a streaming input the watermark delay is ``lateness`` (default: ``size``).
    """
    carry = [c for c in carry if c not in (key, measure, time_col)]
    first_col = f"first_{measure}"
    timed = df.withColumn("_event_time", event_time(F.col(time_col)))
    if df.isStreaming:
        delay = size if lateness is None else lateness
        earliest = F.struct(F.col(time_col).alias(time_col), F.col(measure).alias(first_col),
                            *[F.col(c) for c in carry])
        agg = (
            timed.withWatermark("_event_time", f"{delay} seconds")
            .groupBy(F.col(key), _window(size, slide).alias("_w"))
            .agg(F.avg(measure).alias(measure), F.min_by(earliest, F.col(time_col)).alias("_first"))
        )
        return agg.select(
            key,
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            measure,
            F.col(f"_first.{first_col}").alias(first_col),
            F.col(f"_first.{time_col}").alias(time_col),
            *[F.col(f"_first.{c}").alias(c) for c in carry],
        )

    windows = (
        timed.select(key, time_col, measure, "_event_time")
        .groupBy(F.col(key), _window(size, slide).alias("_w"))
        .agg(F.avg(measure).alias(measure), F.min(time_col).alias("_first_ts"))
        .select(
            F.col(key).alias("_wkey"),
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            F.col(measure).alias("_mean"),
            "_first_ts",
        )
    )
    readings = df.select(key, time_col, F.col(measure).alias(first_col), *carry).dropDuplicates([key, time_col])
    joined = windows.join(
        readings,
        (windows["_wkey"] == readings[key]) & (windows["_first_ts"] == readings[time_col]),
        "inner",
    )
    return joined.select(
        F.col("_wkey").alias(key),
        "window_start",
        "window_end",
        F.col("_mean").alias(measure),
        first_col,
        time_col,
        *carry,
    )
