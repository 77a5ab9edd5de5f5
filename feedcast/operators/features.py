"""Feature preparation, driven by a feed's spec and shared by training, batch
scoring and streams.

``prepare`` maps readings with the archive's columns to the feed's feature
table: drop raw columns that are not features, add the local calendar parts,
make id-like columns categorical, smooth with sliding windows if the feed is
smoothed, add derived columns (the current air band), and drop incomplete rows
unless the feed keeps its nulls until labelling. A new feed needs a new spec,
not new code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcast.feeds import AIR, BIKES, FEEDS, QUEUES, SLIDE_SECONDS, WINDOW_SECONDS, FeedSpec
from feedcast.functions.calendar import calendar_features
from feedcast.operators.cleaning import drop_columns, drop_incomplete_rows
from feedcast.operators.smoothing import sliding_average

CALENDAR_PARTS = ("hour", "minute", "day_of_week")
AIR_MEASURES = ("co", "h", "lat", "long", "no2", "o3", "p", "pm10", "pm25", "so2", "t", "w")
AIR_FEATURE_COLUMNS = ("name", "timestamp", *AIR_MEASURES, "hour", "day_of_week", "band")
BIKE_FEATURE_COLUMNS = ("station_id", "timestamp", "num_bikes_available", "mechanical", "ebike",
                        "num_docks_available", "is_installed", "is_renting", "is_returning",
                        "hour", "minute", "day_of_week")
QUEUE_FEATURE_COLUMNS = ("group_id", "window_start", "window_end", "queue_length", "timestamp",
                         "open_counters", "group_name", "group_letter", "hour", "minute",
                         "day_of_week", "first_queue_length")


def mark_categorical(df: DataFrame, columns) -> DataFrame:
    """Cast columns to text so that models treat them as categories."""
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


def feed_readings(history: DataFrame, spec: FeedSpec) -> DataFrame:
    """The feed's own columns of a history table, with the time in epoch seconds as ``timestamp``.

    Other columns (partition columns of an archive, message positions) are left out.
    """
    if spec.time_column:
        history = history.withColumn("timestamp", F.unix_seconds(F.col(spec.time_column).cast("timestamp")))
    df = history.select(*spec.columns, *([spec.time_column] if spec.time_column else []))
    if spec.finite_only:
        for name, kind in df.dtypes:
            if kind in ("float", "double"):
                df = df.where(F.abs(name) < float("inf"))
    return df


def prepare(readings: DataFrame, spec: FeedSpec, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS,
            lateness: int | None = None) -> DataFrame:
    """The feed's feature table from its readings (batch or stream)."""
    df = drop_columns(feed_readings(readings, spec), spec.feature_drops)
    df = calendar_features(df).drop("event_time", *[p for p in CALENDAR_PARTS if p not in spec.calendar_parts])
    df = mark_categorical(df, spec.categorical)
    if spec.null_policy == "drop first":
        df = drop_incomplete_rows(df)
    if spec.smoothing:
        carry = [c for c in df.columns if c not in (spec.key, spec.measure, "timestamp")]
        smoothed = sliding_average(df, spec.key, spec.measure, "timestamp", carry=carry,
                                   size=size, slide=slide, lateness=lateness)
        df = smoothed.select(spec.key, "window_start", "window_end", spec.measure, "timestamp", *carry,
                             f"first_{spec.measure}")
    for name, make in spec.derived:
        df = df.withColumn(name, make())
    if spec.null_policy == "drop":
        df = drop_incomplete_rows(df)
    return df


def air_features(readings: DataFrame) -> DataFrame:
    """Calendar categories and the current band; nulls are kept, no smoothing."""
    return prepare(readings, AIR)


def bike_features(readings: DataFrame) -> DataFrame:
    """Drop duplicate counts, make the id and flags categorical, add calendar
    categories, then drop incomplete rows."""
    return prepare(readings, BIKES)


def queue_features(readings: DataFrame, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS,
                   lateness: int | None = None) -> DataFrame:
    """Drop bookkeeping columns, add calendar categories, smooth with sliding
    windows, then drop windows with any null."""
    return prepare(readings, QUEUES, size, slide, lateness)


def feed_features(feed: str | FeedSpec, readings: DataFrame, **kwargs) -> DataFrame:
    spec = feed if isinstance(feed, FeedSpec) else FEEDS.get(feed)
    if spec is None:
        raise ValueError(f"unknown feed {feed!r}")
    return prepare(readings, spec, **kwargs)
