"""Look-ahead training sets: recent features labelled with a later value.

The label of a row is a value a fixed number of rows later for the same
entity (rows, not seconds: a gap in the feed lengthens the real horizon); for
smoothed feeds the rows are windows in start order. Rows without a label, and
rows with a null or NaN anywhere, are dropped.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcast.feeds import AIR, BIKES, FEEDS, QUEUES, SLIDE_SECONDS, WINDOW_SECONDS, FeedSpec
from feedcast.operators.cleaning import drop_incomplete_rows
from feedcast.operators.features import prepare
from feedcast.operators.positions import lead_by_rows
from feedcast.sources.tables import lookback_filter


def lead_label(df: DataFrame, key: str, value_col: str, n: int, out_col: str = "target",
               order_col: str = "timestamp") -> DataFrame:
    """Label each row with ``value_col`` of the row ``n`` positions later."""
    return lead_by_rows(df, [key], [F.col(order_col).asc()], F.col(order_col), value_col, n, out_col)


def label_features(features: DataFrame, spec: FeedSpec) -> DataFrame:
    """Attach the look-ahead label ``target`` and drop incomplete rows."""
    if spec.smoothing:
        order, seconds = ["window_start"], F.unix_seconds(F.col("window_start"))
    else:
        order, seconds = [spec.time_column or "timestamp", *spec.order_columns], F.col("timestamp")
    labelled = lead_by_rows(features, [spec.key], [F.col(c).asc() for c in order], seconds, spec.label_column,
                            spec.label_offset, "target")
    return drop_incomplete_rows(labelled)


def training_set(feed: str | FeedSpec, readings: DataFrame, now: int | None = None,
                 cutoff: int | None = None, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """Recent features of a feed labelled with the value ``label_offset`` rows later.

    ``size`` and ``slide`` are the seconds of the windows of a smoothed feed.
    """
    spec = feed if isinstance(feed, FeedSpec) else FEEDS.get(feed)
    if spec is None:
        raise ValueError(f"unknown feed {feed!r}")
    recent = readings if spec.lookback_seconds is None else lookback_filter(readings, now, cutoff)
    return label_features(prepare(recent, spec, size, slide), spec)


def smoothed(spec: FeedSpec) -> FeedSpec:
    """The same feed with its measure smoothed by sliding windows; derived columns come from the window means."""
    return replace(spec, smoothing=True)


def air_training_set(readings: DataFrame, now: int | None = None, cutoff: int | None = None) -> DataFrame:
    """Recent air features labelled with the band four readings later."""
    return training_set(AIR, readings, now, cutoff)


def bike_training_set(readings: DataFrame, now: int | None = None, cutoff: int | None = None) -> DataFrame:
    """Recent complete bike features labelled with the count 240 readings later."""
    return training_set(BIKES, readings, now, cutoff)


def queue_training_set(readings: DataFrame, now: int | None = None, cutoff: int | None = None) -> DataFrame:
    """Smoothed recent queue windows labelled with the mean 240 windows later."""
    return training_set(QUEUES, readings, now, cutoff)
