"""Scans of stored tables (history, dimensions, registry, predictions).

Tables are addressed by name inside a folder; the storage format and options are
parameters, Parquet by default. A table may be stored as one file
(``<name>.parquet``) or as a folder of files (``<name>``, possibly partitioned).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcast.feeds import DEFAULT_AS_OF, LOOKBACK_SECONDS
from feedcast.functions.calendar import utc_wall_clock


def _on_storage(path: str, ask: str) -> bool:
    """Ask the Hadoop file system that holds ``path`` whether it ``exists`` or ``isDirectory``."""
    spark = SparkSession.active()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return getattr(place.getFileSystem(spark._jsc.hadoopConfiguration()), ask)(place)


def is_folder(path: str) -> bool:
    """Whether ``path`` is a folder, on whatever storage it lies."""
    return _on_storage(path, "isDirectory")


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where a table lies: ``<name>.<fmt>`` if there is one, else the folder ``<name>``."""
    base = tables_dir.rstrip("/")
    candidate = f"{base}/{name}.{fmt}"
    return candidate if _on_storage(candidate, "exists") else f"{base}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Load a named table with its stored schema."""
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**options)
    if fmt in ("parquet", "orc", "json", "csv", "text"):
        return reader.load(table_path(tables_dir, name, fmt))
    return reader.load()


def lookback_cutoff(now: int | None = None, cutoff: int | None = None) -> int:
    """The training cutoff: an absolute epoch if given, else ``now`` minus eight days."""
    if cutoff is not None:
        return int(cutoff)
    return int(DEFAULT_AS_OF if now is None else now) - LOOKBACK_SECONDS


def lookback_filter(df: DataFrame, now: int | None = None, cutoff: int | None = None,
                    time_col: str = "timestamp") -> DataFrame:
    """Keep readings strictly newer than the cutoff.

    The predicate compares the stored column with a literal, so it reaches the
    Parquet scan as a pushed filter (and prunes date partitions of archives
    partitioned by ``event_date``).
    """
    bound = lookback_cutoff(now, cutoff)
    pred: Column = F.col(time_col) > F.lit(bound)
    if "event_date" in df.columns:
        pred = pred & _dated(F.col("event_date") >= _utc_date(bound))
    return df.where(pred)


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, whatever the session time zone."""
    return F.to_date(utc_wall_clock(seconds))


def _utc_date(seconds: int) -> Column:
    return utc_date(F.lit(int(seconds)))


def _dated(condition: Column) -> Column:
    """Admit the partition without a date too: its readings have times that no date can hold."""
    return condition | F.col("event_date").isNull()


def time_range(df: DataFrame, start: int | None, end: int | None, time_col: str = "timestamp") -> DataFrame:
    """Strict time bounds ``start < t < end`` (a missing bound is open).

    On archives partitioned by UTC ``event_date`` the bounds also prune date
    partitions.
    """
    if start is not None and end is not None and start > end:
        raise ValueError(f"range start {start} is later than its end {end}")
    dated = "event_date" in df.columns and time_col == "timestamp"
    if start is not None:
        df = df.where(F.col(time_col) > F.lit(int(start)))
        if dated:
            df = df.where(_dated(F.col("event_date") >= _utc_date(start)))
    if end is not None:
        df = df.where(F.col(time_col) < F.lit(int(end)))
        if dated:
            df = df.where(_dated(F.col("event_date") <= _utc_date(end)))
    return df
