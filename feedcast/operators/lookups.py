"""Dimension lookups: counters to queue groups, station ids to names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcast.operators.joins import sized_broadcast


def counter_groups(office_counters: DataFrame) -> DataFrame:
    """One queue group per (office, counter) pair: the largest group id of its rows."""
    return office_counters.groupBy("office", "counter").agg(F.max("group_id").alias("group_id"))


def counter_group(office_counters: DataFrame, office: str, counter: str) -> DataFrame:
    """The one-row (or empty) group id of an office and counter, exact text."""
    rows = office_counters.where((F.col("office") == F.lit(office)) & (F.col("counter") == F.lit(counter)))
    return rows.groupBy().agg(F.max("group_id").alias("group_id")).where(F.col("group_id").isNotNull())


def attach_counters(readings: DataFrame, office_counters: DataFrame) -> DataFrame:
    """Queue readings with the office and counter pairs that resolve to their group."""
    pairs = sized_broadcast(counter_groups(office_counters))
    return readings.join(pairs, "group_id", "inner")


def attach_station_names(readings: DataFrame, stations: DataFrame, key: str = "station_id") -> DataFrame:
    """Readings with the name of their station (null when the id is not listed)."""
    names = sized_broadcast(stations.select(F.col("station_id").alias(key), "name"))
    return readings.join(names, key, "left")
