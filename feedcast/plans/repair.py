"""Repair of the history tables from the messages that the broker still retains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcast.feeds import FEEDS, FeedSpec, feed
from feedcast.functions.decode import decode_messages, route_topic
from feedcast.plans.messages import MESSAGES_TABLE, _decode_sql
from feedcast.session import new_work_dir
from feedcast.sources.tables import read_table, utc_date
from feedcast.sources.versions import new_version, publish_version


def repaired_readings(history: DataFrame, messages: DataFrame, spec: FeedSpec) -> DataFrame:
    """The history's columns, with one row for each entity and time of the history or of a storable message.

    What the history has stays as it is. Of several messages that carry a missing reading the one with the latest
    broker time counts, then the largest partition, then the largest offset.
    """
    place = {"_broker": "timestamp", "_partition": "partition", "_offset": "offset"}
    named = messages.select("topic", "value", *[F.col(old).alias(new) for new, old in place.items()])
    found = decode_messages(route_topic(named, spec), spec, keep=tuple(place))
    found = found.where(F.col(spec.key).isNotNull() & F.col("timestamp").isNotNull())
    if "event_date" in history.columns:
        found = found.withColumn("event_date", utc_date(F.col("timestamp")))
    columns = [F.col(name).cast(kind).alias(name) for name, kind in history.dtypes if name in found.columns]
    # Stored rows go before all messages; different ones for the same reading would be told apart by their values.
    stored = history.select("*", F.lit(True).alias("_stored"), F.lit(None).cast("timestamp").alias("_broker"),
                            F.lit(None).cast("int").alias("_partition"), F.xxhash64(*history.columns).alias("_offset"))
    rows = stored.unionByName(found.select(*columns, F.lit(False).alias("_stored"), *place), allowMissingColumns=True)
    order = F.struct("_stored", *place)
    return rows.groupBy(F.col(spec.key).alias("_key"), F.col("timestamp").alias("_time")).agg(
        F.max_by(F.struct(*history.columns), order).alias("_row")).select("_row.*")


def _changes(history: DataFrame, repaired: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per event date, what the repair removed and restored."""
    date, value = utc_date(F.col("timestamp")), F.col(spec.measure).cast("double")
    before = (history.groupBy(spec.key, "timestamp").agg(F.count("*").alias("n")).groupBy(date.alias("_date"))
              .agg(F.sum("n").alias("stored"), F.count("*").alias("once")))
    after = repaired.groupBy(date.alias("event_date")).agg(F.count("*").alias("readings"), F.avg(F.when(~F.isnan(value), value)).alias("mean_measure"))
    stored, once = F.coalesce("stored", F.lit(0)), F.coalesce("once", F.lit(0))
    return after.join(before, F.col("event_date").eqNullSafe(F.col("_date")), "left").select(
        F.lit(spec.name).alias("feed"), "event_date", stored.alias("stored"), (stored - once).alias("repeats"),
        (F.col("readings") - once).alias("restored"), "readings", "mean_measure")


def repair_history(spark: SparkSession, tables_dir: str, messages_dir: str | None = None, root: str | None = None, feeds=tuple(FEEDS),
                   fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Make the history tables hold every reading exactly once, as a new version of the tables under ``root``.

    Repeated rows go, and readings that only the retained messages (of ``messages_dir``, by default the same folder) have come back.
    The new version is published once all its tables are written; ``sources.versions.current_version`` names it to
    readers. Returns what changed per feed and event date.
    """
    root = root or new_work_dir(spark, "repaired")
    target, parts = new_version(root), []
    messages = read_table(spark, messages_dir or tables_dir, MESSAGES_TABLE)
    for spec in map(feed, feeds):
        history = read_table(spark, tables_dir, spec.table, fmt, options)
        writer = repaired_readings(history, messages, spec).write
        (writer.partitionBy("event_date") if "event_date" in history.columns else writer).parquet(f"{target}/{spec.table}")
        parts.append(_changes(history, read_table(spark, target, spec.table), spec))
    publish_version(spark, root, target)
    return reduce(DataFrame.unionByName, parts)


def _repair_sql(spec: FeedSpec) -> str:
    key, date = spec.key, "CASE WHEN t BETWEEN -62135596800 AND 253402300799 THEN CAST(make_timestamp(t * 1000000) AS DATE) END"
    return f"""
SELECT '{spec.name}' AS feed, {date} AS event_date, CAST(sum(n) AS BIGINT) AS stored, CAST(sum(greatest(n - 1, 0)) AS BIGINT) AS repeats,
       count(*) FILTER (WHERE n = 0) AS restored, count(*) AS readings, avg(v) FILTER (WHERE NOT isnan(v)) AS mean_measure
FROM (SELECT k, t, count(*) FILTER (WHERE stored) AS n, CAST(first(v ORDER BY stored DESC, b DESC, p DESC, o DESC) AS DOUBLE) AS v FROM (
        SELECT {key} AS k, "timestamp" AS t, {spec.measure} AS v, true AS stored, NULL AS b, 0 AS p, 0 AS o FROM {spec.table}
        UNION ALL SELECT d.{key}, d."timestamp", d.{spec.measure}, false, m."timestamp", m."partition", m."offset"
        FROM ({_decode_sql(spec)}) d JOIN (SELECT DISTINCT "partition", "offset", "timestamp" FROM feed_messages WHERE topic = '{spec.topic}') m
          USING ("partition", "offset")
        WHERE d.{key} IS NOT NULL AND d."timestamp" IS NOT NULL)
      GROUP BY k, t)
GROUP BY ALL"""


REPAIR_HISTORY_SQL = " UNION ALL ".join(_repair_sql(spec) for spec in FEEDS.values())
