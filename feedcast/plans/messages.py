"""Message jobs: topic routing and per-feed decoding of the broker envelope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcast.feeds import AIR, BIKES, FEEDS, QUEUES, FeedSpec
from feedcast.functions.decode import decode_messages, route_topic
from feedcast.sources.tables import read_table

MESSAGES_TABLE = "feed_messages"


def feed_of_topic():
    """Column expression naming the feed of a message's topic (null for others)."""
    expr = None
    for spec in FEEDS.values():
        cond = F.col("topic") == F.lit(spec.topic)
        expr = F.when(cond, F.lit(spec.name)) if expr is None else expr.when(cond, F.lit(spec.name))
    return expr


def topic_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the known feeds, tagged with their feed; other topics dropped."""
    msgs = read_table(spark, tables_dir, MESSAGES_TABLE)
    known = msgs.where(F.col("topic").isin([s.topic for s in FEEDS.values()]))
    return known.select(feed_of_topic().alias("feed"), "topic", "partition", "offset")


TOPIC_ROUTING_SQL = """
SELECT CASE topic WHEN 'feed.air' THEN 'air' WHEN 'feed.bikes' THEN 'bikes' ELSE 'queues' END AS feed,
       topic, "partition", "offset"
FROM feed_messages WHERE topic IN ('feed.air', 'feed.bikes', 'feed.queues')
"""


def decode_feed(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    return decode_messages(route_topic(read_table(spark, tables_dir, MESSAGES_TABLE), spec), spec)


def decode_air_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air-quality messages decoded into typed readings."""
    return decode_feed(spark, tables_dir, AIR)


# Decoded bike messages list each duplicate count beside its twin.
BIKE_DECODED_ORDER = ("partition", "offset", "station_id", "timestamp", "num_bikes_available", "numbikesavailable",
                      "mechanical", "ebike", "num_docks_available", "numdocksavailable", "station_code",
                      "is_installed", "is_renting", "is_returning")


def decode_bike_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bike-station messages decoded into typed readings."""
    return decode_feed(spark, tables_dir, BIKES).select(*BIKE_DECODED_ORDER)


def decode_queue_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Office-queue messages decoded into typed readings with archive column names."""
    return decode_feed(spark, tables_dir, QUEUES)


def _decode_sql(spec: FeedSpec) -> str:
    def field(f):
        raw = f"json_extract_string(j, '$.\"{f.wire}\"')"
        if f.dtype == "string":
            expr = raw
        elif f.dtype == "float":
            expr = f"TRY_CAST(trim({raw}) AS FLOAT)"
        else:
            target = "INTEGER" if f.dtype == "int" else "BIGINT"
            expr = f"TRY_CAST(trunc(TRY_CAST(trim({raw}) AS DECIMAL(38, 9))) AS {target})"
        return f"{expr} AS {f.column}"

    cols = ", ".join(field(f) for f in spec.wire_fields)
    return f"""
WITH m AS (SELECT "partition", "offset", TRY(decode(value)) AS s FROM feed_messages WHERE topic = '{spec.topic}'),
j AS (SELECT "partition", "offset",
             CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS j FROM m)
SELECT "partition", "offset", {cols} FROM j
"""


DECODE_AIR_MESSAGES_SQL = _decode_sql(AIR)
DECODE_BIKE_MESSAGES_SQL = (
    f"SELECT {', '.join(f'"{c}"' for c in BIKE_DECODED_ORDER)} FROM ({_decode_sql(BIKES)})"
)
DECODE_QUEUE_MESSAGES_SQL = _decode_sql(QUEUES)


def quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, why messages cannot be archived: no value (a tombstone), no
    entity key (including malformed or non-object JSON), or no event time.
    These are exactly the messages the archive quarantines."""
    msgs = read_table(spark, tables_dir, MESSAGES_TABLE)
    parts = []
    for spec in FEEDS.values():
        decoded = decode_messages(route_topic(msgs, spec), spec, keep=("value",))
        reason = (
            F.when(F.col("value").isNull(), F.lit("no value"))
            .when(F.col(spec.key).isNull(), F.lit("no key"))
            .when(F.col("timestamp").isNull(), F.lit("no time"))
        )
        parts.append(decoded.select(F.lit(spec.name).alias("feed"), reason.alias("reason"))
                     .where(F.col("reason").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("messages"))


def _quarantine_sql() -> str:
    parts = []
    for spec in FEEDS.values():
        parts.append(f"""
SELECT '{spec.name}' AS feed,
       CASE WHEN m.value IS NULL THEN 'no value' WHEN d.{spec.key} IS NULL THEN 'no key'
            WHEN d."timestamp" IS NULL THEN 'no time' END AS reason
FROM feed_messages m JOIN ({_decode_sql(spec)}) d USING ("partition", "offset")
WHERE m.topic = '{spec.topic}'""")
    return f"""
SELECT feed, reason, CAST(count(*) AS BIGINT) AS messages
FROM ({" UNION ALL ".join(parts)}) WHERE reason IS NOT NULL GROUP BY feed, reason
"""


QUARANTINE_REASONS_SQL = _quarantine_sql()
