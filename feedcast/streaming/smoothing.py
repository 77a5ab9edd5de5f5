"""Streaming sliding-window smoothing of queue lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedcast.feeds import QUEUES, SLIDE_SECONDS, WINDOW_SECONDS
from feedcast.operators.smoothing import sliding_average
from feedcast.session import new_work_dir
from feedcast.sources.messages import message_stream
from feedcast.sources.sinks import append_stream, drain
from feedcast.sources.tables import table_path
from feedcast.streaming.scoring import MESSAGES_TABLE, decoded_readings


def smoothed_queue_lengths(messages: DataFrame, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS,
                           lateness: int = WINDOW_SECONDS) -> DataFrame:
    """Per group and window: the mean queue length (windows emitted once, when closed)."""
    readings = decoded_readings(messages, QUEUES)
    smoothed = sliding_average(readings.select(QUEUES.key, "timestamp", QUEUES.measure), QUEUES.key,
                               QUEUES.measure, "timestamp", size=size, slide=slide, lateness=lateness)
    return smoothed.select(QUEUES.key, "window_start", "window_end", QUEUES.measure)


def run_smoothing(spark: SparkSession, source_path: str, sink: str, checkpoint: str) -> DataFrame:
    """Process every available message on the checkpoint and return the sink table."""
    drain(append_stream(smoothed_queue_lengths(message_stream(spark, source_path)), sink, checkpoint))
    return spark.read.parquet(sink)


def stream_sliding_average(spark: SparkSession, tables_dir: str, sink: str | None = None,
                           checkpoint: str | None = None, source_path: str | None = None) -> DataFrame:
    """Smooth live queue lengths in 5-minute windows sliding every minute; each
    window is appended once, when the watermark passes its end."""
    work = None if sink and checkpoint else new_work_dir(spark, "stream_sliding_average")
    return run_smoothing(spark, source_path or table_path(tables_dir, MESSAGES_TABLE),
                         sink or f"{work}/windows", checkpoint or f"{work}/checkpoint")


def _stream_sliding_average_sql() -> str:
    from feedcast.plans.messages import DECODE_QUEUE_MESSAGES_SQL

    return f"""
WITH r AS (SELECT * FROM ({DECODE_QUEUE_MESSAGES_SQL}) WHERE group_id IS NOT NULL AND "timestamp" IS NOT NULL),
w AS (SELECT group_id, CAST(floor("timestamp" / 60) AS BIGINT) * 60 - k * 60 AS ws, queue_length
      FROM r, range(0, 5) AS o(k)),
a AS (SELECT group_id, ws, avg(queue_length) AS queue_length FROM w GROUP BY group_id, ws)
SELECT group_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 300) * 1000000) AS window_end,
       queue_length
FROM a WHERE ws + 300 <= (SELECT max("timestamp") FROM r) - 300
"""


STREAM_SLIDING_AVERAGE_SQL = _stream_sliding_average_sql()
