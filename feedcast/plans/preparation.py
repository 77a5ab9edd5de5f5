"""Preparation jobs: history filters, calendar and band features, smoothing,
look-ahead labels and the per-feed training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcast.feeds import AIR, BIKES, DEFAULT_AS_OF, LOOKBACK_SECONDS, QUEUES
from feedcast.functions.bands import pm25_band as band_of
from feedcast.functions.calendar import calendar_features as add_calendar
from feedcast.operators import features as feat
from feedcast.operators import training_sets as sets
from feedcast.operators.cleaning import drop_incomplete_rows as drop_incomplete
from feedcast.operators.smoothing import sliding_average as smooth
from feedcast.plans import sqlparts as q
from feedcast.sources.tables import lookback_filter as recent, read_table

CUTOFF = DEFAULT_AS_OF - LOOKBACK_SECONDS


def lookback_filter(spark: SparkSession, tables_dir: str, now: int = DEFAULT_AS_OF,
                    cutoff: int | None = None) -> DataFrame:
    """Bike readings strictly newer than the training cutoff (now - 8 days)."""
    return recent(read_table(spark, tables_dir, BIKES.table), now, cutoff)


LOOKBACK_FILTER_SQL = f'SELECT * FROM bike_readings WHERE "timestamp" > {CUTOFF}'


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local hour, minute and weekday (Sunday = 1) of each air reading, as text."""
    df = add_calendar(read_table(spark, tables_dir, AIR.table))
    return df.select("name", "timestamp", "event_time", "hour", "minute", "day_of_week")


CALENDAR_FEATURES_SQL = (
    f"SELECT name, \"timestamp\", {q.instant('\"timestamp\"')} AS event_time, {q.calendar()} FROM air_readings"
)


def pm25_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air-quality band of each PM2.5 reading."""
    df = read_table(spark, tables_dir, AIR.table)
    return df.select("name", "timestamp", "pm25", band_of(F.col("pm25")).alias("band"))


PM25_BAND_SQL = f'SELECT name, "timestamp", pm25, {q.band()} AS band FROM air_readings'


def sliding_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue history smoothed with 5-minute windows sliding every minute."""
    df = read_table(spark, tables_dir, QUEUES.table)
    carry = ("open_counters", "group_name", "group_letter", "service_time", "ordinal", "current_ticket", "status")
    return smooth(df, QUEUES.key, QUEUES.measure, "timestamp", carry=carry)


SLIDING_AVERAGE_SQL = f"""
WITH w AS (SELECT group_id, CAST(floor("timestamp" / 60) AS BIGINT) * 60 - k * 60 AS ws, queue_length, "timestamp"
           FROM queue_readings, range(0, 5) AS o(k)),
a AS (SELECT group_id, ws, avg(queue_length) AS ql, min("timestamp") AS first_ts FROM w GROUP BY group_id, ws),
e AS (SELECT DISTINCT * FROM queue_readings)
SELECT a.group_id, {q.instant('a.ws')} AS window_start, {q.instant('a.ws + 300')} AS window_end,
       a.ql AS queue_length, e.queue_length AS first_queue_length, e."timestamp", e.open_counters,
       e.group_name, e.group_letter, e.service_time, e.ordinal, e.current_ticket, e.status
FROM a JOIN e ON a.group_id = e.group_id AND a.first_ts = e."timestamp"
"""


def lead_label(spark: SparkSession, tables_dir: str, n: int = BIKES.label_offset) -> DataFrame:
    """Each bike reading with the station's count ``n`` readings later."""
    df = read_table(spark, tables_dir, BIKES.table).select("station_id", "timestamp", "num_bikes_available")
    return sets.lead_label(df, BIKES.key, BIKES.measure, n)


LEAD_LABEL_SQL = """
SELECT station_id, "timestamp", num_bikes_available,
       lead(num_bikes_available, 240) OVER (PARTITION BY station_id ORDER BY "timestamp") AS target
FROM bike_readings
"""


def air_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air readings with calendar categories and the current band; nulls kept."""
    return feat.air_features(read_table(spark, tables_dir, AIR.table))


AIR_FEATURES_SQL = q.AIR_FEATURES


def bike_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete bike readings with categorical id and flags and calendar categories."""
    return feat.bike_features(read_table(spark, tables_dir, BIKES.table))


BIKE_FEATURES_SQL = q.BIKE_FEATURES.format(where="")


def queue_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed, complete queue windows with calendar categories."""
    return feat.queue_features(read_table(spark, tables_dir, QUEUES.table))


QUEUE_FEATURES_SQL = q.queue_features()


PREVIEW_ROWS = {AIR.name: 200, BIKES.name: 300, QUEUES.name: 300}


def ordered_preview(spark: SparkSession, tables_dir: str, feed: str = BIKES.name, n: int | None = None) -> DataFrame:
    """The first rows of a feed's prepared features by entity and time.

    A top-k: each partition keeps its best ``n`` rows, so only ``n`` rows per
    partition ever reach the final merge; positions are numbered on those. The
    default size is 200 rows for air and 300 for the minute feeds.
    """
    if feed not in PREVIEW_ROWS:
        raise ValueError(f"unknown feed {feed!r}")
    n = PREVIEW_ROWS[feed] if n is None else n
    spec = {AIR.name: AIR, BIKES.name: BIKES, QUEUES.name: QUEUES}[feed]
    features = feat.feed_features(feed, read_table(spark, tables_dir, spec.table))
    order = [spec.key, "window_start" if feed == QUEUES.name else "timestamp"]
    top = features.orderBy(*order).limit(n)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("position", *features.columns)


ORDERED_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY station_id, "timestamp") AS INTEGER) AS position, *
FROM ({BIKE_FEATURES_SQL}) ORDER BY station_id, "timestamp" LIMIT 300
"""


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air readings without a null in any column or a NaN in any float column."""
    return drop_incomplete(read_table(spark, tables_dir, AIR.table))


DROP_INCOMPLETE_ROWS_SQL = (
    "SELECT * FROM air_readings WHERE "
    + q.complete(["name", '"timestamp"', *q.AIR_FLOATS, "tz"], q.AIR_FLOATS)
)


def air_training_set(spark: SparkSession, tables_dir: str, now: int = DEFAULT_AS_OF,
                       fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Recent air features labelled with the band four readings later."""
    return sets.air_training_set(read_table(spark, tables_dir, AIR.table, fmt, options), now)


AIR_TRAINING_SET_SQL = f"""
WITH f AS ({q.AIR_FEATURES} WHERE "timestamp" > {CUTOFF}),
l AS (SELECT *, lead(band, 4) OVER (PARTITION BY name ORDER BY "timestamp") AS target FROM f)
SELECT * FROM l WHERE {q.complete(['name', '"timestamp"', *q.AIR_FLOATS, 'hour', 'day_of_week', 'band', 'target'], q.AIR_FLOATS)}
"""


def bike_training_set(spark: SparkSession, tables_dir: str, now: int = DEFAULT_AS_OF,
                       fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Recent complete bike features labelled with the count 240 readings later."""
    return sets.bike_training_set(read_table(spark, tables_dir, BIKES.table, fmt, options), now)


BIKE_TRAINING_SET_SQL = f"""
WITH f AS ({q.BIKE_FEATURES.format(where=f' WHERE "timestamp" > {CUTOFF}')}),
l AS (SELECT *, lead(num_bikes_available, 240) OVER (PARTITION BY station_id ORDER BY "timestamp") AS target FROM f)
SELECT * FROM l WHERE target IS NOT NULL
"""


def queue_training_set(spark: SparkSession, tables_dir: str, now: int = DEFAULT_AS_OF,
                       fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Smoothed recent queue windows labelled with the mean 240 windows later."""
    return sets.queue_training_set(read_table(spark, tables_dir, QUEUES.table, fmt, options), now)


QUEUE_TRAINING_SET_SQL = f"""
WITH f AS ({q.queue_features(f' WHERE "timestamp" > {CUTOFF}')}),
l AS (SELECT *, lead(queue_length, 240) OVER (PARTITION BY group_id ORDER BY window_start) AS target FROM f)
SELECT * FROM l WHERE target IS NOT NULL
"""


# Air stations report once an hour, so their windows are longer than those of the minute feeds.
AIR_WINDOW_SECONDS, AIR_SLIDE_SECONDS = 10_800, 3_600


def air_smoothed_training_set(spark: SparkSession, tables_dir: str, now: int = DEFAULT_AS_OF, size: int = AIR_WINDOW_SECONDS,
                              slide: int = AIR_SLIDE_SECONDS, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Recent air windows, their band taken from the window's mean, labelled with the band four windows later."""
    readings = read_table(spark, tables_dir, AIR.table, fmt, options)
    return sets.training_set(sets.smoothed(AIR), readings, now, size=size, slide=slide)


AIR_SMOOTHED_TRAINING_SET_SQL = f"""
WITH r AS (SELECT * FROM air_readings WHERE "timestamp" > {CUTOFF}),
w AS (SELECT name, CAST(floor("timestamp" / 3600) AS BIGINT) * 3600 - k * 3600 AS ws, pm25, "timestamp" FROM r, range(0, 3) AS o(k)),
a AS (SELECT name, ws, avg(pm25) AS pm25, min("timestamp") AS first_ts FROM w GROUP BY name, ws),
e AS (SELECT DISTINCT * EXCLUDE (minute) FROM (SELECT *, {q.calendar()} FROM r)),
s AS (SELECT a.name, {q.instant('a.ws')} AS window_start, {q.instant('a.ws + 10800')} AS window_end, a.pm25, e."timestamp",
             {', '.join(f'e.{c}' for c in q.AIR_FLOATS if c != 'pm25')}, e.hour, e.day_of_week, e.pm25 AS first_pm25,
             {q.band('a.pm25')} AS band
      FROM a JOIN e ON a.name = e.name AND a.first_ts = e."timestamp"),
l AS (SELECT *, lead(band, 4) OVER (PARTITION BY name ORDER BY window_start) AS target FROM s)
SELECT * FROM l WHERE {q.complete(['name', '"timestamp"', *q.AIR_FLOATS, 'first_pm25', 'hour', 'day_of_week', 'band', 'target'],
                                  [*q.AIR_FLOATS, 'first_pm25'])}
"""


def bike_smoothed_training_set(spark: SparkSession, tables_dir: str, now: int = DEFAULT_AS_OF, fmt: str = "parquet",
                               options: dict | None = None) -> DataFrame:
    """Windows over recent complete bike readings, labelled with the mean count 240 windows later."""
    return sets.training_set(sets.smoothed(BIKES), read_table(spark, tables_dir, BIKES.table, fmt, options), now)


BIKE_SMOOTHED_TRAINING_SET_SQL = f"""
WITH r AS ({q.BIKE_FEATURES.format(where=f' WHERE "timestamp" > {CUTOFF}')}),
w AS (SELECT station_id, CAST(floor("timestamp" / 60) AS BIGINT) * 60 - k * 60 AS ws, num_bikes_available, "timestamp"
      FROM r, range(0, 5) AS o(k)),
a AS (SELECT station_id, ws, avg(num_bikes_available) AS mean, min("timestamp") AS first_ts FROM w GROUP BY station_id, ws),
s AS (SELECT a.station_id, {q.instant('a.ws')} AS window_start, {q.instant('a.ws + 300')} AS window_end, a.mean AS num_bikes_available,
             e."timestamp", e.mechanical, e.ebike, e.num_docks_available, e.is_installed, e.is_renting, e.is_returning,
             e.hour, e.minute, e.day_of_week, e.num_bikes_available AS first_num_bikes_available
      FROM a JOIN (SELECT DISTINCT * FROM r) e ON a.station_id = e.station_id AND a.first_ts = e."timestamp"),
l AS (SELECT *, lead(num_bikes_available, 240) OVER (PARTITION BY station_id ORDER BY window_start) AS target FROM s)
SELECT * FROM l WHERE target IS NOT NULL
"""
