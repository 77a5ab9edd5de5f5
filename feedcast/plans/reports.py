"""Report jobs: station and office lists, history, forecasts, feed statistics
and model-run summaries.

Every time bound is strict. Entity parameters are optional, so one job can
report on all entities at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcast.feeds import (AIR, BIKES, DEFAULT_AS_OF, DEFAULT_RANGE_FROM, DEFAULT_RANGE_TO,
                            DEFAULT_REPORT_DAY, FEEDS, FORECAST_HORIZON_SECONDS, QUEUES, THIN_EVERY)
from feedcast.functions.bands import BAND_GOOD, pm25_band
from feedcast.functions.display import (as_number, check_range, default_report_range as report_range,
                                        forecast_time as forecast_time_of, round_half_up)
from feedcast.models.registry import REGISTRY_SCHEMA
from feedcast.operators import lookups, stats
from feedcast.operators.joins import sized_broadcast
from feedcast.operators.positions import every_nth
from feedcast.plans import sqlparts as q
from feedcast.session import new_work_dir
from feedcast.sources.tables import read_table, time_range

FROM, TO = DEFAULT_RANGE_FROM, DEFAULT_RANGE_TO


def _predictions(spark, tables_dir):
    return read_table(spark, tables_dir, "predictions")


def _forecast_time(df: DataFrame):
    return forecast_time_of(F.col("timestamp"))


# --- display helpers as jobs ----------------------------------------------------------------

def forecast_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local time (Europe/Warsaw) each prediction refers to, four hours after its reading."""
    df = _predictions(spark, tables_dir)
    return df.select("timestamp", _forecast_time(df).alias("forecast_time"))


FORECAST_TIME_SQL = f'SELECT "timestamp", {q.forecast_time()} AS forecast_time FROM predictions'


def round_for_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric forecasts rounded half up to whole numbers and to two places."""
    df = _predictions(spark, tables_dir).where(F.col("source_name").isin("bikes", "queues"))
    value = as_number(F.col("prediction"))
    return df.select(
        "individual", "timestamp", "prediction",
        round_half_up(value).cast("long").alias("rounded"),
        round_half_up(value, 2).cast("double").alias("rounded2"),
    )


ROUND_FOR_REPORT_SQL = """
SELECT individual, "timestamp", prediction,
       CAST(floor(TRY_CAST(trim(prediction) AS DOUBLE) + 0.5) AS BIGINT) AS rounded,
       floor(TRY_CAST(trim(prediction) AS DOUBLE) * 100 + 0.5) / 100 AS rounded2
FROM predictions WHERE source_name IN ('bikes', 'queues')
"""


def default_report_range(spark: SparkSession, tables_dir: str, today: str = DEFAULT_REPORT_DAY,
                         start: int | None = None, end: int | None = None) -> DataFrame:
    """Air readings between local midnight seven days ago and local midnight yesterday."""
    usual = report_range(today)
    start, end = usual[0] if start is None else start, usual[1] if end is None else end
    check_range(start, end)
    df = time_range(read_table(spark, tables_dir, AIR.table), start, end)
    return df.select("name", "timestamp", F.lit(start).cast("long").alias("from_ts"),
                     F.lit(end).cast("long").alias("to_ts"))


DEFAULT_REPORT_RANGE_SQL = """
SELECT name, "timestamp", CAST(1711234800 AS BIGINT) AS from_ts, CAST(1711753200 AS BIGINT) AS to_ts
FROM air_readings WHERE "timestamp" > 1711234800 AND "timestamp" < 1711753200
"""


def _thin(df: DataFrame, partition_cols, n) -> DataFrame:
    order = [F.col("timestamp").asc(), F.col("model_path").asc(), F.col("prediction").asc_nulls_first()]
    return every_nth(df, partition_cols, order, F.col("timestamp"), n)


def every_nth_forecast(spark: SparkSession, tables_dir: str, n: int = THIN_EVERY) -> DataFrame:
    """Forecasts thinned per entity: every ``n``-th for bikes and queues, all for air."""
    cols = ["source_name", "individual", "timestamp", "prediction", "model_path"]
    preds = _predictions(spark, tables_dir).select(*cols).where(
        F.col("source_name").isin(AIR.name, BIKES.name, QUEUES.name))
    step = F.when(F.col("source_name") == F.lit(AIR.name), F.lit(1)).otherwise(F.lit(n))
    out = _thin(preds, ["source_name", "individual"], step)
    return out.select("source_name", "individual", F.col("position").cast("int").alias("position"),
                      "timestamp", "prediction", "model_path")


EVERY_NTH_FORECAST_SQL = """
WITH r AS (
  SELECT source_name, individual,
         CAST(row_number() OVER (PARTITION BY source_name, individual
                                 ORDER BY "timestamp", model_path, prediction NULLS FIRST) - 1 AS INTEGER) AS position,
         "timestamp", prediction, model_path
  FROM predictions WHERE source_name IN ('air', 'bikes', 'queues'))
SELECT * FROM r WHERE source_name = 'air' OR position % 15 = 0
"""


# --- lookups -------------------------------------------------------------------------------

def office_counter_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue readings with the office and counter whose group they are."""
    readings = read_table(spark, tables_dir, QUEUES.table)
    joined = lookups.attach_counters(readings, read_table(spark, tables_dir, "office_counters"))
    return joined.select("office", "counter", "group_id", "timestamp", "queue_length")


OFFICE_COUNTER_LOOKUP_SQL = """
WITH p AS (SELECT office, counter, max(group_id) AS group_id FROM office_counters GROUP BY office, counter)
SELECT p.office, p.counter, r.group_id, r."timestamp", r.queue_length
FROM queue_readings r JOIN p ON r.group_id = p.group_id
"""


def station_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bike readings with their station's name."""
    readings = read_table(spark, tables_dir, BIKES.table).select("station_id", "timestamp", "num_bikes_available")
    return lookups.attach_station_names(readings, read_table(spark, tables_dir, "bike_stations"))


STATION_NAME_LOOKUP_SQL = """
SELECT r.station_id, r."timestamp", r.num_bikes_available, s.name
FROM bike_readings r LEFT JOIN bike_stations s ON r.station_id = s.station_id
"""


def json_record_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prediction row as one JSON object, null fields kept."""
    df = _predictions(spark, tables_dir)
    cols = ["prediction", "individual", "source_name", "timestamp", "target_column", "model_path"]
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json"))


JSON_RECORD_EXPORT_SQL = """
SELECT CAST(to_json(struct_pack(prediction := prediction, individual := individual, source_name := source_name,
                                "timestamp" := "timestamp", target_column := target_column,
                                model_path := model_path)) AS VARCHAR) AS json
FROM predictions
"""


# --- lists ---------------------------------------------------------------------------------

def list_air_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All air-quality station names, as stored."""
    return read_table(spark, tables_dir, "air_stations").select("name")


LIST_AIR_STATIONS_SQL = "SELECT name FROM air_stations"


def list_bike_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All bike stations with ids and names."""
    return read_table(spark, tables_dir, "bike_stations").select("station_id", "name")


LIST_BIKE_STATIONS_SQL = "SELECT station_id, name FROM bike_stations"


def office_counter_list(spark: SparkSession, tables_dir: str, office: str | None = None) -> DataFrame:
    """Counters of one office (exact text) with their queue groups; all if no office."""
    df = read_table(spark, tables_dir, "office_counters")
    if office is not None:
        df = df.where(F.col("office") == F.lit(office))
    return df.select("office", "counter", "group_id")


OFFICE_COUNTER_LIST_SQL = "SELECT office, counter, group_id FROM office_counters"


def distinct_offices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct office names, exact text."""
    return read_table(spark, tables_dir, "office_counters").select("office").distinct()


DISTINCT_OFFICES_SQL = "SELECT DISTINCT office FROM office_counters"


# --- history -------------------------------------------------------------------------------

def air_history(spark: SparkSession, tables_dir: str, name: str | None = None,
                start: int = FROM, end: int = TO) -> DataFrame:
    """Archived air readings in a range, with the band of each (a missing PM2.5 shows as the best band)."""
    df = time_range(read_table(spark, tables_dir, AIR.table), start, end)
    if name is not None:
        df = df.where(F.col("name") == F.lit(name))
    return df.select("name", "timestamp", pm25_band(F.col("pm25"), null_band=BAND_GOOD).alias("band"),
                     "pm25", "pm10", "co", "no2", "o3", "so2", "t", "p")


AIR_HISTORY_SQL = f"""
SELECT name, "timestamp", {q.band(null_band='Dobre')} AS band, pm25, pm10, co, no2, o3, so2, t, p
FROM air_readings WHERE "timestamp" > {FROM} AND "timestamp" < {TO}
"""


def bike_history(spark: SparkSession, tables_dir: str, station_id: int | None = None,
                 start: int = FROM, end: int = TO) -> DataFrame:
    """Archived mechanical and electric bike counts in a range."""
    df = time_range(read_table(spark, tables_dir, BIKES.table), start, end)
    if station_id is not None:
        df = df.where(F.col("station_id") == F.lit(int(station_id)))
    return df.select("station_id", "timestamp", "mechanical", "ebike")


BIKE_HISTORY_SQL = f"""
SELECT station_id, "timestamp", mechanical, ebike FROM bike_readings
WHERE "timestamp" > {FROM} AND "timestamp" < {TO}
"""


def _selected_groups(spark, tables_dir, office, counter) -> DataFrame | None:
    if (office is None) != (counter is None):
        raise ValueError("give both office and counter, or neither")
    if office is None:
        return None
    return lookups.counter_group(read_table(spark, tables_dir, "office_counters"), office, counter)


def queue_history(spark: SparkSession, tables_dir: str, office: str | None = None, counter: str | None = None,
                  start: int = FROM, end: int = TO) -> DataFrame:
    """Archived queue lengths of an office counter's group (all groups if none given)."""
    df = time_range(read_table(spark, tables_dir, QUEUES.table), start, end)
    group = _selected_groups(spark, tables_dir, office, counter)
    if group is not None:
        df = df.join(F.broadcast(group), "group_id", "left_semi")  # one row at most
    return df.select("group_id", "timestamp", "queue_length")


QUEUE_HISTORY_SQL = f"""
SELECT group_id, "timestamp", queue_length FROM queue_readings
WHERE "timestamp" > {FROM} AND "timestamp" < {TO}
"""


# --- forecasts -----------------------------------------------------------------------------

def _upcoming(spark, tables_dir, source: str, now: int) -> DataFrame:
    df = _predictions(spark, tables_dir)
    return df.where((F.col("source_name") == F.lit(source))
                    & (F.col("timestamp") > F.lit(int(now) - FORECAST_HORIZON_SECONDS)))


def air_forecast_report(spark: SparkSession, tables_dir: str, now: int = DEFAULT_AS_OF,
                        name: str | None = None) -> DataFrame:
    """Air-band forecasts that still lie in the future, with their local forecast time."""
    df = _upcoming(spark, tables_dir, AIR.name, now)
    if name is not None:
        df = df.where(F.col("individual") == F.lit(name))
    return df.select("individual", "timestamp", _forecast_time(df).alias("forecast_time"), "prediction", "model_path")


AIR_FORECAST_REPORT_SQL = f"""
SELECT individual, "timestamp", {q.forecast_time()} AS forecast_time, prediction, model_path
FROM predictions WHERE source_name = 'air' AND "timestamp" > {DEFAULT_AS_OF - FORECAST_HORIZON_SECONDS}
"""


def _thinned_numbers(df: DataFrame, out: str) -> DataFrame:
    thinned = _thin(df.select("individual", "timestamp", "prediction", "model_path"), ["individual"], THIN_EVERY)
    return thinned.select(
        "individual", "timestamp", _forecast_time(thinned).alias("forecast_time"),
        round_half_up(as_number(F.col("prediction"))).cast("long").alias(out),
    )


def bike_forecast_report(spark: SparkSession, tables_dir: str, now: int = DEFAULT_AS_OF,
                         station_id: int | None = None) -> DataFrame:
    """Upcoming bike forecasts per station, every 15th, rounded, with names and local times."""
    df = _upcoming(spark, tables_dir, BIKES.name, now)
    if station_id is not None:
        df = df.where(F.col("individual") == F.lit(str(station_id)))
    thinned = _thinned_numbers(df, "bikes")
    names = read_table(spark, tables_dir, "bike_stations").select(
        F.col("station_id").cast("string").alias("individual"), "name")
    joined = thinned.join(sized_broadcast(names), "individual", "left")
    return joined.select("individual", "name", "timestamp", "forecast_time", "bikes")


_THIN_SQL = """
WITH r AS (
  SELECT individual, "timestamp", prediction,
         row_number() OVER (PARTITION BY individual ORDER BY "timestamp", model_path, prediction NULLS FIRST) - 1 AS pos
  FROM predictions WHERE source_name = '{source}' AND "timestamp" > {bound})
SELECT * FROM r WHERE pos % 15 = 0
"""

BIKE_FORECAST_REPORT_SQL = f"""
WITH t AS ({_THIN_SQL.format(source='bikes', bound=DEFAULT_AS_OF - FORECAST_HORIZON_SECONDS)})
SELECT t.individual, s.name, t."timestamp", {q.forecast_time('t."timestamp"')} AS forecast_time,
       CAST(floor(TRY_CAST(trim(t.prediction) AS DOUBLE) + 0.5) AS BIGINT) AS bikes
FROM t LEFT JOIN bike_stations s ON CAST(s.station_id AS VARCHAR) = t.individual
"""


def queue_forecast_report(spark: SparkSession, tables_dir: str, now: int = DEFAULT_AS_OF,
                          office: str | None = None, counter: str | None = None) -> DataFrame:
    """Upcoming queue forecasts of an office counter (all groups if none), every 15th, rounded."""
    df = _upcoming(spark, tables_dir, QUEUES.name, now)
    group = _selected_groups(spark, tables_dir, office, counter)
    if group is not None:
        df = df.join(F.broadcast(group.select(F.col("group_id").cast("string").alias("individual"))),
                     "individual", "left_semi")
    return _thinned_numbers(df, "queue_length")


QUEUE_FORECAST_REPORT_SQL = f"""
WITH t AS ({_THIN_SQL.format(source='queues', bound=DEFAULT_AS_OF - FORECAST_HORIZON_SECONDS)})
SELECT individual, "timestamp", {q.forecast_time()} AS forecast_time,
       CAST(floor(TRY_CAST(trim(prediction) AS DOUBLE) + 0.5) AS BIGINT) AS queue_length
FROM t
"""


# --- feed statistics -----------------------------------------------------------------------

def compute_feed_stats(spark: SparkSession, tables_dir: str, feeds=None, start: int | None = None,
                       end: int | None = None) -> DataFrame:
    """Daily statistics of the chosen feeds; only readings with ``start <= timestamp < end`` are read."""
    parts = []
    for spec in (FEEDS[f] for f in (feeds or FEEDS)):
        readings = time_range(read_table(spark, tables_dir, spec.table), None if start is None else start - 1, end)
        parts.append(stats.daily_feed_stats(readings, spec))
    return stats.all_feed_stats(parts)


def feed_stats(spark: SparkSession, tables_dir: str, stats_path: str | None = None) -> DataFrame:
    """Daily completeness statistics per feed, written to the statistics table.

    Rows of the same module and day replace earlier ones. Without ``stats_path``
    a fresh table under the session's checkpoint folder is used.
    """
    path = stats_path or new_work_dir(spark, "feed_stats")
    stats.save_feed_stats(compute_feed_stats(spark, tables_dir), path)
    return stats.load_feed_stats(spark, path)


def _stats_sql_for(table: str, module: str, key: str, measure: str, cadence: int) -> str:
    return f"""
SELECT '{module}' AS module, CAST(floor("timestamp" / 86400) * 86400 AS BIGINT) AS timestamp0,
       CAST(count(*) AS BIGINT) AS number_of_records,
       CAST(greatest(0, count(DISTINCT CAST({key} AS VARCHAR)) * {86400 // cadence} - count(*)) AS BIGINT) AS diff,
       avg(CASE WHEN NOT isnan(CAST({measure} AS DOUBLE)) THEN CAST({measure} AS DOUBLE) END) AS mean_target
FROM {table} GROUP BY 2"""


FEED_STATS_SQL = " UNION ALL ".join(
    _stats_sql_for(f.table, f.name, f.key, f.measure, f.cadence_seconds) for f in FEEDS.values()
)


def entity_daily_stats(spark: SparkSession, tables_dir: str, feeds=tuple(FEEDS)) -> DataFrame:
    """Daily completeness per feed and entity: readings received, readings missing
    against the cadence, and the mean of the measure -- which station or group
    went silent or under-reports."""
    parts = [stats.daily_entity_stats(read_table(spark, tables_dir, FEEDS[f].table), FEEDS[f]) for f in feeds]
    return stats.all_feed_stats(parts)


def _entity_stats_sql_for(table: str, module: str, key: str, measure: str, cadence: int) -> str:
    return f"""
SELECT '{module}' AS module, CAST({key} AS VARCHAR) AS entity,
       CAST(floor("timestamp" / 86400) * 86400 AS BIGINT) AS timestamp0,
       CAST(count(*) AS BIGINT) AS number_of_records,
       CAST(greatest(0, {86400 // cadence} - count(*)) AS BIGINT) AS diff,
       avg(CASE WHEN NOT isnan(CAST({measure} AS DOUBLE)) THEN CAST({measure} AS DOUBLE) END) AS mean_target
FROM {table} GROUP BY 2, 3"""


ENTITY_DAILY_STATS_SQL = " UNION ALL ".join(
    _entity_stats_sql_for(f.table, f.name, f.key, f.measure, f.cadence_seconds) for f in FEEDS.values()
)


def feed_stats_range(spark: SparkSession, tables_dir: str, module: str | None = None,
                     start: int = FROM, end: int = TO) -> DataFrame:
    """A feed's daily statistics rows with ``start < timestamp0 < end``."""
    check_range(start, end)
    # A day that starts within the range may end up to a day after it.
    days = compute_feed_stats(spark, tables_dir, module and (module,), start, end + stats.DAY_SECONDS)
    return time_range(days, start, end, "timestamp0")


FEED_STATS_RANGE_SQL = f"SELECT * FROM ({FEED_STATS_SQL}) WHERE timestamp0 > {FROM} AND timestamp0 < {TO}"


def feed_stats_summary(spark: SparkSession, tables_dir: str, module: str | None = None,
                       start: int = FROM, end: int = TO) -> DataFrame:
    """Per feed over a range: readings received and missing, average daily mean (2 places)."""
    return stats.summarise_feed_stats(feed_stats_range(spark, tables_dir, module, start, end))


FEED_STATS_SUMMARY_SQL = f"""
SELECT module, CAST(sum(number_of_records) AS BIGINT) AS number_of_records, CAST(sum(diff) AS BIGINT) AS diff,
       floor(sum(coalesce(mean_target, 0)) / count(*) * 100 + 0.5) / 100 AS mean_target
FROM ({FEED_STATS_RANGE_SQL}) GROUP BY module
"""


def air_stats_summary(spark: SparkSession, tables_dir: str, start: int = FROM, end: int = TO) -> DataFrame:
    """Air readings received and missing over a range, with the band of the average daily PM2.5."""
    return stats.summarise_air_stats(feed_stats_range(spark, tables_dir, AIR.name, start, end))


AIR_STATS_SUMMARY_SQL = f"""
SELECT {q.band('m')} AS band, number_of_records, diff FROM (
  SELECT CAST(sum(number_of_records) AS BIGINT) AS number_of_records, CAST(sum(diff) AS BIGINT) AS diff,
         sum(coalesce(mean_target, 0)) / count(*) AS m
  FROM ({FEED_STATS_RANGE_SQL}) WHERE module = 'air' GROUP BY module)
"""


# --- model runs ----------------------------------------------------------------------------

def _model_runs(spark, tables_dir) -> DataFrame:
    df = read_table(spark, tables_dir, "model_runs")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in REGISTRY_SCHEMA.fields])


def model_runs_range(spark: SparkSession, tables_dir: str, target: str | None = None,
                     start: int = FROM, end: int = TO) -> DataFrame:
    """Registered runs of a target tag (all tags if none) with ``start < timestamp < end``."""
    df = time_range(_model_runs(spark, tables_dir), start, end)
    if target is not None:
        df = df.where(F.col("target") == F.lit(target))
    return df


MODEL_RUNS_RANGE_SQL = f'SELECT * FROM model_runs WHERE "timestamp" > {FROM} AND "timestamp" < {TO}'


def model_stats_summary(spark: SparkSession, tables_dir: str, target: str | None = None,
                        start: int = FROM, end: int = TO) -> DataFrame:
    """Per target tag over a range: mean training time, mean metric, model kind."""
    return stats.summarise_model_runs(model_runs_range(spark, tables_dir, target, start, end))


MODEL_STATS_SUMMARY_SQL = f"""
SELECT target,
       floor(sum(coalesce(learning_time, 0)) / count(*) * 100 + 0.5) / 100 AS learning_time,
       floor(sum(coalesce(stat, 0)) / count(*) * 100 + 0.5) / 100 AS stat,
       CASE WHEN target = 'pm25' THEN 'classifier' ELSE 'regressor' END AS kind
FROM ({MODEL_RUNS_RANGE_SQL}) GROUP BY target
"""


# --- forecast error ------------------------------------------------------------------------

MATCH_TOLERANCE_SECONDS = 600


def forecast_error(spark: SparkSession, tables_dir: str, tolerance: int = MATCH_TOLERANCE_SECONDS) -> DataFrame:
    """How far numeric forecasts were from what was then observed, per entity.

    A bike or queue forecast made at ``timestamp`` refers to ``timestamp`` +
    14,400 s; its actual value is the entity's latest non-null reading at most
    ``tolerance`` seconds before that time. Per source and entity: forecasts with
    a numeric value (copies count), forecasts with an actual value, and the mean
    absolute and root mean squared error over those (null when none matched).
    """
    from feedcast.operators.asof import asof_latest

    numeric = [BIKES, QUEUES]
    preds = _predictions(spark, tables_dir).where(F.col("source_name").isin([f.name for f in numeric]))
    preds = preds.select(
        "source_name", "individual",
        (F.col("timestamp") + F.lit(FORECAST_HORIZON_SECONDS)).alias("_t"),
        as_number(F.col("prediction")).alias("_v"),
    ).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    distinct = preds.groupBy("source_name", "individual", "_t", "_v").agg(F.count(F.lit(1)).alias("_copies"))
    readings = None
    for spec in numeric:
        r = read_table(spark, tables_dir, spec.table).select(
            F.lit(spec.name).alias("source_name"), F.col(spec.key).cast("string").alias("individual"),
            F.col("timestamp").alias("_rt"), F.col(spec.measure).cast("double").alias("_a"),
        ).where(F.col("_a").isNotNull())
        readings = r if readings is None else readings.unionByName(r)
    matched = asof_latest(distinct, readings, ["source_name", "individual"], "_t", "_rt", "_a", tolerance, "_actual")
    err = F.col("_v") - F.col("_actual")
    hit = F.col("_actual").isNotNull()
    n_hit = F.sum(F.when(hit, F.col("_copies")).otherwise(F.lit(0)))
    agg = matched.groupBy("source_name", "individual").agg(
        F.sum("_copies").cast("long").alias("forecasts"),
        n_hit.cast("long").alias("matched"),
        F.sum(F.when(hit, F.abs(err) * F.col("_copies"))).alias("_abs"),
        F.sum(F.when(hit, err * err * F.col("_copies"))).alias("_sq"),
    )
    return agg.select(
        "source_name", "individual", "forecasts", "matched",
        F.when(F.col("matched") > 0, F.col("_abs") / F.col("matched")).alias("mae"),
        F.when(F.col("matched") > 0, F.sqrt(F.col("_sq") / F.col("matched"))).alias("rmse"),
    )


FORECAST_ERROR_SQL = f"""
WITH p AS (SELECT source_name, individual, "timestamp" + {FORECAST_HORIZON_SECONDS} AS t,
                  TRY_CAST(trim(prediction) AS DOUBLE) AS v
           FROM predictions WHERE source_name IN ('bikes', 'queues')),
p2 AS (SELECT * FROM p WHERE v IS NOT NULL AND NOT isnan(v)),
r AS (SELECT DISTINCT 'bikes' AS source_name, CAST(station_id AS VARCHAR) AS individual, "timestamp" AS rt,
             CAST(num_bikes_available AS DOUBLE) AS a FROM bike_readings WHERE num_bikes_available IS NOT NULL
      UNION ALL
      SELECT DISTINCT 'queues', CAST(group_id AS VARCHAR), "timestamp", CAST(queue_length AS DOUBLE)
      FROM queue_readings WHERE queue_length IS NOT NULL),
m AS (SELECT p2.source_name, p2.individual, p2.v,
             CASE WHEN r.rt >= p2.t - {MATCH_TOLERANCE_SECONDS} THEN r.a END AS a
      FROM p2 ASOF LEFT JOIN r ON p2.source_name = r.source_name AND p2.individual = r.individual AND p2.t >= r.rt)
SELECT source_name, individual, CAST(count(*) AS BIGINT) AS forecasts, CAST(count(a) AS BIGINT) AS matched,
       avg(abs(v - a)) AS mae, sqrt(avg((v - a) * (v - a))) AS rmse
FROM m GROUP BY source_name, individual
"""


def band_forecast_accuracy(spark: SparkSession, tables_dir: str, tolerance: int = AIR.cadence_seconds) -> DataFrame:
    """How often air-band forecasts named the band then observed, per station.

    The actual band of a forecast made at ``timestamp`` is the band of the
    station's latest reading with a usable PM2.5 (not null, not NaN) at most
    ``tolerance`` seconds before ``timestamp`` + 14,400 s. Per station: band
    forecasts (copies count), forecasts with an actual band, hits, and
    accuracy = hits / matched (null when none matched).
    """
    from feedcast.operators.asof import asof_latest

    preds = _predictions(spark, tables_dir).where(
        (F.col("source_name") == F.lit(AIR.name)) & F.col("prediction").isNotNull())
    distinct = preds.groupBy(
        "individual", (F.col("timestamp") + F.lit(FORECAST_HORIZON_SECONDS)).alias("_t"), "prediction"
    ).agg(F.count(F.lit(1)).alias("_copies"))
    readings = read_table(spark, tables_dir, AIR.table).where(F.col("pm25").isNotNull() & ~F.isnan("pm25"))
    readings = readings.select(F.col("name").alias("individual"), F.col("timestamp").alias("_rt"),
                               pm25_band(F.col("pm25")).alias("_band"))
    matched = asof_latest(distinct, readings, ["individual"], "_t", "_rt", "_band", tolerance, "_actual")
    hit = F.col("_actual").isNotNull()
    agg = matched.groupBy("individual").agg(
        F.sum("_copies").cast("long").alias("forecasts"),
        F.sum(F.when(hit, F.col("_copies")).otherwise(F.lit(0))).cast("long").alias("matched"),
        F.sum(F.when(hit & (F.col("_actual") == F.col("prediction")), F.col("_copies")).otherwise(F.lit(0)))
        .cast("long").alias("hits"),
    )
    return agg.withColumn("accuracy", F.when(F.col("matched") > 0, F.col("hits") / F.col("matched")))


BAND_FORECAST_ACCURACY_SQL = f"""
WITH p AS (SELECT individual, "timestamp" + {FORECAST_HORIZON_SECONDS} AS t, prediction
           FROM predictions WHERE source_name = 'air' AND prediction IS NOT NULL),
r AS (SELECT DISTINCT name AS individual, "timestamp" AS rt, {q.band()} AS band
      FROM air_readings WHERE pm25 IS NOT NULL AND NOT isnan(pm25)),
m AS (SELECT p.individual, p.prediction, CASE WHEN r.rt >= p.t - 3600 THEN r.band END AS band
      FROM p ASOF LEFT JOIN r ON p.individual = r.individual AND p.t >= r.rt)
SELECT individual, CAST(count(*) AS BIGINT) AS forecasts, CAST(count(band) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE band = prediction) AS BIGINT) AS hits,
       CASE WHEN count(band) > 0 THEN (count(*) FILTER (WHERE band = prediction)) / count(band) END AS accuracy
FROM m GROUP BY individual
"""
