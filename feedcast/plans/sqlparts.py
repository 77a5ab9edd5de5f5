"""Shared fragments of the expected-result SQL (DuckDB dialect)."""

LOCAL = "(to_timestamp({t}) AT TIME ZONE 'Europe/Warsaw')"


def local(t: str = '"timestamp"') -> str:
    return LOCAL.format(t=t)


def calendar(t: str = '"timestamp"') -> str:
    lt = local(t)
    return (
        f"CAST(hour({lt}) AS VARCHAR) AS hour, "
        f"CAST(minute({lt}) AS VARCHAR) AS minute, "
        f"CAST(dayofweek({lt}) + 1 AS VARCHAR) AS day_of_week"
    )


def band(x: str = "pm25", null_band: str | None = None) -> str:
    head = f"WHEN {x} IS NULL THEN '{null_band}' " if null_band else ""
    return (
        f"CASE {head}WHEN {x} < 12 THEN 'Dobre' WHEN {x} <= 35 THEN 'Umiarkowane' "
        f"WHEN {x} <= 55 THEN 'Niezdrowe dla chorych' WHEN {x} <= 150 THEN 'Niezdrowe' "
        f"WHEN {x} <= 250 THEN 'Bardzo niezdrowe' ELSE 'Niebezpieczne' END"
    )


def instant(seconds: str) -> str:
    return f"make_timestamp(CAST({seconds} AS BIGINT) * 1000000)"


def forecast_time(t: str = '"timestamp"') -> str:
    return f"strftime(to_timestamp({t} + 14400) AT TIME ZONE 'Europe/Warsaw', '%Y/%m/%d %H:%M')"


AIR_FLOATS = ["co", "h", "lat", "long", "no2", "o3", "p", "pm10", "pm25", "so2", "t", "w"]


def complete(cols, floats=()) -> str:
    parts = [f"{c} IS NOT NULL" for c in cols] + [f"NOT isnan({c})" for c in floats]
    return " AND ".join(parts)


AIR_FEATURES = (
    "SELECT name, \"timestamp\", co, h, lat, long, no2, o3, p, pm10, pm25, so2, t, w, "
    f"CAST(hour({local()}) AS VARCHAR) AS hour, CAST(dayofweek({local()}) + 1 AS VARCHAR) AS day_of_week, "
    f"{band()} AS band FROM air_readings"
)

BIKE_FEATURE_COLS = ["station_id", '"timestamp"', "num_bikes_available", "mechanical", "ebike",
                     "num_docks_available", "is_installed", "is_renting", "is_returning", "hour",
                     "minute", "day_of_week"]

BIKE_FEATURES = (
    "SELECT * FROM (SELECT CAST(station_id AS VARCHAR) AS station_id, \"timestamp\", num_bikes_available, "
    "mechanical, ebike, num_docks_available, is_installed, is_renting, is_returning, "
    f"{calendar()} FROM bike_readings{{where}}) WHERE {complete(BIKE_FEATURE_COLS)}"
)


def queue_features(where: str = "") -> str:
    """Sliding 5-minute windows every minute, earliest reading's columns, complete rows."""
    cols = ["group_id", "window_start", "window_end", "queue_length", '"timestamp"', "open_counters",
            "group_name", "group_letter", "hour", "minute", "day_of_week", "first_queue_length"]
    return f"""
WITH r AS (SELECT * FROM queue_readings{where}),
w AS (SELECT group_id, CAST(floor("timestamp" / 60) AS BIGINT) * 60 - k * 60 AS ws, queue_length, "timestamp"
      FROM r, range(0, 5) AS o(k)),
a AS (SELECT group_id, ws, avg(queue_length) AS ql, min("timestamp") AS first_ts FROM w GROUP BY group_id, ws),
e AS (SELECT DISTINCT group_id, "timestamp", queue_length, open_counters, group_name, group_letter, {calendar()} FROM r),
s AS (SELECT a.group_id, {instant('a.ws')} AS window_start, {instant('a.ws + 300')} AS window_end,
             a.ql AS queue_length, e."timestamp", e.open_counters, e.group_name, e.group_letter,
             e.hour, e.minute, e.day_of_week, e.queue_length AS first_queue_length
      FROM a JOIN e ON a.group_id = e.group_id AND a.first_ts = e."timestamp")
SELECT * FROM s WHERE {complete(cols, ["queue_length"])}"""
