import datetime as dt
import json

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from feedcast.feeds import BIKES, QUEUES
from feedcast.functions.bands import pm25_band
from feedcast.functions.calendar import calendar_features
from feedcast.functions.decode import decode_messages, typed
from feedcast.functions.display import as_number, default_report_range, forecast_time, round_half_up
from feedcast.plans import reports


def test_band_bounds(spark):
    values = [11.99, 12.0, 35.0, 55.0, 150.0, 250.0, 250.01, -1.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "pm25 float")
    got = [r.band for r in df.select(pm25_band(F.col("pm25")).alias("band")).collect()]
    assert got == ["Dobre", "Umiarkowane", "Umiarkowane", "Niezdrowe dla chorych", "Niezdrowe",
                   "Bardzo niezdrowe", "Niebezpieczne", "Dobre", "Niebezpieczne", "Niebezpieczne"]
    reported = df.select(pm25_band(F.col("pm25"), null_band="Dobre").alias("b")).collect()
    assert reported[8].b == "Dobre" and reported[9].b == "Niebezpieczne"


def test_calendar_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1711843200,), (1699164000,)], "timestamp bigint")
        rows = calendar_features(df).select("hour", "day_of_week").collect()
        got_times = df.select(forecast_time(F.col("timestamp")).alias("f")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in rows] == [("1", "1"), ("7", "1")]
    assert [r.f for r in got_times] == ["2024/03/31 06:00", "2023/11/05 11:00"]


def test_calendar_in_local_time(spark):
    instants = {1606946341: ("22", "59", "4"), 0: ("1", "0", "5"), -1: ("0", "59", "5"), 9 * 10**18: (None, None, None), None: (None, None, None)}
    df = spark.createDataFrame([(t,) for t in instants], "timestamp bigint")
    got = {r.timestamp: (r.hour, r.minute, r.day_of_week) for r in calendar_features(df).collect()}
    assert got == instants


def test_numbers_in_text(spark):
    cases = {"12.9999999999": (12, 13.0), "-0.9": (0, -0.9), "1.29e1": (12, 12.9), " 7 ": (7, 7.0), ".5": (0, 0.5),
             "5d": (None, None), "0x1p3": (None, None), "NaN": (None, None), "-": (None, None), "99999999999": (None, 99999999999.0)}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    rows = df.select("t", typed(F.col("t"), "int").alias("i"), as_number(F.col("t")).alias("n")).collect()
    assert {r.t: (r.i, None if r.n is None else round(r.n, 9)) for r in rows} == cases


def test_malformed_json_gives_nulls(spark):
    # Made-up message values; only the first two are one JSON object.
    good = '{"idGrupy": 5, "timestamp": 6}'
    values = [good, f' {good[:-1]}, "nazwaGrupy": "a]b"}} ', good.replace('"', "'"), f"{good} trailing", good * 2, f"{good}] x", f"{good}]", "", "[1]", "5", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset int, value string")
    rows = decode_messages(df, QUEUES, keep=("offset",)).where("group_id IS NOT NULL OR timestamp IS NOT NULL").collect()
    assert sorted(r.offset for r in rows) == [0, 1]


def test_forecast_time_follows_daylight_saving(spark):
    df = spark.createDataFrame([(1711828800,), (1711843200,)], "timestamp bigint")
    got = [r.f for r in df.select(forecast_time(F.col("timestamp")).alias("f")).collect()]
    assert got == ["2024/03/31 01:00", "2024/03/31 06:00"]


def test_round_half_up(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (1.005,), (None,)], "x double")
    rows = df.select(round_half_up(F.col("x")).alias("r0"), round_half_up(F.col("x"), 2).alias("r2")).collect()
    assert [r.r0 for r in rows] == [3, -2, 1, None]
    assert rows[0].r2 == 2.5 and rows[3].r2 is None


def test_default_report_range():
    assert default_report_range(dt.date(2024, 3, 31)) == (1711234800, 1711753200)


def test_range_rejects_reversed_bounds(spark, sf0001):
    with pytest.raises(ValueError):
        reports.default_report_range(spark, sf0001, start=10, end=5)


def _messages(spark, topic, values):
    rows = [Row(key=None, value=None if v is None else v.encode(), topic=topic, partition=0, offset=i,
                timestamp=dt.datetime(2024, 3, 1), timestampType=0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")


def test_decode_tolerates_bad_values(spark):
    # Messages made up for the test: malformed, wrong-case field, "-", a fraction, a 64-bit id.
    values = [
        '{"station_id": "3000000000", "timestamp": 1711324800, "num_bikes_available": "12.7", "mechanical": "-"}',
        '{"Station_id": 5, "timestamp": "1711324800"}',
        '{"station_id": 7, "timestamp": 17113',
        None,
        '[1, 2]',
        '{"station_id": null, "timestamp": 1.5e3, "is_installed": " 1"}',
    ]
    out = decode_messages(_messages(spark, "feed.bikes", values), BIKES).orderBy("offset").collect()
    assert out[0].station_id == 3000000000 and out[0].num_bikes_available == 12 and out[0].mechanical is None
    assert out[1].station_id is None and out[1].timestamp == 1711324800
    assert all(v is None for v in out[2][2:]) and all(v is None for v in out[3][2:])
    assert all(v is None for v in out[4][2:])
    assert out[5].station_id is None and out[5].timestamp == 1500 and out[5].is_installed == " 1"


def test_decode_queue_names(spark):
    # Message made up for the test.
    values = ['{"idGrupy": "10", "timestamp": 1711363455, "liczbaKlwKolejce": 31, "nazwaGrupy": "B  ", "lp": 870}']
    row = decode_messages(_messages(spark, "feed.queues", values), QUEUES).first()
    assert (row.group_id, row.queue_length, row.group_name, row.ordinal) == (10, 31, "B  ", "870")


def test_json_export_keeps_nulls(spark, odd):
    rows = reports.json_record_export(spark, odd).collect()
    table = spark.read.parquet(f"{odd}/predictions.parquet").collect()
    parsed = sorted((json.dumps(json.loads(r.json), sort_keys=True) for r in rows))
    expected = sorted(json.dumps(r.asDict(), sort_keys=True) for r in table)
    assert parsed == expected
    assert any(json.loads(r.json)["prediction"] is None for r in rows) == any(r.prediction is None for r in table)
