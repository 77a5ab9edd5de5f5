"""Judging models on days that they have not seen, and describing a new source of readings."""

import duckdb
import pytest
from pyspark.sql import functions as F
from feedcast.models import evaluation, registry
from feedcast.operators.training_sets import training_set
from feedcast.plans import onboarding
from feedcast.session import new_work_dir

EVENTS_SQL = """
WITH e AS (SELECT event_id, user_id, ts, event_type, value FROM read_parquet('{path}/events.parquet')
           WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND isfinite(value))
SELECT event_id, user_id, target FROM (
  SELECT *, lead(value, 4) OVER (PARTITION BY user_id ORDER BY ts, event_id, value, event_type) AS target FROM e)
WHERE target IS NOT NULL
"""


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_described_feed_trains_and_forecasts_from_any_format(spark, odd, fmt):
    folder = odd
    root = new_work_dir(spark, "events")
    if fmt == "json":
        folder = f"{root}/tables"
        spark.read.parquet(f"{odd}/events.parquet").write.option("ignoreNullFields", "false").json(f"{folder}/events")
    scored = onboarding.onboard_feed(spark, folder, fmt=fmt, model_root=f"{root}/models", registry_path=f"{root}/runs")
    rows = sorted(map(tuple, scored.select("event_id", "user_id", "target").collect()))
    assert rows == sorted(duckdb.sql(EVENTS_SQL.format(path=odd)).fetchall())
    low, high, mean = scored.agg(F.min("target"), F.max("target"), F.avg("target")).first()
    assert scored.where(~F.col("prediction").between(low, high)).isEmpty()
    assert evaluation.metric(scored, "regress") <= 1.02 * evaluation.metric(scored.withColumn("prediction", F.lit(mean)), "regress")
    run = registry.read_registry(spark, f"{root}/runs").first()
    assert (run.model_name, run.target) == ("rf_events", "value") and run.stat is not None
