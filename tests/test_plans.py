"""Physical plan properties: pushed filters, broadcast dimensions, no Python
evaluation, and results that do not depend on partitioning."""

import pytest

from feedcast.operators import training_sets
from feedcast.plans import messages, modelling, preparation, reports
from feedcast.sources.tables import read_table

JOBS = [preparation.lookback_filter, preparation.air_training_set, preparation.bike_training_set,
        preparation.queue_training_set, preparation.sliding_average, messages.decode_bike_messages,
        reports.every_nth_forecast, reports.bike_forecast_report, reports.feed_stats_summary,
        reports.forecast_error, reports.station_name_lookup, modelling.best_model, modelling.index_categories]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_time_bounds_reach_the_scan(spark, sf001):
    plan = _plan(preparation.bike_training_set(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp,1711238400)]" in plan
    plan = _plan(reports.air_history(spark, sf001))
    assert "GreaterThan(timestamp,1710460800), LessThan(timestamp,1711670400)" in plan


def test_projection_reaches_the_scan(spark, sf001):
    plan = _plan(reports.bike_history(spark, sf001))
    assert "ReadSchema: struct<station_id:bigint,timestamp:bigint,mechanical:int,ebike:int>" in plan


def test_small_dimensions_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(reports.station_name_lookup(spark, sf001))
    assert "BroadcastHashJoin" in _plan(reports.office_counter_lookup(spark, sf001))


def test_large_dimension_is_not_forced_to_broadcast(spark):

    from feedcast.operators.joins import sized_broadcast

    big = spark.range(10).withColumnRenamed("id", "k")
    assert sized_broadcast(big, max_rows=5) is big
    hinted = sized_broadcast(big, max_rows=50)
    assert hinted is not big
    assert "BroadcastHashJoin" in _plan(spark.range(3).withColumnRenamed("id", "k").join(hinted, "k"))


def test_training_sets_do_not_depend_on_partitioning(spark, sf001):
    readings = read_table(spark, sf001, "queue_readings")
    a = training_sets.queue_training_set(readings, 1711929600)
    b = training_sets.queue_training_set(readings.repartition(13, "timestamp"), 1711929600)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
