"""Feature vectors, split reproducibility, saved-model scoring and statistics tables."""

from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from feedcast.models import split, training
from feedcast.operators.features import air_features
from feedcast.plans import modelling, reports
from feedcast.session import new_work_dir
from feedcast.sources.tables import read_table


def test_assembled_vectors_match_a_direct_computation(spark, sf001):
    data = modelling._bike_set(spark, sf001)
    rows = data.collect()
    got = {(r.station_id, r.timestamp, r.target): list(r.features)
           for r in modelling.assemble_features(spark, sf001).collect()}
    expected = {}
    cats, nums = modelling.BIKE_CATEGORIES, modelling.BIKE_NUMBERS
    index = {}
    for c in cats:
        freq = Counter(r[c] for r in rows if r[c] is not None)
        ordered = sorted(freq, key=lambda v: (-freq[v], v))
        index[c] = {v: i for i, v in enumerate(ordered)}
    n = len(rows)
    std = {}
    for c in nums:
        vals = [float(r[c]) for r in rows]
        mean = sum(vals) / n
        std[c] = (sum((v - mean) ** 2 for v in vals) / (n - 1)) ** 0.5 if n > 1 else 0.0
    for r in rows:
        vec = []
        for c in cats:
            block = [0.0] * len(index[c])
            block[index[c][r[c]]] = 1.0
            vec += block
        vec += [float(r[c]) / std[c] if std[c] else 0.0 for c in nums]
        expected[(r.station_id, r.timestamp, r.target)] = vec
    assert got.keys() == expected.keys()
    for key, vec in expected.items():
        assert got[key] == pytest.approx(vec, rel=1e-9)


def test_split_is_reproducible_and_independent_of_partitioning(spark, sf001):
    data = modelling._bike_set(spark, sf001)
    a = {(r.station_id, r.timestamp, r.split) for r in split.hash_split(data, 5).collect()}
    b = {(r.station_id, r.timestamp, r.split) for r in split.hash_split(data.repartition(7), 5).collect()}
    assert a == b
    n = len(a)
    share = sum(1 for x in a if x[2] == "test") / n
    assert abs(share - 0.3) <= 4 * (0.21 / n) ** 0.5


def test_saved_model_scores_like_the_fitted_one(spark, sf001):
    data = modelling._air_set(spark, sf001)
    trained = training.train(data, "classify", seed=3, feed_name="air")
    features = air_features(read_table(spark, sf001, "air_readings"))
    # A station and an hour never seen in training, made up for the test.
    complete = data.drop("target").first().asDict()
    extra = spark.createDataFrame([Row(**{**complete, "name": "Unseen station", "hour": "99"})], features.schema)
    features = features.unionByName(extra)
    before = training.score(trained.model, features).select("name", "timestamp", "prediction").collect()
    path = f"{new_work_dir(spark, 'test-save')}/air_model"
    training.save_model(trained.model, path)
    after = training.score(training.load_model(path), features).select("name", "timestamp", "prediction").collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    labels = {r.target for r in data.select("target").distinct().collect()}
    assert {r.prediction for r in after} <= labels
    assert any(r.name == "Unseen station" for r in after)


def test_time_cutoff_holds_out_the_latest_rows(spark, sf001):
    data = modelling._bike_set(spark, sf001)
    cutoff = 1711850000
    trained = training.train(data, "regress", holdout_from=cutoff, feed_name="bikes")
    held = trained.held_out.select("timestamp").collect()
    assert held and all(r.timestamp >= cutoff for r in held)
    assert len(held) == data.where(F.col("timestamp") >= cutoff).count()


def test_preview_of_each_feed_is_its_first_rows(spark, sf001):
    from feedcast.plans import preparation
    from feedcast.operators.features import air_features, queue_features

    for feed, build, order, n in [("air", air_features, ["name", "timestamp"], 200),
                                  ("queues", queue_features, ["group_id", "window_start"], 300)]:
        table = {"air": "air_readings", "queues": "queue_readings"}[feed]
        everything = sorted(build(read_table(spark, sf001, table)).collect(),
                            key=lambda r: tuple(r[c] for c in order))
        preview = preparation.ordered_preview(spark, sf001, feed=feed).orderBy("position").collect()
        assert [r.position for r in preview] == list(range(1, min(n, len(everything)) + 1))
        def plain(values):
            return tuple("nan" if isinstance(v, float) and v != v else v for v in values)

        assert [plain(tuple(r)[1:]) for r in preview] == [plain(r) for r in everything[:n]]


def test_training_service_runs_one_pass(spark, sf001):
    from feedcast.models.registry import read_registry
    from feedcast.streaming.service import run_training_service

    root = new_work_dir(spark, "test-service-pass")
    run_training_service(spark, sf001, f"{root}/runs", f"{root}/models", feeds=("air",), passes=1, now=1711929600)
    runs = read_registry(spark, f"{root}/runs").collect()
    assert [r.model_name for r in runs] == ["rf_air"]


def test_entity_counts_add_up_to_feed_counts(spark, sf001):
    per_entity = reports.entity_daily_stats(spark, sf001).groupBy("module", "timestamp0").agg(
        F.sum("number_of_records").alias("n"), F.count(F.lit(1)).alias("entities"))
    per_feed = reports.compute_feed_stats(spark, sf001)
    joined = per_feed.join(per_entity, ["module", "timestamp0"], "full_outer").collect()
    assert joined and all(r.number_of_records == r.n for r in joined)


def test_longer_vectors_are_dealt_to_more_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(modelling, "FEATURES_PER_TASK", 2_000)
    vectors = modelling.assemble_features(spark, sf0001).select(F.spark_partition_id().alias("task"), F.size("features").alias("numbers"))
    written = [r[1] for r in vectors.groupBy("task").agg(F.sum("numbers")).collect()]
    assert len(written) > spark.sparkContext.defaultParallelism and max(written) < 2 * 2_000
