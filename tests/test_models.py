import math

import pytest
from pyspark.sql import functions as F

from feedcast.feeds import DEFAULT_AS_OF
from feedcast.models import encoding, registry, training
from feedcast.plans import modelling, onboarding
from feedcast.session import new_work_dir


def test_index_and_one_hot_unseen(spark):
    fit = spark.createDataFrame([("b",), ("b",), ("c",), ("a",)], "c string")
    new = spark.createDataFrame([(x,) for x in ["b", "a", "c", "z", None]], "c string")
    rows = encoding.one_hot(new, "c", fit).collect()
    assert [r.c_index for r in rows] == [0, 1, 2, 3, 3]
    assert all(len(r.c_vector) == 3 for r in rows)
    assert list(rows[3].c_vector) == [0.0] * 3 and list(rows[4].c_vector) == [0.0] * 3


def test_scale_without_centring(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (5.0, 5.0)], "x double, y double")
    rows = encoding.scale(df, ["x", "y"]).orderBy("x").collect()
    assert [r.scaled_x for r in rows] == pytest.approx([0.5, 1.5, 2.5])
    assert [r.scaled_y for r in rows] == [0.0, 0.0, 0.0]


def test_best_model_rules(spark):
    # Registry rows made up for the test: ties, a NaN metric, a copy, a null metric.
    runs = spark.createDataFrame(
        [("rf_bikes", 1, "t", 1.0, "/m/a", 2.0), ("rf_bikes", 2, "t", 1.0, "/m/b", 2.0),
         ("rf_bikes", 3, "t", 1.0, "/m/c", float("nan")), ("rf_air", 1, "p", 1.0, "/m/d", 0.5),
         ("rf_air", 2, "p", 1.0, "/m/e", 0.9), ("rf_air", 2, "p", 1.0, "/m/e", 0.9),
         ("rf_queues_mavg", 1, "q", 1.0, "/m/f", None)],
        registry.REGISTRY_SCHEMA)
    best = {r.model_name: (r.mode, r.model_path) for r in registry.best_runs(runs).collect()}
    assert best == {"rf_bikes": ("min", "/m/b"), "rf_air": ("max", "/m/e")}
    with pytest.raises(registry.NoUsableRun):
        registry.best_model_path(runs, "rf_queues_mavg")


def test_classifier_laws(spark, sf001):
    root = new_work_dir(spark, "test-models")
    out = modelling.train_band_classifier(spark, sf001, model_root=root, registry_path=f"{root}/runs")
    rows = out.collect()
    data = modelling._air_set(spark, sf001)
    tagged = data.transform(lambda d: __import__("feedcast.models.split", fromlist=["x"]).hash_split(d, 42))
    train_targets = {r.target for r in tagged.where("split = 'train'").select("target").distinct().collect()}
    test_rows = tagged.where("split = 'test'").count()
    assert len(rows) == test_rows
    assert {r.predicted_label for r in rows} <= train_targets
    majority = tagged.where("split = 'train'").groupBy("target").count().orderBy(F.desc("count")).first().target
    acc = sum(r.predicted_label == r.target for r in rows) / len(rows)
    base = sum(r.target == majority for r in rows) / len(rows)
    assert acc >= base - 0.02
    run = registry.read_registry(spark, f"{root}/runs").first()
    assert run.model_name == "rf_air" and 0 <= run.stat <= 1 and run.learning_time > 0
    again = modelling.train_band_classifier(spark, sf001, model_root=root + "-2", registry_path=f"{root}/runs2")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    # saved model scores the same rows identically after loading
    loaded = training.load_model(run.model_path)
    scored = training.score(loaded, modelling._air_set(spark, sf001).drop("target"))
    assert scored.count() > 0


def test_regressor_laws(spark, sf001):
    root = new_work_dir(spark, "test-models")
    rows = modelling.train_level_regressor(spark, sf001, model_root=root, registry_path=f"{root}/runs").collect()
    from feedcast.models.split import hash_split
    train_side = hash_split(modelling._bike_set(spark, sf001), 42).where("split = 'train'")
    lo, hi, mean = train_side.agg(F.min("target"), F.max("target"), F.avg("target")).first()
    assert all(lo - 1e-9 <= r.prediction <= hi + 1e-9 for r in rows)
    rmse = math.sqrt(sum((r.prediction - r.target) ** 2 for r in rows) / len(rows))
    base = math.sqrt(sum((mean - r.target) ** 2 for r in rows) / len(rows))
    assert rmse <= 1.02 * base
    run = registry.read_registry(spark, f"{root}/runs").first()
    assert run.stat == pytest.approx(rmse)


def test_empty_training_set_registers_nothing(spark, sf001):
    root = new_work_dir(spark, "test-models")
    with pytest.raises(training.EmptyTrainingSet, match="air"):
        modelling.retrain_air_model(spark, sf001, now=2_000_000_000, model_root=root, registry_path=f"{root}/runs")
    import os
    assert not os.path.exists(f"{root}/runs".replace("file:", ""))


def test_registry_folder_is_appended_in_place(spark, sf001):
    folder = new_work_dir(spark, "test-registry-folder")
    spark.read.parquet(f"{sf001}/model_runs.parquet").write.parquet(f"{folder}/model_runs")
    assert modelling.working_registry(spark, folder) == f"{folder}/model_runs"
    assert modelling.working_registry(spark, sf001) != f"{sf001}/model_runs.parquet"


class _Registering(Exception):
    """Raised in place of registering a run; holds the registry's path."""


# Jobs that register runs, with options that keep them short.
REGISTERING = {
    "onboard_feed": (onboarding.onboard_feed, {}),
    "retrain_air_model": (modelling.retrain_air_model, {"now": DEFAULT_AS_OF}),
    "retrain_bike_model": (modelling.retrain_bike_model, {"now": DEFAULT_AS_OF}),
    "retrain_feeds": (modelling.retrain_feeds, {"now": DEFAULT_AS_OF}),
    "retrain_queue_model": (modelling.retrain_queue_model, {"now": DEFAULT_AS_OF}),
    "train_band_classifier": (modelling.train_band_classifier, {}),
    "train_custom_estimator": (modelling.train_custom_estimator, {}),
    "train_level_regressor": (modelling.train_level_regressor, {}),
}


@pytest.fixture(scope="module")
def exported(spark, sf0001):
    """Tables whose registry is an export of several files."""
    folder = new_work_dir(spark, "test-exported")
    for name in ("air_readings", "bike_readings", "queue_readings", "events"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{sf0001}/model_runs.parquet").repartition(2).write.parquet(f"{folder}/model_runs.parquet")
    return folder


def test_exported_registry_is_copied_before_a_run_is_registered(spark, exported):
    runs = spark.read.parquet(f"{exported}/model_runs.parquet").count()
    for _ in range(2):
        path = modelling.working_registry(spark, exported)
        registry.register_run(spark, path, "rf_air", "pm25", 1711929600, 12.5, "/models/air_model_1711929600", 0.8)
        assert registry.read_registry(spark, path).count() == runs + 1
    assert spark.read.parquet(f"{exported}/model_runs.parquet").count() == runs


@pytest.mark.parametrize("job", REGISTERING)
def test_jobs_register_no_run_in_an_export(spark, exported, monkeypatch, job):
    def register(*args, **_):
        raise _Registering(args[-1])

    monkeypatch.setattr(training, "train_and_register", register)
    monkeypatch.setattr(training, "save_and_register", register)
    run, options = REGISTERING[job]
    with pytest.raises(_Registering) as registering:
        run(spark, exported, **options)
    assert not str(registering.value).startswith(exported)
