"""Model jobs: splits, feature encoding, label indexing, the registry,
training and the retraining service pass."""

from __future__ import annotations

import math
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcast.feeds import AIR, BIKES, DEFAULT_AS_OF, FEEDS, QUEUES, FeedSpec
from feedcast.models import encoding, registry, training
from feedcast.models.split import hash_split
from feedcast.operators import training_sets as sets
from feedcast.plans.preparation import AIR_TRAINING_SET_SQL, BIKE_TRAINING_SET_SQL
from feedcast.session import new_work_dir
from feedcast.sources.tables import is_folder, read_table, table_path

ONE_HOT_FIT_BEFORE = 1_711_843_200  # fit the hour categories on rows before 2024-03-31T00:00:00Z
FEATURES_PER_TASK = 1 << 25  # numbers that one task writes into assembled vectors
BIKE_CATEGORIES = ["station_id", "is_installed", "is_renting", "is_returning", "hour", "minute", "day_of_week"]
BIKE_NUMBERS = ["timestamp", "num_bikes_available", "mechanical", "ebike", "num_docks_available"]


def _bike_set(spark, tables_dir, now=DEFAULT_AS_OF) -> DataFrame:
    return sets.bike_training_set(read_table(spark, tables_dir, BIKES.table), now)


def _air_set(spark, tables_dir, now=DEFAULT_AS_OF) -> DataFrame:
    return sets.air_training_set(read_table(spark, tables_dir, AIR.table), now)


# --- splits and encodings ------------------------------------------------------------------

def train_test_split(spark: SparkSession, tables_dir: str, seed: int = training.DEFAULT_SEED,
                     train_share: float = 0.7) -> DataFrame:
    """Each bike training row assigned to 'train' or 'test' by a seeded hash of its values."""
    tagged = hash_split(_bike_set(spark, tables_dir), seed, train_share)
    return tagged.select("station_id", "timestamp", "target", "split")


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted index of every categorical value of the bike training set."""
    return encoding.category_frequencies(_bike_set(spark, tables_dir), BIKE_CATEGORIES).select(
        "column_name", "category", "frequency", "category_index")


INDEX_CATEGORIES_SQL = f"""
WITH t AS ({BIKE_TRAINING_SET_SQL}),
s AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS category FROM t" for c in BIKE_CATEGORIES)}),
f AS (SELECT column_name, category, count(*) AS frequency FROM s WHERE category IS NOT NULL GROUP BY ALL)
SELECT column_name, category, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, category) - 1 AS INTEGER)
         AS category_index
FROM f
"""


def one_hot_encode(spark: SparkSession, tables_dir: str, fit_before: int = ONE_HOT_FIT_BEFORE) -> DataFrame:
    """Hour of each bike training row as an index and indicator array, fitted on earlier rows."""
    data = _bike_set(spark, tables_dir)
    encoded = encoding.one_hot(data, "hour", data.where(F.col("timestamp") < F.lit(fit_before)))
    return encoded.select("station_id", "timestamp", "hour", "hour_index", "hour_vector")


ONE_HOT_ENCODE_SQL = f"""
WITH t AS ({BIKE_TRAINING_SET_SQL}),
f AS (SELECT hour, count(*) AS c FROM t WHERE "timestamp" < {ONE_HOT_FIT_BEFORE} GROUP BY hour),
r AS (SELECT hour, row_number() OVER (ORDER BY c DESC, hour) - 1 AS idx FROM f),
n AS (SELECT count(*) AS n FROM f)
SELECT t.station_id, t."timestamp", t.hour, CAST(coalesce(r.idx, n.n) AS INTEGER) AS hour_index,
       list_transform(range(n.n), lambda i: CASE WHEN i = coalesce(r.idx, n.n) THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)
         AS hour_vector
FROM t CROSS JOIN n LEFT JOIN r ON t.hour = r.hour
"""


def scale_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric bike features divided by their sample standard deviation, not centred."""
    scaled = encoding.scale(_bike_set(spark, tables_dir), BIKE_NUMBERS)
    return scaled.select("station_id", "timestamp", *[f"scaled_{c}" for c in BIKE_NUMBERS])


SCALE_NUMERICS_SQL = f"""
WITH t AS ({BIKE_TRAINING_SET_SQL}),
s AS (SELECT {', '.join(f'stddev_samp("{c}") AS s_{c}' for c in BIKE_NUMBERS)} FROM t)
SELECT station_id, "timestamp",
       {', '.join(f'CASE WHEN coalesce(s_{c}, 0) = 0 THEN 0.0 ELSE "{c}" / s_{c} END AS scaled_{c}' for c in BIKE_NUMBERS)}
FROM t CROSS JOIN s
"""


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature vector per bike training row: encoded categories then scaled numbers."""
    data = training.materialise(_bike_set(spark, tables_dir))
    model = encoding.fit_features(data)
    # Rows get longer with each station, so tasks are dealt numbers to write, not rows.
    width = model.transform(data).schema["features"].metadata["ml_attr"]["num_attrs"]
    tasks = max(math.ceil(data.count() * width / FEATURES_PER_TASK), spark.sparkContext.defaultParallelism)
    out = model.transform(data.repartition(tasks))
    return out.select("station_id", "timestamp", "target", vector_to_array("features").alias("features"))


def _assemble_features_sql() -> str:
    blocks, joins = [], []
    for i, c in enumerate(BIKE_CATEGORIES):
        blocks.append(
            f"list_transform(range((SELECT n FROM n WHERE column_name = '{c}')), "
            f"lambda i: CASE WHEN i = r{i}.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)"
        )
        joins.append(f"LEFT JOIN r AS r{i} ON r{i}.column_name = '{c}' AND r{i}.category = t.{c}")
    scaled = ", ".join(
        f'CASE WHEN coalesce(s_{c}, 0) = 0 THEN 0.0::DOUBLE ELSE "{c}" / s_{c} END' for c in BIKE_NUMBERS
    )
    stacked = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS category FROM t" for c in BIKE_CATEGORIES)
    stds = ", ".join(f'stddev_samp("{c}") AS s_{c}' for c in BIKE_NUMBERS)
    return f"""
WITH t AS ({BIKE_TRAINING_SET_SQL}),
s AS ({stacked}),
f AS (SELECT column_name, category, count(*) AS c FROM s WHERE category IS NOT NULL GROUP BY ALL),
r AS (SELECT column_name, category, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, category) - 1 AS idx
      FROM f),
n AS (SELECT column_name, count(*) AS n FROM f GROUP BY column_name),
sd AS (SELECT {stds} FROM t)
SELECT t.station_id, t."timestamp", t.target, {" || ".join(blocks)} || [{scaled}] AS features
FROM t CROSS JOIN sd {" ".join(joins)}
"""


ASSEMBLE_FEATURES_SQL = _assemble_features_sql()


def label_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class labels of the air training set, their index and the label each index decodes to."""
    data = _air_set(spark, tables_dir)
    indexer = StringIndexer(inputCol="target", outputCol="_idx").fit(data)
    freq = data.groupBy("target").agg(F.count(F.lit(1)).alias("frequency"))
    indexed = indexer.transform(freq)
    decoded = IndexToString(inputCol="_idx", outputCol="decoded", labels=indexer.labels).transform(indexed)
    return decoded.select("target", "frequency", F.col("_idx").cast("int").alias("label_index"), "decoded")


LABEL_ROUND_TRIP_SQL = f"""
WITH f AS (SELECT target, count(*) AS frequency FROM ({AIR_TRAINING_SET_SQL}) GROUP BY target)
SELECT target, frequency,
       CAST(row_number() OVER (ORDER BY frequency DESC, target) - 1 AS INTEGER) AS label_index, target AS decoded
FROM f
"""


# --- registry ------------------------------------------------------------------------------

def _runs(spark, tables_dir) -> DataFrame:
    df = read_table(spark, tables_dir, "model_runs")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in registry.REGISTRY_SCHEMA.fields])


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model name, the registered run with the best usable metric over all history."""
    return registry.best_runs(_runs(spark, tables_dir))


BEST_MODEL_SQL = """
WITH r AS (SELECT DISTINCT * FROM model_runs WHERE stat IS NOT NULL AND NOT isnan(stat)),
k AS (SELECT *, CASE WHEN model_name = 'rf_air' THEN 'max' ELSE 'min' END AS mode,
             row_number() OVER (PARTITION BY model_name
                                ORDER BY CASE WHEN model_name = 'rf_air' THEN -stat ELSE stat END,
                                         "timestamp" DESC, model_path) AS rn
      FROM r)
SELECT model_name, mode, model_path, "timestamp", stat FROM k WHERE rn = 1
"""


def latest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model name, the most recently registered run."""
    return registry.latest_runs(_runs(spark, tables_dir))


LATEST_MODEL_SQL = """
SELECT model_name, model_path, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY "timestamp" DESC, model_path DESC) AS rn
  FROM model_runs) WHERE rn = 1
"""


# --- training ------------------------------------------------------------------------------

def working_registry(spark: SparkSession, tables_dir: str, registry_path: str | None = None) -> str:
    """The registry to append to: ``registry_path``; else the folder ``model_runs``, on whatever storage; else a
    new working copy of the export ``model_runs.parquet`` under the checkpoint folder.

    An export may be one file or a folder of files. It is often read-only and others read it, so it is never written to."""
    if registry_path is not None:
        return registry_path
    stored = table_path(tables_dir, "model_runs")
    if not stored.endswith(".parquet") and is_folder(stored):
        return stored
    path = new_work_dir(spark, "model_runs")
    registry.init_registry(_runs(spark, tables_dir), path)
    return path


def _model_root(spark, model_root):
    return model_root or new_work_dir(spark, "models")


def train_band_classifier(spark: SparkSession, tables_dir: str, now: int = DEFAULT_AS_OF,
                          model_root: str | None = None, registry_path: str | None = None,
                          seed: int = training.DEFAULT_SEED) -> DataFrame:
    """Train, evaluate, save and register an air-band forest; return its held-out predictions."""
    trained, _ = training.train_and_register(
        spark, AIR, _air_set(spark, tables_dir, now), _model_root(spark, model_root),
        working_registry(spark, tables_dir, registry_path), seed=seed)
    return trained.held_out.select("name", "timestamp", "target", F.col("predictedLabel").alias("predicted_label"))


def train_level_regressor(spark: SparkSession, tables_dir: str, now: int = DEFAULT_AS_OF,
                          model_root: str | None = None, registry_path: str | None = None,
                          seed: int = training.DEFAULT_SEED) -> DataFrame:
    """Train, evaluate, save and register an available-bikes forest; return its held-out predictions."""
    trained, _ = training.train_and_register(
        spark, BIKES, _bike_set(spark, tables_dir, now), _model_root(spark, model_root),
        working_registry(spark, tables_dir, registry_path), seed=seed)
    return trained.held_out.select("station_id", "timestamp", "target", "prediction")


# The bike feed trained with a caller-supplied estimator registers under its own name.
CUSTOM_BIKES = replace(BIKES, model_name="gbt_bikes")


def train_custom_estimator(spark: SparkSession, tables_dir: str, estimator=None, now: int = DEFAULT_AS_OF,
                           model_root: str | None = None, registry_path: str | None = None,
                           seed: int = training.DEFAULT_SEED) -> DataFrame:
    """Train a caller-supplied regressor of available bikes in place of the forest
    (gradient-boosted trees by default), with the same features, split,
    evaluation, saving and registration; return its held-out predictions."""
    est = estimator if estimator is not None else GBTRegressor(
        labelCol=training.LABEL, featuresCol="features", maxIter=20, maxDepth=5, seed=seed)
    trained, _ = training.train_and_register(
        spark, CUSTOM_BIKES, _bike_set(spark, tables_dir, now), _model_root(spark, model_root),
        working_registry(spark, tables_dir, registry_path), estimator=est, seed=seed)
    return trained.held_out.select("station_id", "timestamp", "target", "prediction")


def _retrain(spark, tables_dir, spec: FeedSpec, now, model_root, registry_path, seed, fmt="parquet", options=None) -> DataFrame:
    now = int(time.time()) if now is None else now
    data = sets.training_set(spec, read_table(spark, tables_dir, spec.table, fmt, options), now)
    _, row = training.train_and_register(spark, spec, data, _model_root(spark, model_root),
                                         working_registry(spark, tables_dir, registry_path), seed=seed)
    return row


def retrain_air_model(spark: SparkSession, tables_dir: str, now: int | None = None,
                      model_root: str | None = None, registry_path: str | None = None,
                      seed: int = training.DEFAULT_SEED, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """One training pass for the air feed; returns the registered run."""
    return _retrain(spark, tables_dir, AIR, now, model_root, registry_path, seed, fmt, options)


def retrain_bike_model(spark: SparkSession, tables_dir: str, now: int | None = None,
                       model_root: str | None = None, registry_path: str | None = None,
                       seed: int = training.DEFAULT_SEED, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """One training pass for the bike feed; returns the registered run."""
    return _retrain(spark, tables_dir, BIKES, now, model_root, registry_path, seed, fmt, options)


def retrain_queue_model(spark: SparkSession, tables_dir: str, now: int | None = None,
                        model_root: str | None = None, registry_path: str | None = None,
                        seed: int = training.DEFAULT_SEED, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """One training pass for the queue feed on smoothed windows; returns the registered run."""
    return _retrain(spark, tables_dir, QUEUES, now, model_root, registry_path, seed, fmt, options)


def retrain_feeds(spark: SparkSession, tables_dir: str, feeds=tuple(FEEDS), now: int | None = None,
                  model_root: str | None = None, registry_path: str | None = None,
                  seed: int = training.DEFAULT_SEED, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """One pass of the training service: retrain each chosen feed and return the
    registered runs, one per feed.

    Training looks back from ``now`` (epoch seconds; the clock if not given).

    Feeds train concurrently (independent Spark jobs share the executors);
    registry appends are serialised. A feed that fails registers nothing and,
    after the other feeds finish, its error is raised.
    """
    root = _model_root(spark, model_root)
    reg = working_registry(spark, tables_dir, registry_path)
    chosen = [FEEDS[f] for f in feeds]
    with ThreadPoolExecutor(max_workers=max(1, len(chosen))) as pool:
        futures = [pool.submit(_retrain, spark, tables_dir, spec, now, root, reg, seed, fmt, options) for spec in chosen]
        results, errors = [], []
        for spec, fut in zip(chosen, futures):
            try:
                results.append(fut.result())
            except Exception as exc:
                errors.append((spec.name, exc))
    if errors:
        raise errors[0][1]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def score_saved_model(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Score prepared air readings with a saved band classifier; decoded labels."""
    from feedcast.models.training import load_model, score
    from feedcast.operators.features import air_features

    features = air_features(read_table(spark, tables_dir, AIR.table))
    scored = score(load_model(model_path), features)
    return scored.select("name", "timestamp", "prediction")
