"""Training, saving, registering and scoring models.

A classifier indexes the class labels on the whole training set before the
split, so that every class has an index, and decodes predicted indexes back to
label text (``predictedLabel``). Regressors predict the numeric label. The
estimator is a random forest by default (10 trees for classes, 20 trees of
depth 5 for numbers); any ``pyspark.ml`` estimator that reads ``features`` and
``indexedTarget`` (classes) or ``target`` (numbers) can replace it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcast.feeds import FeedSpec
from feedcast.models import evaluation
from feedcast.models.encoding import feature_roles, feature_stages
from feedcast.models.forest import Forest
from feedcast.models.registry import register_run
from feedcast.models.split import hash_split, time_split
from feedcast.session import checkpoint_root

LABEL = "target"
INDEXED_LABEL = "indexedTarget"
DEFAULT_SEED = 42


class EmptyTrainingSet(ValueError):
    """Raised when a feed's training set (or its training side) has no rows."""


@dataclass
class TrainedModel:
    model: PipelineModel
    task: str
    metric: float | None
    learning_time: float
    held_out: DataFrame  # scored held-out rows


def default_estimator(task: str, seed: int):
    if task == "classify":
        return Forest(INDEXED_LABEL, classes=True, trees=10, seed=seed)
    return Forest(LABEL, classes=False, trees=20, depth=5, seed=seed)


def materialise(df: DataFrame) -> DataFrame:
    """Cut the lineage of the training input with a reliable checkpoint.

    Fitting makes many passes over the data; a checkpoint in the shared folder
    means neither later passes nor a lost executor recompute the shuffles that
    built the training set.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fit(data: DataFrame, task: str, estimator=None, seed: int = DEFAULT_SEED, exclude=(),
        labels_from: DataFrame | None = None) -> PipelineModel:
    """Fit the feature encoding and an estimator on all rows of ``data``.

    Class labels are indexed on ``labels_from`` (default: ``data``).
    """
    stages, label_indexer = [], None
    if task == "classify":
        label_indexer = StringIndexer(inputCol=LABEL, outputCol=INDEXED_LABEL, handleInvalid="keep").fit(
            data if labels_from is None else labels_from)
        stages.append(label_indexer)
    stages += feature_stages(*feature_roles(data, LABEL, exclude))
    stages.append(estimator if estimator is not None else default_estimator(task, seed))
    if label_indexer is not None:
        stages.append(IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=label_indexer.labels))
    return Pipeline(stages=stages).fit(data)


def train(data: DataFrame, task: str, estimator=None, seed: int = DEFAULT_SEED, train_share: float = 0.7,
          exclude=(), feed_name: str = "data", holdout_from: int | None = None) -> TrainedModel:
    """Fit features and an estimator on the training side of a split and
    evaluate on the held-out side (accuracy for classes, RMSE for numbers).

    The split is a seeded hash of row values, or, with ``holdout_from``, a time
    cutoff: rows at or after it are held out.
    """
    if task not in ("classify", "regress"):
        raise ValueError(f"unknown task {task!r}")
    if holdout_from is None:
        tagged = hash_split(data, seed, train_share, col="_split")
    else:
        tagged = time_split(data, holdout_from, col="_split")
    tagged = materialise(tagged)
    t0 = time.time()
    train_side = tagged.where(F.col("_split") == "train").drop("_split")
    test_side = tagged.where(F.col("_split") == "test").drop("_split")
    if train_side.isEmpty():
        raise EmptyTrainingSet(f"the {feed_name} training set has no rows to train on")

    model = fit(train_side, task, estimator, seed, exclude, labels_from=tagged.drop("_split"))

    held_out = model.transform(test_side)
    if task == "classify":
        metric_row = evaluation.accuracy(held_out, "prediction", INDEXED_LABEL).first()
        metric = metric_row["accuracy"]
    else:
        metric_row = evaluation.rmse(held_out, "prediction", LABEL).first()
        metric = metric_row["rmse"]
    return TrainedModel(model, task, metric, time.time() - t0, held_out)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline to a new folder (an existing version is never overwritten)."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Forecasts of a fitted pipeline in ``prediction``: label text from classifiers, else numbers."""
    scored = model.transform(features)
    last = model.stages[-1]
    if not isinstance(last, IndexToString):
        return scored
    return scored.drop("prediction").withColumnRenamed(last.getOutputCol(), "prediction")


def train_and_register(spark: SparkSession, spec: FeedSpec, data: DataFrame, model_root: str, registry_path: str,
                       estimator=None, seed: int = DEFAULT_SEED) -> tuple[TrainedModel, DataFrame]:
    """Train on a feed's training set, save a new model version and register the run.

    The model goes to ``<model_root>/<prefix>_<finish epoch seconds>``; the
    registry row is appended only after the save succeeded.
    """
    trained = train(data, spec.task, estimator=estimator, seed=seed, feed_name=spec.name, exclude=spec.carried)
    return trained, save_and_register(spark, spec, trained.model, trained.learning_time, trained.metric, model_root, registry_path)


def save_and_register(spark: SparkSession, spec: FeedSpec, model: PipelineModel, learning_time: float, metric: float | None,
                      model_root: str, registry_path: str) -> DataFrame:
    """Save a model as a new version folder and append its run to the registry; return the run."""
    finished = int(time.time())
    path = f"{model_root.rstrip('/')}/{spec.model_prefix}_{finished}"
    save_model(model, path)
    return register_run(spark, registry_path, spec.model_name, spec.target_tag, finished, learning_time, path, metric)
