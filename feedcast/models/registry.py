"""The model registry: an append-only table with one row per training run.

Columns: model_name, timestamp (finish time), target (feed tag), learning_time
(seconds of fitting and evaluation), model_path, stat (accuracy for
classifiers, RMSE for regressors).
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcast.feeds import FEEDS

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("learning_time", T.DoubleType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("stat", T.DoubleType()),
    ]
)


# Appends to one registry folder from concurrent training threads are serialised.
_APPEND_LOCK = threading.Lock()


class NoUsableRun(LookupError):
    """Raised when a model name has no run with a usable metric."""


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def init_registry(rows: DataFrame, path: str) -> None:
    """Create a registry table at ``path`` holding ``rows`` (for example an export)."""
    rows.select(*[F.col(f.name).cast(f.dataType) for f in REGISTRY_SCHEMA.fields]).write.mode(
        "errorifexists"
    ).parquet(path)


def register_run(spark: SparkSession, path: str, model_name: str, target: str, finished_at: int,
                 learning_time: float, model_path: str, stat: float | None) -> DataFrame:
    """Append one run to the registry at ``path``; return the appended row.

    Call only after the model has been saved, so that a registered path always
    holds a model.
    """
    row = spark.createDataFrame(
        [(model_name, int(finished_at), target, float(learning_time), model_path,
          None if stat is None else float(stat))],
        REGISTRY_SCHEMA,
    )
    with _APPEND_LOCK:
        row.write.mode("append").parquet(path)
    return row


def best_runs(runs: DataFrame) -> DataFrame:
    """Per model name, the run with the best usable metric over all history.

    Highest metric for accuracy-scored names, lowest otherwise; ties go to the
    newest run, then to the smallest path. Runs with a null or NaN metric never
    win; copies of a run are one run. One aggregation, combined map-side.
    """
    usable = runs.where(F.col("stat").isNotNull() & ~F.isnan("stat"))
    # Accuracy is better when higher; all other metrics are RMSE.
    higher = F.col("model_name").isin([f.model_name for f in FEEDS.values() if f.best_mode == "max"])
    rank_key = F.struct(
        F.when(higher, -F.col("stat")).otherwise(F.col("stat")).alias("k"),
        (-F.col("timestamp")).alias("t"),
        F.col("model_path").alias("p"),
        F.col("timestamp").alias("ts"),
        F.col("stat").alias("s"),
    )
    best = usable.groupBy("model_name").agg(F.min(rank_key).alias("_b"))
    mode = F.when(higher, F.lit("max")).otherwise(F.lit("min"))
    return best.select(
        "model_name", mode.alias("mode"), F.col("_b.p").alias("model_path"),
        F.col("_b.ts").alias("timestamp"), F.col("_b.s").alias("stat"),
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """Per model name, the most recent run (ties: the largest path); metric ignored."""
    latest = runs.groupBy("model_name").agg(F.max(F.struct("timestamp", "model_path")).alias("_l"))
    return latest.select("model_name", F.col("_l.model_path").alias("model_path"), F.col("_l.timestamp").alias("timestamp"))


def registered_by(runs: DataFrame, instant: int | None) -> DataFrame:
    """The runs that had finished by an instant (epoch seconds; None: all)."""
    return runs if instant is None else runs.where(F.col("timestamp") <= F.lit(int(instant)))


def best_model_path(runs: DataFrame, model_name: str) -> str:
    """Path of the best run of one model name; raises :class:`NoUsableRun` if none."""
    rows = best_runs(runs.where(F.col("model_name") == F.lit(model_name))).select("model_path").take(1)
    if not rows:
        raise NoUsableRun(f"no registered run of {model_name!r} has a usable metric")
    return rows[0][0]
