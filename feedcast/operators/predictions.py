"""The common prediction record shared by every feed's scoring job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREDICTION_COLUMNS = ("prediction", "individual", "source_name", "timestamp", "target_column", "model_path")
PREDICTION_SCHEMA = "prediction string, individual string, source_name string, timestamp long, target_column string, model_path string"
# The stored table has a folder for each feed and UTC date of observation, so that reports read only theirs.
PREDICTION_PARTITIONS = ("source_name", "event_date")


def prediction_record(scored: DataFrame, prediction: Column | str, key: str, source_name: str,
                      target_tag: str, model_path: str | Column, time_col: str = "timestamp") -> DataFrame:
    """Shape scored rows into (prediction, individual, source_name, timestamp,
    target_column, model_path). Predictions and keys become text, so class
    labels and numbers share one column; ``timestamp`` is the observation time."""
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    path = F.lit(model_path) if isinstance(model_path, str) else model_path
    return scored.select(
        pred.cast("string").alias("prediction"),
        F.col(key).cast("string").alias("individual"),
        F.lit(source_name).alias("source_name"),
        F.col(time_col).cast("long").alias("timestamp"),
        F.lit(target_tag).alias("target_column"),
        path.cast("string").alias("model_path"),
    )


def union_predictions(branches: list[DataFrame]) -> DataFrame:
    """All prediction records of all feeds; columns matched by name, nothing merged."""
    return reduce(DataFrame.unionByName, [b.select(*PREDICTION_COLUMNS) for b in branches])
