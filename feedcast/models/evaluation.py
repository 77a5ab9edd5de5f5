"""Held-out metrics as one-row DataFrames (and their scalar values)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """rows, correct and accuracy = correct / rows (null for no rows)."""
    hit = F.when(F.col(prediction) == F.col(label), 1).otherwise(0)
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(hit).cast("long").alias("correct"))
    return agg.select("rows", F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
                      F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).alias("accuracy"))


def rmse(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """rows and the root mean squared error (null for no rows)."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def metric(df: DataFrame, task: str, prediction: str = "prediction", label: str = "target") -> float | None:
    """Accuracy of class labels or RMSE of numbers; None for no rows."""
    return accuracy(df, prediction, label).first()["accuracy"] if task == "classify" else rmse(df, prediction, label).first()["rmse"]


def is_better(task: str, one: float, other: float) -> bool:
    """Whether metric ``one`` beats ``other``: accuracy is better when higher, an error when lower."""
    return one > other if task == "classify" else one < other
