"""Column drops and the removal of incomplete rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_columns(df: DataFrame, names) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def drop_incomplete_rows(df: DataFrame, subset=None) -> DataFrame:
    """Drop a row if any column (or any column of ``subset``) is null or NaN.

    Text is not inspected: an empty string counts as present.
    """
    return df.na.drop(how="any", subset=subset)
