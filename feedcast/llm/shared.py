"""Helpers of the corpus operators: work tables in shared storage and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcast.session import new_work_dir

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20
# A writer holds a row group in memory until it is full, and an executor runs several.
ROW_GROUP_BYTES = 32 << 20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.option("parquet.block.size", str(ROW_GROUP_BYTES)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcasting if it has few rows and its texts, binaries and arrays take few bytes.

    Beyond either bound the join is left to Spark, which shuffles both sides; the result is the same.
    """
    sizes = [F.octet_length(F.col(f"`{name}`")) if kind in ("string", "binary") else 8 * F.size(F.col(f"`{name}`"))
             for name, kind in df.dtypes if kind in ("string", "binary") or kind.startswith("array")]
    total = sum((F.coalesce(size, F.lit(0)) for size in sizes), F.lit(0)).cast("long")
    found = df.limit(max_rows + 1).agg(F.count("*").alias("rows"), F.sum(total).alias("bytes")).first()
    return F.broadcast(df) if found["rows"] <= max_rows and (found["bytes"] or 0) <= max_bytes else df


def text_volume(docs: DataFrame, text: str) -> int:
    """Bytes of text in a table; sizes the groups that later steps work on."""
    return docs.agg(F.sum(F.octet_length(text)).alias("bytes")).first()["bytes"] or 0


def row_key(doc_id: str, text: str) -> Column:
    """Identifies a row by id and text, for tables in which ids repeat or are null."""
    return F.xxhash64(F.col(doc_id).cast("string"), F.col(text))
