"""Row positions inside ordered groups, computed without one task per group.

Look-ahead labels ("the value N readings later") and display thinning ("every
15th forecast") need the position of each row among the rows of its entity.
A plain ``row_number()`` over ``Window.partitionBy(entity)`` sorts each entity
in one task, so an entity holding a large share of the data becomes one giant
task. Here positions are built in three bounded steps instead:

1. identical rows (copies) are collapsed into one row with a copy count; the
   partial aggregate runs before the shuffle, so a large group of copies never
   reaches one task;
2. rows are numbered inside (entity, time bucket) windows -- with integer
   epoch seconds a bucket of B seconds holds at most B distinct instants;
3. each bucket's offset is a running sum over the per-bucket counts, a table
   whose size grows with the time span, not with the data.

A row's first position is its bucket offset plus the copies before it in the
bucket; the copies of one row take consecutive positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcast.operators.joins import null_safe_on

BUCKET_SECONDS = 3600
# Copies of one row are expanded in pieces of at most this many rows.
EXPAND_CHUNK = 100_000

_HELPERS = ("_copies", "_bucket", "_before", "_offset", "_start")


def ordered_positions(df: DataFrame, partition_cols, order_cols, seconds: Column,
                      bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Distinct rows of ``df`` with ``_copies`` and their first 0-based ``_start``.

    ``order_cols`` are column names or sort expressions; ``seconds`` is a
    non-decreasing function of the order that gives the bucket.
    """
    partition_cols = list(partition_cols)
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    distinct = distinct.withColumn("_bucket", F.floor(seconds / F.lit(bucket_seconds)))
    before = (
        Window.partitionBy(*partition_cols, "_bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = distinct.withColumn("_before", F.coalesce(F.sum("_copies").over(before), F.lit(0)))
    # Per (group, bucket) totals, combined map-side, then a running sum over buckets.
    counts = distinct.groupBy(*partition_cols, "_bucket").agg(F.sum("_copies").alias("_n"))
    earlier = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(c).alias(f"_o_{c}") for c in partition_cols],
        F.col("_bucket").alias("_o_bucket"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    pairs = [(c, f"_o_{c}") for c in partition_cols] + [("_bucket", "_o_bucket")]
    joined = numbered.join(offsets, null_safe_on(numbered, offsets, pairs), "inner")
    return joined.select(
        *df.columns, "_copies", (F.col("_offset") + F.col("_before")).cast("long").alias("_start")
    )


def explode_positions(positioned: DataFrame, out_col: str = "_pos") -> DataFrame:
    """One row per copy, with its position; expands in bounded pieces."""
    chunk = F.lit(EXPAND_CHUNK)
    pieces = positioned.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / chunk).cast("long")))
    )
    lo = F.col("_start") + F.col("_piece") * chunk
    hi = F.least(F.col("_start") + F.col("_copies"), lo + chunk) - 1
    rows = pieces.withColumn(out_col, F.explode(F.sequence(lo, hi)))
    return rows.drop("_piece", *[c for c in _HELPERS if c in rows.columns])


def _nullable_row_type(df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])


def lead_by_rows(df: DataFrame, partition_cols, order_cols, seconds: Column, value_col: str, n: int,
                 out_col: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the row ``n`` positions later in its group.

    Null when fewer than ``n`` rows follow. Copies count as separate rows.
    Equivalent to ``lead(value_col, n)`` over the group's ordering. Each row is
    emitted twice -- as itself at its position and as a look-ahead value at its
    position minus ``n`` -- and one exchange on (group, position) brings every
    row together with the value it needs. A pair holds at most two records.
    """
    partition_cols = list(partition_cols)
    rows = explode_positions(ordered_positions(df, partition_cols, order_cols, seconds, bucket_seconds))
    payload = F.struct(*[F.col(c) for c in df.columns])
    value_type = df.schema[value_col].dataType
    records = rows.select(
        *partition_cols,
        F.explode(
            F.array(
                F.struct(F.col("_pos").alias("_at"), payload.alias("_row"),
                         F.lit(None).cast(value_type).alias("_ahead")),
                F.struct((F.col("_pos") - F.lit(n)).alias("_at"), F.lit(None).cast(_nullable_row_type(df)).alias("_row"),
                         F.col(value_col).alias("_ahead")),
            )
        ).alias("_r"),
    ).where(F.col("_r._at") >= 0)
    keyed = records.select(*partition_cols, "_r.*")
    # A (group, position) pair holds the row and the value that lies n rows
    # later; a window over the pair needs no map-side sort, unlike an aggregate.
    pair = Window.partitionBy(*partition_cols, "_at")
    paired = keyed.withColumn(out_col, F.max("_ahead").over(pair))
    return paired.where(F.col("_row").isNotNull()).select("_row.*", out_col)


def every_nth(df: DataFrame, partition_cols, order_cols, seconds: Column, n,
              position_col: str = "position", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Rows at positions 0, n, 2n, ... of each group, with their position.

    ``n`` is a number or a column expression of the group columns (a step per group).
    """
    positioned = ordered_positions(df, partition_cols, order_cols, seconds, bucket_seconds)
    step = (n if isinstance(n, Column) else F.lit(n)).cast("long")
    start, copies = F.col("_start"), F.col("_copies")
    first = F.ceil(start / step).cast("long") * step
    last_pos = start + copies - 1
    kept = positioned.where(first <= last_pos)
    kept = kept.withColumn(position_col, F.explode(F.sequence(first, last_pos, step)))
    return kept.drop(*[c for c in _HELPERS if c in kept.columns])
