"""Whitening of embedding vectors: projections on their main directions, scaled to variance one.

Entries are put on a grid of whole numbers, so that sums over any number of rows are exact. Each task
reduces its centred rows to a small triangular matrix by QR, block after block; the matrices of many tasks are reduced in
the same way until one is left. Its singular vectors are the main directions of all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcast.llm.shared import stored
from feedcast.llm.singular import EPS, right_singular_vectors

STEPS_PER_UNIT = 1024
OFFSET = 100_000
ROWS_AT_ONCE = 4096
JOINED_MATRICES = 32


@dataclass
class Whitening:
    """What ``whiten`` needs: rows fitted, sums of their grid values, directions as columns, their variances and the whole variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float


def is_finite_vector(embedding: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(embedding, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))), F.lit(False))


def _grid(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    return np.floor(STEPS_PER_UNIT * values).astype(np.int64) + OFFSET


def _summer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: sums of the grid values at each place, by vector length."""
    found: dict[int, list] = {}
    for batch in batches:
        lengths = batch.column("embedding").value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            chosen = batch.column("embedding").filter(pa.array(lengths == length))
            total = found.setdefault(length, [0, np.zeros(length, np.int64)])
            total[0] += len(chosen)
            if length:
                total[1] += _grid(chosen).sum(axis=0)
    for length, (n, sums) in found.items():
        yield pa.RecordBatch.from_pydict({"length": np.full(length + 1, length), "place": np.arange(-1, length), "total": np.r_[n, sums]})


def _centred(grid: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * grid - sums) / n


def _reduced(blocks: Iterator[np.ndarray], size: int) -> Iterator[pa.RecordBatch]:
    """The triangular matrix whose square is that of all rows together."""
    left = np.zeros((0, size))
    for block in blocks:
        left = np.linalg.qr(np.vstack([left, block]), mode="r")
    if len(left):
        yield pa.RecordBatch.from_pydict({"rows": [left.tobytes()]})


def _row_reducer(n: int, sums: np.ndarray):
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _reduced((_centred(_grid(batch.column("embedding").slice(low, ROWS_AT_ONCE)), n, sums)
                             for batch in batches for low in range(0, len(batch), ROWS_AT_ONCE)), len(sums))

    return reduce


def _matrix_reducer(size: int):
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _reduced((np.frombuffer(rows.as_py()).reshape(-1, size) for batch in batches for rows in batch.column("rows")), size)

    return reduce


def fit_whitening(vectors: DataFrame, components: int = 8, embedding: str = "embedding") -> Whitening | None:
    """Find the main directions of all finite vectors of the most common length (of several, the longest).

    None if no vector is left.
    """
    rows = vectors.select(F.col(embedding).alias("embedding")).where(is_finite_vector(F.col("embedding")) & (F.size("embedding") > 0))
    totals = rows.mapInArrow(_summer, "length long, place long, total long").groupBy("length", "place").agg(F.sum("total").alias("total"))
    totals = stored(totals, "vector-sums")
    most = totals.where("place = -1").orderBy(F.desc("total"), F.desc("length")).first()
    if most is None:
        return None
    size, n = most["length"], most["total"]
    sums = np.array([r["total"] for r in totals.where((F.col("length") == size) & (F.col("place") >= 0)).orderBy("place").collect()])
    matrices = stored(rows.where(F.size("embedding") == size).mapInArrow(_row_reducer(n, sums), "rows binary"), "triangles")
    left = matrices.count()
    while left > 1:
        left = -(-left // JOINED_MATRICES)
        # Any deal does; a place in the file order keeps the groups even.
        group = F.pmod(F.xxhash64("rows"), F.lit(left))
        matrices = stored(matrices.repartition(left, group).mapInArrow(_matrix_reducer(size), "rows binary"), "triangles")
        left = min(left, matrices.count())
    triangle = np.zeros((size, size))
    rows_left = np.frombuffer(matrices.first()["rows"]).reshape(-1, size)
    triangle[: len(rows_left)] = rows_left
    values, directions = right_singular_vectors(triangle)
    return Whitening(n, sums, directions[:, :components], values[:components] / n, float(values.sum()) / n)


def _whitener(fitted: Whitening):
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has_spread = fitted.variances > len(fitted.sums) * EPS * fitted.total
        scaled = np.where(has_spread, fitted.directions / np.sqrt(np.where(has_spread, fitted.variances, 1)), np.nan)
        for batch in batches:
            for low in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                grid = _grid(part.column("embedding"))
                white = _centred(grid, fitted.n, fitted.sums) @ scaled
                off = fitted.n * grid - fitted.sums
                squares, rough = (off * off).sum(axis=1), np.square(off.astype(float)).sum(axis=1)
                fits = rough < 2.0 ** 63 * (1 - 1e-9)
                flat = pa.array(white.ravel(), mask=np.isnan(white.ravel()))
                bounds = pa.array(np.arange(len(part) + 1, dtype=np.int32) * white.shape[1])
                rest = part.schema.names[:-1]
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(len(rest))), pa.array(squares, mask=~fits),
                                                  pa.ListArray.from_arrays(bounds, flat)], [*rest, "deviation", "whitened"])

    return whiten


def whiten(vectors: DataFrame, fitted: Whitening, embedding: str = "embedding") -> DataFrame:
    """The columns of ``vectors`` but the embedding, with ``deviation`` and ``whitened``; columns of these names are replaced.

    ``deviation`` is the exact squared distance from the mean times the square of the number of rows fitted, on the grid; null
    if a long can't hold it. ``whitened`` has one number for each direction, null for directions in which the rows don't differ.
    Vectors that can't be fitted are left out.
    """
    rest = [name for name in vectors.columns if name not in (embedding, "deviation", "whitened")]
    rows = vectors.select(*[F.col(f"`{name}`") for name in rest], F.col(embedding).alias("embedding"))
    rows = rows.where(is_finite_vector(F.col("embedding")) & (F.size("embedding") == len(fitted.sums)))
    schema = rows.drop("embedding").withColumns({"deviation": F.lit(None).cast("long"), "whitened": F.lit(None).cast("array<double>")}).schema
    return rows.mapInArrow(_whitener(fitted), schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of ``whitened`` is from the identity at most, over the directions that have numbers."""
    at = lambda i: F.col("whitened")[i]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = whitened.agg(*[F.avg(at(i)).alias(f"m{i}") for i in range(components)],
                         *[F.avg(at(i) * at(j)).alias(f"p{i}_{j}") for i, j in pairs]).first()
    # The means are zero but for rounding, so subtracting their product loses nothing.
    errors = [abs(found[f"p{i}_{j}"] - found[f"m{i}"] * found[f"m{j}"] - (i == j)) for i, j in pairs if found[f"p{i}_{j}"] is not None]
    return math.nan if not errors else max(errors)
