"""Random forests on wide, sparse feature vectors.

With an indicator for each station, a row has thousands of features, but few that are not zero. Spark's own forests unfold
every row into all of them, so that they grow with rows times stations. Here rows keep their non-zero entries only.

All trees grow together, a level at a time. Tasks add up the labels of their rows for each open node, feature and bin; Spark
adds these sums up and finds each node's best split. Only the splits reach the driver. Like Spark's forests, a tree sees each row a
Poisson-distributed number of times, a node may choose among a third of the features (classes: as many as their square root),
and numbers are split between 32 bins, whose bounds come from 10,000 rows. All draws hang on a row's values and the seed, never
on the order of rows, so that reruns agree.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 32
BOUNDS_FROM_ROWS = 10_000
# Chance of seeing a row at most 0, 1, 2, ... times.
SEEN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


def vector_entries(features: str) -> tuple[Column, Column]:
    """Positions and values that a vector column stores; positions it leaves out are zero."""
    vector = F.unwrap_udt(F.col(features))
    values = vector["values"]
    return F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(values) - 1)), values


def _padded(lists: pd.Series, fill) -> np.ndarray:
    """Lists of different lengths as the rows of one array."""
    lengths = np.fromiter(map(len, lists), int, len(lists))
    out = np.full((len(lists), max(lengths.max(initial=0), 1)), fill)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.concatenate([*lists, []])
    return out


def _columns(indices: np.ndarray, values: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The rows' values of some features (ascending), one column each."""
    out = np.zeros((len(indices), len(features) + 1))
    column = np.searchsorted(features, indices)
    row, place = np.nonzero(np.append(features, -2)[column] == indices)
    out[row, column[row, place]] = values[row, place]
    return out


def _walk(feature: np.ndarray, threshold: np.ndarray, indices: np.ndarray, values: np.ndarray):
    """For each tree, the node that each row comes to; the children of node i are 2i + 1 and 2i + 2."""
    used = np.unique(feature[feature >= 0])
    columns, column, every = _columns(indices, values, used), np.searchsorted(used, feature), np.arange(len(indices))
    deepest = int(np.flatnonzero((feature >= 0).any(axis=0)).max(initial=-1))
    for t in range(len(feature)):
        at = np.zeros(len(indices), int)
        for _ in range((deepest + 1).bit_length()):
            right = columns[every, column[t, at]] > threshold[t, at]
            at = np.where(feature[t, at] >= 0, 2 * at + 1 + right, at)
        yield at


def _times_seen(keys: np.ndarray, tree: int) -> np.ndarray:
    """How often a tree sees each row: a Poisson draw (mean 1) from the row's key, scrambled anew for each tree."""
    mixed = keys.astype(np.int64).view(np.uint64) + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(SEEN, ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53, side="right")


class ForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted forest: adds ``prediction``, the mean of the trees' means, or the index of the likeliest class."""

    featuresCol = Param(Params._dummy(), "featuresCol", "vector column to read")
    # Per tree and node: feature to split on (-1: none), threshold (larger values go right) and mean label or class shares.
    trees = Param(Params._dummy(), "trees", "lists named feature, threshold and value")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.getOrDefault(self.trees)
        feature, threshold, value = (np.array(trees[part]) for part in ("feature", "threshold", "value"))

        def predict(indices: pd.Series, values: pd.Series) -> pd.Series:
            rows = _padded(indices, -1), _padded(values, 0.0)
            mean = sum(value[t, at] for t, at in enumerate(_walk(feature, threshold, *rows))) / len(feature)
            return pd.Series(mean[:, 0] if mean.shape[1] == 1 else mean.argmax(axis=1).astype(float))

        return dataset.withColumn("prediction", F.pandas_udf(predict, "double")(*vector_entries(self.getOrDefault(self.featuresCol))))


class Forest(Estimator):
    """Trains a :class:`ForestModel` on a vector column and a label: a number, or with ``classes`` a class index."""

    def __init__(self, label: str, classes: bool, trees: int, depth: int = 5, seed: int = 42, features: str = "features"):
        super().__init__()
        self.label, self.classes, self.trees, self.depth, self.seed, self.features = label, classes, trees, depth, seed, features

    def _fit(self, dataset: DataFrame) -> ForestModel:
        indices, values = vector_entries(self.features)
        rows = dataset.select(F.unwrap_udt(self.features)["size"].alias("size"), indices.alias("indices"), values.alias("values"),
                              F.col(self.label).cast("double").alias("label"))
        # Scaled numbers may differ in their last digits between reruns; single precision hides that.
        rows = rows.withColumn("key", F.xxhash64(F.lit(self.seed), "indices", F.col("values").cast("array<float>"), "label")).persist()
        try:
            return self._grown(rows)
        finally:
            rows.unpersist()

    def _grown(self, rows: DataFrame) -> ForestModel:
        # Dense vectors have no size of their own.
        width, top = rows.agg(F.max(F.coalesce("size", F.size("values"))), F.max("label")).first()
        outputs = int(top) + 1 if self.classes else 1
        bounds = self._bounds(rows)
        nodes = 2 ** (self.depth + 1) - 1
        feature, threshold = np.full((self.trees, nodes), -1), np.zeros((self.trees, nodes))
        count, total = np.zeros((self.trees, nodes)), np.zeros((self.trees, nodes, outputs))

        every = np.zeros(self.trees, bool)  # trees that see every row once
        for _ in range(2):
            for r in self._sums(rows, feature, threshold, width, outputs, bounds, every, None).collect():
                count[r["node"] // nodes, 0], total[r["node"] // nodes, 0] = r["n"], r[3:]
            if count[:, 0].all():
                break
            every = count[:, 0] == 0  # no row was drawn for them

        for level in range(self.depth):
            open_nodes = [(t, i) for t in range(self.trees) for i in range(2**level - 1, 2 ** (level + 1) - 1) if count[t, i] > 1]
            if not open_nodes:
                break
            known = rows.sparkSession.createDataFrame(
                [(int(t * nodes + i), float(count[t, i]), [float(x) for x in total[t, i]]) for t, i in open_nodes],
                "node long, all_n double, all_s array<double>")
            sums = self._sums(rows, feature, threshold, width, outputs, bounds, every, open_nodes)
            for r in _best_splits(sums, known, outputs, BINS * len(bounds)).collect():
                t, i = divmod(r["node"], nodes)
                cell, right = -r["best"]["first"], 2 * i + 2
                if cell < BINS * len(bounds):
                    feature[t, i], limits = list(bounds.items())[cell // BINS]
                    threshold[t, i] = limits[cell % BINS - 1]
                else:
                    feature[t, i] = cell - BINS * len(bounds)
                count[t, right], total[t, right] = r["best"]["n"], r["best"][3:]
                count[t, right - 1], total[t, right - 1] = count[t, i] - count[t, right], total[t, i] - total[t, right]

        value = total / np.maximum(count, 1)[:, :, None]
        model = ForestModel()
        return model._set(featuresCol=self.features, trees={
            "feature": feature.tolist(), "threshold": threshold.tolist(), "value": value.tolist()})

    def _bounds(self, rows: DataFrame) -> dict[int, np.ndarray]:
        """Bounds between the bins of each number; all other features are indicators, with one value besides zero."""
        entries = rows.select(F.explode(F.arrays_zip("indices", "values")).alias("e")).where("e.values <> 0")
        spread = entries.groupBy("e.indices").agg(F.min("e.values").alias("least"), F.max("e.values").alias("most"))
        numbers = sorted(r[0] for r in spread.where("least < most OR least < 0").select("indices").collect())
        if not numbers:
            return {}
        some = rows.select("key", "indices", "values").orderBy("key").limit(BOUNDS_FROM_ROWS).toPandas()
        columns, bounds = _columns(_padded(some["indices"], -1), _padded(some["values"], 0.0), np.array(numbers)), {}
        for number, found in zip(numbers, columns.T):
            distinct = np.unique(found)
            if len(distinct) > BINS:
                distinct = np.unique(np.quantile(found, np.linspace(0, 1, BINS), method="nearest"))
            bounds[number] = (distinct[1:] + distinct[:-1]) / 2
        return bounds

    def _sums(self, rows: DataFrame, feature, threshold, width: int, outputs: int, bounds: dict, every, open_nodes) -> DataFrame:
        """Rows and label sums per node and cell, in parts to be added up.

        A cell is a bin of a number or an indicator that is set. Without ``open_nodes``: those of each whole tree."""
        nodes, seed, classes = feature.shape[1], self.seed, self.classes
        chosen = max(1, math.ceil(math.sqrt(width) if classes else width / 3))
        first = BINS * len(bounds)
        level = 2 ** int(math.log2(open_nodes[0][1] + 1)) - 1 if open_nodes else 0  # its first node; it has one more than that
        names = ["node", "cell", "n", *(f"s{k}" for k in range(outputs))]

        def added(batches):
            # Per tree, the features that each open node may choose among; the last row and column stand for no node and no feature.
            allowed, numbers = {}, np.array([*bounds], int)
            for t, i in open_nodes or ():
                allowed.setdefault(t, np.zeros((level + 2, width + 1), bool))[
                    i - level, np.random.default_rng([seed % 2**63, t, i]).choice(width, chosen, replace=False)] = True
            for batch in batches:
                indices, values = _padded(batch["indices"], -1), _padded(batch["values"], 0.0)
                label, keys = batch["label"].to_numpy(), batch["key"].to_numpy()
                labels = np.eye(outputs)[label.astype(int)] if classes else label[:, None]
                bins = [BINS * k + np.searchsorted(limits, found) for k, (limits, found) in enumerate(
                    zip(bounds.values(), _columns(indices, values, numbers).T))]
                indicators = np.where((values != 0) & ~np.isin(indices, numbers), indices, -1)
                of = np.column_stack([np.tile(numbers, (len(batch), 1)), indicators])
                # Numbered anew among the cells of the batch, which are few enough to count them without sorting for each tree.
                used, cells = np.unique(np.column_stack([*bins, first + indicators]), return_inverse=True)
                cells = cells.reshape(of.shape)
                for t, at in enumerate(_walk(feature, threshold, indices, values)):
                    seen = np.ones(len(batch)) if every[t] else _times_seen(keys, t)
                    row = np.flatnonzero(seen)
                    if open_nodes is None:
                        place = np.zeros(len(row), int)
                    elif t in allowed:
                        drawn, column = np.nonzero(allowed[t][np.maximum(at[row, None] - level, -1), of[row]])
                        row = row[drawn]
                        place = (at[row] - level) * len(used) + cells[row, column]
                    else:
                        continue
                    weight = seen[row].astype(float)
                    count = np.bincount(place, weight)
                    found = np.flatnonzero(count)
                    sums = [np.bincount(place, weight * labels[row, k])[found] for k in range(outputs)]
                    node, cell = (found, found) if open_nodes is None else (level + found // len(used), used[found % len(used)])
                    yield pd.DataFrame(dict(zip(names, [t * nodes + node, cell, count[found], *sums])))

        parts = rows.select("indices", "values", "label", "key").mapInPandas(
            added, ", ".join(f"{name} {'long' if name in ('node', 'cell') else 'double'}" for name in names))
        return parts.groupBy("node", "cell").agg(*(F.sum(name).alias(name) for name in names[2:]))


def _best_splits(sums: DataFrame, known: DataFrame, outputs: int, first_indicator: int) -> DataFrame:
    """The split of each node that lowers its impurity most: the first cell that goes right, and the sums of what goes there.

    Gini impurity and variance both fall by the growth of sum(labels)^2 / rows."""
    number = F.when(F.col("cell") < first_indicator, F.floor(F.col("cell") / BINS)).otherwise(F.col("cell"))
    from_here = Window.partitionBy("node", "feature").orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, 0)
    names = ["n", *(f"s{k}" for k in range(outputs))]
    right = sums.withColumn("feature", number).select("node", "cell", *(F.sum(c).over(from_here).alias(c) for c in names))
    sides = right.join(F.broadcast(known), "node").where("n < all_n")
    gain = sum(F.col(f"s{k}") ** 2 / F.col("n") + (F.col("all_s")[k] - F.col(f"s{k}")) ** 2 / (F.col("all_n") - F.col("n"))
               - F.col("all_s")[k] ** 2 / F.col("all_n") for k in range(outputs)) / F.col("all_n")
    # Rounded, so that equally good splits stay equal in whatever order their sums were added up.
    judged = sides.withColumn("gain", F.round(gain, 9)).where("gain > 0")
    return judged.groupBy("node").agg(F.max(F.struct("gain", (-F.col("cell")).alias("first"), *names)).alias("best"))
