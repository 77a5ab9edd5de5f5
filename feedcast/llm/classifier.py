"""A factorisation machine that scores the quality of texts.

A text is a sparse vector of hashed words, structure statistics and metadata (the size
of its text). The machine adds a bias, a weight for each feature and, for each pair
of features, the product of two short vectors. With the identity
``sum of pairs = (square of the sum - sum of the squares) / 2`` a score takes time
proportional to the number of features, not of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcast.llm.quality_rules import CLASSES, class_counts, repetition_counts
from feedcast.llm.words import ALPHANUMERIC_LOWER, SPACED, Words, slices

WORD_BINS = 1 << 12
# Structure and size features: thresholds of a one-hot coding, by name.
STRUCTURE = {
    **{f"{name} characters": np.array([0.001, 0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.5, 0.7]) for name in CLASSES},
    "repeated words": np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9]),
    "repeated lines": np.array([0.02, 0.1, 0.3, 0.6]),
    "symbols per word": np.array([0.02, 0.1, 0.3, 0.6, 1.0, 2.0]),
    "characters per word": np.array([2.0, 3.0, 4.0, 5.0, 6.0, 8.0, 12.0]),
    "size": np.array([1, 20, 50, 100, 200, 400, 1000, 3000, 10000]),
}
FEATURES = WORD_BINS + sum(len(cuts) + 1 for cuts in STRUCTURE.values())


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of each text: owner, feature number and value, ordered by owner."""
    words, plain = Words(texts, SPACED), Words(texts, ALPHANUMERIC_LOWER)
    counts, classes = repetition_counts(words, texts), class_counts(words)
    n = len(words.bounds) - 1
    size, chars = np.maximum(words.counts, 1), np.maximum(classes.sum(axis=1), 1)
    lines = np.maximum(np.bincount(np.repeat(np.arange(n), np.diff(words.bounds)), weights=words.data == 10, minlength=n), 1)
    measured = {
        **{f"{name} characters": classes[:, i] / chars for i, name in enumerate(CLASSES)},
        "repeated words": counts["n_repeat_words"] / size, "repeated lines": counts["n_dup_lines"] / lines,
        "symbols per word": counts["n_symbols"] / size, "characters per word": counts["word_chars"] / size,
        "size": words.counts,
    }
    base, columns = WORD_BINS, []
    for name, cuts in STRUCTURE.items():
        columns.append(base + np.searchsorted(cuts, measured[name], side="right"))
        base += len(cuts) + 1
    cells, repeats = np.unique(plain.owners() * WORD_BINS + (plain.hashes() % np.uint64(WORD_BINS)).astype(np.int64),
                               return_counts=True)
    share = np.log1p(repeats)
    norm = np.sqrt(np.bincount(cells // WORD_BINS, weights=share ** 2, minlength=n))
    owner = np.r_[cells // WORD_BINS, np.repeat(np.arange(n), len(columns))]
    feature = np.r_[cells % WORD_BINS, np.stack(columns, axis=1).ravel()] if n else np.empty(0, np.int64)
    value = np.r_[share / norm[cells // WORD_BINS], np.full(n * len(columns), 1 / np.sqrt(len(columns)))]
    order = np.argsort(owner, kind="stable")
    return owner[order], feature[order], value[order]


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, owner: np.ndarray, feature: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and the summed factors of each row."""
        starts = np.searchsorted(owner, np.arange(n))
        if not len(owner):
            return np.full(n, self.bias), np.zeros((n, self.factors.shape[1]))
        scaled = self.factors[feature] * value[:, None]
        sums = np.add.reduceat(scaled, starts, axis=0)
        squares = np.add.reduceat((scaled ** 2).sum(axis=1), starts)
        linear = np.add.reduceat(self.weights[feature] * value, starts)
        return self.bias + linear + ((sums ** 2).sum(axis=1) - squares) / 2, sums

    def probabilities(self, owner: np.ndarray, feature: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(owner, feature, value, n)[0], -40, 40)))


def _fit(lengths: np.ndarray, feature: np.ndarray, value: np.ndarray, labels: np.ndarray, rank: int, epochs: int, rate: float, decay: float, seed: int,
         batch: int = 64) -> FactorisationMachine:
    """Adagrad on the logistic loss, both classes weighing the same. ``lengths``: features of each row."""
    rng = np.random.default_rng(seed)
    machine = FactorisationMachine(0.0, np.zeros(FEATURES), rng.normal(0, 0.01, (FEATURES, rank)))
    if not len(labels):
        return FactorisationMachine(0.0, np.zeros(FEATURES), np.zeros((FEATURES, rank)))
    bounds = np.r_[0, np.cumsum(lengths)]
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    steps = [1e-6, np.full(FEATURES, 1e-6), np.full((FEATURES, rank), 1e-6)]
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for low in range(0, len(order), batch):
            rows = order[low: low + batch]
            sizes = bounds[rows + 1] - bounds[rows]
            at = np.arange(sizes.sum()) + np.repeat(bounds[rows] - np.cumsum(sizes) + sizes, sizes)
            own, feat, val = np.repeat(np.arange(len(rows)), sizes), feature[at], value[at]
            margin, sums = machine.margins(own, feat, val, len(rows))
            slope = (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - labels[rows]) * balance[rows] / len(rows)
            used, local = np.unique(feat, return_inverse=True)
            pull = slope[own] * val
            linear = np.bincount(local, weights=pull) + decay * machine.weights[used]
            pair = pull[:, None] * (sums[own] - machine.factors[feat] * val[:, None])
            factor = np.stack([np.bincount(local, weights=pair[:, k]) for k in range(rank)], axis=1)
            factor += decay * machine.factors[used]
            steps[0] += slope.sum() ** 2
            steps[1][used] += linear ** 2
            steps[2][used] += factor ** 2
            machine.bias -= rate * slope.sum() / np.sqrt(steps[0])
            machine.weights[used] -= rate * linear / np.sqrt(steps[1][used])
            machine.factors[used] -= rate * factor / np.sqrt(steps[2][used])
    return machine


def _featurizer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 20):
        owner, feature, value = _features(batch.column("text"))
        bounds = pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), pa.ListArray.from_arrays(bounds, pa.array(feature.astype(np.int32))),
             pa.ListArray.from_arrays(bounds, pa.array(value.astype(np.float32)))], ["id", "label", "feature", "value"])


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of all ids, chosen by checksum; their labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
          max_rows: int = 6000, rank: int = 4, epochs: int = 12, rate: float = 0.1,
          decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
    """Fit a machine to at most ``max_rows`` labelled texts, those with the smallest hashed ids.

    Held-out rows are left out. Only the number of rows to fit is bounded; features come from whole
    texts, and the driver gets at most ``FEATURES`` numbers for each. Without labelled rows the machine scores 0.5.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull() & ~is_held_out(doc_id))
             .groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("label"))
             .orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(max_rows))
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(known), "id").groupBy("id").agg(F.min("text").alias("text"), F.max("label").cast("int").alias("label"))
            .select(F.col("id").cast("string").alias("id"), "text", "label")
            .mapInArrow(_featurizer, "id string, label int, feature array<int>, value array<float>")
            .toArrow().sort_by("id").combine_chunks())
    lists = [rows.column(name).combine_chunks() for name in ("feature", "value")]
    return _fit(lists[0].value_lengths().to_numpy(), lists[0].flatten().to_numpy(), lists[1].flatten().to_numpy().astype(float),
                rows.column("label").to_numpy().astype(float), rank, epochs, rate, decay, seed)


def _scorer(machine):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            scores = machine.value.probabilities(*_features(batch.column("text")), len(batch))
            rest = [name for name in batch.schema.names if name != "quality_score"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in rest), pa.array(scores)],
                                             [*rest, "quality_score"])

    return score


def score(docs: DataFrame, machine: FactorisationMachine, text: str = "text") -> DataFrame:
    """Add ``quality_score``, the probability that a text is good.

    Null texts count as empty. A column of that name is replaced.
    """
    rest = docs.drop("quality_score")
    rows = rest.select(*[F.col(f"`{name}`") for name in rest.columns if name != text], F.col(text).alias("text"))
    schema = rows.withColumn("quality_score", F.lit(0.5)).schema
    scored = rows.mapInArrow(_scorer(docs.sparkSession.sparkContext.broadcast(machine)), schema)
    return scored.withColumnRenamed("text", text).select(*rest.columns, "quality_score")
