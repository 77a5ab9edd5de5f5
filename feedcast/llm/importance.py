"""Sampling documents that look like a target collection.

A word falls into a bucket by its checksum. A bucket's gain says how much more common it is in
the target than in the corpus, and a document weighs the mean gain of its words. With
Gumbel noise added to the weights, the highest scores are a random sample without replacement in which
a document's chance grows with its weight.

Sums of gains are taken bit by bit. The counts of a document's buckets become bit planes: plane ``i``
has a bit for each bucket, which is bit ``i`` of its count. Gains become planes in the same way, the last
one for their sign. The bits that two planes share, times the planes' powers of two, add up to the exact sum.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedcast.llm.shared import stored
from feedcast.llm.words import ALPHANUMERIC_LOWER, Words, slices

BUCKETS = 10_000
DOCUMENTS_AT_ONCE = 64
SORTED_ROWS = 2_000_000
_TABLE_BYTES = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _checksum_table() -> np.ndarray:
    """What a byte changes in the CRC-32 of a word, by the number of bytes after it."""
    return np.array([[zlib.crc32(bytes([byte]) + bytes(after)) ^ zlib.crc32(bytes(1 + after)) for byte in range(256)]
                     for after in range(_TABLE_BYTES)], np.uint32)


_CHANGES = _checksum_table()
_ZEROS = np.array([zlib.crc32(bytes(length)) for length in range(_TABLE_BYTES + 1)], np.uint32)


def word_checksums(words: Words) -> np.ndarray:
    """CRC-32 of each lower-cased word: that of as many zero bytes, changed by each byte in turn."""
    if not len(words.begins):
        return np.empty(0, np.uint32)
    data, sizes = _LOWER[words.data], words.ends - words.begins
    heads = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) - np.repeat(heads - words.begins, sizes)
    after = np.repeat(words.ends, sizes) - 1 - at
    sums = np.bitwise_xor.reduceat(_CHANGES[np.minimum(after, _TABLE_BYTES - 1), data[at]], heads)
    sums ^= _ZEROS[np.minimum(sizes, _TABLE_BYTES)]
    for long in np.flatnonzero(sizes > _TABLE_BYTES):
        sums[long] = zlib.crc32(data[words.begins[long]: words.ends[long]].tobytes())
    return sums


def _bucket_counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in slices(batches, "text"):
        total += np.bincount(word_checksums(Words(batch.column("text"), ALPHANUMERIC_LOWER)) % BUCKETS, minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "n": total[used]})


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many words of all texts fall into each bucket."""
    counts = (docs.select(F.col(text).alias("text")).mapInArrow(_bucket_counter, "bucket int, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(BUCKETS, np.int64)
    total[counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more common each bucket is in the target, rounded down."""
    size, target_size = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * size / ((s + 1) * target_size)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _packed(rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
    """Bit maps with the given bits set: ``n`` rows of 64-bit integers."""
    bits = np.zeros((n, -(-BUCKETS // 64) * 64), bool)
    bits[rows, columns] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _gain_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit planes of the gains in two's complement, and the power of two of each; the last one is negative."""
    width = int(np.abs(gains).max()).bit_length() + 1
    powers = 1 << np.arange(width, dtype=np.int64)
    plane, bucket = np.nonzero((gains >> np.arange(width)[:, None]) & 1)
    powers[-1] *= -1
    return _packed(plane, bucket, width), powers


def gain_sums(owners: np.ndarray, buckets: np.ndarray, n: int, planes: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """The sum of the gains of each document's words; ``owners`` ascend."""
    sums = np.zeros(n, np.int64)
    for low in range(0, n, DOCUMENTS_AT_ONCE):
        high = min(n, low + DOCUMENTS_AT_ONCE)
        part = slice(*np.searchsorted(owners, [low, high]))
        cells, counts = np.unique((owners[part] - low) * BUCKETS + buckets[part], return_counts=True)
        for bit in range(int(counts.max(initial=0)).bit_length()):
            chosen = cells[(counts >> bit) & 1 == 1]
            own = _packed(chosen // BUCKETS, chosen % BUCKETS, high - low)
            shared = np.stack([np.bitwise_count(own & plane).sum(axis=1, dtype=np.int64) for plane in planes], axis=1)
            sums[low:high] += (shared @ powers) << bit
    return sums


def _weigher(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, powers = _gain_planes(gains)
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), ALPHANUMERIC_LOWER)
            buckets = (word_checksums(words) % BUCKETS).astype(np.int64)
            sums = gain_sums(words.owners(), buckets, len(batch), planes, powers)
            rest = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(rest))), pa.array(words.counts.astype(np.int64)),
                                              pa.array(sums // np.maximum(words.counts, 1))], [*rest, "n_features", "weight"])

    return weigh


def importance_weights(docs: DataFrame, target: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` but its text, with ``n_features`` (words) and ``weight``; columns of these names are replaced.

    ``target`` has its texts in a column of the same name. The weight is the mean gain of a text's words,
    rounded down; a text that is null or has no words weighs 0. If no target text has a word, rare words gain most.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    rest = [name for name in docs.columns if name not in (text, "n_features", "weight")]
    rows = docs.select(*[F.col(f"`{name}`") for name in rest], F.col(text).alias("text"))
    schema = rows.drop("text").withColumns({name: F.lit(0).cast("long") for name in ("n_features", "weight")}).schema
    return rows.mapInArrow(_weigher(gains), schema)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel draw, rounded down, fixed by the id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(draw)))


def with_rank(scored: DataFrame, eligible: Column, percent: int, doc_id: str = "doc_id") -> DataFrame:
    """Add ``rank``: 1, 2, 3... for the highest scores of the eligible rows, up to ``percent`` of their number; else null.

    Equal scores go to the smaller id, a missing id last. Only rows that may be drawn are sorted, over many
    tasks: the numbers of rows with each whole score, of which there are few, tell where the sample ends.
    """
    eligible = F.coalesce(eligible, F.lit(False))
    counts = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0))
    counts = stored(counts.withColumn("up_to", up_to), "score-counts")
    size = (counts.agg(F.max("up_to")).first()[0] or 0) * percent // 100
    end = counts.where((F.col("up_to") >= size) & (size > 0)).agg(F.max("score")).first()[0]
    if end is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    reached = eligible & (F.col("score") >= end)
    order = [F.desc("score"), F.col(doc_id).asc_nulls_last()]
    # The row number of a sorted and stored part: the part above, the row's place in it below.
    placed = stored(scored.where(reached).repartitionByRange(size // SORTED_ROWS + 1, *order).sortWithinPartitions(*order)
                    .withColumn("_place", F.monotonically_increasing_id()), "sampled-rows").withColumn("_part", F.shiftright("_place", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = placed.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin"))
    rank = F.col("_begin") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranked = placed.join(F.broadcast(begins), "_part").withColumn("rank", F.when(rank <= size, rank))
    return ranked.select(*scored.columns, "rank").unionAll(scored.where(~reached).withColumn("rank", F.lit(None).cast("long")))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id with ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the documents with at least ``least_words`` words are drawn. Rows that share an id share their noise.
    """
    weighed = importance_weights(docs.select(doc_id, text), target, text)
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(doc_id), seed)), "importance-scores")
    return with_rank(scored, F.col("n_features") >= least_words, percent, doc_id)


def importance_sample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The drawn documents, with their own columns. Of rows that share an id, all are kept if one is drawn."""
    drawn = importance_ranks(docs, target, doc_id=doc_id, text=text, **options).where("rank is not null").select(F.col(doc_id).alias("_drawn"))
    return docs.join(drawn, F.col(doc_id).eqNullSafe(F.col("_drawn")), "left_semi")
