"""A positional inverted index of a corpus, and the search for benchmark passages in it.

The index is a table of segments. A segment covers a few megabytes of text and holds,
for each term, the ascending word positions at which it stands. A search reads the
stored index, not the texts: for each window of benchmark words it takes the segment's
list of the rarest word, shifts it by the word's offset, and keeps the positions that
the next rarer words confirm. Segments are searched where they lie, so a frequent word
or passage is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcast.llm.packing import pack, unpack
from feedcast.llm.shared import row_key, stored
from feedcast.llm.words import ALPHANUMERIC_LOWER, Words, WordRule, slices

# Benchmark text searched for in one pass over the index; more text takes more passes.
BLOCK_CHARS = 8_000_000
# Stands for a missing id inside the index.
NO_ID = -(1 << 63)

_SEGMENT = pa.schema([("ids", pa.binary()), ("keys", pa.binary()), ("counts", pa.binary()),
                      ("terms", pa.binary()), ("sizes", pa.binary()), ("positions", pa.binary())])


def _indexer(rule: WordRule):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            words = Words(batch.column("text"), rule)
            hashes = words.hashes()
            positions = np.argsort(hashes, kind="stable")
            hashes = hashes[positions]
            heads = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_pylist([{
                "ids": batch.column("doc_id").to_numpy(zero_copy_only=False).tobytes(),
                "keys": batch.column("key").to_numpy(zero_copy_only=False).tobytes(),
                "counts": words.counts.astype(np.int32).tobytes(),
                "terms": pack(np.diff(hashes[heads], prepend=np.uint64(0))),
                "sizes": pack(np.diff(np.r_[heads, len(hashes)]).astype(np.int32)),
                "positions": pack(positions.astype(np.int32)),
            }], schema=_SEGMENT)

    return index


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                rule: WordRule = ALPHANUMERIC_LOWER) -> DataFrame:
    """Index every word of every text; the result is one row per segment, ready to be stored."""
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       row_key(doc_id, text).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(_indexer(rule), ", ".join(f"{name} binary" for name in _SEGMENT.names))


@dataclass
class Phrases:
    """Windows of benchmark words: row ``i`` of ``places`` indexes ``terms``, -1 beyond the window's end."""

    terms: np.ndarray
    places: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int | None, str | None]], width: int, rule: WordRule) -> Phrases:
        words = Words(pa.array([text for _, text in items], pa.string()), rule)
        terms, inverse = np.unique(words.hashes(), return_inverse=True)
        windows = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        owner = np.repeat(np.arange(len(items)), windows)
        begin = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows) + words.first[owner]
        places = begin[:, None] + np.arange(width)
        inside = places < words.first[owner + 1][:, None]
        places = np.where(inside, inverse[np.where(inside, places, 0)] if len(inverse) else -1, -1)
        ids = np.array([NO_ID if item is None else item for item, _ in items], np.int64)
        # The same window in an item twice is one search.
        both = np.unique(np.c_[ids[owner], places], axis=0)
        return cls(terms, both[:, 1:], both[:, 0])


def _near(positions: np.ndarray, wanted: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted position the nearest listed one, and whether it is at most ``slop`` away."""
    at = np.searchsorted(positions, wanted)
    right = positions[np.minimum(at, len(positions) - 1)]
    left = positions[np.maximum(at - 1, 0)]
    best = np.where(np.abs(right - wanted) <= np.abs(left - wanted), right, left)
    return best, np.abs(best - wanted) <= slop


def _searcher(phrases, slop: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query: Phrases = phrases.value
        width = query.places.shape[1]
        lengths = (query.places >= 0).sum(axis=1)
        for row in (row for batch in batches for row in batch.to_pylist()):
            terms = np.cumsum(unpack(row["terms"], np.uint64), dtype=np.uint64)
            if not len(terms):
                continue
            sizes = unpack(row["sizes"], np.int32).astype(np.int64)
            ends = np.cumsum(sizes)
            first = np.r_[0, np.cumsum(np.frombuffer(row["counts"], np.int32), dtype=np.int64)]
            positions = unpack(row["positions"], np.int32).astype(np.int64)
            # A gap between texts keeps a window from reaching into the next one.
            gap = width + slop
            positions += gap * (np.searchsorted(first, positions, side="right") - 1)
            first += gap * np.arange(len(first))
            at = np.minimum(np.searchsorted(terms, query.terms), len(terms) - 1)
            known = np.r_[terms[at] == query.terms, True]
            rarity = np.r_[sizes[at], np.iinfo(np.int64).max]
            found = []
            for window in np.flatnonzero(known[query.places].all(axis=1)):
                places = query.places[window]
                order = np.argsort(rarity[places], kind="stable")[: lengths[window]]
                listed = [positions[ends[at[places[o]]] - sizes[at[places[o]]]: ends[at[places[o]]]] for o in order]
                begins = listed[0] - order[0]
                low, high = listed[0], listed[0]
                for offset, others in zip(order[1:], listed[1:]):
                    best, near = _near(others, begins + offset, slop)
                    begins, low, high = begins[near], np.minimum(low, best)[near], np.maximum(high, best)[near]
                    if not len(begins):
                        break
                if len(begins):
                    found.append((np.full(len(begins), query.items[window]), low, high + 1))
            if found:
                item, low, high = (np.concatenate(x) for x in zip(*found))
                doc = np.searchsorted(first, low, side="right") - 1
                yield pa.RecordBatch.from_pydict({
                    "key": np.frombuffer(row["keys"], np.int64)[doc], "item_id": item,
                    "begin": (low - first[doc]).astype(np.int32), "end": (high - first[doc]).astype(np.int32),
                })

    return search


def find_passages(index: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text",
                  width: int = 13, slop: int = 0, rule: WordRule = ALPHANUMERIC_LOWER) -> DataFrame:
    """Where windows of ``width`` item words occur in the indexed texts.

    An item of fewer words is one window; an item without words matches nothing. With
    ``slop`` 0 matches are exact phrases; otherwise each word may stand up to ``slop``
    positions from its place beside the window's rarest word. Returns a row per match: ``key`` of the row of text
    (see ``row_key``), ``item_id`` (``NO_ID`` for null) and the word span ``begin``, ``end``.
    Items are read in blocks of bounded size, each searched for in one pass.
    """
    spark = index.sparkSession
    block, chars, found = [], 0, []

    def search() -> DataFrame:
        phrases = spark.sparkContext.broadcast(Phrases.of(block, width, rule))
        return index.select("keys", "counts", "terms", "sizes", "positions").mapInArrow(
            _searcher(phrases, slop), "key long, item_id long, begin int, end int")

    for row in items.select(F.col(item_id).cast("long"), F.col(text)).toLocalIterator():
        block.append(tuple(row))
        chars += len(row[1] or "")
        if chars >= BLOCK_CHARS:
            found.append(search())
            block, chars = [], 0
    found.append(search())
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)
    return matches


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        yield pa.RecordBatch.from_pydict({
            "doc_id": np.frombuffer(row["ids"], np.int64), "key": np.frombuffer(row["keys"], np.int64),
            "n_words": np.frombuffer(row["counts"], np.int32).astype(np.int64),
        })


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  width: int = 13) -> DataFrame:
    """How much of each text consists of benchmark passages.

    Returns a row per row of ``docs``: ``doc_id``, ``key`` (see ``row_key``), ``n_words``,
    ``n_hit`` (words inside any occurrence of an item's window) and ``items`` (ids, sorted
    as strings). Null and empty texts have no words and no hits; an item without an id marks
    words but is not listed.
    """
    index = stored(build_index(docs, doc_id, text), "phrase-index")
    spans = (find_passages(index, items, width=width)
             .groupBy("key", "item_id").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans"))
             .groupBy("key").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
                                 F.array_sort(F.collect_set(F.when(F.col("item_id") != NO_ID, F.col("item_id").cast("string")))
                                              ).alias("items")))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    hit = F.aggregate("spans", start, lambda done, span: F.struct(
        F.greatest(done["end"], span["end"]).alias("end"),
        (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["begin"]))).alias("n"),
    ))["n"]
    rows = index.select("ids", "keys", "counts").mapInArrow(_texts, "doc_id long, key long, n_words long")
    return rows.join(spans.select("key", hit.alias("n_hit"), "items"), "key", "left").select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "key", "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated() -> Column:
    """Whether at least a twentieth of a text's words, and one at least, lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))
