"""Removal of passages that an earlier document already has.

Every window of ``window`` consecutive words gets a rolling (Rabin-Karp) hash. The
hashes are dealt out by value, so that one task sees all places of a window; places in
any document but the one with the smallest id are repeats. Overlapping repeats merge
into maximal spans, and the words in them go.

Only packed arrays travel: each slice of the corpus sends, per hash range, one sorted
array of hashes and places. A window found in several documents of one slice is
settled there, and the slice sends its first document's place alone, so the number of
places that meet in one task does not follow the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcast.llm.packing import pack, unpack
from feedcast.llm.shared import broadcast_if_small, row_key, stored, text_volume
from feedcast.llm.words import SPACED, Words, covered, slices, window_hashes, window_starts

RANGE_BYTES = 4 << 20
LAST_ID = np.iinfo(np.int64).max

_SENT = "range int, hashes binary, places binary, ids binary, keys binary, firsts binary, settled boolean"


def _send(bins: np.ndarray, hashes: np.ndarray, places: np.ndarray, owners: np.ndarray,
          ids: np.ndarray, keys: np.ndarray, settled: bool) -> Iterator[dict]:
    """One packed row per bin; the arrays are ordered by bin, hashes ascending within it.

    ``places`` are word positions in their text; ``owners`` index ``ids`` and ``keys``.
    """
    cuts = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1], True]) if len(bins) else []
    for low, high in zip(cuts[:-1], cuts[1:]):
        used, local = np.unique(owners[low:high], return_inverse=True)
        steps = np.diff(hashes[low:high], prepend=np.uint64(0))
        yield {
            "range": int(bins[low]), "hashes": pack(steps), "places": pack(places[low:high].astype(np.int32)),
            "ids": ids[used].tobytes(), "keys": keys[used].tobytes(),
            "firsts": pack(local.astype(np.int32)), "settled": settled,
        }


def _rows(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


_SENT_ARROW = pa.schema([("range", pa.int32()), ("hashes", pa.binary()), ("places", pa.binary()),
                         ("ids", pa.binary()), ("keys", pa.binary()), ("firsts", pa.binary()),
                         ("settled", pa.bool_())])


def _window_sender(window: int, ranges: int):
    """Arrow function: texts to packed window hashes by hash range."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            batch = batch.take(np.argsort(batch.column("doc_id").to_numpy(zero_copy_only=False), kind="stable"))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            words = Words(batch.column("text"), SPACED)
            begins = window_starts(words.first, window)
            if not len(begins):
                continue
            hashes = window_hashes(words.hashes(), window)[begins]
            order = np.argsort(hashes, kind="stable")
            hashes, begins = hashes[order], begins[order]
            owners = words.owners()[begins]
            places = begins - words.first[owners]
            new = np.r_[True, hashes[1:] != hashes[:-1]]
            smallest = ids[owners[np.flatnonzero(new)]][np.cumsum(new) - 1]
            late = ids[owners] > smallest
            bins = (hashes // np.uint64((1 << 64) // ranges + 1)).astype(np.int64)
            rows = list(_send(bins[~late], hashes[~late], places[~late], owners[~late], ids, keys, False))
            if late.any():
                rows += _send(np.full(late.sum(), owners[late][0] % ranges), hashes[late], places[late],
                              owners[late], ids, keys, True)
            yield _rows(rows, _SENT_ARROW)

    return send


_FOUND = "part int, keys binary, places binary"
_FOUND_ARROW = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("places", pa.binary())])


def _repeat_finder(parts: int):
    """Arrow function over one hash range: places whose window also starts in a document before."""

    def find(table: pa.Table) -> pa.Table:
        hashes, ids, keys, places, found = [], [], [], [], []
        for row in table.to_pylist():
            local = unpack(row["firsts"], np.int32)
            key = np.frombuffer(row["keys"], np.int64)[local]
            place = unpack(row["places"], np.int32)
            if row["settled"]:
                found.append((key, place))
                continue
            hashes.append(np.cumsum(unpack(row["hashes"], np.uint64), dtype=np.uint64))
            ids.append(np.frombuffer(row["ids"], np.int64)[local])
            keys.append(key)
            places.append(place)
        if hashes:
            value, doc = np.concatenate(hashes), np.concatenate(ids)
            order = np.argsort(value, kind="stable")
            value, doc = value[order], doc[order]
            heads = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
            smallest = np.repeat(np.minimum.reduceat(doc, heads), np.diff(np.r_[heads, len(value)]))
            late = order[doc > smallest]
            found.append((np.concatenate(keys)[late], np.concatenate(places)[late]))
        key, place = (np.concatenate(x) for x in zip(*found))
        part = (key % parts).astype(np.int32)
        order = np.lexsort((place, key, part))
        key, place, part = key[order], place[order], part[order]
        cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else []
        return pa.Table.from_batches([_rows(
            [{"part": int(part[a]), "keys": pack(np.diff(key[a:b], prepend=np.int64(0))), "places": pack(place[a:b])}
             for a, b in zip(cuts[:-1], cuts[1:])], _FOUND_ARROW)])

    return find


def _span_merger(window: int):
    """Arrow function over one group of rows: repeated places to maximal spans per row."""

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        key = np.concatenate([np.cumsum(unpack(r["keys"], np.int64)) for r in rows])
        place = np.concatenate([unpack(r["places"], np.int32) for r in rows]).astype(np.int64)
        order = np.lexsort((place, key))
        key, place = key[order], place[order]
        opens = np.r_[True, (key[1:] != key[:-1]) | (place[1:] > place[:-1] + window)]
        heads = np.flatnonzero(opens)
        tails = np.r_[heads[1:], len(key)] - 1
        texts = np.flatnonzero(np.r_[True, key[heads][1:] != key[heads][:-1]])
        bounds = pa.array(np.r_[texts, len(heads)].astype(np.int32))
        return pa.table({
            "key": key[heads][texts],
            "begins": pa.ListArray.from_arrays(bounds, pa.array(place[heads].astype(np.int32))),
            "ends": pa.ListArray.from_arrays(bounds, pa.array((place[tails] + window).astype(np.int32))),
        })

    return merge


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Word spans of each row that documents with smaller ids also have.

    Returns ``key`` (see ``row_key``), ``begins`` and ``ends``: ascending, disjoint,
    half-open word positions. Rows without repeats are absent; rows with the same id do not count as repeats of each
    other; a row without an id comes after all others.
    """
    volume = text_volume(docs, text)
    ranges = int(max(256, -(-volume // RANGE_BYTES)))
    parts = int(max(64, ranges // 4))
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(int(LAST_ID))).alias("doc_id"),
                       row_key(doc_id, text).alias("key"), F.col(text).alias("text"))
    sent = rows.mapInArrow(_window_sender(window, ranges), _SENT)
    found = sent.groupBy("range").applyInArrow(_repeat_finder(parts), _FOUND)
    return found.groupBy("part").applyInArrow(
        _span_merger(window), "key long, begins array<int>, ends array<int>")


def _cutter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"), SPACED)
        begins, ends = (batch.column(name) for name in ("begins", "ends"))
        owner = np.repeat(np.arange(len(batch)), np.nan_to_num(
            begins.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
        base = words.first[owner]
        gone = covered(len(words.begins), begins.flatten().to_numpy(zero_copy_only=False) + base,
                       ends.flatten().to_numpy(zero_copy_only=False) + base)
        # A removed word takes the white space after it along.
        last = words.bounds[1:][words.owners()]
        after = np.minimum(np.r_[words.begins[1:], len(words.data)], last)
        drop = covered(len(words.data), words.begins[gone], after[gone])
        kept = np.r_[0, np.cumsum(~drop)][words.bounds]
        texts = pa.LargeStringArray.from_buffers(
            len(batch), pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(words.data[~drop])).cast(pa.string())
        cut = np.diff(np.r_[0, np.cumsum(gone)][words.first])
        fixed = {"text": texts, "n_words": pa.array(words.counts), "n_removed": pa.array(cut)}
        names = [name for name in batch.schema.names if name not in ("begins", "ends", *fixed)]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *fixed.values()], [*names, *fixed])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Cut every passage of at least ``window`` words that a document with a smaller id has.

    Returns ``doc_id``, ``text`` (what is left, white space after kept words unchanged),
    ``n_words`` before and ``n_removed``, a row for each row of ``docs``. A word goes if any window over it starts,
    word for word, in a document with a smaller id; windows are judged on the input. Null text gives an empty one;
    texts shorter than a window stay whole.
    """
    spans = broadcast_if_small(stored(repeated_spans(docs, doc_id, text, window), "repeated-spans"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       row_key(doc_id, text).alias("key"))
    return (rows.join(spans, "key", "left").select("doc_id", "text", "begins", "ends")
            .mapInArrow(_cutter, "doc_id long, text string, n_words long, n_removed long"))
