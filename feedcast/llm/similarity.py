"""Groups of documents that share most of their word shingles, found exactly.

Two sets link if their overlap is at least three quarters of their union. Candidates come from an
order of all shingles in which frequent ones are last: sets that link share one of the
first quarter of their shingles, and an eighth of their size among the first three eighths. Sets
that share less than that with all others together are done. Among the rest,

1. each is compared with the hub it shares most with, and links merge into components;
2. what still spans several components is laid out in tiles by size. Within a tile,
   hashed bitmaps bound the overlap of each pair from above by bit counts, and only
   pairs that pass are compared in full, by intersecting their sorted arrays. A tile's components
   are joined as links are found, and only the links that joined two leave it.

Equal sets count as one node throughout, so copies cost nothing beyond their own row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcast.llm.components import components
from feedcast.llm.packing import pack, unpack
from feedcast.llm.shared import broadcast_if_small, row_key, stored, text_volume
from feedcast.llm.words import SLICE_BYTES, SPACED_LOWER, Words, mix, release_memory, slices, window_hashes

SHINGLE = 5
SHINGLE_BITS = 40
RANGE_BYTES = 8 << 20
FREQUENT = 64
MOST_FREQUENT = 1_000_000
PAIR_BUFFER = 1 << 20
COMPARED_BYTES = 8 << 20
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 20
PART_SHINGLES = 4 << 20


def _linked(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether 100 * intersection >= 75 * union, from the overlap and the two sizes."""
    return shared * 7 >= (a + b) * 3


def _lead(size: np.ndarray) -> np.ndarray:
    """How many of its first shingles a set needs so that it shares one with each set it links with."""
    return np.where(size > 0, size - -(-3 * size // 4) + 1, 0)


def _shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """How many distinct shingles each text has, and their sorted distinct short hashes; fewer words than a shingle has count as one.

    Short hashes of a long text can coincide, so the number comes from the full ones.
    """
    words = Words(texts, SPACED_LOWER)
    hashes = words.hashes()
    shift = np.uint64(64 - SHINGLE_BITS)
    windows = window_hashes(hashes, SHINGLE)
    for low, high in zip(words.first[:-1], words.first[1:]):
        if high - low >= SHINGLE:
            full = np.unique(windows[low: high - SHINGLE + 1])
            short = full >> shift
            yield len(full), short[np.r_[True, short[1:] != short[:-1]]]
        elif high > low:
            yield 1, mix(window_hashes(hashes[low:high], high - low) + np.uint64(high - low)) >> shift
        else:
            yield 0, windows[:0]


def _repeat_counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        value, n = np.unique(np.concatenate([short for _, short in _shingles(batch.column("text"))]), return_counts=True)
        yield pa.RecordBatch.from_pydict({"shingle": value[n > 1].astype(np.int64), "n": n[n > 1]})


def frequent_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles of many texts, ascending; at most ``MOST_FREQUENT`` of them.

    They only decide the order of shingles, and so the work, never the result.
    """
    counts = (texts.mapInArrow(_repeat_counter, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT))
    return np.sort(counts.select("shingle").toArrow().column("shingle").to_numpy().astype(np.uint64))


def _set_builder(frequent):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = frequent.value
        for batch in slices(batches, "text"):
            nodes, counts, sizes, rare, packed = [], [], [], [], []
            for count, found in _shingles(batch.column("text")):
                last = np.zeros(len(found), bool)
                if len(late):
                    last = late[np.minimum(np.searchsorted(late, found), len(late) - 1)] == found
                nodes.append(int(mix(np.array([mix(found).sum(dtype=np.uint64) + np.uint64(len(found))]))[0].astype(np.int64)))
                counts.append(count)
                sizes.append(len(found))
                rare.append(int(len(found) - last.sum()))
                packed.append(pack(np.diff(np.r_[found[~last], found[last]], prepend=np.uint64(0))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(rare, pa.int32()),
                 pa.array(packed, pa.binary())], ["doc_id", "row", "n_shingles", "node", "size", "rare", "shingles"])

    return build


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


_SENT = pa.schema([("range", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary()), ("nodes", pa.binary()),
                   ("sizes", pa.binary()), ("settled", pa.bool_())])


def _key_sender(ranges: int):
    """Arrow function: the leading shingles of each set, packed by hash range.

    Each further shingle beyond ``_lead`` is one more that linked sets share. Frequent shingles are known to
    be shared; they go to a range by their set and are not gathered.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles", 4 * SLICE_BYTES):
            node, first = np.unique(batch.column("node").to_numpy(), return_index=True)
            size = batch.column("size").to_numpy()[first]
            rare, packed = batch.column("rare").to_numpy()[first], batch.column("shingles")
            lead = _lead(size) + size // 8
            if not lead.sum():
                continue
            keys = np.concatenate([_unpacked(packed[int(i)].as_py())[:n] for i, n in zip(first, lead) if n])
            owner = np.repeat(np.arange(len(node)), lead)
            place = np.arange(len(keys)) - np.repeat(np.cumsum(lead) - lead, lead)
            frequent = place >= rare[owner]
            bins = np.where(frequent, (node.view(np.uint64) % np.uint64(ranges)).astype(np.int64)[owner] + ranges,
                            (keys * np.uint64(ranges) >> np.uint64(SHINGLE_BITS)).astype(np.int64))
            order = np.lexsort((keys, bins))
            keys, owner, bins, first_quarter = keys[order], owner[order], bins[order], (place < _lead(size)[owner])[order]
            cuts = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1], True])
            rows = []
            for low, high in zip(cuts[:-1], cuts[1:]):
                used, local = np.unique(owner[low:high], return_inverse=True)
                rows.append({"range": int(bins[low] % ranges), "keys": pack(np.diff(keys[low:high], prepend=np.uint64(0))),
                             "owners": pack((local * 2 + first_quarter[low:high]).astype(np.int32)), "nodes": node[used].tobytes(),
                             "sizes": pack(size[used].astype(np.int32)), "settled": bool(bins[low] >= ranges)})
            yield pa.RecordBatch.from_pylist(rows, schema=_SENT)

    return send


def _key_matcher(table: pa.Table) -> pa.Table:
    """Over one hash range: the sets of each shingle that more than one set leads with, and how many it has here."""
    release_memory()
    found = []
    for settled in (True, False):
        rows = table.filter(pc.equal(table.column("settled"), settled)).to_pylist()
        if not rows:
            continue
        owners = [unpack(row["owners"], np.int32) for row in rows]
        key = np.concatenate([_unpacked(row["keys"]).astype(np.int64) for row in rows])
        node = np.concatenate([np.frombuffer(row["nodes"], np.int64)[local >> 1] for row, local in zip(rows, owners)])
        size = np.concatenate([unpack(row["sizes"], np.int32)[local >> 1] for row, local in zip(rows, owners)])
        early = np.concatenate(owners) & 1 > 0
        order = np.lexsort((node, key))
        order = order[np.r_[True, (np.diff(key[order]) != 0) | (np.diff(node[order]) != 0)]]
        if not settled:
            same = np.r_[False, np.diff(key[order]) == 0, False]
            order = order[same[1:] | same[:-1]]
        _, at, sets = np.unique(key[order], return_inverse=True, return_counts=True)
        found.append((key[order], node[order], size[order].astype(np.int64), early[order], sets[at]))
    return pa.table(dict(zip(("key", "node", "size", "early", "sets"), (np.concatenate(x) for x in zip(*found)))))


def _bits(size: int, each: int = 4) -> int:
    """Length of the bitmap of a set: a power of two, ``each`` bits for each shingle or up to twice as many."""
    return max(64, 1 << int(each * size - 1).bit_length())


def _bitmap(found: np.ndarray, bits: int) -> np.ndarray:
    bitmap = np.zeros(bits, bool)
    bitmap[(found & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(bitmap)


def _folded(sign: np.ndarray, width: int) -> np.ndarray:
    """A bitmap at a smaller width in bytes: shingles that share a bit there share it here."""
    return np.bitwise_or.reduce(sign.reshape(-1, width), axis=0)


class _Linker:
    """Joins the components of a bounded number of sets, pair by pair, and keeps one link for each join.

    ``label`` is the component of each set; pairs are positions in the sets.
    """

    def __init__(self, sets: list[np.ndarray], label: np.ndarray):
        self.sets, self.label = sets, label
        self.size = np.array([len(found) for found in sets], np.int64)
        self.signs = [_bitmap(found, _bits(len(found), 16)) for found in sets]
        self.width = np.array([len(sign) for sign in self.signs], np.int64)
        self.links: list[tuple[int, int]] = []

    def _bounded(self, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The pairs whose bitmaps allow a link: bits without a partner bound the overlap from above."""
        common = np.minimum(self.width[a], self.width[b])
        for width in np.unique(common):
            x, y = a[common == width], b[common == width]
            used = np.unique(np.r_[x, y])
            bits = np.stack([_folded(self.signs[i], width) for i in used]).view(np.uint64)
            step = max(1, COMPARED_BYTES // int(width))
            for at in range(0, len(x), step):
                i, j = x[at: at + step], y[at: at + step]
                one, other = bits[np.searchsorted(used, i)], bits[np.searchsorted(used, j)]
                most = np.minimum(self.size[i] - np.bitwise_count(one & ~other).sum(axis=1, dtype=np.int64),
                                  self.size[j] - np.bitwise_count(other & ~one).sum(axis=1, dtype=np.int64))
                close = _linked(most, self.size[i], self.size[j])
                yield i[close], j[close]

    def _join(self, one: int, others: np.ndarray) -> None:
        """Intersect a set's sorted shingles with those of others, and join what links."""
        label, size, own = self.label, self.size, self.sets[one]
        step = max(1, COMPARED_BYTES // (8 * len(own)))
        for at in range(0, len(others), step):
            open_ones = others[at: at + step]
            open_ones = open_ones[label[open_ones] != label[one]]
            if not len(open_ones):
                continue
            found = np.concatenate([self.sets[i] for i in open_ones])
            hits = own[np.minimum(np.searchsorted(own, found), len(own) - 1)] == found
            shared = np.add.reduceat(hits, np.cumsum(size[open_ones]) - size[open_ones], dtype=np.int64)
            for other in open_ones[_linked(shared, size[one], size[open_ones])]:
                if label[other] != label[one]:
                    self.links.append((one, int(other)))
                    label[label == label[other]] = label[one]

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        for one, other in self._bounded(a, b):
            order = np.argsort(one, kind="stable")
            one, other = one[order], other[order]
            cuts = np.flatnonzero(np.r_[True, one[1:] != one[:-1], True]) if len(one) else []
            for low, high in zip(cuts[:-1], cuts[1:]):
                self._join(int(one[low]), other[low:high])


def _cell_pairs(home: np.ndarray, block: np.ndarray, size: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a cell's rows to compare: of different components, close in size, at least one of them at home.

    A cell of two blocks compares across them; each block has a cell of its own for the rest.
    """
    place = np.arange(len(home))
    wanted = home[:, None] & (~home | (place[:, None] < place)) & (label[:, None] != label)
    wanted &= _linked(np.minimum(size[:, None], size), size[:, None], size)
    if (block != block[0]).any():
        wanted &= block[:, None] != block
    return np.nonzero(wanted)


def _cell_comparer(cells: pa.Table, sets: pa.Table) -> pa.Table:
    """Compare the sets within each cell and return the links that joined two components.

    Pairs that several cells hold are compared once for each ``PAIR_BUFFER`` pairs.
    """
    release_memory()
    nodes = sets.column("node").to_numpy()
    order = np.argsort(nodes)
    nodes, packed = nodes[order], sets.column("shingles").to_pylist()
    cells = cells.sort_by("cell")
    cell, node, label, home, block = (cells.column(name).to_numpy() for name in ("cell", "node", "label", "home", "block"))
    at = np.searchsorted(nodes, node)
    labels = np.zeros(len(nodes), np.int64)
    labels[at] = label
    linker = _Linker([np.sort(_unpacked(packed[i])) for i in order], labels)
    waiting, count = [], 0
    cuts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True])
    for low, high in zip(cuts[:-1], cuts[1:]):
        rows = at[low:high]
        i, j = _cell_pairs(home[low:high], block[low:high], linker.size[rows], linker.label[rows])
        waiting.append(np.minimum(rows[i], rows[j]) * len(nodes) + np.maximum(rows[i], rows[j]))
        count += len(i)
        if count >= PAIR_BUFFER or high == len(cell):
            linker.compare(*np.divmod(np.unique(np.concatenate(waiting)), len(nodes)))
            waiting, count = [], 0
    a, b = np.array(linker.links, np.int64).reshape(-1, 2).T
    return pa.table({"a": nodes[a], "b": nodes[b]})


def _verifier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: keeps the pairs whose sorted shingle arrays overlap enough."""
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("one"), batch.column("other")):
            x, y = _unpacked(one.as_py()), _unpacked(other.as_py())
            bits = _bits(max(len(x), len(y)))
            missing = int(np.bitwise_count(_bitmap(x, bits) & ~_bitmap(y, bits)).sum())
            keep.append(bool(_linked(len(x) - missing, len(x), len(y)))
                        and bool(_linked(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The candidate pairs ``a``, ``b`` that link, checked on their full sets."""
    pairs = stored(pairs, "candidate-pairs")
    wanted = stored(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), "candidates")
    needed = sets.join(broadcast_if_small(wanted), "node", "left_semi").groupBy("node").agg(F.first("shingles").alias("shingles"))
    both = (pairs.join(needed.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
            .join(needed.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b"))
    return stored(both.select("a", "b", "one", "other").mapInArrow(_verifier, "a long, b long"), "links")


def _cell_links(rows: DataFrame, tiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components of the sets that share a tile, enough of them to join all that link.

    A large tile is cut into blocks, and each pair of blocks is a cell of bounded size. Cells are dealt over parts, and a
    set travels once to each part that has a cell with it. Tiles with the same lowest component mostly hold the
    same sets, so they share a part, or as many parts as their volume asks for.
    """
    parts = int(max(256, -(-(tiles.agg(F.sum("volume")).first()[0] or 0) // PART_SHINGLES)))
    spread = tiles.groupBy("low").agg(F.ceil(F.sum("volume") / PART_SHINGLES).alias("spread"))
    dealt = stored(tiles.join(spread, "low").select("tile", "low", "blocks", "spread"), "dealt-tiles")
    cells = (rows.join(broadcast_if_small(dealt), "tile").withColumn("block", F.pmod(F.xxhash64("node", "tile"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("cell", F.xxhash64("tile", F.least("block", "other"), F.greatest("block", "other"))))
    cells = stored(cells.select("cell", "block", "home", "node", "label",
                                F.pmod(F.xxhash64("low", F.pmod("cell", "spread")), F.lit(parts)).alias("part")), "cells")
    wanted = stored(cells.select("part", "node").distinct(), "cell-sets")
    needed = (sets.join(broadcast_if_small(wanted.select("node").distinct()), "node", "left_semi")
              .groupBy("node").agg(F.first("shingles").alias("shingles")))
    found = (cells.groupBy("part").cogroup(wanted.join(needed, "node").groupBy("part"))
             .applyInArrow(_cell_comparer, "a long, b long"))
    return stored(found, "cell-links")


# The smallest size of a set that can link with one of the given size, in SQL.
_PARTNER = "((3 * size + 3) div 4)"


def _size_ok(a: str, b: str):
    return F.least(a, b) * 4 >= F.greatest(a, b) * 3


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's number of shingles and the smallest id it is connected with by links.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, a row for each row of ``docs``; ``row`` tells rows with the same
    id apart (``row_key``), and ``component`` does so for components with the same smallest id (null for a text without words).
    Texts are compared by their distinct five-word shingles, lower-cased; a text of fewer
    words is one shingle, and a null or blank text links with nothing. Rows without an id link like others but give
    a group no id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), row_key(doc_id, text).alias("row"), F.col(text).alias("text"))
    ranges = int(max(64, -(-text_volume(docs, text) // RANGE_BYTES)))
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts.select("text")))
    sets = stored(texts.mapInArrow(_set_builder(frequent), "doc_id long, row long, n_shingles long, node long, size long, rare int, shingles binary"),
                  "shingle-sets")
    filled = sets.where("size > 0").select("node", "size", "rare", "shingles")
    shared = (filled.mapInArrow(_key_sender(ranges), "range int, keys binary, owners binary, nodes binary, sizes binary, settled boolean")
              .groupBy("range").applyInArrow(_key_matcher, "key long, node long, size long, early boolean, sets long"))
    # A set that links has a partner of at least three quarters of its size, and shares an eighth of that.
    shared = stored(shared.groupBy("node", "size").agg(F.collect_list(F.struct("key", "early")).alias("keys"),
                                                    (F.sum("sets") / F.col("size")).cast("float").alias("weight"))
                    .where(F.size("keys") >= F.expr(f"1 + {_PARTNER} div 8"))
                    .select("node", "size", "weight", F.inline("keys")), "shared-shingles")

    # The hub of a shingle is the set whose shingles most others have: copies resemble their original more than each other.
    hubs = shared.groupBy("key").agg(F.max(F.struct("weight", "node", "size")).alias("hub"))
    nearest = (shared.join(hubs, "key").where((F.col("node") != F.col("hub.node")) & _size_ok("size", "hub.size"))
               .groupBy("node", F.col("hub.node").alias("hub")).agg(F.count("*").alias("count"), F.first(F.least("size", "hub.size")).alias("least"))
               .where("count >= 1 + least div 8")
               .groupBy("node").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub")))
    links = _links(nearest.select(F.col("hub").alias("a"), F.col("node").alias("b")), filled)
    labels = components(links)

    labelled = stored(shared.drop("weight").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "labelled-shingles")
    mixed_keys = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("key")
    # Sets that link across components share as much among these shingles alone.
    open_rows = stored(labelled.join(mixed_keys, "key").groupBy("node", "size", "label")
                       .agg(F.collect_list(F.struct("key", "early")).alias("keys"))
                       .where(F.size("keys") >= F.expr(f"1 + {_PARTNER} div 8"))
                       .select("node", "size", "label", F.inline("keys")).where("early").drop("early"), "open-shingles")
    # Of the shingles that the same sets lead with, one will do.
    one_each = (open_rows.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                             F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("members"))
                .where("low != high").groupBy("members").agg(F.min("key").alias("key")).select("key"))
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(4 / 3))).cast("int")
    rows = open_rows.join(one_each, "key").withColumn("band", band)
    left = stored(rows.select("node", "size", "label", F.explode(F.array(
        F.struct(F.xxhash64("key", "band").alias("tile"), F.lit(True).alias("home")),
        F.struct(F.xxhash64("key", F.col("band") - 1).alias("tile"), F.lit(False).alias("home")))).alias("at"))
        .select("node", "size", "label", "at.tile", "at.home"), "tiles")
    # Most tiles hold a single component, or guests alone: nothing to compare.
    mixed = left.groupBy("tile").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max("home").alias("home"), F.sum("size").alias("volume"),
                                     F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    mixed = stored(mixed.where((F.col("low") != F.col("high")) & F.col("home")).select("tile", "low", "blocks", (F.col("volume") * F.col("blocks")).alias("volume")), "mixed-tiles")
    more = _cell_links(left, mixed, filled)

    labels = components(links.union(more))
    members = sets.join(labels, "node", "left").select(
        "doc_id", "row", "n_shingles", "node", F.when(F.col("size") > 0, F.coalesce("label", "node")).alias("label"))
    smallest = members.where(F.col("label").isNotNull()).groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return members.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "row", F.col("label").alias("component"))
