"""Groups of embedding vectors that point almost the same way.

Vectors are scaled to length one and hashed by their place along random directions, cut into
steps of one width (p-stable hashing): near vectors mostly fall into the same steps. Several hashes
in a row make a bucket, and several tables of buckets find nearly every link. The size of the largest label sets how many
hashes a bucket needs, so that buckets hold few strangers.

Buckets only bring vectors together. Each one ties its members to its first one, ties between
vectors too far apart to have a link in common go, and what remains connected is a circle. Within
a circle every pair is compared by its exact cosine. Circles of many vectors are cut into blocks, and each pair of
blocks is compared by itself. Pairs are counted where they are found; what leaves a task grows with the vectors in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcast.llm.components import components
from feedcast.llm.shared import broadcast_if_small, stored
from feedcast.llm.words import mix

STEP = 1.2
STRANGERS = 0.05
MISSED = 0.01
BLOCK_ROWS = 4096
STRIP = 256


def collision_chance(cosine: float, step: float = STEP) -> float:
    """How often one hash agrees for two unit vectors of a given cosine."""
    ratio = step / math.sqrt(max(2 - 2 * cosine, 1e-12))
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))


def table_plan(rows: int, cosine: float, unrelated: float = 0.0) -> tuple[int, int]:
    """Hashes a bucket and tables, for a label of ``rows`` vectors.

    A vector shares a bucket with at most ``STRANGERS`` vectors of cosine ``unrelated`` on average, and of two vectors just at
    the limit at most a share ``MISSED`` meet in no table.
    """
    hashes = max(1, math.ceil(math.log(max(rows, 1) / STRANGERS) / -math.log(collision_chance(unrelated))))
    return hashes, max(1, math.ceil(math.log(MISSED) / math.log1p(-collision_chance(cosine) ** hashes)))


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of length one, in double precision, from lists of one length."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _hasher(hashes: int, tables: int, seed: int):
    """Arrow function: each vector's buckets.

    Of the vectors in a batch that share a bucket only the first one keeps it; the others are tied to that one at once,
    so a bucket that much of the table shares stays small.
    """

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        salt = mix(np.arange(1, tables * hashes + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            lengths, kinds = batch.column("length").to_numpy(), batch.column("kind").to_numpy().view(np.uint64)
            for length in np.unique(lengths).tolist():
                if length not in directions:
                    rng = np.random.default_rng([seed, length])
                    directions[length] = rng.normal(size=(length, tables * hashes)), rng.random(tables * hashes)
                across, shift = directions[length]
                chosen = lengths == length
                node, first = np.unique(batch.column("node").to_numpy()[chosen], return_index=True)
                rows = np.flatnonzero(chosen)[first]
                steps = np.floor(_unit(batch.column("embedding").take(pa.array(rows))) @ across / STEP + shift).astype(np.int64)
                keys = mix((steps.view(np.uint64) * salt).reshape(len(rows), tables, hashes).sum(axis=2, dtype=np.uint64)
                           + np.arange(tables, dtype=np.uint64) + kinds[rows, None]).ravel()
                nodes = np.repeat(node, tables)
                order = np.lexsort((nodes, keys))
                keys, nodes = keys[order], nodes[order]
                heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
                leader = np.repeat(nodes[heads], np.diff(np.r_[heads, len(keys)]))
                tied = leader != nodes
                # Ties need no bucket; they are dealt by their vector.
                yield pa.RecordBatch.from_pydict({"key": np.where(tied, nodes, keys.view(np.int64)), "node": nodes,
                                                  "leader": pa.array(leader, mask=~tied)})

    return bucket


def _first_finder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function over rows sorted by bucket: ties the members of each bucket to its first one."""
    last_key = last_node = None
    for batch in batches:
        if not len(batch):
            continue
        tied = batch.filter(batch.column("leader").is_valid())
        yield pa.RecordBatch.from_arrays([tied.column("node"), tied.column("leader")], ["a", "b"])
        free = batch.filter(batch.column("leader").is_null())
        if not len(free):
            continue
        key, node = free.column("key").to_numpy(), free.column("node").to_numpy()
        heads = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        firsts = node[heads].copy()
        if key[0] == last_key:
            firsts[0] = last_node
        leader = np.repeat(firsts, np.diff(np.r_[heads, len(key)]))
        last_key, last_node = key[-1], leader[-1]
        yield pa.RecordBatch.from_arrays([pa.array(node[leader != node]), pa.array(leader[leader != node])], ["a", "b"])


def _tie_checker(least: float):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.zeros(len(batch), bool)
            lengths = batch.column("one").value_lengths().to_numpy()
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                one, other = (_unit(batch.column(name).take(pa.array(rows))) for name in ("one", "other"))
                near[rows] = (one * other).sum(axis=1) >= least
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(near))

    return check


def _connected(linked: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The smallest node that each one reaches by links."""
    head, waiting = node.copy(), np.ones(len(node), bool)
    for start in np.argsort(node):
        if waiting[start]:
            reached, new = np.zeros(len(node), bool), np.array([start])
            reached[start] = True
            while len(new):
                found = linked[new].any(axis=0) & ~reached
                reached |= found
                new = np.flatnonzero(found)
            head[reached] = node[start]
            waiting &= ~reached
    return head


def _comparer(least: float):
    """Arrow function over a group of tiles: each vector's links within its tile, and the smallest vector they lead to."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tile", "ascending"), ("side", "ascending"), ("node", "ascending")]).combine_chunks()
        tile, side, node, copies = (table.column(name).to_numpy() for name in ("tile", "side", "node", "copies"))
        counts, heads = np.zeros(len(node), np.int64), node.copy()
        cuts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1], True])
        for low, high in zip(cuts[:-1], cuts[1:]):
            vectors = _unit(table.column("embedding").slice(low, high - low).combine_chunks())
            linked = np.zeros((high - low, high - low), bool)
            for at in range(0, high - low, STRIP):
                linked[at: at + STRIP] = vectors[at: at + STRIP] @ vectors.T >= least
            # Rounding must not let two vectors differ about their link.
            linked = np.triu(linked, 1)
            linked |= linked.T
            if side[low] != side[high - 1]:
                linked &= side[low:high, None] != side[None, low:high]
            counts[low:high] = linked @ copies[low:high]
            heads[low:high] = _connected(linked, node[low:high])
        return pa.table({"node": node, "n": counts, "head": heads})

    return compare


def linked_vectors(vectors: DataFrame, least_cosine: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding",
                   label: str = "label", seed: int = 13) -> DataFrame:
    """Each vector's number of links and the smallest id it is connected with: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors link if they have the same label and length and a cosine of at least ``least_cosine``. A vector without label, one that is null
    or zero, and one with a null or non-finite entry link with nothing. Rows without an id link like others but give a component no
    id. ``kept`` marks the rows that bear their component's id.
    """
    entry_ok = lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall("embedding", entry_ok) & F.exists("embedding", lambda e: e != 0)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(embedding).alias("embedding"))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("label", "embedding"))).withColumn("length", F.size("embedding"))
    filled = rows.where("node is not null").select("node", "length", F.xxhash64("label", "length").alias("kind"), "embedding")
    largest = filled.groupBy("kind").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    buckets = filled.mapInArrow(_hasher(*table_plan(largest, least_cosine), seed), "key long, node long, leader long")
    ties = stored(buckets.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_first_finder, "a long, b long").distinct(), "vector-ties")

    tied = stored(ties.select(F.col("a").alias("node")).union(ties.select("b")).distinct(), "tied-vectors")
    found = stored(filled.join(broadcast_if_small(tied), "node", "left_semi").groupBy("node")
                   .agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies")), "tied-embeddings")
    both = (ties.join(found.select(F.col("node").alias("a"), F.col("embedding").alias("one")), "a")
            .join(found.select(F.col("node").alias("b"), F.col("embedding").alias("other")), "b"))
    # Two vectors that link with a third are at most twice the angle apart.
    circles = components(both.mapInArrow(_tie_checker(2 * least_cosine ** 2 - 1 - 1e-9), "a long, b long"))

    sizes = circles.groupBy("label").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("long")
    placed = (found.join(circles, "node").join(sizes, "label").withColumn("blocks", blocks)
              .withColumn("side", F.pmod(F.xxhash64("node"), "blocks")))
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "node", "embedding", "copies", "side", F.xxhash64("label", F.least("side", "other"), F.greatest("side", "other")).alias("tile"),
        "blocks")
    # Small circles go to a task together.
    together = max(1, found.count() // BLOCK_ROWS)
    batch = F.when(F.col("blocks") > 1, F.col("tile")).otherwise(F.pmod("tile", F.lit(together)))
    links = stored(tiles.withColumn("batch", batch).drop("blocks").groupBy("batch").applyInArrow(_comparer(least_cosine), "node long, n long, head long"),
                   "vector-links")
    joined = components(links.where("node != head").select(F.col("node").alias("a"), F.col("head").alias("b")))
    numbers = links.groupBy("node").agg(F.sum("n").alias("n"))
    copies = filled.groupBy("node").agg(F.count("*").alias("copies"))
    summary = stored(copies.join(numbers, "node", "left").join(joined, "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("label", "node").alias("component")), "vector-summary")
    members = rows.select("vec_id", "node").join(summary.where("n_links > 0"), "node", "left")
    smallest = members.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    component_id = F.coalesce("least", "vec_id")
    return members.join(smallest, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"))
