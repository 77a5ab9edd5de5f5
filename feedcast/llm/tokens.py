"""Token ids of a corpus as Parquet files for training readers.

Each file holds whole texts in ascending id order: ``doc_id``, the place of its first
token in the shard, the number of tokens and the ids as a list column. Ids are written
with dictionary encoding where a page repeats few ids and with delta encoding otherwise;
row groups have a set size, and page indexes let a reader fetch the metadata columns or
the tokens of a few texts without the rest.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcast.llm.shared import text_volume
from feedcast.llm.words import release_memory, slices

SHARD_BYTES = 64 << 20
CACHED_WORDS = 200_000
CACHED_STEMS = 400_000
LETTERS = "".join(chr(c) for c in range(0x100) if chr(c).isalpha() and chr(c) not in "ªµº")
# Marks that are no part of contractions or control tokens.
MARKS = '!"#$%&()*+,-./:;=?@[\\]^_`{}~'
_PLAIN_WORD = re.compile(f"([{re.escape(MARKS)}]*)([{LETTERS}]+)([{re.escape(MARKS)}]*)").fullmatch
_MARKED_WORD = r"(\pL)([" + re.escape(MARKS) + r"]+)( |$)"

FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class Encoder:
    """Encodes texts to little-endian 32-bit ids.

    A tokenizer that never joins characters across a space or line break
    (``joins_no_words``) is asked once for each word, whose ids are kept. Words of letters
    alone, or with marks around them, go straight to its model: what the model sees of a letter does not depend on
    the letters around it, so it is looked up letter by letter. Beyond ``CACHED_WORDS`` only the words at hand are kept,
    the common ones among them. Stems, which words share whatever their case and the marks around them, are kept longer.
    """

    def __init__(self, path: str, by_word: bool):
        self.tokenizer, self.by_word = _tokenizer(path), by_word
        self.forget()
        if by_word:
            self.seen = {ord(letter): self._seen(letter) for letter in LETTERS}

    def forget(self) -> None:
        self.known: dict[str, bytes] = {"": b""}
        self.stems: dict[str, bytes] = {}  # and runs of marks

    def _seen(self, letter: str) -> str:
        """The letter after normalisation and splitting, as the tokenizer's model gets it."""
        normalized = self.tokenizer.normalizer.normalize_str(letter)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalized))

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<i4").tobytes() for encoding in found]

    def _marks(self, run: str) -> bytes:
        if run not in self.stems:
            self.stems[run] = self._encoded([run])[0]
        return self.stems[run]

    def _learn(self, words: list[str]) -> None:
        other, stems, tokenize = [], self.stems, self.tokenizer.model.tokenize
        if len(stems) + len(words) > CACHED_STEMS:
            stems.clear()
        for word in words:
            match = _PLAIN_WORD(word)
            if match is None:
                other.append(word)
                continue
            before, stem, after = match.groups()
            stem = stem.translate(self.seen)
            ids = stems.get(stem)
            if ids is None:
                ids = stems[stem] = array("I", [token.id for token in tokenize(stem)]).tobytes()
            if before:
                ids = self._marks(before) + ids
            self.known[word] = ids + self._marks(after) if after else ids
        self.known.update(zip(other, self._encoded(other)))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._encoded(texts)
        lines = pc.replace_substring(pa.array(texts, pa.string()), "\n", " ")
        # Marks after a word become a word of their own, which leaves fewer different words.
        split = pc.split_pattern(pc.replace_substring_regex(lines, _MARKED_WORD, r"\1 \2\3"), " ")
        places = split.flatten().dictionary_encode()
        words, known = places.dictionary.to_numpy(zero_copy_only=False).tolist(), self.known
        new = [word for word in words if word not in known]
        if len(known) + len(new) > CACHED_WORDS:
            known = self.known = {word: known[word] for word in words if word in known}
        self._learn(new)
        found = [known[word] for word in words]
        # The ids of all different words, one after the other, are dealt out to the places where the words stand.
        ids, sizes = np.frombuffer(b"".join(found), "<i4"), np.fromiter(map(len, found), int, len(found)) // 4
        places = places.indices.to_numpy()
        ends = np.r_[0, np.cumsum(sizes[places])]
        shift = (np.cumsum(sizes) - sizes)[places] - ends[:-1]
        data = ids[np.arange(ends[-1]) + np.repeat(shift, sizes[places])].tobytes()
        bounds = 4 * ends[np.r_[0, np.cumsum(split.value_lengths().to_numpy())]]
        return [data[begin:end] for begin, end in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=1)
def _encoder_of(path: str, by_word: bool) -> Encoder:
    """One encoder per Python worker; reading the tokenizer's file takes longer than many a task."""
    return Encoder(path, by_word)


def joins_no_words(path: str) -> bool:
    """Whether the tokenizer drops white space before it looks for tokens, and takes letters and marks apart."""
    tokenizer = _tokenizer(path)
    one = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return all(one(a + gap + b) == one(a) + one(b) for gap in (" ", "\n", " \n ") for a, b in
               (("the", "of"), ("it", "'s"), ("a.", ".b"), ("9", "9"), ("e", "́"), ("<|", "|>"), ("", "a"), ("a", ""))) and all(
        one(f"{mark}the{mark}") == one(mark) + one("the") + one(mark) for mark in MARKS) and not any(
        mark in token.content for token in tokenizer.get_added_tokens_decoder().values() for mark in MARKS)


def _encoder(path: str, end_id: int, by_word: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset, end = _encoder_of(path, by_word), 0, np.array([end_id], "<i4").tobytes()
        try:
            for batch in slices(batches, "text", 2 << 20):
                texts = [text or "" for text in batch.column("text").to_pylist()]
                ids = [found + end for found in encoder(texts)]
                bounds = np.r_[0, np.cumsum([len(i) // 4 for i in ids])]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), batch.column("shard"), pa.array(offset + bounds[:-1]), pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4"))),
                ], ["doc_id", "shard", "offset", "n_tokens", "tokens"])
                offset += int(bounds[-1])
        finally:
            # The worker lives on and serves other stages.
            encoder.forget()
            release_memory()

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                 text: str = "text") -> None:
    """Encode every text and write it, with ``end_id`` after it, in ascending ``doc_id`` order.

    Rows without an id come first; a null text gives the end id alone; rows that share an
    id follow each other, ordered by text. ``tokenizer`` is the path of a file that every executor can read.
    """
    shards = int(max(docs.sparkSession.sparkContext.defaultParallelism, -(-text_volume(docs, text) // SHARD_BYTES)))
    rows = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
            .withColumn("shard", F.spark_partition_id()))
    (rows.mapInArrow(_encoder(tokenizer, end_id, joins_no_words(tokenizer)),
                     "doc_id long, shard int, offset long, n_tokens long, tokens array<int>")
     .write.options(**FILE_OPTIONS).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (ids of all texts before it), ``n_tokens`` and ``tokens``."""
    files = spark.read.parquet(path)
    sizes = files.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begin"))
    return files.join(F.broadcast(begins), "shard").select(
        "doc_id", (F.col("begin") + F.col("offset")).alias("start"), "n_tokens", "tokens")


def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: replaces ``tokens`` by the CRC-32 of the ids as little-endian 32-bit integers."""
    import zlib

    for batch in batches:
        lists = batch.column("tokens")
        data, bounds = lists.flatten().to_numpy().astype("<i4", copy=False), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
        sums = [zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])
        del batch, lists, data
        release_memory()
