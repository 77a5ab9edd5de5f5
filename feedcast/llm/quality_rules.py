"""Quality rules: repetition counts, and how far a text's make-up lies from its language's.

A language reference holds the shares of character classes and of the language's most
common words over a whole corpus. A text is kept if its two histograms are close
(Jensen-Shannon distance) to those of at least one reference. A text's own words and characters are taken
out of its language's reference first, so that no text vouches for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcast.llm.words import (
    ALPHANUMERIC_LOWER, SPACED, WordRule, Words, covered, mix, slices, window_hashes, window_starts,
)

CLASSES = ("lower", "upper", "digit", "space", "punctuation", "symbol", "other")
SYMBOLS = b"#*$%&|<>"
LANGUAGES = 64
REFERENCE_WORDS = 50
CELLS = 1 << 22

_LINE = np.ones(256, dtype=bool)
_LINE[10] = False
LINES = WordRule(_LINE, fold=False)


def _classes() -> np.ndarray:
    """Character class of each first byte; bytes that continue a character have the class after the last."""
    table = np.full(256, CLASSES.index("symbol"))
    for kind, members in (("lower", b"abcdefghijklmnopqrstuvwxyz"), ("upper", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                          ("digit", b"0123456789"), ("space", b" \t\n\x0b\x0c\r"), ("punctuation", b".,;:!?'\"()-")):
        table[list(members)] = CLASSES.index(kind)
    table[0x80:0xC0] = len(CLASSES)
    table[0xC0:] = CLASSES.index("other")
    return table


_CLASS_OF = _classes()


def class_counts(words: Words) -> np.ndarray:
    """Characters of each class in each text."""
    kinds, texts = len(CLASSES) + 1, len(words.bounds) - 1
    cell = np.take(_CLASS_OF, words.data, mode="clip")
    cell += np.repeat(np.arange(texts) * kinds, np.diff(words.bounds))
    return np.bincount(cell, minlength=texts * kinds).reshape(texts, kinds)[:, :-1]


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags)][bounds])


def _duplicates(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur again in the same text: any occurrence, and all but the first."""
    value = mix(hashes + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(value, kind="stable")
    same = value[order][1:] == value[order][:-1]
    again, later = np.zeros(len(value), bool), np.zeros(len(value), bool)
    later[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, later


def repetition_counts(words: Words, texts: pa.Array) -> dict[str, np.ndarray]:
    """Characters in words, symbols, repeated lines and words in repeated three-word windows, per text."""
    owners, hashes = words.owners(), words.hashes()
    lengths = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    lines = Words(texts, LINES)
    wordy = np.searchsorted(words.begins, lines.ends) > np.searchsorted(words.begins, lines.begins)
    _, later = _duplicates(lines.hashes(), lines.owners())
    begins = window_starts(words.first, 3)
    repeated, _ = _duplicates(window_hashes(hashes, 3)[begins], owners[begins])
    inside = covered(len(hashes), begins[repeated], begins[repeated] + 3)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(np.r_[0, np.cumsum(lengths[words.ends] - lengths[words.begins])][words.first]),
        "n_symbols": _per_text(np.take(symbol, words.data, mode="clip"), words.bounds),
        "n_dup_lines": _per_text(later & wordy, lines.first),
        "n_repeat_words": _per_text(inside, words.first),
    }


def _reference_counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: character classes, words in total (under an empty name) and each word of each language in each slice."""
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"), ALPHANUMERIC_LOWER)
        coded = batch.column("lang").dictionary_encode()
        lang, langs = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
        classes = np.zeros((langs, len(CLASSES)), np.int64)
        np.add.at(classes, lang, class_counts(words))
        owner = np.repeat(lang, words.counts)
        _, first, n = np.unique(mix(words.hashes() + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_counts=True)
        raw = words.data.tobytes().lower()
        names = [raw[low:high].decode("utf-8", "replace") for low, high in zip(words.begins[first].tolist(), words.ends[first].tolist())]
        of = np.r_[np.repeat(np.arange(langs), len(CLASSES)), np.arange(langs), owner[first]]
        yield pa.RecordBatch.from_arrays(
            [coded.dictionary.take(pa.array(of)), pa.array(np.arange(len(of)) >= classes.size),
             pa.array([*CLASSES * langs, *[""] * langs, *names], pa.string()),
             pa.array(np.r_[classes.ravel(), np.bincount(owner, minlength=langs), n].astype(np.int64))], ["lang", "is_word", "name", "n"])


@dataclass
class Reference:
    """Shares of the character classes and of the common words (the rest is the last share) of a language.

    ``n_chars`` and ``n_words`` are what the shares are taken of.
    """

    lang: str
    classes: np.ndarray
    words: list[str]
    shares: np.ndarray
    n_chars: int
    n_words: int

    def distances(self, classes: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Distances of texts, given their shares, in character classes and in common words."""
        return np.stack([jensen_shannon(classes, self.classes), jensen_shannon(shares, self.shares)])

    def distances_of_members(self, classes: np.ndarray, shares: np.ndarray, n_chars: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """The same for texts that the reference was counted from, each compared with the rest."""
        far = []
        for own, n, all_shares, total in ((classes, n_chars, self.classes, self.n_chars), (shares, n_words, self.shares, self.n_words)):
            others = np.maximum(0, np.round(all_shares * total - own * n[:, None]))
            far.append(jensen_shannon(own, others / np.maximum(others.sum(axis=1), 1)[:, None]))
        return np.stack(far)


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang", common: int = 50) -> list[Reference]:
    """References of all the corpus's languages, from all its texts.

    Texts whose language is null or blank could be anything and are left out. The result has ``common`` words for each language.
    """
    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where(F.trim("lang") != "")
    counts = (rows.mapInArrow(_reference_counter, "lang string, is_word boolean, name string, n long")
              .groupBy("lang", "is_word", "name").agg(F.sum("n").alias("n")))
    # Spark applies this limit before it moves rows, so a large vocabulary never meets in one task.
    rank = F.row_number().over(Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "name"))
    found: dict[str, dict[bool, dict[str, int]]] = {}
    for row in counts.withColumn("rank", rank).where(F.col("rank") <= common + 1).orderBy("lang", "is_word", "rank").toLocalIterator():
        found.setdefault(row["lang"], {True: {}, False: {}})[row["is_word"]][row["name"]] = row["n"]
    references = []
    for name, parts in found.items():
        total, classes = parts[True].pop("", 0), np.array([parts[False].get(k, 0) for k in CLASSES], float)
        if total and classes.sum():
            shares = np.array([*parts[True].values()], float) / total
            references.append(Reference(name, classes / classes.sum(), [*parts[True]],
                                        np.r_[shares, max(0.0, 1 - shares.sum())], int(classes.sum()), total))
    return references


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) of each row of ``p`` to ``q``."""
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(a > 0, a * np.log2(a / middle), 0).sum(axis=1)

    return np.sqrt(np.clip((divergence(p) + divergence(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def _word_shares(plain: Words, hashes: np.ndarray, terms: np.ndarray, low: int, high: int) -> np.ndarray:
    """Share of each of the sorted ``terms`` among the words of the texts from ``low`` to ``high``."""
    own, sizes = hashes[plain.first[low]: plain.first[high]], plain.counts[low:high]
    at = np.minimum(np.searchsorted(terms, own), len(terms) - 1)
    at = np.where(terms[at] == own, at, len(terms)) + np.repeat(np.arange(high - low) * (len(terms) + 1), sizes)
    counts = np.bincount(at, minlength=(high - low) * (len(terms) + 1)).reshape(high - low, -1)
    return counts / np.maximum(sizes, 1)[:, None]


def _rule_checker(references):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: list[Reference] = references.value
        wanted = [Words(pa.array(r.words, pa.string()), ALPHANUMERIC_LOWER).hashes() for r in known]
        # Languages and texts are compared in blocks, so that many of both need no more memory.
        blocks = [(np.unique(np.concatenate(wanted[at: at + LANGUAGES])), [*zip(known, wanted)][at: at + LANGUAGES])
                  for at in range(0, len(known), LANGUAGES)]
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            words = Words(texts, SPACED)
            columns = repetition_counts(words, texts)
            classes = class_counts(words).astype(float)
            n_chars = classes.sum(axis=1)
            classes /= np.maximum(n_chars, 1)[:, None]
            langs = np.array(batch.column("lang").to_pylist(), object)
            plain = Words(texts, ALPHANUMERIC_LOWER)
            hashes = plain.hashes()
            far = np.ones((2, len(batch)))
            for terms, block in blocks:
                step = max(1, CELLS // (len(terms) + 1))
                for low in range(0, len(batch), step):
                    high = min(low + step, len(batch))
                    shares, n_words = _word_shares(plain, hashes, terms, low, high), np.maximum(plain.counts[low:high], 1)
                    for reference, own in block:
                        common = shares[:, np.searchsorted(terms, own)]
                        common = np.c_[common, np.maximum(0, 1 - common.sum(axis=1))]
                        pair = reference.distances(classes[low:high], common)
                        member = np.flatnonzero(langs[low:high] == reference.lang)
                        left = np.full(high - low, reference.n_words)
                        if len(member):
                            left[member] -= plain.counts[low:high][member]
                            pair[:, member] = reference.distances_of_members(
                                classes[low:high][member], common[member], n_chars[low:high][member], plain.counts[low:high][member])
                        # Chance alone puts two samples at a distance: about bins / (8 n), squared, for n words of each.
                        chance = len(reference.shares) / 8 * (1 / n_words + 1 / np.maximum(left, 1))
                        pair[1] = np.sqrt(np.maximum(0, pair[1] ** 2 - chance))
                        pair[:, left < REFERENCE_WORDS] = 1
                        nearer = pair.sum(axis=0) < far[:, low:high].sum(axis=0)
                        far[:, low:high] = np.where(nearer, pair, far[:, low:high])
            columns |= {"class_distance": far[0], "word_distance": far[1]}
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns.values())],
                                             ["doc_id", *columns])

    return check


def quality_rules(docs: DataFrame, references: list[Reference], doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  min_words: int = 50, max_class_distance: float = 0.27, max_word_distance: float = 0.27,
                  min_words_for_distance: int = 50) -> DataFrame:
    """Counts, distances to the nearest language reference and the verdict for each text.

    ``base_failed``: fewer than ``min_words`` words, or over half of them in repeated
    three-word windows. ``kept``: not failed, and both distances within their limits; texts
    under ``min_words_for_distance`` words are too short for the distances to count. A null or empty text has no words
    and fails. Without references only the base rules count. ``references`` are those of the same ``docs``; a text whose
    language has fewer than ``REFERENCE_WORDS`` other words has to resemble another language.
    """
    known = docs.sparkSession.sparkContext.broadcast(references)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).mapInArrow(
        _rule_checker(known), "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, class_distance double, word_distance double")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    close = (F.col("class_distance") <= max_class_distance) & (F.col("word_distance") <= max_word_distance)
    if not references:
        close = F.lit(True)
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (close | (F.col("n_words") < min_words_for_distance)))
