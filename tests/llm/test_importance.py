import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa

from feedcast.llm import importance
from feedcast.llm.words import ALPHANUMERIC_LOWER, Words


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, target, percent, least_words, seed):
    """The sample by plain sums, one document after the other."""
    bucket = lambda word: zlib.crc32(word.encode()) % 10000
    count = lambda texts: np.bincount([bucket(w) for t in texts for w in words_of(t)], minlength=10000).tolist()
    s, t = count([text for _, text in docs]), count(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        found = words_of(text)
        weight = sum(gain[bucket(w)] for w in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


def documents():
    rng = random.Random(5)
    word = lambda: rng.choice(["Zażółć", "naïve", "über", "x" * 70, "é" * 50]) if rng.random() < 0.02 else f"w{int(rng.paretovariate(0.6)) % 5000}"
    docs = [(i, " ".join(word() for _ in range(rng.choice([0, 3, 19, 20, 60, 400])))) for i in range(400)]
    return docs + [(1000, None), (1001, " \n"), (1002, "the " * 70000), (1003, docs[7][1]), (7, docs[7][1]), (None, docs[9][1])]


def test_matches_plain_sums(spark):
    docs, target = documents(), [" ".join(f"w{i % 40}" for i in range(300)), None, "Zażółć gęślą"]
    table = spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id long, text string, weight string, rank int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (10, 100):
        got = importance.importance_ranks(table, wanted, percent=percent).collect()
        assert sorted(map(tuple, got), key=str) == expected(docs, target, percent, 20, 2024)
    sample = importance.importance_sample(table, wanted)
    assert sample.columns == table.columns
    assert {r.doc_id for r in sample.collect()} == {r[0] for r in expected(docs, target, 10, 20, 2024) if r[4]}


def test_ranks_go_on_over_several_sorted_parts(spark, monkeypatch):
    monkeypatch.setattr(importance, "SORTED_ROWS", 50)
    docs, target = documents(), ["w1 w2 w3"]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = importance.importance_ranks(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=90).collect()
    assert sorted(map(tuple, got), key=str) == expected(docs, target, 90, 20, 2024)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert importance.importance_ranks(none, some).count() == 0
    assert importance.importance_ranks(some, none, percent=100).first()["rank"] == 1


def test_word_checksums():
    text = "Ab é 9 " + "q" * 64 + " " + "r" * 65 + " " + "Z" * 1000
    found = importance.word_checksums(Words(pa.array([text, None]), ALPHANUMERIC_LOWER))
    assert found.tolist() == [zlib.crc32(w.encode()) for w in words_of(text)]
