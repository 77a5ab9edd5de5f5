import random
import re

import pyarrow as pa

from feedcast.llm import similarity
from feedcast.llm.similarity import _shingles, similar_groups


def expected(rows):
    """Brute force over all pairs, then the smallest id of each component."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    ids = lambda k: [rows[i][0] for i in range(len(rows)) if label[i] == k and rows[i][0] is not None]
    return sorted(((rows[i][0], len(sets[i]), min(ids(label[i]), default=None)) for i in range(len(rows))), key=str)


def test_matches_brute_force(spark):
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(3000)}"
    common = [word() for _ in range(30)]
    rows = []
    for family in range(12):
        base = [word() for _ in range(rng.choice([6, 30, 80, 200]))]
        for _ in range(rng.choice([1, 3, 25])):
            copy = base[: len(base) - rng.randint(0, len(base) // 4)]
            for _ in range(rng.randint(0, 2 + len(copy) // 40)):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.3:
                copy += common
            rows.append((len(rows), " ".join(copy)))
    # A passage that makes up most of many texts, but not enough for a link.
    rows += [(1000 + i, " ".join([*common, *(word() for _ in range(rng.randint(2, 12)))])) for i in range(90)]
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, "A b"), (5004, "a  B"), (5005, "a b c"), (None, rows[0][1]),
             (None, "no id at all here"), (3, rows[3][1]), (5006, "x " * 4000), (5007, "x " * 900)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, size int").repartition(4)
    got = sorted((tuple(r) for r in similar_groups(docs).drop("row", "component").collect()), key=str)
    assert got == expected(rows)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_text_has_its_exact_number_of_shingles():
    text = " ".join(map(str, range(3_000_000)))
    (count, _), = _shingles(pa.array([text]))
    assert count == 2_999_996


def test_large_group_leaves_one_link_for_each_join(spark, monkeypatch):
    """Copies with two changed words each: most pairs are close, few link, and blocks split their tiles."""
    monkeypatch.setattr(similarity, "BLOCK_SETS", 16)
    sent = []
    found = similarity._cell_links
    monkeypatch.setattr(similarity, "_cell_links", lambda *tables: sent.append(found(*tables)) or sent[-1])
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(120):
        copy = list(base)
        for at in rng.sample(range(60), 2):
            copy[at] = f"n{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted((tuple(r) for r in got.drop("row", "component").collect()), key=str) == expected(rows)
    assert 0 < sent[0].distinct().count() < 20 * len(rows)
