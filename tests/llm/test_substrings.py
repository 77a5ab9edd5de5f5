import hashlib
import re

import pytest

from feedcast.llm.substrings import remove_repeats

# Words of the made-up texts below.
ALPHABET = [f"w{i}" for i in range(40)]


def expected(rows, window):
    """Brute force over all windows."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc, _), ws in zip(rows, words):
        for i in range(len(ws) - window + 1):
            key, order = tuple(ws[i:i + window]), float("inf") if doc is None else doc
            first[key] = min(first.get(key, order), order)
    out = []
    for (doc, _), ws in zip(rows, words):
        gone = set()
        for i in range(len(ws) - window + 1):
            if first[tuple(ws[i:i + window])] < (float("inf") if doc is None else doc):
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(ws) if i not in gone)
        out.append((doc, len(ws), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def cases():
    import random
    rng = random.Random(5)
    passage = " ".join(rng.choices(ALPHABET, k=30))
    rows = [(i, " ".join(rng.choices(ALPHABET, k=rng.randint(0, 60)))) for i in range(40)]
    rows += [(100 + i, f"{a}\n{passage}  {b}") for i, (a, b) in enumerate(zip("abcdefgh", "stuvwxyz"))]
    rows += [(200, None), (201, ""), (202, " \n "), (203, passage), (203, passage), (203, "other " + passage),
             (None, passage), (204, "x " * 5000), (205, "x " * 40), (206, passage + " " + passage), (-1, passage[:60])]
    return rows


@pytest.mark.parametrize("window", [3, 13])
def test_matches_brute_force(spark, window):
    rows = cases()
    docs = spark.createDataFrame([(d, t, "clash", 1) for d, t in rows],
                                 "doc_id long, text string, begins string, n_words int").repartition(3)
    got = [(r["doc_id"], r["n_words"], r["n_removed"],
            hashlib.sha256(" ".join(re.findall(r"[^\x20\x09-\x0D]+", r["text"])).encode()).hexdigest())
           for r in remove_repeats(docs, window=window).collect()]
    assert sorted(got, key=str) == expected(rows, window)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
