import random
import re

from feedcast.llm.phrases import build_index, contamination, find_passages

# Words of the made-up texts below; a few are frequent.
VOCABULARY = ["The", "of"] * 8 + [f"word{i}" for i in range(60)] + ["Été", "naïve", "x1"]


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(docs, items, width):
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            ws = words(item)
            for i in range(max(len(ws) - width + 1, 1 if ws else 0)):
                window = ws[i:i + width]
                for s in range(len(own) - len(window) + 1):
                    if own[s:s + len(window)] == window:
                        hit.update(range(s, s + len(window)))
                        found.add(str(item_id))
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choices(VOCABULARY, k=n))
    items = [(i, text(rng.choice([4, 13, 20, 30]))) for i in range(12)]
    items += [(12, "The"), (13, ""), (14, None), (15, items[0][1]), (15, "?!")]
    docs = [(i, text(rng.randint(0, 200))) for i in range(30)]
    docs += [(100 + i, f"{text(9)}, {item or ''}! {text(5)}") for i, (_, item) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "?!"), (203, "the " * 300), (100, docs[30][1]), (None, items[3][1])]
    got = contamination(
        spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, item_id int, key int").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), width=13)
    rows = [(r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got.collect()]
    assert sorted(rows, key=str) == expected(docs, items, 13)


def test_words_nearby(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one so two three"), (3, "one a b c d two three")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three")], "item_id long, text string")
    index = build_index(docs)
    assert find_passages(index, items).count() == 1
    assert [(r["begin"], r["end"]) for r in find_passages(index, items, slop=1).sort("end").collect()] == [(0, 3), (0, 4)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination(none, items).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert contamination(one, items).first()["n_hit"] == 0
