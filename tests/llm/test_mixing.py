import random
from collections import defaultdict

from feedcast.llm.mixing import mixed_texts, mixing_plan, with_keys, with_taken


def expected_targets(sizes):
    """Share out by weight; stop sources at twice their size; repeat with what is over."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_are_met_and_runs_agree(spark):
    rng = random.Random(8)
    rows = [(i, "a b\nc " * rng.randint(0, 60), rng.choice(["s1", "s2", "s3", "é", "", None, *["big"] * 8]), 0) for i in range(900)]
    rows += [(900, None, "s1", 0), (901, "", "none", 0), (902, "x y", "one", 0), (5, rows[5][1], rows[5][2], 0), (None, "a b c", "s2", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    keyed = with_keys(docs.drop("target"))
    got = with_taken(keyed, mixing_plan(keyed)).collect()
    assert len(got) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["mix_size"]
        sizes[r["source"]] += r["mix_size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    assert all(r["source_size"] == sizes[r["source"]] for r in got)
    want = expected_targets(sizes)
    assert {s: round(t, 6) for s, t in targets.items()} == {s: round(t, 6) for s, t in want.items()}
    assert all(abs(taken[s] - want[s]) <= 2 for s in want)
    again = with_keys(docs.drop("target").repartition(7))
    key = lambda r: (str(r["doc_id"]), r["taken"])
    assert sorted(map(key, with_taken(again, mixing_plan(again)).collect())) == sorted(map(key, got))
    mixed = mixed_texts(docs)
    assert mixed.columns == docs.columns
    texts = {r.text for r in docs.collect()}
    longest = {s: max(r["mix_size"] for r in got if r["source"] == s) for s in want}
    words = defaultdict(int)
    for r in mixed.collect():
        assert r["text"] in texts  # no text is cut
        words[r["source"]] += len(r["text"].split())
    assert all(abs(words[s] - want[s]) <= longest[s] / 2 + 1 for s in want)


def test_empty_table(spark):
    assert mixed_texts(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
