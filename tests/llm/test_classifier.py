import random
import zlib

import numpy as np

from feedcast.llm.classifier import FactorisationMachine, is_held_out, score, train


def test_margin_equals_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    machine = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 3)))
    owner, feature, value = np.array([0, 0, 0, 1]), np.array([1, 4, 7, 2]), np.array([0.5, 1.0, 2.0, 1.5])
    pairs = sum(machine.factors[feature[i]] @ machine.factors[feature[j]] * value[i] * value[j]
                for i in range(3) for j in range(i + 1, 3))
    want = [0.3 + machine.weights[feature[:3]] @ value[:3] + pairs, 0.3 + machine.weights[2] * 1.5]
    assert np.allclose(machine.margins(owner, feature, value, 2)[0], want)


def test_learns_from_other_rows_and_scores_odd_ones(spark):
    rng = random.Random(2)
    # Made-up texts: good ones are words, bad ones have a symbol after each.
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [" ".join(word() + ("" if i % 2 else "###") for _ in range(rng.randint(30, 90))) for i in range(300)]
    rows = [(i, t, "en", 5.0) for i, t in enumerate(texts)] + [(300, None, "en", 1.0), (301, "", None, None), (None, "a b", "", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality_score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(5, None), (None, 1), (999, 1)], "doc_id long, quality int")
    machine = train(docs, labels, max_rows=150)
    got = score(docs, machine).withColumn("held_out", is_held_out()).collect()
    assert len(got) == len(rows) and all(0 <= r["quality_score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"] and r["doc_id"] < 300]
    assert {r["doc_id"] for r in held} == {i for i in range(300) if zlib.crc32(str(i).encode()) % 3 == 1}
    assert np.mean([(r["quality_score"] >= 0.5) == r["doc_id"] % 2 for r in held]) > 0.97
    again = train(docs.repartition(5), labels.repartition(3), max_rows=150)
    assert np.array_equal(machine.factors, again.factors)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    machine = train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert score(docs, machine).count() == 0
    assert score(spark.createDataFrame([(1, "a")], "doc_id long, text string"), machine).first()["quality_score"] == 0.5
