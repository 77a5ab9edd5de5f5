import random

from pyspark.sql import functions as F

import corpus_pipeline

WORDS = "the of river house small green walks under bright stone road paper winter garden".split()


def test_stages_keep_columns_and_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd).cache()
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() < (docs.count() if name != "source mixing" else 2.5 * docs.count()), name
        if name == "near duplicates":
            assert kept.where("trim(text) != ''").groupBy("doc_id", "text").count().where("count > 1").isEmpty()
        docs = kept
    written = corpus_pipeline.run(spark, odd)
    assert written.count() == docs.count()
    assert written.agg(F.sum("n_tokens"), F.max(F.col("start") + F.col("n_tokens"))).first() == written.agg(
        F.sum(F.size("tokens")), F.sum("n_tokens")).first()


def test_columns_and_clean_documents_survive(spark, odd):
    # Made-up documents whose columns are named like those that the operators add.
    rng, names = random.Random(2), ["doc_id", "text", "source", "key", "quality_score", "row", "component", "n"]
    text = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(n))
    copy = text(80)
    texts = [(1, copy), (2, copy + " end"), (2, text(90)), (3, copy), (3, copy), (4, None), (4, None), (5, ""), (6, text(70))]
    docs = spark.createDataFrame([(i, t, "s", f"k{n}", 0.25, n, "c", -1.5) for n, (i, t) in enumerate(texts)],
                                 "doc_id long, text string, source string, key string, quality_score double, row int, component string, n double")
    stages = dict(corpus_pipeline.STAGES[:-1])
    kept = stages["near duplicates"](spark, docs, odd)
    assert kept.columns == names and sorted(r.row for r in kept.collect()) == [0, 2, 5, 6, 7, 8]
    for name, stage in stages.items():
        rows = {tuple(r) for r in docs.collect()}
        found = stage(spark, docs, odd)
        assert found.columns == names and {tuple(r) for r in found.collect()} <= rows, name
        assert stage(spark, docs.limit(0), odd).count() == 0, name
