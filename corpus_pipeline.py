"""A corpus pipeline: from raw documents to token files for training.

Each stage takes the documents its predecessor kept and returns those it keeps, with the
same columns; the last one returns the written token rows. Stages are written to shared storage
and read back, so that a lost executor never costs more than its part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcast.llm import classifier, mixing, phrases, similarity, tokens
from feedcast.llm.queries import default_tokenizer
from feedcast.llm.shared import broadcast_if_small, row_key, stored
from feedcast.session import new_work_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier gives less than one chance in two.

    Null and empty texts are scored like others; of repeated rows all stay or none.
    """
    machine = classifier.train(docs, _table(spark, sf_dir, "labels"))
    rest = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("row")
    good = classifier.score(docs.select(rest, "text"), machine).where("quality_score >= 0.5")
    return good.select(*["text" if name == "text" else F.col(f"row.`{name}`") for name in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, repeated rows included.

    Rows without an id count as last. Texts that are null or have no words all stay. An id that unrelated texts share
    does not tie them together.
    """
    groups = stored(similarity.similar_groups(docs).where("component is not null").select("doc_id", "row", "component"), "groups")
    place = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row").alias("row"))
    first = groups.groupBy("component").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    members = stored(groups.join(first, "component").groupBy("row").agg(F.max(F.col("row") == F.col("first.row")).alias("stays"),
                                                                        F.count("*").alias("n")), "group-members")
    key = row_key("doc_id", "text")
    named = lambda rows: broadcast_if_small(members.where(rows).select(F.col("row").alias("_member")))
    once = docs.join(named("stays and n > 1"), key == F.col("_member"), "left_semi").groupBy(key.alias("_member")).agg(
        F.first(F.struct(*[F.col(f"`{name}`") for name in docs.columns])).alias("_row"))
    return docs.join(named("n > 1 or not stays"), key == F.col("_member"), "left_anti").union(once.select("_row.*"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more.

    Null and empty texts stay; of repeated rows all stay or none.
    """
    found = phrases.contamination(docs, _table(spark, sf_dir, "benchmark"))
    dropped = stored(found.where(phrases.is_contaminated()).select(F.col("key").alias("_dropped")).distinct(), "contaminated")
    return docs.join(broadcast_if_small(dropped), row_key("doc_id", "text") == F.col("_dropped"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its target; documents taken more than once are repeated, those without words are left out."""
    return mixing.mixed_texts(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files and return their rows, as read back; a null or empty text has its end token alone."""
    path = f"{new_work_dir(spark, 'tokens')}/files"
    tokens.write_tokens(docs, path, default_tokenizer(), end_id=1)
    return tokens.read_tokens(spark, path)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
