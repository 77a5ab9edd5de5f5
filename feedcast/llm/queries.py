"""Corpus jobs over a folder of tables: each runs one operator on its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcast.llm import (
    chat, classifier, html_text, importance, licenses, mixing, phrases, quality_rules, similarity, substrings, tokens, vector_links, whitening,
)
from feedcast.llm.shared import stored
from feedcast.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _single_spaced(text: Column) -> Column:
    """The words of a text joined by one space."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages that earlier documents have: word counts and a digest of what is left."""
    kept = substrings.remove_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(_single_spaced(F.col("text")), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words inside benchmark passages; a twentieth of its words makes it contaminated."""
    found = phrases.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        phrases.is_contaminated().alias("contaminated"))


def quality_rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts, distances to the corpus's own language references and the verdict per document."""
    docs = _table(spark, tables_dir, "documents")
    return quality_rules.quality_rules(docs, quality_rules.language_references(docs))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a factorisation machine fitted to two thirds of the labelled ids."""
    docs = _table(spark, tables_dir, "documents")
    scored = classifier.score(docs.select("doc_id", "text"), classifier.train(docs, _table(spark, tables_dir, "labels")))
    return scored.select("doc_id", classifier.is_held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all documents as token files and report each one's place, length and checksum as read back."""
    path = f"{new_work_dir(spark, 'tokens')}/files"
    tokens.write_tokens(_table(spark, tables_dir, "documents"), path, tokenizer or default_tokenizer(), end_id)
    return tokens.read_tokens(spark, path).mapInArrow(
        tokens.checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by links between texts that share three quarters of their shingles."""
    return similarity.similar_groups(_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    keyed = stored(mixing.with_keys(docs).drop("text"), "mixing-rows")
    return mixing.with_taken(keyed, mixing.mixing_plan(keyed)).select(
        "doc_id", F.col("mix_size").alias("size"), "source_size", "target", "taken")


def importance_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents by how much their words resemble the benchmark's: weight, score and rank of each."""
    return importance.importance_ranks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of the same label that point almost the same way: links and component of each vector."""
    return vector_links.linked_vectors(_table(spark, tables_dir, "embeddings"))


def embedding_whitening(spark: SparkSession, tables_dir: str, components: int = 8) -> DataFrame:
    """Every embedding on the main directions of all, scaled to variance one: a row for each vector and direction."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    fitted = whitening.fit_whitening(vectors, components)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    white = stored(whitening.whiten(vectors, fitted), "whitened")
    shares = F.array(*[F.lit(float(share)) for share in fitted.variances / (fitted.total or 1)])
    error = whitening.identity_error(white, len(fitted.variances))
    return white.select("vec_id", F.lit(fitted.n).cast("long").alias("n"), "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that documents name."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and report digests of the turns and of the text under the loss mask."""
    chats = chat.format_chat(chat.canonical_turns(chat.conversation_records(conversations)))
    read = chats.select("conv_id", "formatted", chat.read_turns("formatted").alias("turns"),
                        chat.read_loss_text("segments").alias("loss_text"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
