"""Mixing of sources to target weights by weighted random draws.

A source that gives more than its own size is taken whole as often as it fits (complete
epochs); the rest of its target is drawn: each document gets an exponential random key
divided by its quality weight, and those with the smallest keys are taken up to the
rest (Efraimidis-Spirakis). The key up to which a source is taken is found from sums over
ranges of keys, so that the largest source is spread over many tasks. Taking documents is then a comparison of
keys, without moving texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedcast.llm.shared import broadcast_if_small, stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text; none if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def length_quality(size: Column, text: str) -> Column:
    """A quality weight from 0.1 to 1: texts of few words, or of odd word lengths, come later."""
    per_word = F.length(text) / F.greatest(size, F.lit(1))
    usual = F.when(per_word.between(3, 12), 1.0).otherwise(0.5)
    return F.coalesce(F.greatest(F.least(size / 50, F.lit(1.0)) * usual, F.lit(0.1)), F.lit(0.1))


def with_keys(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
              quality: Column | None = None, seed: int = 1) -> DataFrame:
    """Add ``mix_source``, ``mix_size`` (words) and ``mix_key`` (the random key; the same in every run)."""
    sized = docs.withColumns({"mix_source": F.col(source).cast("string"), "mix_size": word_count(text)})
    # Half-open draw from (0, 1].
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id).cast("string"), F.col(text)), 11) + 1) / float(1 << 53)
    weight = quality if quality is not None else length_quality(F.col("mix_size"), text)
    return sized.withColumn("mix_key", -F.log(draw) / weight)


def source_targets(sizes: DataFrame, share: float = 1.5, most_epochs: float = 2.0) -> DataFrame:
    """Add each source's ``target``: its share by weight of ``share`` times all words.

    ``sizes`` has ``source_size`` and ``weight`` for each source. A target stops at ``most_epochs`` times
    the source's size; what is over goes to the other sources by weight. With sources ordered by
    size for their weight, those that stop come first, which gives the common level of the rest in one pass.
    """
    limit, before = F.col("source_size") * most_epochs, Window.orderBy("limit_ratio", "mix_source")
    earlier, all_rows = before.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    ranked = sizes.withColumn("limit_ratio", limit / F.col("weight")).withColumn(
        "level", (F.sum("source_size").over(all_rows) * share - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
        / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    common = F.max(F.when(F.col("level") <= F.col("limit_ratio"), F.col("level"))).over(all_rows)
    return ranked.withColumn("target", F.least(limit, F.coalesce(common * F.col("weight"), limit))).drop("limit_ratio", "level")


def mixing_plan(keyed: DataFrame, weights: DataFrame | None = None, share: float = 1.5, most_epochs: float = 2.0) -> DataFrame:
    """What each source gives: ``target``, whole ``epochs``, and the key up to which it is taken once more.

    ``keyed`` has the columns of ``with_keys``. ``weights`` has ``mix_source`` and ``weight``;
    without it sources weigh the ``default_weights``. The document at ``cut`` gives the fraction ``cut_part`` of its words.
    """
    keyed = stored(keyed.select("mix_source", "mix_size", "mix_key"), "mixing-keys")
    sizes = stored(keyed.groupBy("mix_source").agg(F.sum("mix_size").alias("source_size"), F.count("*").alias("rows")), "source-sizes")
    weighed = sizes.withColumn("weight", default_weights()) if weights is None else (
        sizes.join(weights.withColumnRenamed("mix_source", "named"), F.col("mix_source").eqNullSafe(F.col("named"))).drop("named"))
    plan = stored(source_targets(weighed, share, most_epochs)
                  .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
                  .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
                  # Keys differ by factors; about as many ranges as the root of the source's rows keeps both small.
                  .withColumn("ranges", F.greatest(F.sqrt("rows"), F.lit(1.0))), "mixing-targets")
    small = broadcast_if_small(plan.select(F.col("mix_source").alias("named"), "rest", "ranges"))
    ranged = keyed.join(small, F.col("mix_source").eqNullSafe(F.col("named"))).where("rest > 0").withColumn(
        "range", F.floor(F.log(F.greatest("mix_key", F.lit(1e-300))) * F.col("ranges")))

    def first_over(rows: DataFrame, key: str, done: Column) -> DataFrame:
        """Of each source, the first group by ``key`` with which its sum reaches the rest."""
        total = F.sum("size").over(Window.partitionBy("mix_source").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)) + done
        return rows.withColumn("total", total).withColumn("before", F.col("total") - F.col("size")).where(
            (F.col("before") < F.col("rest")) & (F.col("total") >= F.col("rest")))

    at_range = first_over(ranged.groupBy("mix_source", "range", "rest").agg(F.sum("mix_size").alias("size")), "range", F.lit(0))
    in_range = (ranged.join(broadcast_if_small(stored(at_range.select(F.col("mix_source").alias("named2"), F.col("range").alias("at"),
                                                                      F.col("before").alias("done")), "mixing-ranges")),
                            F.col("mix_source").eqNullSafe(F.col("named2")) & (F.col("range") == F.col("at")))
                .groupBy("mix_source", "mix_key", "rest", "done").agg(F.sum("mix_size").alias("size")))
    cut = first_over(in_range, "mix_key", F.col("done")).select(
        F.col("mix_source").alias("named"), F.col("mix_key").alias("cut"), ((F.col("rest") - F.col("before")) / F.col("size")).alias("cut_part"))
    return stored(plan.join(cut, F.col("mix_source").eqNullSafe(F.col("named")), "left")
                  .select("mix_source", "source_size", "target", "epochs", "cut", "cut_part"), "mixing-plan")


def default_weights() -> Column:
    """Weights 3, 1, 2, repeating, for sources in code point order, a missing source last."""
    place = F.row_number().over(Window.orderBy(F.col("mix_source").asc_nulls_last())) - 1
    return F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), place % 3 + 1)


def with_taken(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``taken``: the words the mix takes of each document, repeats counted."""
    small = broadcast_if_small(plan.withColumnRenamed("mix_source", "planned"))
    extra = F.when(F.col("mix_key") < F.col("cut"), F.col("mix_size")).when(
        F.col("mix_key") == F.col("cut"), F.round(F.col("mix_size") * F.col("cut_part"))).otherwise(0)
    return keyed.join(small, F.col("mix_source").eqNullSafe(F.col("planned"))).drop("planned").withColumn(
        "taken", (F.col("epochs") * F.col("mix_size") + extra).cast("long"))


def mixed_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each time a document is taken.

    A source's last document is taken whole or not at all, whichever is nearer to the target; documents without words are not taken.
    """
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != text]).alias("row"), F.col(text).alias("text"))
    keyed = with_keys(rows, f"row.{doc_id}", "text", f"row.{source}", **options)
    once_more = (F.col("mix_key") < F.col("cut")) | ((F.col("mix_key") == F.col("cut")) & (F.col("cut_part") >= 0.5))
    copies = (F.col("epochs") + F.when(once_more, 1).otherwise(0)).cast("int")
    taken = with_taken(keyed, mixing_plan(keyed)).where((F.col("mix_size") > 0) & (copies > 0))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).select(
        *[F.col("text").alias(name) if name == text else F.col(f"row.`{name}`") for name in docs.columns])
