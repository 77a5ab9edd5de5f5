"""License notices in documents, found by MinHash over overlapping windows of text.

Each notice to look for is a set of five-word shingles. Windows a quarter longer than the notice, a quarter of its
length apart, cover a document, so that some window holds all of it. A window and a notice meet in a band if
the smallest of their shingles, under the band's own order, is the same. What meets is checked exactly: the window
must contain three quarters of the notice's shingles. Such a window shares at least half of all shingles that it and the notice
have, so 20 bands miss it with a probability of at most 0.5 ** 20. Notices of fewer than four shingles have to stand whole in a
window of their own length, which no band misses. A notice of three or four words, such as a license tag, is one shingle
of that length.

Versions of a license differ by a word or two. A window that could as well be another license's notice must
therefore contain a shingle that only its own notice has.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcast.llm.license_texts import NOTICES

SHINGLE = 5
SHORT = (3, 4)
BEGIN = "^"
BANDS = 20
BLOCK = 256
CONTAINED = 0.75


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), lambda once: use(once))[0]


def _shingles(text: str) -> Column:
    """Hashes of all five-word sequences of a text, lower-cased, without punctuation."""
    return _with(F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0)), lambda words: F.when(
        F.size(words) >= SHINGLE, F.transform(F.sequence(F.lit(1), F.size(words) - SHINGLE + 1),
                                              lambda at: F.xxhash64(F.slice(words, at, SHINGLE)))
    ).otherwise(F.array().cast("array<bigint>")))


def _short_shingles(text: str) -> Column:
    """Hashes of all sequences of three and four words; the beginning of the text counts as a word."""
    return _with(F.concat(F.array(F.lit(BEGIN)), F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0))), lambda words: F.concat(*[
        F.when(F.size(words) >= width, F.transform(F.sequence(F.lit(1), F.size(words) - width + 1), lambda at: F.xxhash64(F.slice(words, at, width))))
        .otherwise(F.array().cast("array<bigint>")) for width in SHORT]))


def _short_notices(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> list[dict]:
    """The notices of three or four words, each as one shingle."""
    split = [(license, re.findall(rf"[a-z0-9]+|^\{BEGIN}", notice.lower())) for license, notice in notices]
    short = [(license, words) for license, words in split if len(words) in SHORT]
    rows = spark.createDataFrame(short, "license string, words array<string>").select("license", F.xxhash64("words").alias("shingle")).distinct()
    return [row.asDict() for row in rows.orderBy("license", "shingle").collect()]


def _smallest(shingles: Column) -> Column:
    """In each band, the place of a set's first shingle in the band's order, and that shingle."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: _with(
        F.array_min(F.transform(shingles, lambda shingle: F.struct(F.xxhash64(shingle, band).alias("least"), shingle.alias("shingle")))),
        lambda first: F.struct(band.alias("band"), first["least"].alias("least"), first["shingle"].alias("shingle"))))


def _telling(shingles: list[int], others: list[set[int]]) -> list[list[int]]:
    """For each other notice that shares enough to be mistaken for this one: the shingles that only this one has."""
    own = set(shingles)
    alike = {frozenset(own - other) for other in others if len(own & other) >= CONTAINED * len(own)}
    return [sorted(only) for only in alike if only]


def _constant(value: list, kind: str) -> Column:
    """A nested value as one constant."""
    return F.from_json(F.lit(json.dumps({"value": value})), f"value {kind}")["value"]


def _contained(found: Column, notice: Column) -> Column:
    """The largest share of a notice's shingles that a window retrieved by its bands contains; null if none is."""
    size = F.size(notice["shingles"])
    quarter = F.floor(size / 4).cast("int")
    windows = F.transform(F.sequence(F.lit(1), F.size(found), F.greatest(quarter, F.lit(1))), lambda at: F.slice(found, at, size + quarter))
    # A window without any of the notice's smallest shingles can't agree in a band.
    meets = lambda window: F.arrays_overlap(window, notice["anchors"]) & F.forall(
        notice["telling"], lambda only: F.arrays_overlap(window, only)) & F.exists(notice["bands"], lambda band: F.array_min(
        F.transform(window, lambda shingle: F.xxhash64(shingle, band["band"]))) == band["least"])
    return F.array_max(F.transform(F.filter(windows, meets), lambda window: F.size(F.array_intersect(window, notice["shingles"])) / size))


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """The licenses that each document names: ``doc_id``, ``license`` and ``contained``, the best match's share of its notice.

    A row per row of ``docs`` and license found; one named without its version only if no version of it is. A notice that starts with "^" must begin the text. Notices of
    fewer than three words, that sign included, can't be found; null and empty texts have none. Documents are read once and never moved.
    """
    known = (docs.sparkSession.createDataFrame([*notices], "license string, notice string")
             .select("license", F.array_distinct(_shingles("notice")).alias("shingles"))
             .where(F.size("shingles") > 0).withColumn("bands", _smallest(F.col("shingles"))).collect())
    sets = [(row["license"], set(row["shingles"])) for row in known]
    table = _constant([{"license": row["license"], "shingles": row["shingles"],
                        "telling": _telling(row["shingles"], [other for name, other in sets if name != row["license"]]),
                        "anchors": sorted({band["shingle"] for band in row["bands"]}),
                        "bands": [{"band": band["band"], "least": band["least"]} for band in row["bands"]]} for row in known],
                      "array<struct<license string, shingles array<bigint>, telling array<array<bigint>>, anchors array<bigint>, bands array<struct<band int, least bigint>>>>")
    anchors = _constant(sorted({band["shingle"] for row in known for band in row["bands"]}), "array<bigint>")
    short = _short_notices(docs.sparkSession, notices)
    short_table = _constant(short, "array<struct<license string, shingle bigint>>")
    short_anchors = _constant(sorted({one["shingle"] for one in short}), "array<bigint>")
    longest = max((len(row["shingles"]) for row in known), default=0)

    def named(block: Column) -> Column:
        """The notices in a part of a document."""
        return _with(F.array_intersect(block, anchors), lambda hits: F.filter(F.transform(
            F.filter(table, lambda notice: F.arrays_overlap(hits, notice["anchors"])),
            lambda notice: F.struct(notice["license"].alias("license"), _contained(block, notice).alias("contained"))),
            lambda one: one["contained"] >= CONTAINED))

    # Each part goes on until the windows that begin in it end.
    parts = lambda found: F.transform(F.sequence(F.lit(1), F.size(found), F.lit(BLOCK)), lambda at: F.slice(found, at, BLOCK + 2 * longest))
    best = lambda all_found: F.transform(F.array_distinct(F.transform(all_found, lambda one: one["license"])), lambda name: F.struct(
        name.alias("license"), F.array_max(F.transform(F.filter(all_found, lambda one: one["license"] == name), lambda one: one["contained"])).alias("contained")))
    # A name without a version says nothing new next to one with it.
    exact = lambda all_named: F.filter(all_named, lambda one: ~F.exists(
        all_named, lambda other: F.rlike(other["license"], F.concat(F.lit("^"), one["license"], F.lit("-[0-9]")))))
    none = F.array().cast("array<struct<license string, contained double>>")
    notices_in = _with(_shingles(text), lambda found: F.when(F.arrays_overlap(found, anchors), F.flatten(F.transform(
        F.filter(parts(found), lambda block: F.arrays_overlap(block, anchors)), named))).otherwise(none))
    tags_in = _with(F.array_intersect(_short_shingles(text), short_anchors), lambda hits: F.when(F.size(hits) > 0, F.transform(
        F.filter(short_table, lambda one: F.array_contains(hits, one["shingle"])),
        lambda one: F.struct(one["license"].alias("license"), F.lit(1.0).alias("contained")))).otherwise(none))
    licenses = _with(F.concat(notices_in, tags_in), lambda all_found: F.when(F.size(all_found) > 0, _with(best(all_found), exact)))
    return (docs.select(F.col(doc_id).alias("doc_id"), F.explode(licenses).alias("found"))
            .select("doc_id", "found.license", "found.contained"))
