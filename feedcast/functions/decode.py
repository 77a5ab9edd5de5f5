"""Decoding of broker messages into typed readings.

A message value is one flat JSON object. Every wire field is first read as text
(JSON numbers keep their literal text), then cast to its column type with
``try_cast``, so a malformed message, a wrong-case field name, ``"-"`` in a
numeric field or an out-of-range number gives a null instead of failing the
job. Integer columns take the integer part of a decimal ("12.7" gives 12).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcast.feeds import FeedSpec
from feedcast.functions.numbers import numeric_text, whole_number

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def wire_schema(spec: FeedSpec) -> T.StructType:
    """All-text schema of a feed's JSON payload (field names are case-sensitive)."""
    return T.StructType([T.StructField(f.wire, T.StringType(), True) for f in spec.wire_fields])


def typed(text: Column, dtype: str) -> Column:
    """Cast wire text to a column type; anything that does not fit becomes null."""
    if dtype == "string":
        return text
    if dtype == "float":
        return numeric_text(text).try_cast(T.FloatType())
    if dtype in ("int", "bigint"):
        return whole_number(text, T.IntegerType() if dtype == "int" else T.LongType())
    raise ValueError(f"unsupported wire type {dtype!r}")


def finished(df: DataFrame, values: Column, name: str) -> DataFrame:
    """Add a column whose values are worked out once for each row.

    The optimizer copies an expression into every column and filter that uses it; it does not look behind a
    generator, so what comes later reads the finished value. The array always has one item, hence one row each.
    """
    return df.select("*", F.explode_outer(F.array(values)).alias(name))


def decode_messages(messages: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One typed reading per message, columns named as in the feed's archive.

    The value has to be one JSON object and nothing else. Read as the only item of an array, text after
    the object is an error, unless it closes the array; such a value has to be readable as a field too.
    ``keep`` lists envelope columns carried in front of the decoded ones.
    """
    schema = wire_schema(spec)
    texts = messages.select(*keep, F.col("value").cast("string").alias("_text"))
    items = F.from_json(F.concat(F.lit("["), F.col("_text"), F.lit("]")), T.ArrayType(schema), _STRICT)
    field = F.from_json(F.concat(F.lit('{"value":'), F.col("_text"), F.lit("}")), T.StructType([T.StructField("value", schema)]), _STRICT)
    alone = (F.size("_items") == 1) & (~F.contains("_text", F.lit("]")) | field["value"].isNotNull())
    parsed = finished(finished(texts, items, "_items"), F.when(alone, F.get("_items", F.lit(0))), "_message")
    columns = F.struct(*[typed(F.col("_message").getField(f.wire), f.dtype).alias(f.column) for f in spec.wire_fields])
    return finished(parsed, columns, "_reading").select(*keep, "_reading.*")


def route_topic(messages: DataFrame, spec: FeedSpec) -> DataFrame:
    """The branch of the shared message stream that belongs to one feed."""
    return messages.where(F.col("topic") == F.lit(spec.topic))
