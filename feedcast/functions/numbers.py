"""Numbers written as text, in messages and stored forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal notation, with an optional exponent; no "NaN", "5d" or "0x1p3".
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WHOLE = r"^([+-]?[0-9]+)(\.[0-9]*)?$"


def numeric_text(text: Column) -> Column:
    """The trimmed text if it is a decimal number, else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_NUMBER), trimmed)


def whole_number(text: Column, target: T.DataType) -> Column:
    """The integer part of a decimal number as an integer type; null if it does not fit.

    Digits after the point are cut off as text, so that no number of nines rounds up. Plain digits, the
    usual case, need no pattern; numbers with an exponent or without a first digit go through a decimal.
    """
    cut = F.regexp_extract(F.trim(text), _WHOLE, 1).try_cast(target)
    other = numeric_text(text).try_cast(T.DecimalType(38, 18)).try_cast(target)
    return F.coalesce(text.try_cast(target), cut, other)
