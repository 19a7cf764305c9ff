"""Strict parsing of text fields. Invalid values become null and never raise an error.

Spark's built-in casts are too lenient for dirty data: they read ``12d`` as 12.0 and place a two-digit year
in the first or the wrong century. Each field is therefore validated against a regex before casting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
)

FIRST_TWO_DIGIT_YEAR = 1950

# Candidate types for inference, from narrowest to widest. Each accepts all values of the preceding types.
INFERRED_TYPES = (IntegerType(), LongType(), DoubleType(), StringType())

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,3})?\z"
# Without an exponent, a number needs more than 308 integer digits to overflow a double.
_PLAIN_DECIMAL_PATTERN = r"\A[+-]?\d{0,308}\.\d+\z"
_DAY_FIRST_DATE_PATTERN = r"\A\d\d?/\d\d?/(?:\d\d|(?!0000)\d{4})\z"


def parse_day_first(text: Column, first_year: int = FIRST_TWO_DIGIT_YEAR) -> Column:
    """Parse ``day/month/year`` with optional zero padding, regardless of the session's time parser policy.

    Two-digit years resolve to the 100-year range starting at ``first_year``.
    """
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    year_with_century = F.pmod(year.try_cast("int") - first_year, 100) + first_year
    full_year = F.when(F.length(year) == 2, year_with_century.cast("string")).otherwise(
        year
    )
    return F.when(
        text.rlike(_DAY_FIRST_DATE_PATTERN), F.concat_ws("-", full_year, month, day)
    ).try_cast("date")


def parse_double(text: Column) -> Column:
    """Parse a decimal number as a double, returning null instead of infinity on overflow."""
    number = F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``. Strings are unchanged, and decimals are rounded half up."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return parse_day_first(text)
    if isinstance(data_type, DoubleType):
        return parse_double(text)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast(data_type)
    if isinstance(data_type, DecimalType):
        return F.when(text.rlike(_NUMBER_PATTERN), text).try_cast(data_type)
    return text.try_cast(data_type)


def infer_narrowest_type(text: Column) -> Column:
    """Return the index in :data:`INFERRED_TYPES` of the narrowest type that fits a field, or null for null.

    Most non-int fields can be classified by regex alone, which avoids trying a cast to each wider type.
    """
    candidate_indices = [
        F.when(F.isnotnull(parse_field(text, data_type)), index)
        for index, data_type in enumerate(INFERRED_TYPES)
    ]
    string_index = F.when(
        ~text.rlike(_NUMBER_PATTERN), INFERRED_TYPES.index(StringType())
    )
    double_index = F.when(
        text.rlike(_PLAIN_DECIMAL_PATTERN), INFERRED_TYPES.index(DoubleType())
    )
    return F.coalesce(
        candidate_indices[0], string_index, double_index, *candidate_indices[1:]
    )
