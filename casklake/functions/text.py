"""Text normalization for labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def standardize(text: Column, corrections: Mapping[str, str]) -> Column:
    """Replace whole values by exact, case-sensitive match. Unmatched values and nulls pass through."""
    if not corrections:
        return text
    lookup = F.create_map(
        *(F.lit(spelling) for pair in corrections.items() for spelling in pair)
    )
    return F.coalesce(F.try_element_at(lookup, text), text)


def normalize_spelling(text: Column | str) -> Column:
    """Lowercase the text and remove spaces for character-level comparison of spellings."""
    return F.replace(F.lower(text), F.lit(" "))


def normalize_apostrophes(text: Column | str) -> Column:
    """Replace curly apostrophes with straight ones."""
    return F.translate(text, "’", "'")


def tokenize_words(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
