"""Find spelling variants of labels by fuzzy matching, and derive cleansing rules from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casklake.functions.text import (
    normalize_spelling,
    normalize_apostrophes,
    tokenize_words,
)
from casklake.operators.edit_distance import find_pairs_within_one_edit
from casklake.operators.frames import filter_not_null, union_all_by_name
from casklake.operators.joins import join_lookup
from casklake.operators.ranking import first_per_group, mode_per_group
from casklake.plans.cleansing import (
    CATEGORY_CORRECTIONS,
    cleanse_sales,
    cleansed_labels,
)
from casklake.sources.scratch import materialize

LABEL_COLUMNS = ("category_name", "county", "city", "vendor_name", "description")

# Sales label columns that rules are proposed for, mapped to their code columns.
LABEL_CODE_COLUMNS = {
    "category_name": "category",
    "county": "county_number",
    "vendor_name": "vendor_number",
}

# Spellings with the same ``letters`` value share one normalized form.
_FORM_KEYS = ["column_name", "letters"]

# Accented Latin letters and their ASCII equivalents, used to strip accents before comparing spellings.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooouuuuyy"


def find_spelling_variants(
    df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Find all pairs of values in each column with an edit distance of at most one, ignoring case and spaces."""
    value_counts = (
        filter_not_null(df.unpivot([], list(columns), "column_name", "value"), "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
        .withColumn("folded", normalize_spelling("value"))
    )
    pairs = find_pairs_within_one_edit(
        materialize(value_counts).filter(F.col("folded") != ""), "folded", "column_name"
    )
    return pairs.select(
        "a.column_name",
        F.col("a.value").alias("value_a"),
        F.col("b.value").alias("value_b"),
        "distance",
        F.col("a.rows").alias("rows_a"),
        F.col("b.rows").alias("rows_b"),
    )


def propose_rules(
    sales: DataFrame, holidays: DataFrame, weather: DataFrame
) -> DataFrame:
    """Cluster equivalent category, county, vendor and holiday spellings, and choose a standard form per cluster.

    ``sales`` must be uncleansed. Returns one row for each spelling that has variants, with the ``evidence``
    linking it to its ``standard_form``:

    * ``standard``: it is the standard form. Counties use the spelling in the weather data so that the join keys
      match, and categories use the one that cleansing already produces. Otherwise, well-formatted spellings
      (mixed case, single spaces) are preferred, then the most frequent.
    * ``same_letters``: they differ only in case, spaces, punctuation, accents or plural endings.
    * ``same_code``: they are similar and usually have the same category, county or vendor number,
      or fall on the same weekday of the same month. Similarity alone is not enough, because different
      counties can be one letter apart.
    """
    spelling_counts = materialize(_count_spellings(sales, holidays, weather))
    spellings = materialize(
        spelling_counts.groupBy("column_name", "letters", "spelling")
        .agg(
            F.sum("rows").alias("row_count"),
            F.bool_or("in_weather").alias("in_weather"),
        )
        .join(_cluster_variants(spelling_counts), ["column_name", "letters"], "left")
        .withColumn("family", F.coalesce("family", "letters"))
    )
    cluster_keys = ["column_name", "family"]
    spelling = F.col("spelling")
    well_formatted = (
        (spelling != F.upper(spelling))
        & (spelling != F.lower(spelling))
        & ~spelling.rlike(r"^\s|\s\s|\s$")
    )
    is_reference = F.col("in_weather") | spelling.isin(*CATEGORY_CORRECTIONS.values())
    sort_key = F.struct(
        ~is_reference, ~well_formatted, -F.col("row_count"), spelling, "letters"
    )
    standards = spellings.groupBy(*cluster_keys).agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    evidence = (
        F.when(spelling == F.col("best.spelling"), "standard")
        .when(F.col("letters") == F.col("best.letters"), "same_letters")
        .otherwise("same_code")
    )
    return spellings.join(
        standards.filter(F.col("group_size") > 1), cluster_keys
    ).select(
        "column_name",
        "spelling",
        F.col("best.spelling").alias("standard_form"),
        evidence.alias("evidence"),
        "row_count",
        "group_size",
    )


def apply_rules(
    df: DataFrame, rules: DataFrame, columns: Sequence[str] = tuple(LABEL_CODE_COLUMNS)
) -> DataFrame:
    """Replace spellings with their standard forms, preserving the row count.

    ``rules`` has the ``column_name``, ``spelling`` and ``standard_form`` columns from :func:`propose_rules`.
    If a spelling has multiple rules, the smallest standard form is used.
    """
    rules = materialize(
        rules.groupBy("column_name", "spelling").agg(
            F.min("standard_form").alias("standard_form")
        )
    )
    for column in columns:
        lookup = rules.filter(F.col("column_name") == column).select(
            F.col("spelling").alias(column), "standard_form"
        )
        joined = join_lookup(df, lookup, [column], "left")
        df = joined.withColumn(column, F.coalesce("standard_form", column)).drop(
            "standard_form"
        )
    return df


def cleanse_rule_spellings(rules: DataFrame) -> DataFrame:
    """Cleanse each rule's ``spelling`` so that the rules match already cleansed sales."""
    spelling = F.col("spelling")
    cases = (
        F.when(F.col("column_name") == name, expr)
        for name, expr in cleansed_labels(spelling, spelling).items()
    )
    return rules.withColumn("spelling", F.coalesce(*cases, spelling))


def cleanse_with_rules(sales: DataFrame, rules: DataFrame | None) -> DataFrame:
    """Cleanse the sales and then apply any ``rules``, so that proper-casing cannot undo a standard form."""
    cleansed = cleanse_sales(sales)
    return (
        cleansed
        if rules is None
        else apply_rules(cleansed, cleanse_rule_spellings(rules))
    )


def _count_spellings(
    sales: DataFrame, holidays: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count rows by spelling and code, and add the normalized ``stems`` and ``letters`` used for matching."""

    def count_by_code(
        df: DataFrame, name: str, label_col: str, code: Column, in_weather: bool = False
    ) -> DataFrame:
        grouped = filter_not_null(df, label_col).groupBy(
            F.col(label_col).alias("spelling"), code.cast("double").alias("code")
        )
        metadata = {"column_name": F.lit(name), "in_weather": F.lit(in_weather)}
        return grouped.agg(F.count("*").alias("rows")).withColumns(metadata)

    counts = [
        count_by_code(sales, label, label, F.col(code))
        for label, code in LABEL_CODE_COLUMNS.items()
    ]
    counts.append(
        count_by_code(weather, "county", "county", F.lit(None), in_weather=True)
    )
    counts.append(
        count_by_code(
            holidays,
            "holiday",
            "holiday_name",
            F.month("date") * 10 + F.dayofweek("date"),
        )
    )

    # translate() deletes characters that have no replacement, so "O'Neil" becomes a single word.
    normalized = F.translate(
        F.lower(normalize_apostrophes("spelling")),
        f"{_ACCENTED_CHARS}'",
        _UNACCENTED_CHARS,
    )
    stems = F.transform(
        tokenize_words(normalized),
        lambda word: F.regexp_replace(word, r"(?<=\p{L}{2}[^s])s$", ""),
    )
    letters = F.coalesce(F.nullif(F.array_join("stems", ""), F.lit("")), "spelling")
    return (
        union_all_by_name(counts)
        .withColumn("stems", stems)
        .withColumn("letters", letters)
    )


def _cluster_variants(spelling_counts: DataFrame) -> DataFrame:
    """Map each normalized form to the canonical form of its most frequent code, if the two are similar.

    Each form is compared only with that canonical form, so the cost is linear in the number of forms per code.
    """
    form_counts = spelling_counts.groupBy(*_FORM_KEYS).agg(
        F.sum("rows").alias("rows"),
        F.min("stems").alias("stems"),
        F.bool_or("in_weather").alias("in_weather"),
    )
    forms = materialize(
        form_counts.join(
            mode_per_group(spelling_counts, _FORM_KEYS, "code", F.col("rows")),
            _FORM_KEYS,
        )
    )
    code_keys = ["column_name", "code"]
    canonical = first_per_group(
        forms, code_keys, [F.desc("in_weather"), F.desc("rows"), "letters"]
    )

    min_length = F.least(F.length("letters"), F.length("family"))
    is_prefix_match = (
        F.startswith("letters", "family") | F.startswith("family", "letters")
    ) & (min_length >= 4)
    is_typo = F.levenshtein("letters", "family", 2).between(0, min_length / 4)
    shared_stems = F.array_intersect("stems", "family_stems")
    shares_most_stems = F.size(shared_stems) * 2 > F.least(
        F.size("stems"), F.size("family_stems")
    )
    is_token_match = shares_most_stems & F.arrays_overlap(shared_stems, "telling_stems")
    return (
        # Names that both appear in the weather data are distinct counties and must not be merged.
        forms.filter(~F.col("in_weather"))
        .join(_find_distinctive_stems(forms), _FORM_KEYS, "left")
        .join(
            canonical.select(
                *code_keys,
                F.col("letters").alias("family"),
                F.col("stems").alias("family_stems"),
            ),
            code_keys,
        )
        .filter(is_prefix_match | is_typo | is_token_match)
        .select(*_FORM_KEYS, "family")
    )


def _find_distinctive_stems(forms: DataFrame) -> DataFrame:
    """Return each form's stems that are unique to its code. Common words like "Spirits" or "Day" imply no match."""
    stem_keys = ["column_name", "stem"]
    exploded = forms.withColumn("stem", F.explode("stems"))
    distinctive = (
        exploded.groupBy(*stem_keys)
        .agg((F.min("code") == F.max("code")).alias("telling"))
        .filter("telling")
    )
    return (
        exploded.join(distinctive, stem_keys, "left_semi")
        .groupBy(*_FORM_KEYS)
        .agg(F.collect_set("stem").alias("telling_stems"))
    )
