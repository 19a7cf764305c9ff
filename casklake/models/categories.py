"""Predict an item's category from its description.

Each unigram and bigram votes for the categories of the training items that contain it. The vote's weight
rises steeply with P(category | term), so "rye" outweighs a brand name that appears in many categories.
The model is a lookup table of votes, and inference is a join against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casklake.functions.text import tokenize_words
from casklake.operators.frames import filter_not_null, repartition_for_fanout
from casklake.operators.joins import join_lookup
from casklake.operators.ranking import mode_per_group
from casklake.sources.scratch import materialize


def assign_item_splits(sales: DataFrame, test_days: int = 365) -> DataFrame:
    """Return each item's most frequent ``description`` and ``known_category``, and its dataset split as ``role``.

    Items without a category are ``unlabelled``, those first sold in the last ``test_days`` are held out as
    ``test``, and the rest are ``train``.
    """
    versions = materialize(
        sales.groupBy(
            "item_number", "description", F.col("category_name").alias("known_category")
        ).agg(
            F.count("*").alias("lines"),
            F.min("sales_date").alias("first_sold"),
            F.max("sales_date").alias("last_sold"),
        )
    )
    age_days = F.datediff(versions.agg(F.max("last_sold")).scalar(), "first_sold")
    split = (
        F.when(F.isnull("known_category"), "unlabelled")
        .when(age_days < test_days, "test")
        .otherwise("train")
    )
    items = (
        filter_not_null(versions, "item_number")
        .groupBy("item_number")
        .agg(F.min("first_sold").alias("first_sold"))
    )
    for column in ("description", "known_category"):
        items = items.join(
            mode_per_group(versions, ["item_number"], column, F.col("lines")),
            "item_number",
            "left",
        )
    return items.select(
        "item_number", "description", "known_category", split.alias("role")
    )


def predict_categories(sales: DataFrame, test_days: int = 365) -> DataFrame:
    """Add ``predicted_category`` to the output of :func:`assign_item_splits`, fitting on the training split only.

    Descriptions with no known terms fall back to the most frequent training category.
    """
    items = materialize(assign_item_splits(sales, test_days))
    train_items = items.filter(F.col("role") == "train").withColumnRenamed(
        "known_category", "category"
    )
    terms = repartition_for_fanout(
        items.select("description").distinct(), "description"
    ).withColumn("term", _explode_terms("description"))
    term_votes = join_lookup(
        terms, materialize(_compute_term_votes(train_items)), ["term"]
    )
    predictions = mode_per_group(term_votes, ["description"], "category", F.col("vote"))
    majority_class = (
        train_items.groupBy("category")
        .count()
        .agg(F.min_by("category", F.struct(-F.col("count"), "category")))
    )
    predicted_category = F.coalesce("category", majority_class.scalar()).alias(
        "predicted_category"
    )
    return items.join(predictions, "description", "left").select(
        *items.columns, predicted_category
    )


def _explode_terms(description_col: str) -> Column:
    unigrams = tokenize_words(description_col)
    next_words = F.slice(unigrams, 2, F.size(unigrams))
    # The last word often names the type of drink, so it is paired with an end-of-text token.
    bigrams = F.zip_with(
        unigrams,
        next_words,
        lambda word, next_word: F.concat_ws(
            " ", word, F.coalesce(next_word, F.lit("$"))
        ),
    )
    return F.explode(F.array_union(unigrams, bigrams))


def _compute_term_votes(train_items: DataFrame) -> DataFrame:
    """Compute votes per term and category, as integers so that totals do not depend on summation order."""
    terms = repartition_for_fanout(train_items, "item_number").withColumn(
        "term", _explode_terms("description")
    )
    counts = terms.groupBy("term", "category").count()
    # Smooth by adding 1 to the denominator, so a term seen only once does not get probability 1.
    probability = F.col("count") / (F.sum("count").over(Window.partitionBy("term")) + 1)
    return counts.select(
        "term", "category", F.ceil(F.pow(probability, 4) * 1e6).alias("vote")
    )
