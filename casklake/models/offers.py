"""Recommend items that a store has never purchased.

Collaborative filtering (implicit-feedback ALS) learns latent factors for each store, and stores with similar
factors are clustered into peer groups. An item's score is its share of the peer group's recent purchases.
On held-out months this predicts more future purchases than the raw ALS scores do.

All stores in a group share one item ranking, so a store's recommendations are the highest-ranked items it has
not purchased. This gives the exact top k without a cross join of stores and items.
"""

from __future__ import annotations

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.functions.numbers import safe_ratio
from casklake.models.clustering import assign_clusters
from casklake.operators.frames import filter_not_null, union_all_by_name
from casklake.operators.joins import join_lookup
from casklake.operators.ranking import top_k_unseen, with_running_sums
from casklake.sources.scratch import materialize

STORE_ITEM_KEYS = ["store_number", "item_number"]

# Age at which a purchase has half the weight of one made today. The decay down-weights discontinued items.
HALF_WEIGHT_DAYS = 180.0
# Extra weight of a peer's purchase, relative to a purchase by a store outside the group.
PEER_WEIGHT = 200

_MAX_PAIRS_PER_BLOCK = 2_000_000


def backtest_recommendations(
    sales: DataFrame, k: int = 5, holdout_days: int = 180
) -> DataFrame:
    """Recommend with the last ``holdout_days`` held out, flagging items bought in that period as ``bought_later``."""
    purchases = filter_not_null(sales, *STORE_ITEM_KEYS, "sales_date").filter(
        F.col("bottles_sold") > 0
    )
    last_day = purchases.agg(F.max(F.unix_date("sales_date"))).first()[0] or 0
    with_age = purchases.withColumn(
        "age_days", last_day - holdout_days - F.unix_date("sales_date")
    )
    recommendations = recommend(with_age.filter(F.col("age_days") >= 0), k)
    holdout = (
        with_age.filter(F.col("age_days") < 0)
        .select(*STORE_ITEM_KEYS, F.lit(True).alias("bought_later"))
        .distinct()
    )
    evaluated = recommendations.join(holdout, STORE_ITEM_KEYS, "left").fillna(
        {"bought_later": False}
    )
    return evaluated.select(*recommendations.columns, "bought_later")


def recommend(
    purchases: DataFrame, k: int = 5, num_groups: int = 8, seed: int = 42
) -> DataFrame:
    """Return the top ``k`` items each store has not purchased. ``purchases`` must have an ``age_days`` column."""
    # Use integer weights so that totals and ties do not depend on summation order.
    weight = F.ceil(1000 / (1 + F.pow(F.col("age_days") / HALF_WEIGHT_DAYS, 2)))
    history = materialize(
        purchases.groupBy(*STORE_ITEM_KEYS).agg(
            F.count("*").alias("lines"), F.sum(weight).alias("weight")
        )
    )
    interactions = join_lookup(
        history,
        materialize(assign_peer_groups(history, num_groups, seed)),
        ["store_number"],
    )
    recommendations = top_k_unseen(
        _rank_items_by_peer_group(interactions, num_groups),
        interactions,
        "peer_group",
        entry="item_number",
        holder="store_number",
        k=k,
    )
    return recommendations.select("store_number", "rank", "item_number", "score")


def assign_peer_groups(history: DataFrame, num_groups: int, seed: int) -> DataFrame:
    """Assign each store a ``peer_group`` based on its number of order ``lines`` per item."""
    stores = history.select("store_number").distinct()
    pair_count = history.count()
    if not pair_count:
        return stores.withColumn("peer_group", F.lit(0))
    # ALS requires integer IDs. A hash collision between two stores only puts them in the same group.
    ratings = history.select(
        F.hash("store_number"), F.hash("item_number"), F.log1p("lines")
    )
    als = ALS(implicitPrefs=True, rank=8, maxIter=5, regParam=0.05, seed=seed)
    model = als.setNumBlocks(8 + pair_count // _MAX_PAIRS_PER_BLOCK).fit(
        ratings.toDF("user", "item", "rating")
    )
    # Normalize the factors: direction captures preference, while magnitude only reflects purchase volume.
    factors = model.userFactors.select(
        "id", array_to_vector("features").alias("factors")
    )
    normalized_factors = Normalizer(inputCol="factors", outputCol="features").transform(
        factors
    )
    clustered = assign_clusters(materialize(normalized_factors), "id", num_groups, seed)
    assignments = stores.join(clustered, F.hash("store_number") == F.col("id"))
    return assignments.select("store_number", F.col("cluster").alias("peer_group"))


def _rank_items_by_peer_group(interactions: DataFrame, num_groups: int) -> DataFrame:
    """Return every item's rank (``place``) and ``score`` within each peer group."""
    peer_weights = interactions.groupBy("peer_group", "item_number").agg(
        F.sum("weight").alias("weight")
    )
    global_weights = peer_weights.withColumn(
        "peer_group", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
    )
    weights = (
        union_all_by_name(
            [
                peer_weights.withColumn("weight", F.col("weight") * PEER_WEIGHT),
                global_weights,
            ]
        )
        .groupBy("peer_group", "item_number")
        .agg(F.sum("weight").alias("weight"))
    )
    sum_exprs = {"place": F.lit(1), "sum": F.col("weight")}
    ranked = with_running_sums(
        weights, sum_exprs, [F.desc("weight"), "item_number"], ["peer_group"]
    )
    return ranked.select(
        "peer_group",
        "item_number",
        "place",
        safe_ratio("weight", "final_sum").alias("score"),
    )
