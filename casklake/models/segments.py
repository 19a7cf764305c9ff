"""Store segmentation by category spend mix."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.functions.numbers import safe_ratio, sum_amounts
from casklake.models.clustering import assign_clusters, sparse_vector
from casklake.operators.frames import filter_not_null
from casklake.operators.joins import join_lookup
from casklake.operators.ranking import with_row_number
from casklake.sources.scratch import materialize


def build_store_profiles(sales: DataFrame) -> DataFrame:
    """Return each store's ``total_spend`` and a ``features`` vector of spend shares, ordered by category name.

    Sales are pre-aggregated by store and category, so each collected list has one entry per purchased category.
    """
    spend = materialize(
        filter_not_null(sales, "store_number", "category_name")
        .filter(F.col("sales_usd") > 0)
        .groupBy("store_number", "category_name")
        .agg(F.sum("sales_usd").alias("spend"))
    )
    categories = materialize(
        with_row_number(
            spend.select("category_name").distinct(), "place", ["category_name"]
        )
    )
    entry = F.struct((F.col("place") - 1).alias("index"), "spend")
    # Integer cents are exact as doubles, so identical category mixes produce bit-identical shares.
    shares = F.transform(
        "entries.spend",
        lambda amount: safe_ratio(amount * 100, F.col("total_spend") * 100),
    )
    features = sparse_vector(categories.count(), F.col("entries.index"), shares)
    return (
        join_lookup(spend, categories, ["category_name"])
        .groupBy("store_number")
        .agg(
            sum_amounts("spend").alias("total_spend"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
        .select("store_number", "total_spend", features.alias("features"))
    )


def cluster_stores(
    sales: DataFrame, num_segments: int = 5, seed: int = 42, starts: int = 4
) -> DataFrame:
    """Cluster store profiles with k-means, returning each store's segment and squared distance to its centroid."""
    profiles = materialize(build_store_profiles(sales))
    clustered = materialize(
        assign_clusters(profiles, "store_number", num_segments, seed, starts)
    )
    centroids = clustered.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    squared_diffs = F.zip_with(
        vector_to_array(F.col("features")),
        "mean",
        lambda share, mean: F.pow(share - mean, 2),
    )
    squared_distance = F.aggregate(
        squared_diffs, F.lit(0.0), lambda acc, x: acc + x
    ).alias("squared_distance")
    segment = F.col("cluster").alias("segment")
    with_centroids = join_lookup(clustered, materialize(centroids), ["cluster"])
    return with_centroids.select(
        "store_number", "total_spend", segment, squared_distance
    )
