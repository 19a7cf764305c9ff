"""Deterministic k-means with multiple initializations to avoid poor local optima."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casklake.operators.frames import run_concurrently

_MAX_STARTS = 24
_POINTS_PER_TASK = 40_000


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending indices. A JSON round trip is the only way to avoid a Python UDF."""
    fields = [
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    ]
    vector_json = F.to_json(F.struct(F.struct(*fields).alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def assign_clusters(
    points: DataFrame, key: str, k: int, seed: int, starts: int = 1
) -> DataFrame:
    """Add a ``cluster`` label from 0 to ``k`` - 1 to points that have a unique ``key`` and a ``features`` vector.

    Fits ``starts`` models concurrently and selects the one with the lowest training cost. Retries with new seeds
    in the rare case that every model leaves a cluster empty despite there being enough distinct points.
    """
    expected_clusters = points.select("features").distinct().limit(k).count()
    if expected_clusters < 2:
        return points.withColumn("cluster", F.lit(0))
    # Initial centroids are sampled by row position, so partitioning and sort order must be deterministic.
    num_partitions = 1 + points.count() // _POINTS_PER_TASK
    features = (
        points.repartition(num_partitions, key)
        .sortWithinPartitions(key)
        .select("features")
    )

    def fit(seed_offset: int) -> KMeansModel:
        return KMeans(
            k=k,
            seed=seed + seed_offset,
            predictionCol="cluster",
            maxIter=100,
            initSteps=3,
        ).fit(features)

    for batch_start in range(0, _MAX_STARTS, starts):
        models = run_concurrently(
            points.sparkSession, [partial(fit, batch_start + i) for i in range(starts)]
        )
        # Round the cost so floating-point noise cannot break ties between runs that found the same clusters.
        models.sort(key=lambda model: float(f"{model.summary.trainingCost:.8g}"))
        for model in models:
            if (
                sum(size > 0 for size in model.summary.clusterSizes)
                == expected_clusters
            ):
                return model.transform(points)
    return models[0].transform(points)
