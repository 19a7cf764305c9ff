"""Detect null rate drift between weekly deliveries and historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.functions.numbers import safe_ratio


def detect_null_rate_drift(
    deliveries: DataFrame,
    history: DataFrame,
    factor: float = 2.0,
    num_stddevs: float = 4.0,
    min_excess: int = 5,
) -> DataFrame:
    """Compare each delivery's null rate with the historical baseline, for every column in ``history``.

    A column is flagged as ``drifted`` when its null count exceeds ``factor`` times the expected count by more than
    ``num_stddevs`` binomial standard deviations plus ``min_excess`` rows. The factor prevents alerts on negligible
    changes in large deliveries, and the margin prevents alerts on random noise in small ones.
    """
    null_counts = F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(F.isnull(name)).alias("missing_count"),
            )
            for name in history.columns
        )
    )

    def compute_null_rates(df: DataFrame, *group_by: str) -> DataFrame:
        aggregated = df.groupBy(*group_by).agg(
            null_counts.alias("counts"), F.count("*").alias("row_count")
        )
        per_column = aggregated.select(*group_by, F.inline("counts"), "row_count")
        return per_column.withColumn(
            "missing_share", safe_ratio("missing_count", "row_count")
        )

    baseline = compute_null_rates(history).select(
        "column_name", F.col("missing_share").alias("usual_share")
    )
    expected = F.col("row_count") * F.col("usual_share")
    threshold = (
        factor * expected
        + num_stddevs * F.sqrt(expected * (1 - F.col("usual_share")))
        + min_excess
    )
    delivery_rates = compute_null_rates(deliveries, "delivery_date")
    drifted = (F.col("missing_count") > threshold).alias("drifted")
    return delivery_rates.join(baseline, "column_name").select(
        *delivery_rates.columns, "usual_share", drifted
    )
