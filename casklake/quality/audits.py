"""Data quality audits that validate the star schema's assumptions about the sales lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casklake.functions.numbers import is_finite, sum_amounts
from casklake.operators.frames import filter_not_null, union_all_by_name
from casklake.operators.joins import join_lookup
from casklake.operators.quantiles import exact_percentiles
from casklake.schemas import DIMENSION_COLUMNS
from casklake.sources.scratch import materialize

MILLILITRES_PER_LITRE = Decimal(1000)
MILLILITRES_PER_GALLON = Decimal("3785.411784")

# Each amount column should equal bottles_sold * per-bottle column / divisor.
AMOUNT_FORMULAS = {
    "sales_usd": ("item_retail_price", Decimal(1)),
    "volume_sold_litres": ("bottle_volume", MILLILITRES_PER_LITRE),
    "volume_sold_gallons": ("bottle_volume", MILLILITRES_PER_GALLON),
}
AMOUNT_TOLERANCE = Decimal("0.01")


def find_invoice_number_issues(sales: DataFrame) -> DataFrame:
    """Find invoice numbers that are ``missing``, ``repeated`` (exact duplicate rows) or ``conflicting``.

    A first pass counts only invoice number hashes. Full rows are then compared for the few candidates.
    """
    hashed = sales.withColumn("number_hash", F.xxhash64("invoice_number"))
    # Give null invoice numbers a weight of 2 so that even a single one is reported.
    weight = F.sum(F.when(F.isnull("invoice_number"), 2).otherwise(1)).alias("weight")
    candidate_hashes = materialize(
        hashed.groupBy("number_hash")
        .agg(weight)
        .filter(F.col("weight") > 1)
        .drop("weight")
    )
    issue_type = (
        F.when(F.isnull("invoice_number"), "missing")
        .when(F.col("version_count") == 1, "repeated")
        .otherwise("conflicting")
    )
    return (
        join_lookup(hashed, candidate_hashes, ["number_hash"], "left_semi")
        .groupBy(*sales.columns)
        .count()
        .groupBy("invoice_number")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .filter(F.isnull("invoice_number") | (F.col("row_count") > 1))
        .withColumn("problem", issue_type)
    )


def find_key_conflicts(sales: DataFrame) -> DataFrame:
    """Find non-unique dimension keys and the spend overcounted by the resulting join fan-out."""

    def aggregate_by_version(name: str, columns: tuple[str, ...]) -> DataFrame:
        return (
            filter_not_null(sales, columns[0])
            .groupBy(*columns)
            .agg(F.count("*").alias("lines"), F.sum("sales_usd").alias("spend"))
            .select(
                F.lit(name).alias("table_name"),
                F.col(columns[0]).alias("key_value"),
                "lines",
                "spend",
            )
        )

    overcounted_spend = (F.col("total_spend") * (F.col("version_count") - 1)).cast(
        "decimal(38,2)"
    )
    return (
        union_all_by_name(
            aggregate_by_version(name, columns)
            for name, columns in DIMENSION_COLUMNS.items()
        )
        .groupBy("table_name", "key_value")
        .agg(
            F.count("*").alias("version_count"),
            F.sum("lines").alias("line_count"),
            sum_amounts("spend").alias("total_spend"),
        )
        .filter(F.col("version_count") > 1)
        .withColumn("overcounted_spend", overcounted_spend)
    )


def find_amount_mismatches(sales: DataFrame) -> DataFrame:
    """Return one row per line and amount that differs from its :data:`AMOUNT_FORMULAS` value by more than 0.01."""

    def is_possible_mismatch(
        amount_column: str, per_bottle_column: str, divisor: Decimal
    ) -> Column:
        """Prefilter with cheap double arithmetic, so that few rows need the exact decimal comparison."""
        estimate = (
            F.col("bottles_sold").cast("double")
            * F.col(per_bottle_column)
            / float(divisor)
        )
        return F.abs(estimate - F.col(amount_column)) > float(AMOUNT_TOLERANCE)

    def build_comparison(
        amount_column: str, per_bottle_column: str, divisor: Decimal
    ) -> Column:
        # A scale of 4 here gives the quotient a scale of 13, enough for correct half-up rounding.
        product = (
            F.col("bottles_sold").cast("decimal(10,0)") * F.col(per_bottle_column)
        ).cast("decimal(23,4)")
        expected = (product / F.lit(divisor)).cast("decimal(24,2)")
        return F.struct(
            F.lit(amount_column).alias("column_name"),
            F.col(amount_column).alias("stated"),
            expected.alias("expected"),
        )

    formulas = [
        (amount_column, *formula) for amount_column, formula in AMOUNT_FORMULAS.items()
    ]
    return (
        sales.filter(
            F.greatest(*(is_possible_mismatch(*formula) for formula in formulas))
        )
        .select(
            "invoice_number",
            F.inline(F.array(*(build_comparison(*formula) for formula in formulas))),
        )
        .filter(F.abs(F.col("stated") - F.col("expected")) > AMOUNT_TOLERANCE)
    )


def find_weather_gaps(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Find county-months that have sales but no valid temperature, with the first applicable reason."""
    join_keys = ["county", "year", "month"]
    monthly_sales = sales.groupBy(
        "county",
        F.year("sales_date").alias("year"),
        F.month("sales_date").alias("month"),
    ).agg(
        F.count("*").alias("line_count"), sum_amounts("sales_usd").alias("total_spend")
    )
    county_coverage = weather.groupBy("county").agg(F.count("*").alias("county_rows"))
    monthly_coverage = weather.groupBy(*join_keys).agg(
        F.count_if(is_finite("climate_temp")).alias("readings")
    )
    reason = (
        F.when(F.isnull("year"), "no_date")
        .when(F.isnull("county"), "no_county")
        .when(F.isnull("county_rows"), "unknown_county")
        .when(F.isnull("readings"), "missing_month")
        .when(F.col("readings") == 0, "no_reading")
    )
    joined = monthly_sales.join(county_coverage, "county", "left").join(
        monthly_coverage, join_keys, "left"
    )
    return filter_not_null(
        joined.select(*join_keys, reason.alias("reason"), "line_count", "total_spend"),
        "reason",
    )


def find_outliers(sales: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find lines whose amount is more than ``iqr_multiplier`` interquartile ranges outside the item's quartiles."""
    valid_sales = filter_not_null(sales, "item_number", "sales_usd")
    quartiles = exact_percentiles(
        valid_sales, "sales_usd", ["item_number"], {"q1": 25, "q3": 75}
    )
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    fences = quartiles.select(
        "item_number",
        (F.col("q1") - margin).cast("decimal(14,4)").alias("lower_fence"),
        (F.col("q3") + margin).cast("decimal(14,4)").alias("upper_fence"),
    )
    projected_sales = valid_sales.select(
        "invoice_number", "sales_date", "store_number", "item_number", "sales_usd"
    )
    sales_with_fences = join_lookup(
        projected_sales, materialize(fences), ["item_number"]
    )
    return sales_with_fences.filter(
        ~F.col("sales_usd").between(F.col("lower_fence"), F.col("upper_fence"))
    )
