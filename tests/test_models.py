"""Tests for model invariants on every dataset and for holdout accuracy on the sample data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from casklake import Staging
from casklake.models import categories, forecast, offers, queries, segments
from casklake.plain_sql import load_plain_sql
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    create_sales_df,
)


def query_duckdb(data_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query with the CTEs ``sales``, ``holidays`` (both cleansed) and ``measured`` (sales with temperature)."""
    sql_names = {
        "sales": "cleansed_sales",
        "holidays": "cleansed_holidays",
        "measured": "sales_with_temperature",
    }
    ctes = ", ".join(
        f"{alias} AS ({load_plain_sql(name)})" for alias, name in sql_names.items()
    )
    return connect_duckdb(data_dir).sql(f"WITH {ctes} {query}").df()


def test_demand_drivers_match_ols_with_county_fixed_effects(spark, data_dir):
    observations = query_duckdb(
        data_dir,
        """SELECT county, ln(spend) AS log_spend, temperature,
                  EXISTS (FROM holidays WHERE holiday_name IS NOT NULL AND date = sales_date) AS holiday,
                  EXISTS (FROM holidays WHERE holiday_name IS NOT NULL AND date - sales_date BETWEEN 1 AND 7)
                      AS before_holiday,
                  isodow(sales_date) >= 6 AS weekend, (sales_date - DATE '2016-01-01') / 365 AS trend
           FROM (SELECT county, sales_date, temperature, sum(sales_usd) AS spend FROM measured GROUP BY ALL)
           WHERE spend > 0""",
    )
    result = queries.demand_drivers(spark, data_dir).collect()
    terms = [row.term for row in result]
    assert terms == list(observations.columns[2:])
    assert {row.observation_count for row in result} == {len(observations)}
    if len(observations):
        design_matrix = np.hstack(
            [observations[terms], pd.get_dummies(observations.county)]
        ).astype(float)
        expected = np.linalg.lstsq(design_matrix, observations.log_spend, rcond=None)[
            0
        ][:5]
        assert [row.coefficient for row in result] == pytest.approx(expected, rel=1e-7)


def test_stores_are_assigned_to_nearest_centroid(spark, data_dir):
    spend = query_duckdb(
        data_dir,
        """SELECT store_number, category_name, sum(sales_usd) AS spend FROM sales
           WHERE store_number IS NOT NULL AND category_name IS NOT NULL AND sales_usd > 0 GROUP BY ALL""",
    ).pivot_table(
        index="store_number", columns="category_name", values="spend", fill_value=0
    )
    result = (
        queries.store_segments(spark, data_dir).toPandas().sort_values("store_number")
    )
    assert list(result.store_number) == list(spend.index)
    if spend.empty:
        return

    profiles = spend.div(spend.sum(axis=1), axis=0).to_numpy()
    labels = result.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(5)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert list(result.total_spend.astype(float)) == pytest.approx(
        list(spend.sum(axis=1))
    )
    assert list(result.squared_distance) == pytest.approx(
        list(distances[np.arange(len(labels)), labels])
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95


@pytest.mark.parametrize("mixes", [1, 3, 5])
def test_each_category_mix_gets_own_segment_regardless_of_frequency(spark, mixes):
    gin_weights = [1] * 200 + list(range(2, mixes + 1))
    lines = [
        {
            "store_number": float(store),
            "category_name": category,
            "sales_usd": weight * (store + 1),
        }
        for store, gin_weight in enumerate(gin_weights)
        for category, weight in (("Gin", gin_weight), ("Rum", 3))
    ]
    result = segments.cluster_stores(create_sales_df(spark, lines), starts=1).collect()
    assert len({row.segment for row in result}) == mixes
    assert len({row.segment for row in result if row.store_number < 200}) == 1


def test_recommendations_exclude_purchased_items_and_beat_baselines(
    spark, data_dir, sample_dir
):
    pairs = query_duckdb(
        data_dir,
        """SELECT store_number, item_number, max(sales_date) OVER () - sales_date < 180 AS held_out FROM sales
           WHERE COLUMNS(['store_number', 'item_number', 'sales_date']) IS NOT NULL AND bottles_sold > 0""",
    )
    train = pairs[~pairs.held_out]
    holdout = {row[:2] for row in pairs[pairs.held_out].itertuples(index=False)}
    items_by_popularity = list(train.item_number.value_counts().index)
    items_by_store = train.groupby("store_number").item_number.agg(set)
    candidates = {
        store: [item for item in items_by_popularity if item not in purchased]
        for store, purchased in items_by_store.items()
    }

    result = collect_sorted_rows(queries.recommend_items(spark, data_dir))
    assert len(result) == sum(min(len(items), 5) for items in candidates.values())
    for store, items in candidates.items():
        recommendations = [row for row in result if row[0] == store]
        assert [row[1] for row in recommendations] == list(
            range(1, min(len(items), 5) + 1)
        )
        assert recommendations == sorted(
            recommendations, key=lambda row: (-row[3], row[2])
        )
        assert len({row[2] for row in recommendations} & set(items)) == len(
            recommendations
        )
    assert all(
        np.isfinite(score) and hit == ((store, item) in holdout)
        for store, _, item, score, hit in result
    )

    def baseline_hit_rate(k: int | None) -> float:
        return np.mean(
            [
                (store, item) in holdout
                for store, items in candidates.items()
                for item in items[:k]
            ]
        )

    if data_dir == sample_dir:
        assert np.mean([row[4] for row in result]) > max(
            2 * baseline_hit_rate(None), baseline_hit_rate(5)
        )


def test_holdout_purchases_do_not_leak_into_recommendations(spark, awkward_dir):
    sales = Staging(spark, awkward_dir).sales()
    modified_item = F.when(F.year("sales_date") == 2018, 77.0).otherwise(
        F.col("item_number")
    )
    modified_sales = sales.withColumn("item_number", modified_item).repartition(3)
    assert_same_rows(
        *(
            offers.backtest_recommendations(df).drop("bought_later")
            for df in (sales, modified_sales)
        )
    )


def test_categories_are_learned_from_training_items(spark, data_dir, sample_dir):
    def build_mode_sql(column: str) -> str:
        return f"""(SELECT {column} FROM sales AS s WHERE s.item_number = item.item_number AND {column} IS NOT NULL
                    GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""

    expected = query_duckdb(
        data_dir,
        f"""SELECT item_number, description, known,
                   CASE WHEN known IS NULL THEN 'unlabelled' WHEN age < 365 THEN 'test' ELSE 'train' END
            FROM (SELECT *, {build_mode_sql("description")} AS description, {build_mode_sql("category_name")} AS known
                  FROM (SELECT item_number, (SELECT max(sales_date) FROM sales) - min(sales_date) AS age FROM sales
                        WHERE item_number IS NOT NULL GROUP BY item_number) AS item)""",
    )
    result = queries.predict_missing_category(spark, data_dir).toPandas()
    assert_same_rows(
        result.iloc[:, :4].itertuples(index=False), expected.itertuples(index=False)
    )

    train, test = (result[result.role == role] for role in ("train", "test"))
    assert set(result.predicted_category) <= set(train.known_category)
    assert all(
        result.groupby(
            result.description.str.lower(), dropna=False
        ).predicted_category.nunique()
        == 1
    )
    if data_dir == sample_dir:
        majority_class = train.known_category.mode()[0]
        assert (
            sum(test.predicted_category == test.known_category)
            >= 4 * sum(test.known_category == majority_class)
            > 0
        )


def test_holdout_categories_do_not_leak_into_training(spark):
    columns = ("item_number", "description", "category_name", "sales_date")
    items = [
        (1.0, "Old Gin", "Gin", "2016-01-01"),
        (2.0, "New Rum", "Rum", "2019-01-01"),
        (3.0, "NEW RUM", None, None),
    ]
    sales = create_sales_df(spark, [dict(zip(columns, item)) for item in items])
    assert {
        row.predicted_category for row in categories.predict_categories(sales).collect()
    } == {"Gin"}
    assert {
        row.predicted_category
        for row in categories.predict_categories(sales, test_days=9999).collect()
    } == {None}


def test_forecasts_cover_all_series_and_beat_naive_baseline(
    spark, data_dir, sample_dir
):
    expected = query_duckdb(
        data_dir,
        """SELECT county_number, category_name, strftime(last - to_months(back), '%Y-%m-%d') AS month_start,
                  coalesce(sum(bottles_sold) FILTER (age = back), 0), coalesce(sum(bottles_sold) FILTER (age = 3), 0)
           FROM (SELECT *, date_diff('month', sales_date, last) AS age, unnest([0, 1, 2]) AS back
                 FROM (SELECT *, date_trunc('month', max(sales_date) OVER ()) AS last FROM sales
                       WHERE COLUMNS(['county_number', 'category_name', 'sales_date']) IS NOT NULL
                         AND bottles_sold > 0))
           GROUP BY ALL HAVING max(age) >= 3""",
    )
    result = (
        queries.forecast_monthly_demand(spark, data_dir)
        .toPandas()
        .astype({"month_start": str})
    )
    assert_same_rows(
        result.iloc[:, :5].itertuples(index=False), expected.itertuples(index=False)
    )
    assert all(np.isfinite(result.forecast_bottles) & (result.forecast_bottles >= 0))
    if data_dir == sample_dir:
        errors = [
            ((result[name] - result.actual_bottles) ** 2).sum()
            for name in ("forecast_bottles", "naive_bottles")
        ]
        assert errors[0] < 0.8 * errors[1]


def forecast_last_quarter(spark, monthly_bottles: list[int]) -> list[float]:
    """Forecast the last three months of a single monthly sales series starting in January 2016."""
    series_key = {"county_number": 1.0, "category_name": "Gin"}
    lines = [
        {
            **series_key,
            "sales_date": f"{2016 + month // 12}-{month % 12 + 1:02d}-15",
            "bottles_sold": count,
        }
        for month, count in enumerate(monthly_bottles)
    ]
    return [
        row[-1]
        for row in collect_sorted_rows(
            forecast.forecast_demand(create_sales_df(spark, lines))
        )
    ]


def test_forecast_learns_seasonality_and_ignores_holdout_months(spark):
    yearly_pattern = [10] * 11 + [50]
    assert forecast_last_quarter(
        spark, yearly_pattern * 2 + yearly_pattern[:9] + [999] * 3
    ) == pytest.approx([10, 10, 50], rel=1e-9)


def test_forecast_does_not_treat_outlier_as_seasonality(spark):
    assert forecast_last_quarter(
        spark, [10] * 23 + [100_000] + [10] * 12
    ) == pytest.approx([10, 10, 10])


def test_forecast_follows_steady_growth(spark):
    bottles = [round(1000 * 1.01**month) for month in range(48)]
    assert forecast_last_quarter(spark, bottles) == pytest.approx(
        bottles[-3:], rel=0.03
    )


@pytest.mark.parametrize(
    ("yearly_growth", "months", "empty_month"),
    [(2.0, 48, None), (0.5, 48, None), (1.6, 30, 20)],
    ids=["doubling", "halving", "empty month"],
)
def test_forecasts_beat_naive_baseline_across_growth_scenarios(
    spark, yearly_growth, months, empty_month
):
    rng = np.random.default_rng(1)
    month_indices = np.arange(months)
    demand_factors = yearly_growth ** ((month_indices - months) / 12) * (
        1 + 0.05 * np.sin(month_indices * np.pi / 6)
    )
    bottles = rng.poisson(
        rng.uniform(30, 300, (120, 1)) * demand_factors * (month_indices != empty_month)
    )
    dates = [f"{2016 + month // 12}-{month % 12 + 1:02d}-15" for month in month_indices]
    lines = [
        {
            "county_number": float(series_id),
            "category_name": "Gin",
            "sales_date": dates[month],
            "bottles_sold": count,
        }
        for (series_id, month), count in np.ndenumerate(bottles)
    ]
    result = forecast.forecast_demand(create_sales_df(spark, lines)).toPandas()
    errors = [
        ((result[name] - result.actual_bottles) ** 2).sum()
        for name in ("forecast_bottles", "naive_bottles")
    ]
    assert errors[0] < 0.6 * errors[1]


def test_forecast_fits_trend_on_short_history_and_preserves_seasonal_peaks(spark):
    assert forecast_last_quarter(
        spark, [2**month for month in range(9)]
    ) == pytest.approx([64, 128, 256])
    assert forecast_last_quarter(spark, ([10] * 11 + [900]) * 3) == pytest.approx(
        [10, 10, 900]
    )
