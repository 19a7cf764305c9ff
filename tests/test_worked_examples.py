"""Edge case tests for each analysis and repair, using small inputs with hand-calculated results."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from casklake import schemas
from casklake.analytics import (
    geography,
    holidays,
    items,
    orders,
    returns,
    stores,
    totals,
    vendors,
    weather,
)
from casklake.operators.frames import create_small_df
from casklake.plans import star, versions
from casklake.profiling.exact import column_contents
from casklake.quality import checks, duplicates, repairs
from tests.support import (
    assert_same_rows,
    day,
    create_holidays_df,
    collect_sorted_rows,
    create_sales_df,
    create_weather_df,
)


@pytest.fixture
def sales(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a cleansed sales DataFrame from space-separated column names and row tuples."""
    return lambda columns, *rows: create_sales_df(
        spark, [dict(zip(columns.split(), row)) for row in rows]
    ).coalesce(1)


def test_spend_drivers_sum_to_category_total(sales):
    sales_df = sales(
        "category_name item_number sales_date bottles_sold sales_usd",
        *(("Gin", 1.0, f"2016-{month:02d}-01", 1, 10) for month in range(1, 13)),
        *(("Gin", 1.0, f"2017-{month:02d}-01", 2, 22) for month in range(1, 13)),
        ("Gin", 2.0, "2016-05-01", 1, 30),
        ("Gin", 3.0, "2017-05-01", 1, 40),
        ("Gin", 1.0, "2017-05-01", -1, -11),
        ("Gin", None, "2016-05-01", 1, 5),
        (None, 4.0, "2018-01-01", 1, 9),
    )
    assert collect_sorted_rows(totals.decompose_spend_change(sales_df)) == [
        ("Gin", 2017, 155, 120, 24, 40, 30, -16, 293, False),
        ("Gin", 2018, 293, 0, 0, 0, 304, 11, 0, True),
        (None, 2018, 0, 0, 0, 9, 0, 0, 9, True),
    ]


def test_returns_reduce_remaining_purchase_quantity(sales):
    transactions = [(1, -1), (2, 10), (3, -8), (4, -8), (5, 3), (5, -3)]
    rows = [
        (1.0, 1.0, f"2016-01-0{date}", bottles) for date, bottles in transactions
    ] + [(1.0, 1.0, None, -2)]
    matched_df = returns.match_returns(
        sales("store_number item_number sales_date bottles_sold", *rows)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            matched_df.select("sales_date", "bottles_left", "status")
        )
    ] == [
        (None, "no_purchase"),
        (2, "matched"),
        (-6, "exceeds_purchase"),
        (0, "matched"),
        (None, "untraceable"),
    ]


def test_imputes_missing_county_month_temperatures_with_best_available_estimate(
    spark, sales
):
    readings = [
        ("Vale", 2016, 1, 10.0),
        ("McFen", 2016, 1, 20.0),
        ("McFen", 2016, 2, 30.0),
    ]
    months = [
        ("MCFEN", "2016-01"),
        ("Moor", "2016-01"),
        ("Moor", "2017-01"),
        (None, "2016-01"),
    ]
    months += [
        ("Vale", month)
        for month in ("2016-01", "2016-02", "2017-01", "2017-02", "2017-03")
    ]
    sales_df = sales(
        "county sales_date",
        *((county, f"{month}-09") for county, month in months),
        ("Vale", None),
    )
    schema = "column_name string, spelling string, standard_form string"
    rules_df = create_small_df(spark, [("county", "MCFEN", "McFen")], schema)
    estimates_df = repairs.estimate_temperatures(
        sales_df, create_weather_df(spark, readings), rules_df
    )
    assert collect_sorted_rows(estimates_df.drop("line_count")) == [
        ("Mcfen", 2016, 1, "McFen", 20.0, "reading"),
        ("Moor", 2016, 1, "Moor", 15.0, "month_mean"),
        ("Moor", 2017, 1, "Moor", 15.0, "season_mean"),
        ("Vale", 2016, 2, "Vale", 25.0, "county_offset"),
        ("Vale", 2017, 1, "Vale", 10.0, "other_years"),
        ("Vale", 2017, 2, "Vale", 25.0, "season_mean"),
        ("Vale", 2017, 3, "Vale", None, "none"),
    ]


def test_removes_duplicates_and_quarantines_all_conflicting_rows(
    spark, sales, tmp_path
):
    rows = [
        ("A", "VALE"),
        ("A", "vale"),
        ("a", None),
        ("", None),
        ("", None),
        (None, "Fen"),
        (None, "Fen"),
    ]
    rows += [("B", "Fen"), ("B", "Fen"), ("B", None)]
    output_paths = str(tmp_path / "unique"), str(tmp_path / "quarantine")
    deduplicated_df = duplicates.publish_deduplicated_lines(
        sales("invoice_number county", *rows), *output_paths
    )
    assert collect_sorted_rows(
        deduplicated_df.select("invoice_number", "copy_count")
    ) == [("", 2), ("A", 2), ("a", 1)]
    quarantined_df = spark.read.parquet(output_paths[1]).select(
        "invoice_number", "reason"
    )
    assert (
        collect_sorted_rows(quarantined_df)
        == [("B", "conflicting")] * 3 + [(None, "missing")] * 2
    )


def test_item_with_two_versions_is_double_counted_and_fails_foreign_key_check(
    spark, sales
):
    rows = [(1.0, "Dry", 6, 2), (1.0, "Dry", 12, 1), (None, "?", 1, 4)]
    sales_df = sales("item_number description pack bottles_sold", *rows)
    tables = star.build_star_schema(
        sales_df, create_holidays_df(spark, []), create_weather_df(spark, [])
    )
    assert collect_sorted_rows(
        totals.top_items(tables[schemas.FACT], tables["items"])
    ) == [(1, "Dry", 6), (2, None, 4)]
    report_df = (
        checks.check_foreign_keys(tables)
        .filter("table_name = 'items'")
        .select("check_name", "observed")
    )
    assert collect_sorted_rows(report_df) == [
        ("fact_key_found", 0),
        ("fact_key_found_once", 2),
        ("fact_key_not_null", 1),
    ]


def test_duplicate_readings_fan_out_fact_rows_but_are_averaged_for_temperature_bands(
    spark, sales
):
    sales_df = sales(
        "county sales_date sales_usd",
        *(("Vale", f"2016-0{n}-01", 70 - 20 * n) for n in (1, 2, 3)),
    )
    weather_df = create_weather_df(
        spark,
        [
            ("Vale", 2016, n, temp)
            for n, temp in [(1, -3.0), (1, 1.0), (2, 4.0), (3, 9.0)]
        ],
    )
    assert collect_sorted_rows(
        checks.reconcile_fact(sales_df, star.sales_fact(sales_df, weather_df))
    )[0] == (2016, 1, 1, 2, 50, 100, False)
    assert collect_sorted_rows(
        weather.compute_temperature_effect(sales_df, weather_df)
    ) == [(-10, 1, 50, 50), (0, 2, 40, 20)]
    sensitivity_df = weather.compute_temperature_sensitivity(
        sales_df.fillna({"category_name": "Gin"}), weather_df
    )
    assert_same_rows(sensitivity_df, [("Vale", "Gin", 3, -4.0, -1.0)])


def test_date_with_two_holidays_counts_once_and_window_includes_days_without_sales(
    spark, sales
):
    sales_df = sales(
        "sales_date sales_usd", ("2016-07-04", 30), ("2016-07-18", 6), (None, 99)
    )
    holidays_df = create_holidays_df(
        spark, [("4/7/16", "Wren’s Day"), ("4/7/16", "Wren's Day")]
    )
    assert collect_sorted_rows(holidays.holiday_effect(sales_df, holidays_df)) == [
        (False, 1, 6, 6),
        (True, 1, 30, 30),
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            holidays.get_holiday_sales(sales_df, holidays_df)
        )
    ] == [(2, 1, 30)] * 2
    window_spend_df = holidays.compute_holiday_window_spend(
        sales_df, holidays_df, days=1
    )
    assert collect_sorted_rows(window_spend_df) == [
        ("Wren's Day", 0, 1, 30, 2.5),
        ("Wren's Day", 1, 1, 0, None),
    ]


def test_trends_and_rolling_sums_use_calendar_ranges_not_row_offsets(sales):
    rows = [
        ("2016-01-01", 10),
        ("2016-01-28", 10),
        ("2016-01-29", 5),
        ("2017-01-05", 50),
    ]
    sales_df = sales(
        "store_number sales_date sales_usd", *((1.0, *row) for row in rows)
    )
    assert collect_sorted_rows(totals.compute_monthly_trend(sales_df))[1] == (
        None,
        day("2017-01-01"),
        50,
        None,
        25,
        1.0,
        50,
    )
    rolling_spend = [
        row[3:] for row in collect_sorted_rows(stores.compute_rolling_spend(sales_df))
    ]
    assert rolling_spend == [(10, 1, 10), (20, 2, 20), (15, 2, 25), (50, 1, 75)]


def test_cube_distinguishes_null_county_from_subtotal_and_counts_distinct_stores(sales):
    cube_df = totals.build_sales_cube(
        sales("county store_number sales_usd", ("Vale", 1.0, 2), (None, 1.0, 3))
    )
    totals_df = cube_df.filter("level IN (5, 7)").select(
        "level", "county", "store_count", "total_spend"
    )
    assert collect_sorted_rows(totals_df) == [
        (5, "Vale", 1, 2),
        (5, None, 1, 3),
        (7, None, 1, 5),
    ]


def test_returns_lower_item_rank_in_county_but_not_popularity(sales):
    rows = [("A", 9), ("A", -6), ("B", 3), ("C", 4)]
    sales_df = sales(
        "county_number sales_date description bottles_sold",
        *((1.0, "2016-01-01", *row) for row in rows),
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(totals.get_top_items_per_county(sales_df, k=2))
    ] == [(1, "C", 4, 0.4), (2, "A", 3, 0.3)]
    assert collect_sorted_rows(totals.find_popular_items(sales_df, min_share=0.25)) == [
        ("A", 9, 16),
        ("C", 4, 16),
    ]


def test_tied_stores_share_rfm_scores_but_rank_by_store_number(sales):
    rows = [(1.0, "2016-01-01", 25), (2.0, "2016-01-03", 50), (3.0, "2016-01-01", 25)]
    sales_df = sales("store_number sales_date sales_usd", *rows)
    shares_df = stores.compute_spend_concentration(sales_df).select(
        "store_number", "rank", "cumulative_share"
    )
    assert collect_sorted_rows(shares_df) == [(1, 2, 0.75), (2, 1, 0.5), (3, 3, 1.0)]
    scores_df = stores.compute_rfm_scores(sales_df)
    assert collect_sorted_rows(scores_df) == [
        (1, 2, 1, 25, 1, 1, 1),
        (2, 0, 1, 50, 4, 1, 4),
        (3, 2, 1, 25, 1, 1, 1),
    ]


def test_reorder_is_overdue_after_max_interval_and_returns_are_not_orders(sales):
    rows = [
        (1.0, 1.0, f"2016-01-{date:02d}", count)
        for date, count in [(1, 1), (1, 1), (3, 1), (8, 1), (14, -1)]
    ]
    intervals_df = stores.compute_reorder_intervals(
        sales("store_number item_number sales_date bottles_sold", *rows)
    )
    assert collect_sorted_rows(intervals_df) == [
        (1, 1, 3, day("2016-01-08"), 3.5, 5, 6, True)
    ]


def test_store_identities_resolve_transitively_but_not_across_cities(sales):
    rows = [
        (1.0, "Bree", "1 Main", "Oak"),
        (2.0, "BREE ", "1 main", "Elm"),
        (3.0, "Bree", "2 High", "elm"),
    ]
    rows += [(4.0, "Fen", "1 Main", "Oak")]
    identities_df = stores.resolve_store_identities(
        sales("store_number city address store_name", *rows)
    )
    assert collect_sorted_rows(identities_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
    ]


def test_point_in_time_join_matches_store_version_when_name_reverts(sales):
    rows = [
        ("2016-01-01", "Oak"),
        ("2016-01-02", "Elm"),
        ("2016-01-03", "Elm"),
        ("2016-01-04", "Oak"),
        (None, "Ash"),
    ]
    sales_df = sales(
        "store_number sales_date store_name", *((1.0, *row) for row in rows)
    )
    joined_df = versions.with_store_version(
        sales_df.select("store_number", "sales_date"),
        versions.build_store_history(sales_df),
    )
    assert [row[2:4] for row in collect_sorted_rows(joined_df)] == [
        (1, "Oak"),
        (2, "Elm"),
        (2, "Elm"),
        (3, "Oak"),
        (None, None),
    ]


def test_tied_vendors_share_rank_and_prospects_are_competitors_customers(sales):
    rows = [(1.0, 7.0, 40), (2.0, 8.0, 40), (3.0, 8.0, 20)]
    columns = "category_name sales_date vendor_number store_number sales_usd"
    sales_df = sales(columns, *(("Gin", "2016-01-01", *row) for row in rows))
    shares_df = vendors.compute_market_shares(sales_df).select(
        "vendor_number", "rank", "market_share", "concentration"
    )
    assert_same_rows(
        shares_df, [(1.0, 1, 0.4, 0.36), (2.0, 1, 0.4, 0.36), (3.0, 3, 0.2, 0.36)]
    )
    assert collect_sorted_rows(vendors.find_prospects(sales_df)) == [
        (1, "Gin", 1, 8, 60),
        (2, "Gin", 1, 7, 40),
        (3, "Gin", 1, 7, 40),
    ]


def test_store_reactivated_after_inactive_quarter_counts_as_retained(sales):
    rows = [
        (1.0, "2016-10-01", 1),
        (2.0, "2016-12-31", 1),
        (1.0, "2017-04-01", 1),
        (2.0, "2017-01-01", -1),
    ]
    sales_df = sales(
        "vendor_number store_number sales_date bottles_sold",
        *((9.0, *row) for row in rows),
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(vendors.compute_store_retention(sales_df))
    ] == [(0, 2, 2, 1.0), (2, 2, 1, 0.5)]


def test_margins_are_computed_per_line_and_price_changes_use_max_daily_price(sales):
    rows = [
        ("2016-01-01", 3, 10),
        ("2016-01-29", 2, 10),
        ("2016-01-29", -1, 12),
        ("2016-02-26", 6, 12),
    ]
    columns = "item_number item_cost_price sales_date bottles_sold item_retail_price"
    sales_df = sales(columns, *((1.0, 5, *row) for row in rows))
    assert collect_sorted_rows(items.compute_margins(sales_df)) == [
        (1, 2016, 10, 110, 50, 60, 1.2)
    ]
    assert collect_sorted_rows(items.compute_price_change_response(sales_df)) == [
        (1, day("2016-01-29"), 10, 12, 3, 1)
    ]


def test_median_price_is_computed_over_items_not_sales_lines(sales):
    rows = [("Gin", 1.0, 10, 1)] * 3 + [("Gin", 2.0, 60, 2)]
    sales_df = sales("category_name item_number sales_usd volume_sold_litres", *rows)
    assert collect_sorted_rows(items.compare_prices_to_category_median(sales_df)) == [
        ("Gin", 1, 10, 2, 20, 0.5),
        ("Gin", 2, 30, 2, 20, 1.5),
    ]


def test_launch_uptake_includes_weeks_without_sales_and_ends_at_last_sales_date(sales):
    rows = [
        (1.0, 1.0, "2016-01-01"),
        (2.0, 1.0, "2016-06-01"),
        (2.0, 1.0, "2016-06-15"),
        (2.0, 2.0, "2016-06-16"),
    ]
    sales_df = sales(
        "item_number store_number sales_date bottles_sold", *((*row, 1) for row in rows)
    )
    uptake_df = items.compute_launch_uptake(sales_df)
    assert collect_sorted_rows(uptake_df.drop("launch_date")) == [
        (2, 0, 1, 1, 1),
        (2, 1, 0, 0, 1),
        (2, 2, 2, 1, 2),
    ]


def test_item_is_counted_once_per_order(sales):
    rows = [
        ("A001", 1.0),
        ("A002", 1.0),
        ("A003", 2.0),
        ("B001", 1.0),
        ("B002", 2.0),
        ("C001", 1.0),
        ("D001", 3.0),
    ]
    sales_df = sales(
        "invoice_number item_number bottles_sold", *((*row, 1) for row in rows)
    )
    assert_same_rows(
        orders.find_frequent_item_pairs(sales_df, min_orders=2),
        [(1.0, 2.0, 2, 3, 2, 4 / 3)],
    )
    assert collect_sorted_rows(
        orders.find_frequent_bundles(sales_df, min_orders=2, max_size=2)
    ) == [([1, 2], 2, 2, 0.5)]


def test_grid_cells_round_down_and_stores_use_latest_valid_location(sales):
    shared_point = "POINT (-93.1 42.1)"
    distant_point = "POINT (-50.1 42.1)"
    locations = [
        (1.0, 1, distant_point),
        (1.0, 2, shared_point),
        (1.0, 3, "unknown"),
        (2.0, 1, shared_point),
    ]
    sales_df = sales(
        "store_number sales_date store_location",
        *((store, f"2016-01-0{n}", point) for store, n, point in locations),
    )
    assert collect_sorted_rows(geography.aggregate_sales_by_grid_cell(sales_df)) == [
        (42, -93.25, 2, 2, 0),
        (42, -50.25, 1, 1, 0),
        (None, None, 1, 1, 0),
    ]
    assert collect_sorted_rows(
        geography.find_nearby_stores(sales_df).select(
            "store_number", "neighbour_number"
        )
    ) == [(1, 2), (2, 1)]


def test_column_contents_compares_values_by_native_type(spark):
    df = create_small_df(
        spark, [(0.0, "9"), (-0.0, "09"), (-10.5, None)], "size double, `a.b` string"
    )
    assert collect_sorted_rows(column_contents({"t": df})) == [
        ("t", "a.b", "string", 3, 2, 2, None, None),
        ("t", "size", "double", 3, 3, 2, -10.5, 0.0),
    ]
