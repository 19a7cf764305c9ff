"""Tests that incremental updates are order-independent, idempotent and recoverable after an interruption."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake import Lake, Staging, schemas
from casklake.maintenance import fact, queries
from casklake.maintenance.dashboard import DailyDashboard
from casklake.maintenance.deliveries import LineLedger
from casklake.maintenance.gate import DeliveryQualityGate
from casklake.maintenance.restatements import compute_restatements
from casklake.maintenance.weekly import QUARANTINE_TABLE, update_lake
from casklake.operators.frames import union_all_by_name
from casklake.plans import cleansing, star
from casklake.schemas import FACT, FACT_COLUMNS
from casklake.sources.versioned_table import VersionedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    day,
    create_df,
    collect_sorted_rows,
    create_sales_df,
    stopped_before_recording,
    create_weather_df,
)


@pytest.fixture(scope="module")
def staging(spark, awkward_dir) -> Staging:
    return Staging(spark, awkward_dir)


@pytest.fixture(scope="module")
def halves(staging) -> tuple[DataFrame, DataFrame]:
    """Split the weekly deliveries into an earlier and a later batch by delivery date."""
    deliveries = staging.table("weekly_sales")
    is_early = F.col("delivery_date") < "2017-01-01"
    return deliveries.filter(is_early), deliveries.filter(~is_early)


def make_sale(
    invoice_number: str | None, sales_date: str | None, amount: int = 1, **overrides
) -> dict:
    return {
        "invoice_number": invoice_number,
        "sales_date": sales_date,
        "sales_usd": amount,
        "county": "VALE",
        **overrides,
    }


def create_delivery_df(spark, delivery_date: str, *lines: dict) -> DataFrame:
    first_id = day(delivery_date).toordinal() * 100
    records = [
        {"record_id": first_id + n, "delivery_date": delivery_date, **line}
        for n, line in enumerate(lines)
    ]
    return create_df(spark, schemas.DELIVERIES, records)


def create_fact_table(
    spark, tmp_path, sales: DataFrame, weather: DataFrame
) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path / "fact"))
    fact.initialize_fact(table, sales, weather)
    return table


@pytest.mark.parametrize(
    "order", [(0, 1, 1), (1, 0)], ids=["in order and again", "out of order"]
)
def test_merge_is_order_independent_and_idempotent(
    spark, tmp_path, staging, halves, order
):
    table = create_fact_table(spark, tmp_path, staging.sales(), staging.weather())
    quarantine_path = str(tmp_path / "quarantine")
    for batch_index in order:
        fact.merge_deliveries(
            table, halves[batch_index], staging.weather(), quarantine_path
        )
    assert_matches_sql(
        table.read().select(*FACT_COLUMNS), "weekly_fact_merge", staging.root
    )
    assert_same_rows(
        spark.read.parquet(quarantine_path),
        union_all_by_name(halves).filter("invoice_number IS NULL").distinct(),
    )


def test_merge_rewrites_only_corrected_partitions_and_recovers_from_interruption(
    spark, tmp_path
):
    weather = create_weather_df(spark, [("Vale", 2016, 3, 40.0)])
    lines = [
        make_sale("A", "2016-01-05"),
        make_sale("A", "2016-01-05"),
        make_sale("B", "2016-02-05"),
        make_sale(None, None),
    ]
    table = create_fact_table(spark, tmp_path, create_sales_df(spark, lines), weather)
    unaffected_files = table.files({("2016", "2"), (None, None)})
    delivery_df = create_delivery_df(
        spark,
        "2020-01-06",
        make_sale("A", "2016-03-05", 7),
        make_sale("C", "2016-02-09", 8),
    )

    with stopped_before_recording("_versions"):
        fact.merge_deliveries(table, delivery_df, weather, str(tmp_path / "quarantine"))
    table = create_fact_table(spark, tmp_path, create_sales_df(spark, []), weather)
    assert table.read().filter("sales_usd = 1").count() == 4

    fact.merge_deliveries(table, delivery_df, weather, str(tmp_path / "quarantine"))
    merged_df = table.read().select(
        "invoice_number", "sales_month", "sales_usd", "climate_temp"
    )
    assert collect_sorted_rows(merged_df) == [
        ("A", 3, 7, 40.0),
        ("B", 2, 1, None),
        ("C", 2, 8, None),
        (None, None, 1, None),
    ]
    assert len(unaffected_files) == 2 and set(unaffected_files) < set(table.files())


def test_backfill_handles_changed_reading_counts_and_is_idempotent(spark, tmp_path):
    placeholders = [
        ("Vale", 2019, 1, 1.0),
        ("Vale", 2019, 1, 1.0),
        ("Vale", 2019, 2, 2.0),
        ("Vale", 2019, 3, 3.0),
    ]
    actuals = [
        ("Vale", 2019, 1, 10.0),
        ("Vale", 2019, 2, 20.0),
        ("Vale", 2019, 2, 21.0),
        ("Vale", 2019, 3, None),
    ]
    lines = [
        make_sale("A", "2019-01-05"),
        make_sale("A", "2019-01-05"),
        make_sale("B", "2019-02-05"),
        make_sale("C", "2019-03-05"),
    ]
    table = create_fact_table(
        spark,
        tmp_path,
        create_sales_df(spark, lines),
        create_weather_df(spark, placeholders),
    )
    for _ in range(2):
        fact.backfill_temperatures(table, create_weather_df(spark, actuals))
        temperatures = table.read().select("invoice_number", "climate_temp")
        assert collect_sorted_rows(temperatures) == [
            ("A", 10.0),
            ("A", 10.0),
            ("B", 20.0),
            ("B", 21.0),
            ("C", 3.0),
        ]


def test_incrementally_updated_dimensions_match_full_rebuild(spark, tmp_path, staging):
    sales = staging.sales()
    holidays = staging.holidays()
    weather = staging.weather()
    deliveries = staging.table("weekly_sales")
    lake = Lake(spark, str(tmp_path))
    lake.publish(
        {**star.dimensions(sales, holidays), FACT: star.updatable_fact(sales, weather)}
    )

    assert_matches_sql(
        update_lake(lake, deliveries, holidays, weather),
        "weekly_dimension_merge",
        staging.root,
    )
    rerun_report = update_lake(lake, deliveries, holidays, weather)
    assert (
        collect_sorted_rows(rerun_report.select("rows_added", "new_keys"))
        == [(0, 0)] * 5
    )
    for name, expected in star.dimensions(
        union_all_by_name([sales, cleansing.cleanse_sales(deliveries)]), holidays
    ).items():
        assert_same_rows(lake.read(name), expected)
    assert_matches_sql(
        lake.read(FACT).select(*FACT_COLUMNS), "weekly_fact_merge", staging.root
    )
    assert spark.read.parquet(lake.path(QUARANTINE_TABLE)).count() > 0


def test_update_rejects_flat_fact_layout_without_partial_writes(
    spark, tmp_path, staging
):
    lake = Lake(spark, str(tmp_path))
    lake.publish(
        star.build_star_schema(staging.sales(), staging.holidays(), staging.weather())
    )
    progress_before = collect_sorted_rows(lake.progress())
    with pytest.raises(ValueError, match="updatable"):
        update_lake(
            lake, staging.table("weekly_sales"), staging.holidays(), staging.weather()
        )
    assert collect_sorted_rows(lake.progress()) == progress_before


def test_quarantined_delivery_is_published_after_corrected_redelivery(spark, tmp_path):
    valid_df = create_delivery_df(spark, "2020-01-06", make_sale("", "2020-01-02"))
    invalid_df = create_delivery_df(
        spark, "2020-01-13", make_sale("B", "2020-01-09"), make_sale(None, "2020-01-09")
    )
    for _ in range(2):
        report = DeliveryQualityGate(spark, str(tmp_path)).load(
            union_all_by_name([valid_df, valid_df, invalid_df])
        )
        assert collect_sorted_rows(report) == [
            (day("2020-01-06"), 1, 0, True, 1, 0),
            (day("2020-01-13"), 2, 1, False, 0, 2),
        ]
    gate = DeliveryQualityGate(spark, str(tmp_path))
    assert_same_rows(gate.published.read(), cleansing.cleanse_sales(valid_df))
    assert_same_rows(gate.held.read(), invalid_df)

    gate.load(invalid_df.fillna({"invoice_number": "C"}))
    assert (gate.published.read().count(), gate.held.read().count()) == (3, 0)


@pytest.mark.parametrize("step", ["/ledger/", "/hidden_lines/", "/daily_totals/"])
def test_dashboard_refresh_recovers_from_interruption_at_any_step(
    tmp_path, staging, halves, step
):
    def open_dashboard() -> DailyDashboard:
        return DailyDashboard(str(tmp_path), staging.table("staging_sales"))

    open_dashboard().refresh(halves[0])
    with stopped_before_recording(step):
        open_dashboard().refresh(halves[1])
    open_dashboard().refresh(halves[1])
    assert_matches_sql(open_dashboard().read(), "refresh_daily_dashboard", staging.root)


def test_dashboard_retracts_corrected_line_from_previous_date(spark, tmp_path):
    history = create_df(
        spark,
        schemas.SALES,
        [make_sale("A", "2016-01-05"), make_sale("B", "2016-01-06")],
    )
    dashboard = DailyDashboard(str(tmp_path), history)
    first_df, second_df = (
        create_delivery_df(spark, f"2020-01-{n}", make_sale("A", f"2016-02-{n}", n))
        for n in (13, 20)
    )
    for delivery_df in (first_df, second_df, first_df, second_df, first_df):
        dashboard.refresh(delivery_df)
    daily_spend = dashboard.read().select("sales_date", "total_spend")
    assert collect_sorted_rows(daily_spend) == [
        (day("2016-01-06"), 1),
        (day("2016-02-20"), 20),
    ]


def test_correction_rewrites_only_affected_file(spark, tmp_path):
    weather = create_weather_df(spark, [])
    sales = create_sales_df(
        spark, [make_sale(f"N{number:02d}", "2016-01-05") for number in range(40)]
    ).coalesce(1)
    table = VersionedTable(spark, str(tmp_path / "fact"))
    write_options = {
        "sort_by": ["invoice_number"],
        "gather": False,
        "rows_per_file": 10,
    }
    table.write(
        star.updatable_fact(sales, weather), schemas.MONTH_COLUMNS, **write_options
    )

    correction_df = create_delivery_df(
        spark, "2020-01-06", make_sale("N25", "2016-01-05", 7)
    )
    fact.merge_deliveries(table, correction_df, weather, str(tmp_path / "quarantine"))
    rewritten_df = table.read_files(table.retired_files()).select("invoice_number")
    assert collect_sorted_rows(rewritten_df) == [
        (f"N{number}",) for number in range(20, 30)
    ]
    assert collect_sorted_rows(table.read().agg(F.count("*"), F.sum("sales_usd"))) == [
        (40, 46)
    ]


def test_small_file_compaction_is_recoverable_and_idempotent(spark, tmp_path):
    lines = (
        [make_sale("A", "2016-01-05")] * 25
        + [make_sale("B", "2016-02-05", 2)]
        + [make_sale(None, None, 3)] * 4
    )
    fact_df = star.updatable_fact(
        create_sales_df(spark, lines).coalesce(1), create_weather_df(spark, [])
    )
    table = VersionedTable(spark, str(tmp_path))
    table.write(fact_df, schemas.MONTH_COLUMNS, gather=False, rows_per_file=3)
    february_files = table.files({("2016", "2")})

    with stopped_before_recording("_versions"):
        fact.compact_fact(table, rows_per_file=10)
    table = VersionedTable(spark, table.path)
    assert_same_rows(table.read(), fact_df)

    report = fact.compact_fact(table, rows_per_file=10).drop("total_bottles")
    assert collect_sorted_rows(report) == [
        (2016, 1, 25, 25, 25, 9, 3),
        (2016, 2, 1, 2, 1, 1, 1),
        (None, None, 4, 12, 4, 2, 1),
    ]
    assert_same_rows(table.read(), fact_df)
    files_before_rerun = list_data_files(tmp_path)
    fact.compact_fact(table, rows_per_file=10)
    assert (
        list_data_files(tmp_path) == files_before_rerun
        and table.files({("2016", "2")}) == february_files
    )


def test_incremental_merges_with_compaction_match_single_merge(spark, awkward_dir):
    report = queries.compact_fact(spark, awkward_dir)
    assert_matches_sql(
        report.drop("files_before", "files_after"), "merged_fact_by_month", awkward_dir
    )
    assert report.agg(
        F.max("files_before") > 1, F.min("files_after"), F.max("files_after")
    ).first() == (True, 1, 1)


def test_ledger_compaction_bounds_file_count_and_preserves_balance(spark, tmp_path):
    ledger = LineLedger(spark, str(tmp_path))
    file_counts = []
    for batch in range(1, 21):
        lines = make_sale("again", "2016-01-05", batch), make_sale(
            f"new {batch}", "2016-01-05"
        )
        ledger.record(create_delivery_df(spark, f"2020-01-{batch:02d}", *lines))
        ledger.condense()
        file_counts.append(len(list_data_files(tmp_path)))
    assert max(file_counts) <= 6 and file_counts[-1] == 2
    balance = ledger.changes_since(0).agg(
        F.sum("sign"), F.sum(F.col("sign") * F.col("sales_usd"))
    )
    assert collect_sorted_rows(balance) == [(21, 40)]


def test_quality_gate_writes_one_file_per_small_delivery(
    spark, tmp_path, as_on_a_cluster
):
    lines = [make_sale(f"N{number}", "2020-01-02") for number in range(60)]
    DeliveryQualityGate(spark, str(tmp_path)).load(
        union_all_by_name(
            create_delivery_df(spark, f"2020-01-{n}", *lines) for n in (13, 20, 27)
        )
    )
    assert len(list_data_files(tmp_path)) == 3


def test_restatements_distinguish_inserts_from_corrections_that_move_or_merge_lines(
    spark,
):
    history = create_df(
        spark,
        schemas.SALES,
        [make_sale("A", "2016-01-05", 10)] * 2 + [make_sale(None, "2016-01-09", 1)],
    )
    first_df = create_delivery_df(
        spark,
        "2020-01-06",
        make_sale("A", "2016-02-01", 7),
        make_sale("B", "2016-02-02", 4),
        make_sale("B", None, 5),
    )
    second_df = create_delivery_df(
        spark,
        "2020-01-13",
        make_sale("A", "2016-02-20", 7),
        make_sale("B", None, 6),
        make_sale(None, "2016-01-09"),
    )
    assert collect_sorted_rows(
        compute_restatements(
            history, union_all_by_name([first_df, second_df, first_df])
        )
    ) == [
        (day("2020-01-06"), day("2016-01-01"), 3, 1, 0, 21, 1, 0, -20),
        (day("2020-01-06"), day("2016-02-01"), 0, 1, 0, 0, 7, 0, 7),
        (day("2020-01-06"), None, 0, 1, 1, 0, 5, 5, 0),
        (day("2020-01-13"), None, 1, 1, 0, 5, 6, 0, 1),
    ]
