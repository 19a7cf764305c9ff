"""Test exactly-once processing across streaming query restarts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from casklake import Staging
from casklake.sources import feeds
from casklake.streaming import views
from casklake.streaming.fact_load import FactLoad
from tests import example
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    stopped_before_recording,
    create_weather_df,
    write_files,
)


def remove_last_checkpoint_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit to simulate a crash after the last write, so the batch is replayed on restart."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def test_each_sales_line_is_loaded_exactly_once(spark, tmp_path):
    first_line, *other_lines = example.SALES.splitlines(keepends=True)
    input_dir = write_files(tmp_path / "inbox", {"week1.csv": first_line + first_line})
    weather_df = create_weather_df(spark, [("Vale", 2016, 7, 74.5)])

    def run_load() -> list[tuple]:
        load = FactLoad(
            str(tmp_path / "fact"),
            feeds.stream_sales(spark, input_dir, files_per_batch=1),
            weather_df,
        )
        load.start().awaitTermination()
        return collect_sorted_rows(load.read().select("invoice_number", "climate_temp"))

    assert run_load() == [("INV-1", 74.5)] * 2
    remove_last_checkpoint_commit(tmp_path / "fact/progress")
    write_files(
        tmp_path / "inbox",
        {"week2.csv": "".join(other_lines[:2]), "week3.csv": "\n" + other_lines[3]},
    )
    # A late-arriving file keeps its original modification time.
    os.utime(tmp_path / "inbox/week3.csv", (1e9, 1e9))
    expected = [
        ("INV-1", 74.5),
        ("INV-1", 74.5),
        ("INV-2", 74.5),
        ("INV-3", None),
        (None, None),
    ]
    assert run_load() == expected
    assert run_load() == expected


def test_running_stream_ingests_new_files(spark, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {})
    load = FactLoad(
        str(tmp_path / "fact"),
        feeds.stream_sales(spark, input_dir),
        create_weather_df(spark, []),
    )
    query = load.start(interval="100 milliseconds")
    try:
        write_files(tmp_path, {"week1.csv": example.SALES})
        (tmp_path / "week1.csv").rename(tmp_path / "inbox/week1.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert load.read().count() == 6


@pytest.mark.parametrize(
    ("view_type", "statement"),
    [
        (views.WeeklyTotals, "stream_weekly_totals"),
        (views.CurrentStores, "stream_current_stores"),
        (views.DeliveryMonitor, "stream_delivery_monitor"),
    ],
)
def test_view_recovers_from_partially_applied_and_replayed_batches(
    spark, tmp_path, awkward_dir, view_type, statement
):
    input_dir = str(tmp_path / "inbox")
    view_dir = tmp_path / "view"
    Staging(spark, awkward_dir).table("weekly_sales").repartition(3).write.parquet(
        input_dir
    )

    def refresh_view() -> views.DeliveryView:
        view = view_type(spark, str(view_dir))
        view.start(
            feeds.stream_deliveries(spark, input_dir, files_per_batch=1)
        ).awaitTermination()
        return view

    # Version 1 is the empty table, so this fails the second of the three micro-batches.
    with stopped_before_recording(
        "/table/_versions/000003", raised_as=StreamingQueryException
    ):
        refresh_view()
    assert view_type(spark, str(view_dir)).read().count() > 0
    assert_matches_sql(refresh_view().read(), statement, awkward_dir)

    remove_last_checkpoint_commit(view_dir / "progress")
    assert_matches_sql(refresh_view().read(), statement, awkward_dir)


def test_fact_load_handles_excess_fields_and_partitions_by_month(
    spark, tmp_path, as_on_a_cluster
):
    first_line, _, third_line, *_ = example.SALES.splitlines()
    input_dir = write_files(
        tmp_path / "inbox", {"week1.csv": f"{first_line}{',' * 100_000}\n{third_line}"}
    )
    weather_df = create_weather_df(spark, [("Vale", 2016, 7, 74.5)])
    load = FactLoad(
        str(tmp_path / "fact"),
        feeds.stream_sales(spark, input_dir),
        weather_df,
        by_month=True,
    )
    load.start().awaitTermination()
    assert collect_sorted_rows(load.read().select("sales_month", "climate_temp")) == [
        (7, 74.5),
        (12, None),
    ]
    assert (tmp_path / "fact/table/sales_year=2016/sales_month=12").is_dir()
