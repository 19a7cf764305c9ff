"""Tests for a build's cleansing rules, output file counts and scratch space cleanup."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from casklake import Lake, build_lake, cli, schemas
from casklake.plans.build import FACT_LAYOUTS
from casklake.schemas import FACT
from casklake.sources.scratch import scratch_path
from tests import example
from tests.support import (
    list_data_files,
    create_df,
    collect_sorted_rows,
    create_sales_df,
    create_weather_df,
    write_files,
)


def test_rules_standardize_mixed_case_county_for_weather_join_in_build_and_update(
    spark, tmp_path
):
    sales_path, holidays_path, _ = example.write_sources(tmp_path)
    weather_path = write_files(
        tmp_path / "measured", {"2016.csv": example.WEATHER.replace("Ovarn", "O'Varn")}
    )
    rules_csv = "column_name,spelling,standard_form\ncounty,O'VARN,O'Varn\ncounty,o'varn,O'Varn\n"
    rules_args = ["--rules", write_files(tmp_path / "rules", {"rules.csv": rules_csv})]
    lake_root = str(tmp_path / "lake")
    record = {
        "record_id": 1,
        "delivery_date": "2020-01-06",
        "invoice_number": "INV-9",
        "sales_date": "2016-12-01",
    }
    create_df(
        spark, schemas.DELIVERIES, [{**record, "county": "O'Varn"}]
    ).write.parquet(str(tmp_path / "week"))

    assert (
        cli.main(
            [
                "build",
                sales_path,
                holidays_path,
                weather_path,
                lake_root,
                "--fact-layout",
                "updatable",
                *rules_args,
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "update",
                str(tmp_path / "week"),
                holidays_path,
                weather_path,
                lake_root,
                *rules_args,
            ]
        )
        == 0
    )
    assert cli.main(["compact", lake_root]) == 0
    lake = Lake(spark, lake_root)
    assert collect_sorted_rows(
        lake.read(FACT).filter("climate_temp = 20.5").select("invoice_number")
    ) == [("INV-3",), ("INV-9",)]
    assert {row.county for row in lake.read("counties").collect()} == {
        "Vale",
        "O'Varn",
        "Black Moor",
        None,
    }


@pytest.mark.parametrize(
    ("layout", "files"), [("monthly", 1), ("monthly", 6), ("updatable", 3)]
)
def test_publish_writes_requested_file_count_per_month_partition(
    spark, tmp_path, layout, files
):
    sales_rows = [
        {"invoice_number": str(i), "sales_date": f"2016-0{i % 3 + 1}-05"}
        for i in range(300)
    ]
    fact = FACT_LAYOUTS[layout](
        create_sales_df(spark, sales_rows), create_weather_df(spark, [])
    )
    Lake(spark, str(tmp_path)).publish({FACT: fact}, files=files)
    assert [
        len(list_data_files(partition_dir))
        for partition_dir in tmp_path.rglob("sales_month=*")
    ] == [files] * 3


def test_build_cleans_up_scratch_space(spark, tmp_path):
    scratch_dir = Path(urlparse(scratch_path(spark, "probe")).path).parent
    paths_before = set(scratch_dir.iterdir())
    build_lake(
        spark,
        *example.write_sources(tmp_path),
        str(tmp_path / "lake"),
        quarantine_path=str(tmp_path / "bad"),
    )
    assert set(scratch_dir.iterdir()) == paths_before
