from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from casklake import schemas
from casklake.catalog import QUERIES
from casklake.cli import main
from tests import example
from tests.support import create_arrow_table, write_files

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def sources(tmp_path) -> tuple[str, str, str]:
    return example.write_sources(tmp_path / "sources")


def test_builds_updates_and_queries_lake(tmp_path, sources, capsys):
    lake_root = str(tmp_path / "lake")
    output_path = str(tmp_path / "answer")
    correction = {
        "invoice_number": "INV-6",
        "sales_date": "2016-02-28",
        "county": "VALE",
    }
    records = create_arrow_table(
        [{"record_id": 1, "delivery_date": "2020-01-06", **correction}],
        schemas.DELIVERIES,
    )
    pq.write_table(records, tmp_path / "week.parquet")
    weather_path = write_files(
        tmp_path / "measured",
        {"a.csv": "County,Year,Month,Average Temperature\nVale,2016,2,30"},
    )

    assert main(["build", *sources, lake_root, "--fact-layout", "updatable"]) == 0
    assert (
        main(["update", str(tmp_path / "week.parquet"), *sources[1:], lake_root]) == 0
    )
    assert main(["backfill", weather_path, lake_root]) == 0
    statement = "SELECT invoice_number, climate_temp FROM liquor_sales JOIN time USING (sales_date) WHERE month = 2"
    assert main(["sql", lake_root, statement, "--parquet", output_path]) == 0
    assert pq.read_table(output_path).to_pylist() == [
        {"invoice_number": "INV-6", "climate_temp": 30.0}
    ]

    assert main(["export", lake_root, str(tmp_path / "copy")]) == 0
    assert pq.read_table(tmp_path / "copy").num_rows == 6

    assert main(["check", lake_root]) == 0
    assert main(["check", lake_root, "--strict"]) == 1
    assert main(["build", *sources, lake_root]) == 1
    assert "already holds" in capsys.readouterr().err


def test_stages_sources_and_runs_named_query(tmp_path, sources, capsys):
    assert main(["stage", *sources, str(tmp_path / "staging")]) == 0
    assert main(["query", str(tmp_path / "staging"), "holiday_effect"]) == 0
    assert "|true      |3         |123.00" in capsys.readouterr().out


def test_profile_accepts_any_files_with_headers(sources, capsys):
    assert main(["profile", sources[2], "--report", "numeric"]) == 0
    assert "|Average Temperature  |3          |39.5" in capsys.readouterr().out


def test_quarantine_counts_invalid_rows_by_reason(tmp_path, sources):
    assert (
        main(
            ["quarantine", sources[0], str(tmp_path), "--csv", str(tmp_path / "faults")]
        )
        == 0
    )
    lines = {
        line
        for file in (tmp_path / "faults").glob("part-*")
        for line in file.read_text().splitlines()
    }
    assert lines == {
        "reason,bad_columns,count",
        "bad_value,sales_date,1",
        "bad_value,zipcode,1",
        "missing_invoice,,1",
    }
    assert pq.read_table(tmp_path / "accepted").num_rows == 3


def test_stream_rerun_is_idempotent(tmp_path, sources):
    for _ in range(2):
        assert main(["stream", sources[0], sources[2], str(tmp_path / "fact")]) == 0
    assert pq.read_table(tmp_path / "fact/table").num_rows == 6


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
