from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from casklake.operators.frames import create_small_df
from casklake.sources.versioned_table import VersionedTable
from tests.support import list_data_files, collect_sorted_rows, stopped_before_recording

SCHEMA = "value int, part string"


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.write(
        create_small_df(spark, [(1, "a"), (2, "b/c: 5%"), (3, None)], SCHEMA),
        ["part"],
        mark=7,
    )
    return table


def test_reopens_table_from_path(spark, table):
    reopened = VersionedTable(spark, table.path)
    assert (reopened.version, reopened.mark) == (1, 7)
    assert collect_sorted_rows(reopened.read()) == [(1, "a"), (2, "b/c: 5%"), (3, None)]


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, table
):
    snapshot_df = table.read()
    original_files = list_data_files(table.path)
    new_df = create_small_df(spark, [(4, None)], SCHEMA)
    table.append(
        new_df, replacing=table.files(table.partitions_of(new_df) | {("b/c: 5%",)})
    )

    assert collect_sorted_rows(table.read()) == [(1, "a"), (4, None)]
    assert collect_sorted_rows(table.read({(None,)})) == [(4, None)]
    assert len(collect_sorted_rows(snapshot_df)) == 3
    assert original_files < list_data_files(table.path)
    assert table.mark == 7
    assert len(table.retired_files()) == 2
    assert not set(table.retired_files()) & set(table.files())


def test_overwrites_table_from_its_own_snapshot(table):
    table.write(table.read().filter("value > 1"))
    assert collect_sorted_rows(table.read().select("value")) == [(2,), (3,)]


def test_uncommitted_write_is_invisible_and_can_be_retried(spark, table):
    new_df = create_small_df(spark, [(4, "d")], SCHEMA)
    with stopped_before_recording("_versions"):
        table.append(new_df)
    reopened = VersionedTable(spark, table.path)
    assert reopened.read().count() == 3

    reopened.append(new_df)
    assert reopened.read().count() == 4
    assert [Path(file).parent.name for file in reopened.retired_files()] == ["part=d"]


def test_rejects_concurrent_writer(spark, table):
    concurrent_writer = VersionedTable(spark, table.path)
    table.append(create_small_df(spark, [(4, "d")], SCHEMA))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(create_small_df(spark, [(5, "e")], SCHEMA))


def test_read_fails_without_committed_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_file_column_matches_listed_files(table):
    assert {row["_file"] for row in table.read_files(table.files()).collect()} == set(
        table.files()
    )


def test_cleanup_deletes_only_retired_files_written_by_current_run(
    spark, table, tmp_path
):
    existing_table = VersionedTable(
        spark, str(shutil.copytree(table.path, tmp_path / "from an earlier run"))
    )
    previous_run_files = existing_table.files()
    for _ in range(2):
        existing_table.write(existing_table.read(), ["part"])
    existing_table.free_retired()
    assert existing_table.retired_files() == previous_run_files
    assert (
        len(list_data_files(existing_table.path)) == 6
        and existing_table.read().count() == 3
    )
