"""Test file readers and writers. All input files, including the corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import gzip
import random
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from casklake import schemas
from casklake.operators.frames import create_small_df
from casklake.quality.quarantine import validate_lines
from casklake.sources import archive, feeds, scratch, text_files
from casklake.sources.location import Location
from casklake.sources.parquet import append_missing, write_parquet
from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    collect_sorted_rows,
    count_input_rows,
    write_files,
)

SAMPLE_CSV_LINE = (
    'INV-1001,4/7/16,10,"The ""Oak"", Inc.", 1 Main St ,Bree,50010,,85,VALE,'
    "1,Gin,260,Acme,100,Dry,12,750,5,7.5,2,15,1.5,0.4"
)


def test_read_sales_casts_fields_and_preserves_strings(spark, tmp_path):
    (row,) = feeds.read_sales(
        spark, write_files(tmp_path, {"a.csv": SAMPLE_CSV_LINE})
    ).collect()
    assert row[:8] == (
        "INV-1001",
        day("2016-07-04"),
        10.0,
        'The "Oak", Inc.',
        " 1 Main St ",
        "Bree",
        50010,
        None,
    )
    assert row[-4:] == (2, Decimal("15.00"), Decimal("1.50"), Decimal("0.40"))


def test_read_sales_returns_one_row_per_non_blank_line(spark, tmp_path):
    lines = [
        SAMPLE_CSV_LINE,
        "",
        " \t",
        SAMPLE_CSV_LINE + ",surplus",
        "#7,31/2/16,n/a,Shop",
        "END OF PAGE",
        ",,,",
    ]
    sales_df = feeds.read_sales(
        spark, write_files(tmp_path, {"a.csv": "\r\n".join(lines)})
    )
    assert sales_df.schema == schemas.SALES
    assert sales_df.count() == 5
    assert collect_sorted_rows(
        sales_df.select("invoice_number", "sales_date", "store_number")
    ) == [
        ("#7", None, None),
        ("END OF PAGE", None, None),
        ("INV-1001", day("2016-07-04"), 10.0),
        ("INV-1001", day("2016-07-04"), 10.0),
        (None, None, None),
    ]


def test_read_sales_supports_header_and_gzip(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(f"Invoice,Date,Store\n{SAMPLE_CSV_LINE}\n".encode())
    )
    assert collect_sorted_rows(
        feeds.read_sales(spark, str(tmp_path), header=True).select("invoice_number")
    ) == [("INV-1001",)]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        '"',
        '"',
        ",",
        " ",
        "\\",
        "'",
        "#",
        "\t",
        "é",
        "𝄞",
        "\u2028",
        "\x85",
        "null",
    ]
    rows = [
        (
            str(n),
            *("".join(rng.choices(tokens, k=rng.randrange(5))) or None for _ in "abc"),
        )
        for n in range(5000)
    ]
    with open(tmp_path / "a.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(rows)
    assert_same_rows(
        text_files.read_typed_csv(spark, str(tmp_path), text_files.text_schema("nabc")),
        rows,
    )


def test_long_field_is_not_truncated(spark, tmp_path):
    address = "é" * 200_000
    input_dir = write_files(
        tmp_path, {"a.csv": SAMPLE_CSV_LINE.replace(" 1 Main St ", address)}
    )
    assert feeds.read_sales(spark, input_dir).first().address == address


def test_read_holidays_returns_one_row_per_object_in_valid_files(spark, tmp_path):
    files = {
        "good.json": '[\n{"Date": "1/1/16", "Holiday": "Wren’s Day", "Note": 1},\n{"Date": "2/1/16"},\n{}\n]',
        "empty.json": "[]",
        "cut.json": '[{"Date": "3/1/16", "Holiday": "Lost"}, {"Date":',
        "trailer.json": '[{"Date": "5/1/16"}]\nEND OF FILE',
        "twice.json": '[{"Date": "6/1/16"}]\n[{"Date": "6/1/16"}]',
        "not_a_number.json": '[{"Date": "7/1/16", "Holiday": "a", "x": NaN}]',
        "bare_objects.json": '{"Date": "8/1/16"}\n{"Date": "9/1/16"}',
        "single_quotes.json": "[{'Date': '4/1/16'}]",
    }
    holidays_df = feeds.read_holidays(spark, write_files(tmp_path, files))
    assert holidays_df.schema == schemas.HOLIDAYS
    assert collect_sorted_rows(holidays_df) == [
        ("1/1/16", "Wren’s Day"),
        ("2/1/16", None),
        (None, None),
    ]


def test_read_json_arrays_infers_schema(spark, tmp_path):
    df = text_files.read_json_arrays(
        spark, write_files(tmp_path, {"a.json": '[\n{"n": 1, "t": "x"}\n]'})
    )
    assert (df.dtypes, collect_sorted_rows(df)) == (
        [("n", "bigint"), ("t", "string")],
        [(1, "x")],
    )


def test_read_weather_aligns_columns_by_header_name(spark, tmp_path):
    files = {
        "usual.csv": ",".join(schemas.WEATHER_HEADERS)
        + "\r\nVale ,West,20.5,45,-101,2019,1\r\n\r\n",
        "moved [2] 100%.csv": "Month,Year,Station Count,Average Temperature,County\n2,2019,7,n/a,VALE\n",
        "other_case.csv": "county,year,Year,a.b\nVale,1,2019,x\n",
        "header_only.csv": "County,Year\r\n",
        "nothing.csv": "",
    }
    weather_df = feeds.read_weather(spark, write_files(tmp_path, files))
    assert weather_df.schema == schemas.WEATHER
    assert collect_sorted_rows(weather_df) == [
        ("VALE", None, None, None, None, 2019, 2),
        ("Vale ", "West", 20.5, 45.0, -101.0, 2019, 1),
        (None, None, None, None, None, 2019, None),
    ]


def test_read_headered_csv_infers_types(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": "Name,Size,Year\nx,1,2019\n", "b.csv": "Size,Name\n2.5,y\n"}
    )
    df = text_files.read_headered_csv(spark, input_dir, infer_types=True)
    assert df.dtypes == [("Name", "string"), ("Size", "double"), ("Year", "int")]
    assert collect_sorted_rows(df) == [("x", 1.0, 2019), ("y", 2.5, None)]


def test_infers_common_column_type_across_header_layouts(spark, tmp_path):
    files = {
        "a.csv": 'Temp,Id,a.b,None\n1.5,1,"7",\n',
        "b.csv": "\n\nId,Temp\r\n3000000000,n/a,surplus\r\n \r\n",
    }
    df = text_files.read_headered_csv(
        spark, write_files(tmp_path, files), infer_types=True
    )
    assert df.dtypes == [
        ("Id", "bigint"),
        ("Temp", "string"),
        ("a.b", "int"),
        ("None", "string"),
    ]
    assert collect_sorted_rows(df) == [
        (1, "1.5", 7, None),
        (3_000_000_000, "n/a", None, None),
    ]


def test_header_detection_does_not_scan_data(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": "Id\n" + "1\n" * 500, "b.csv": "Name,Id\n" + "x,2\n" * 500}
    )
    assert (
        count_input_rows(spark, lambda: text_files.read_headered_csv(spark, input_dir))
        == 0
    )
    assert (
        count_input_rows(
            spark,
            lambda: text_files.read_headered_csv(spark, input_dir, infer_types=True),
        )
        == 1_000
    )


def test_header_is_first_non_blank_line_in_edge_case_files(spark, tmp_path):
    # These edge-case files are synthetic.
    files = {
        "marked.csv": "\ufeffId,Né\n1,a\n1,a\n",
        "100% a+b [1].csv": "\r\n \t\r\nNé,Id\r\n,2\r\n",
        "returns.csv": "Né,Id\rc,\r",
        "header only.csv": "Other",
        "blank.csv": "\n \n",
        "empty.csv": "",
        "empty.csv.gz": "",
        "_hidden.csv": "Hidden\n1\n",
    }
    input_dir = write_files(tmp_path, files)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"Id\n4\n"))
    df = text_files.read_headered_csv(spark, input_dir)
    assert df.columns == ["Id", "Né", "Other"]
    assert collect_sorted_rows(df.drop("Other")) == [
        ("1", "a"),
        ("1", "a"),
        ("2", None),
        ("4", None),
        (None, "c"),
    ]


def test_byte_order_mark_is_ignored(spark, tmp_path):
    write_files(
        tmp_path,
        {"a.json": '\ufeff[{"Date": "1/1/16"}]', "a.csv": "\ufeff" + SAMPLE_CSV_LINE},
    )
    assert collect_sorted_rows(
        feeds.read_holidays(spark, str(tmp_path / "a.json"))
    ) == [("1/1/16", None)]
    assert (
        feeds.read_sales(spark, str(tmp_path / "a.csv")).first().invoice_number
        == "INV-1001"
    )


def test_line_with_excess_fields_yields_one_row_and_is_quarantined(spark, tmp_path):
    quoted_line = SAMPLE_CSV_LINE.replace(" 1 Main St ", '"' + ',""' * 50_000 + '"')
    input_dir = write_files(
        tmp_path,
        {"a.csv": f"{SAMPLE_CSV_LINE}\n{SAMPLE_CSV_LINE * 10_000}\n{quoted_line}"},
    )
    for header, row_count in ((False, 3), (True, 2)):
        assert (
            collect_sorted_rows(
                feeds.read_sales(spark, input_dir, header).select("city", "pack")
            )
            == [("Bree", 12)] * row_count
        )
    validated_df = validate_lines(text_files.read_lines(spark, input_dir))
    assert collect_sorted_rows(validated_df.select("reason")) == [
        ("field_count",),
        (None,),
        (None,),
    ]


def test_headered_csv_round_trip_preserves_rows(spark, tmp_path):
    df = create_small_df(
        spark, [(' a "b", c ', "é"), (None, "x")], "first string, second string"
    )
    text_files.write_headered_csv(df, str(tmp_path / "out"))
    assert_same_rows(text_files.read_headered_csv(spark, str(tmp_path / "out")), df)


def test_read_lines_includes_source_file_name(spark, tmp_path):
    lines_df = text_files.read_lines(
        spark, write_files(tmp_path, {"week 1+2.csv": "a\r\nb\n"})
    )
    assert collect_sorted_rows(lines_df) == [
        ("week 1+2.csv", "a"),
        ("week 1+2.csv", "b"),
    ]


@pytest.mark.parametrize(
    "read",
    [feeds.read_sales, feeds.read_holidays, feeds.read_weather, feeds.read_deliveries],
)
def test_missing_source_path_raises(spark, tmp_path, read):
    with pytest.raises(AnalysisException):
        read(spark, str(tmp_path / "absent"))


def test_archived_files_are_restored_as_separate_files(spark):
    archive_df = create_small_df(
        spark, [("a", "1\n2"), ("b", "1\n2"), ("c", "3")], schemas.ARCHIVED_FILES
    )
    contents = [
        file.read_text()
        for file in Path(archive.restore_files(archive_df)).glob("part-*")
    ]
    assert sorted(filter(None, contents)) == ["1\n2\n", "1\n2\n", "3\n"]


def test_write_parquet_splits_only_hot_partitions_into_multiple_files(
    spark, tmp_path, as_on_a_cluster
):
    month = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 40 + 1)
    df = spark.range(60_000, numPartitions=20).withColumn("month", month)
    write_parquet(df, str(tmp_path / "table"), ["month"])
    file_counts = [
        len(list_data_files(tmp_path / f"table/month={month_number}"))
        for month_number in range(41)
    ]
    assert file_counts[0] > 2 and set(file_counts[1:]) == {1}
    assert spark.read.parquet(str(tmp_path / "table")).distinct().count() == 60_000


def test_only_missing_rows_are_appended(spark, tmp_path):
    path = str(tmp_path / "table")
    for rows in (
        [(1, None), (1, None)],
        [(1, None), (1, "a"), (None, None)],
        [(None, None)],
    ):
        append_missing(create_small_df(spark, rows, "key int, name string"), path)
    assert collect_sorted_rows(spark.read.parquet(path)) == [
        (1, "a"),
        (1, None),
        (None, None),
    ]


def test_orphaned_files_from_aborted_append_are_not_committed(spark, tmp_path):
    df = create_small_df(spark, [(1,), (2,)], "key int")
    df.write.parquet(str(tmp_path / "table/_temporary/0/task_1_0000_m_000000"))
    append_missing(df, str(tmp_path / "table"))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "table"))) == [
        (1,),
        (2,),
    ]


def make_mock_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(scratch.get_checkpoint_dir(spark)).path in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local[8]"])
def test_checkpoint_dir_is_read_from_session_config(master):
    assert (
        scratch.get_checkpoint_dir(
            make_mock_session(master, {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_checkpoint_dir_is_required_outside_local_mode(master):
    assert scratch.get_checkpoint_dir(make_mock_session("local[8]", {})).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_mock_session(master, {}))


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path)) / "record.json"
    location.write_json({"name": "é"})
    with pytest.raises(FileExistsError):
        location.write_json({})
    assert location.read_json() == {"name": "é"}


def test_create_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Location(spark, str(tmp_path)).create_temporary_folder()


def test_release_deletes_only_materialized_data(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "mine"))
    external_df = spark.read.parquet(str(tmp_path / "mine"))
    materialized_df = scratch.materialize(spark.range(3))
    materialized_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    scratch.release(external_df, materialized_df)
    assert not Location(spark, str(tmp_path / "mine")).remove_if_own()
    assert external_df.count() == 3 and not materialized_dir.exists()
