"""Test quarantine, drift detection and cleansing rules. The misspelt labels are synthetic."""

from __future__ import annotations

import pytest

from casklake import Staging, schemas
from casklake.plain_sql import load_plain_sql
from casklake.plans.cleansing import CATEGORY_CORRECTIONS
from casklake.quality import drift, quarantine, queries, spellings
from tests.support import (
    assert_same_rows,
    day,
    connect_duckdb,
    create_df,
    create_holidays_df,
    collect_sorted_rows,
    create_weather_df,
)


def test_accepted_lines_are_exactly_those_not_quarantined(spark, awkward_dir, tmp_path):
    accepted_path = str(tmp_path / "accepted")
    quarantine.quarantine_lines(
        Staging(spark, awkward_dir).table("sales_csv"),
        accepted_path,
        str(tmp_path / "faulty"),
    )
    expected = connect_duckdb(awkward_dir).sql(
        f"""SELECT * EXCLUDE (file_name, line, fields) FROM ({load_plain_sql("typed_lines")})
            ANTI JOIN ({load_plain_sql("quarantine_sales_lines")}) USING (line)"""
    )
    assert spark.read.parquet(accepted_path).schema == schemas.SALES
    assert_same_rows(spark.read.parquet(accepted_path), expected.fetchall())


def test_drift_is_flagged_only_for_significant_null_rate_increase(spark):
    baseline_df = create_df(spark, schemas.SALES, [{"county": "Vale"}] * 95 + [{}] * 5)
    records = [
        {"delivery_date": date, "county": None if i < null_count else "Vale"}
        for date, null_count, row_count in (
            ("2020-01-06", 12, 100),
            ("2020-01-13", 60, 100),
            ("2020-01-20", 1400, 20_000),
        )
        for i in range(row_count)
    ]
    report_df = drift.detect_null_rate_drift(
        create_df(spark, schemas.DELIVERIES, records), baseline_df
    )
    assert collect_sorted_rows(report_df.filter("drifted")) == [
        (day("2020-01-13"), "county", 60, 100, 0.6, 0.05, True)
    ]


@pytest.fixture(scope="module")
def standard_forms(spark) -> dict[str, tuple[str, str]]:
    """Map each spelling to its proposed standard form and supporting evidence."""
    counties = [
        (1, "O'VARN", 9),
        (1, "O'Varn", 5),
        (2, "Ashford", 9),
        (2, "ASHFOR", 20),
        (3, "Ashfort", 9),
    ]
    counties += [(4, "Évrigate", 3), (4, "EVRIGATE ", 8), (2, "Birchwood", 1)]
    vendors = [
        (1, "Bolt Spirits, Inc.", 4),
        (1, "BOLT  SPIRITS INC", 9),
        (1, "Bolt Spirrits, Inc.", 1),
    ]
    vendors += [(2, "Colt Spirits, Inc.", 9), (2, "Wren Spirits, Inc.", 2)]
    rows = [
        {"county_number": float(code), "county": name}
        for code, name, count in counties
        for _ in range(count)
    ]
    rows += [
        {"vendor_number": float(code), "vendor_name": name}
        for code, name, count in vendors
        for _ in range(count)
    ]
    holidays = [
        ("2/5/16", "Wren's Day"),
        ("1/5/17", "Wren's Day"),
        ("7/5/18", "Wren’s Day"),
        ("30/5/16", "Thaw Day"),
    ]
    weather = [(name, 2016, 1, 1.0) for name in ("Ovarn", "Ashford", "Ashfort")]
    sales_df = create_df(spark, schemas.SALES, rows)
    rules_df = spellings.propose_rules(
        sales_df, create_holidays_df(spark, holidays), create_weather_df(spark, weather)
    )
    return {
        row.spelling: (row.standard_form, row.evidence) for row in rules_df.collect()
    }


@pytest.mark.parametrize(
    ("spelling", "standard_form", "evidence"),
    [
        ("O'VARN", "Ovarn", "same_letters"),
        ("EVRIGATE ", "Évrigate", "same_letters"),
        ("ASHFOR", "Ashford", "same_code"),
        ("Ashford", "Ashford", "standard"),
        ("BOLT  SPIRITS INC", "Bolt Spirits, Inc.", "same_letters"),
        ("Bolt Spirrits, Inc.", "Bolt Spirits, Inc.", "same_code"),
        ("Wren’s Day", "Wren's Day", "same_letters"),
    ],
)
def test_spelling_variants_map_to_one_standard_form(
    standard_forms, spelling, standard_form, evidence
):
    assert standard_forms[spelling] == (standard_form, evidence)


@pytest.mark.parametrize(
    "spelling",
    ["Ashfort", "Birchwood", "Colt Spirits, Inc.", "Wren Spirits, Inc.", "Thaw Day"],
)
def test_similarity_or_shared_code_alone_produces_no_rule(standard_forms, spelling):
    assert spelling not in standard_forms


def test_proposed_rules_include_known_category_corrections(spark, sample_dir):
    rules_df = queries.propose_cleansing_rules(spark, sample_dir).filter(
        "column_name = 'category_name'"
    )
    proposed_forms = {row.spelling: row.standard_form for row in rules_df.collect()}
    assert {
        variant: proposed_forms[variant] for variant in CATEGORY_CORRECTIONS
    } == CATEGORY_CORRECTIONS


def test_cleansing_rules_change_only_matching_labels(spark, data_dir):
    connection = connect_duckdb(data_dir)
    connection.register(
        "rules", queries.propose_cleansing_rules(spark, data_dir).toArrow()
    )
    connection.register(
        "applied", queries.apply_cleansing_rules(spark, data_dir).toArrow()
    )
    lookup_template = "coalesce((SELECT standard_form FROM rules WHERE column_name = '{0}' AND spelling = {0}), {0}) AS {0}"
    replacements = ", ".join(
        lookup_template.format(column) for column in spellings.LABEL_CODE_COLUMNS
    )
    expected_sql = f"SELECT * REPLACE ({replacements}) FROM staging_sales"
    assert not connection.sql(f"{expected_sql} EXCEPT ALL FROM applied").fetchall()
    assert not connection.sql(f"FROM applied EXCEPT ALL {expected_sql}").fetchall()
