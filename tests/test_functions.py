"""Unit tests for column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from casklake import schemas
from casklake.functions import dates, geo, numbers, parsing, text
from casklake.operators.frames import create_small_df
from tests.support import day, settings


def evaluate_rule(spark, rule, values, data_type="string") -> dict:
    """Apply the column function ``rule`` to each value and return a mapping of input to output."""
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", rule(F.col("value"))).collect())


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_parses_day_first_dates_under_any_parser_policy(spark, policy):
    valid_dates = {
        "3/1/77": day("1977-01-03"),
        "03/01/50": day("1950-01-03"),
        "31/12/49": day("2049-12-31"),
        "29/2/00": day("2000-02-29"),
        "5/07/2016": day("2016-07-05"),
        "1/1/1899": day("1899-01-01"),
    }
    invalid_dates = ["29/2/1900", "31/4/16", "0/1/16", "1/13/16"]
    malformed = ["2020-07-01", "1/1/016", "1/1/6", " 1/1/16", "1/1/16\n", "", None]
    expected = {**valid_dates, **dict.fromkeys(invalid_dates + malformed)}
    with settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        assert evaluate_rule(spark, parsing.parse_day_first, expected) == expected


def test_two_digit_year_pivot_is_configurable(spark):
    expected = {"1/1/29": day("2029-01-01"), "1/1/30": day("1930-01-01")}
    assert (
        evaluate_rule(
            spark,
            lambda value: parsing.parse_day_first(value, first_year=1930),
            expected,
        )
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("data_type", "fit", "unfit"),
    [
        (
            schemas.INT,
            {"12": 12, "-007": -7, "+3": 3},
            ["866-4", "1.0", "2147483648", "n/a", "1e3", "٣"],
        ),
        (
            schemas.DOUBLE,
            {"12": 12.0, "-.5": -0.5, "1e3": 1000.0},
            ["12d", "0x1p3", "NaN", "inf", "1e999", "1,5", "."],
        ),
        (
            schemas.AMOUNT,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "99999999.994": Decimal("99999999.99"),
            },
            ["$1.50", "1,500.00", "99999999.995", "-"],
        ),
        (schemas.TEXT, {" as is ": " as is "}, []),
    ],
)
def test_parse_field_returns_null_for_invalid_values(
    spark, ansi, data_type, fit, unfit
):
    expected = {**fit, **dict.fromkeys([*unfit, None])}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate_rule(
                spark, lambda value: parsing.parse_field(value, data_type), expected
            )
            == expected
        )


def test_split_point_treats_each_space_as_delimiter(spark):
    expected = {
        "POINT (-101.5 45.25)": ["45.25", "-101.5"],
        "POINT  (-101.5 45.25)": ["(-101.5", ""],
        "POINT(-101.5 45.25)": [None, "45.25)"],
        "POINT EMPTY": [None, "EMPTY"],
        "unknown": [None, None],
        None: [None, None],
    }
    assert (
        evaluate_rule(
            spark, lambda value: F.array(*geo.split_point(value).values()), expected
        )
        == expected
    )


def test_parse_position_returns_null_for_invalid_coordinates(spark):
    expected = {
        "POINT (180 -90)": (-90.0, 180.0),
        "POINT (181 0)": None,
        "POINT (0 90.1)": None,
        "POINT (NaN 0)": None,
    }
    assert (
        evaluate_rule(
            spark, lambda value: geo.parse_position(**geo.split_point(value)), expected
        )
        == expected
    )


def test_great_circle_distances(spark):
    def distance_from_origin(value):
        origin = geo.parse_position(F.lit("0"), F.lit("179.5"))
        return geo.distance_km(origin, geo.parse_position(**geo.split_point(value)))

    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    expected = {
        "POINT (179.5 0)": 0.0,
        "POINT (-179.5 0)": km_per_degree,
        "POINT (7 90)": 90 * km_per_degree,
    }
    assert evaluate_rule(spark, distance_from_origin, expected) == pytest.approx(
        expected, rel=1e-12, abs=0
    )


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    expected = {
        day("2016-01-01"): [1, 53, 1, 2016, 6],
        day("2018-12-30"): [30, 52, 12, 2018, 1],
        None: [None] * 5,
    }
    assert (
        evaluate_rule(
            spark,
            lambda value: F.array(*dates.extract_calendar_parts(value).values()),
            expected,
            "date",
        )
        == expected
    )


def test_month_index_round_trips_to_month_start(spark):
    expected = {
        day("2016-12-31"): day("2016-12-01"),
        day("2017-01-15"): day("2017-01-01"),
    }
    assert (
        evaluate_rule(
            spark,
            lambda value: dates.month_start(dates.to_month_index(value)),
            expected,
            "date",
        )
        == expected
    )


def test_standardize_replaces_only_exact_matches(spark):
    expected = {"Gins": "Gin", "GINS": "GINS", "Gins ": "Gins ", None: None}
    assert (
        evaluate_rule(
            spark, lambda value: text.standardize(value, {"Gins": "Gin"}), expected
        )
        == expected
    )
    assert evaluate_rule(
        spark, lambda value: text.standardize(value, {}), ["Gins"]
    ) == {"Gins": "Gins"}


def test_safe_ratio_returns_null_unless_denominator_is_positive(spark):
    expected = {4: 0.25, 0: None, -4: None, None: None}
    assert (
        evaluate_rule(
            spark, lambda value: numbers.safe_ratio(F.lit(1), value), expected, "int"
        )
        == expected
    )
