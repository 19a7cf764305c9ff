"""Test narrowest-type inference for string fields. All values, including the malformed ones, are synthetic."""

from __future__ import annotations

from unittest import mock

from pyspark.sql import functions as F

from casklake.functions import parsing
from casklake.operators.frames import create_small_df


def infer_narrowest_types(
    spark, texts: list[str | None]
) -> dict[str | None, str | None]:
    df = create_small_df(spark, ([text] for text in texts), "text string")
    rows = df.select("text", parsing.infer_narrowest_type(F.col("text"))).collect()
    return {
        text: (
            None
            if type_index is None
            else parsing.INFERRED_TYPES[type_index].simpleString()
        )
        for text, type_index in rows
    }


def test_infers_types_for_boundary_values(spark):
    texts_by_type = {
        None: [None],
        "int": ["0", "+007", "-2147483648"],
        "bigint": ["2147483648", "-9223372036854775808"],
        "double": [
            "9223372036854775808",
            "1.",
            "-.5",
            "1.0",
            "1e308",
            "9" * 308 + ".9",
            "0" * 400 + ".5",
        ],
        "string": [
            "",
            " 1",
            "1.5\n",
            ".",
            "12d",
            "NaN",
            "n/a",
            "1/2/2016",
            "1e309",
            "9" * 309 + ".9",
        ],
    }
    expected = {
        text: type_name for type_name, texts in texts_by_type.items() for text in texts
    }
    assert infer_narrowest_types(spark, list(expected)) == expected


def test_infers_strings_and_plain_decimals_without_parsing_as_double(spark):
    with mock.patch.object(
        parsing, "parse_double", lambda text: F.raise_error(text).cast("double")
    ):
        assert infer_narrowest_types(spark, ["Vale", "12.50"]) == {
            "Vale": "string",
            "12.50": "double",
        }
