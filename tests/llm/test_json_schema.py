"""Tests for JSON Schema validation. All schemas and values are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from casklake.llm.json_schema import parse_canonical_json, find_violations
from casklake.operators.frames import create_small_df

INTEGER, TEXT, NULL = ({"type": name} for name in ("integer", "string", "null"))
TREE_SCHEMA = {
    "$ref": "#/$defs/a~1node",
    "$defs": {
        "a/node": {
            "properties": {
                "size": INTEGER,
                "below": {"items": {"$ref": "#/$defs/a~1node"}},
            }
        }
    },
}


def make_nested_tree(leaf: dict, depth: int) -> dict:
    return {"below": [make_nested_tree(leaf, depth - 1)]} if depth else leaf


# Each case is a schema and a list of (value, expected violations) pairs.
CASES = {
    "const": (
        {"const": {"a": 1, "b": None}},
        [({"b": None, "a": 1.0}, []), ({"a": 1}, ["const:$"])],
    ),
    "null const": ({"const": None}, [(None, []), (0, ["const:$"])]),
    "open range": (
        {"exclusiveMinimum": 0, "exclusiveMaximum": 1},
        [
            (0.5, []),
            ("0", []),
            (0, ["exclusiveMinimum:$"]),
            (1, ["exclusiveMaximum:$"]),
        ],
    ),
    "multiple": (
        {"multipleOf": 0.01},
        [(19.99, []), (7, []), (0.015, ["multipleOf:$"])],
    ),
    "pattern": (
        {"pattern": "^[A-Z]{3}$"},
        [("OSL", []), (123, []), ("Oslo", ["pattern:$"])],
    ),
    "unique": (
        {"uniqueItems": True},
        [([1, "1"], []), ("aa", []), ([{"a": 1}, {"a": 1.0}], ["uniqueItems:$"])],
    ),
    "tuple": (
        {"prefixItems": [INTEGER, TEXT], "items": False},
        [([1], []), ([1, "a"], []), (["a", "a", 3], ["items:$[2]", "type:$[0]"])],
    ),
    "field count": (
        {"minProperties": 1, "maxProperties": 1},
        [([], []), ({}, ["minProperties:$"]), ({"a": 1, "b": 2}, ["maxProperties:$"])],
    ),
    "field patterns": (
        {
            "properties": {"id": True},
            "patternProperties": {"^x-": TEXT},
            "additionalProperties": False,
        },
        [
            ({"id": 1, "x-a": "b"}, []),
            ({"x-a": 1, "y": 2}, ["additionalProperties:$.y", "type:$.x-a"]),
        ],
    ),
    "fields named like keywords": (
        {
            "properties": {"type": TEXT, "pattern": TEXT},
            "description": "ignored",
            "default": {"type": "null"},
        },
        [({"type": "a", "pattern": "("}, []), ({"type": 1}, ["type:$.type"])],
    ),
    "all": (
        {"allOf": [INTEGER, INTEGER, {"minimum": 2}]},
        [(2, []), (1.5, ["minimum:$", "type:$"])],
    ),
    "any": (
        {"items": {"anyOf": [INTEGER, NULL, False]}},
        [([1, None], []), ([1, "a", None], ["anyOf:$[1]"])],
    ),
    "one": (
        {"oneOf": [INTEGER, {"minimum": 2}]},
        [(1, []), (2.5, []), (3, ["oneOf:$"]), (1.5, ["oneOf:$"])],
    ),
    "nested choices": (
        {
            "not": {"anyOf": [TEXT, {"not": {"required": ["a"]}}]},
            "anyOf": [{"type": "object"}, TEXT],
        },
        [({"a": 1}, []), ({}, ["not:$"]), ("a", ["not:$"]), (1, ["anyOf:$"])],
    ),
    "recursion": (
        TREE_SCHEMA,
        [
            (make_nested_tree({"size": 1}, 30), []),
            (make_nested_tree({"size": "a"}, 30), [f"type:${'.below[0]' * 30}.size"]),
        ],
    ),
    "endless references": (
        {"allOf": [{"$ref": "#"}, {"$ref": "#"}, INTEGER]},
        [(1, []), ("a", ["type:$"])],
    ),
    "lost references": (
        {"properties": {"a": {"$ref": "#/nowhere"}, "b": {"$ref": "other.json"}}},
        [({}, []), ({"a": 1, "b": 1}, ["$ref:$.a", "$ref:$.b"])],
    ),
    "everything": (True, [(1, [])]),
    "nothing": (False, [(1, ["schema:$"])]),
}


@pytest.fixture(scope="module")
def found(spark) -> dict[tuple, list[str]]:
    pairs = [
        (json.dumps(schema), json.dumps(value))
        for schema, examples in CASES.values()
        for value, _ in examples
    ]
    input_df = create_small_df(
        spark, [*pairs, (None, "1"), ("false", None)], "schema string, value string"
    )
    result_df = input_df.select(
        "*",
        find_violations(
            parse_canonical_json(F.col("value")), parse_canonical_json(F.col("schema"))
        ).alias("violations"),
    )
    return {
        (schema, value): violations for schema, value, violations in result_df.collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_reports_keyword_and_path_for_each_violation(found, name):
    schema, examples = CASES[name]
    assert [
        (value, found[json.dumps(schema), json.dumps(value)]) for value, _ in examples
    ] == examples


def test_missing_value_or_schema_has_no_violations(found):
    assert found[None, "1"] == found["false", None] == []
