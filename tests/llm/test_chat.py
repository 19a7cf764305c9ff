"""Tests for chat formatting and validation. All conversations and tools are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from casklake.llm import chat, json_schema
from casklake.operators.frames import create_small_df
from tests.support import get_query_plan

MESSAGES_SCHEMA = f"conv_id string, turn int, role string, text string, tool_calls {chat.TOOL_CALLS_SCHEMA}, tool_call_id string"
SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 0]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"required": ["at"], "additionalProperties": {"type": "number"}},
        },
    },
}
ARGUMENT_CASES = {
    '{"city": "Oslo", "days": 7.0, "unit": 0, "stops": [{"at": 1.5}]}': [],
    '{"city": "Oslo", "days": null}': [],
    "{}": ["required:$.city"],
    "[1]": ["type:$"],
    '{"city": 12, "days": 1.5, "unit": "0"}': [
        "enum:$.unit",
        "type:$.city",
        "type:$.days",
    ],
    '{"city": null, "days": "9"}': ["type:$.city", "type:$.days"],
    '{"city": "x", "days": 8, "a.b": 1}': [
        "additionalProperties:$.a.b",
        "maximum:$.days",
        "minLength:$.city",
    ],
    '{"city": "Oslo", "stops": [{}, {"at": true}, 3]}': [
        "maxItems:$.stops",
        "required:$.stops[0].at",
        "type:$.stops[1].at",
    ],
}


def make_tool_call(
    call_id, *dependencies, name="weather", arguments='{"city": "Oslo"}'
):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(dependencies),
    }


def make_tool_call_message(turn, *calls):
    return turn, "assistant", None, list(calls), None


def result(turn, call_id):
    return turn, "tool", f"result {call_id}", None, call_id


def make_text_message(turn, text, role="user"):
    return turn, role, text, None, None


CONVERSATIONS = {
    "canonical": [
        make_text_message(0, 'é "q"\n'),
        make_tool_call_message(
            1, make_tool_call("a", arguments='{ "days":2.0,\n"city":"\\u004fslo" }')
        ),
        result(2, "a"),
    ],
    "ordered": [
        result(0, "d"),
        make_tool_call_message(
            1,
            make_tool_call("d", "b", "c"),
            make_tool_call("c", "a"),
            make_tool_call("a"),
            make_tool_call("b"),
        ),
        make_text_message(2, "thanks"),
        *(result(3, call_id) for call_id in "cba"),
        make_tool_call_message(4, make_tool_call("e", "d")),
        result(None, "e"),
    ],
    "dependency_cycle": [
        make_tool_call_message(
            0, make_tool_call("a", "b"), make_tool_call("b", "a"), make_tool_call("c")
        ),
        *(result(1, call_id) for call_id in "abc"),
    ],
    "unmet_dependency": [
        make_tool_call_message(0, make_tool_call("a", "b")),
        make_tool_call_message(1, make_tool_call("b")),
        result(2, "a"),
        result(2, "b"),
    ],
    "missing_result": [
        make_tool_call_message(0, make_tool_call("a"), make_tool_call(None), None)
    ],
    "orphan_result": [result(0, "a"), result(1, None)],
    "repeated_result": [
        make_tool_call_message(0, make_tool_call("a")),
        result(1, "a"),
        result(1, "a"),
    ],
    "repeated_call_id": [
        make_tool_call_message(0, make_tool_call("a")),
        make_tool_call_message(0, make_tool_call("a")),
        result(1, "a"),
    ],
    "unknown_tool": [
        make_tool_call_message(
            0, make_tool_call("a", name="other"), make_tool_call("b", name=None)
        ),
        result(1, "a"),
        result(1, "b"),
    ],
    "invalid_json": [
        make_tool_call_message(
            0,
            make_tool_call("a", arguments="{oops"),
            make_tool_call("b", arguments=None),
        ),
        result(1, "a"),
        result(1, "b"),
    ],
    "required:$.city": [
        make_tool_call_message(0, make_tool_call("a", arguments="{}")),
        result(1, "a"),
    ],
    "missing_role": [
        make_text_message(None, None, role=None),
        make_text_message(5, ""),
        make_text_message(5, ""),
        make_text_message(6, "x" * 1_000_000),
    ],
    None: [
        *(make_text_message(turn, str(turn)) for turn in range(1, 24)),
        make_tool_call_message(0, make_tool_call("a")),
        result(99, "a"),
    ],
}


@pytest.fixture(scope="module")
def tools(spark):
    return create_small_df(
        spark,
        [("weather", json.dumps(SCHEMA))] * 2 + [(None, None)],
        "name string, parameters string",
    )


@pytest.fixture(scope="module")
def formatted(spark, tools) -> dict:
    rows = [
        (conv_id, *message)
        for conv_id, messages in CONVERSATIONS.items()
        for message in messages
    ]
    rows += [
        ("copies", *message)
        for message in [
            make_text_message(2, "last"),
            *[make_text_message(1, "again")] * 33,
            make_text_message(0, "first"),
        ]
    ]
    messages_df = create_small_df(spark, rows, MESSAGES_SCHEMA).selectExpr(
        "*", "1 AS sent", "2 AS json", "3 AS id", "4 AS part"
    )
    conversations_df = chat.format_conversations(
        messages_df, tools, messages_per_part=10
    )
    assert "Python" not in get_query_plan(
        conversations_df
    ) and "Arrow" not in get_query_plan(conversations_df)
    return {(row.conv_id, row.part): row for row in conversations_df.collect()}


def summarize_messages(row) -> list[str]:
    messages = json.loads(row.json)["messages"]
    return [
        message.get("content") or "".join(call["id"] for call in message["tool_calls"])
        for message in messages
    ]


def test_output_json_is_canonical(formatted):
    messages = [
        {"role": "user", "content": 'é "q"\n'},
        {
            "role": "assistant",
            "tool_calls": [
                {"id": "a", "name": "weather", "arguments": {"days": 2, "city": "Oslo"}}
            ],
        },
        {"role": "tool", "tool_call_id": "a", "name": "weather", "content": "result a"},
    ]
    expected = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert formatted["canonical", 0][2:] == (3, 1, True, [], expected)


def test_orders_calls_after_dependencies_and_results_after_calls(formatted):
    results = [f"result {call_id}" for call_id in "abcde"]
    assert summarize_messages(formatted["ordered", 0]) == [
        "abcd",
        *results[:4],
        "thanks",
        "e",
        results[4],
    ]
    assert formatted["ordered", 0].valid
    assert summarize_messages(formatted["dependency_cycle", 0]) == [
        "cab",
        "result c",
        "result a",
        "result b",
    ]


@pytest.mark.parametrize("problem", list(CONVERSATIONS)[2:-1])
def test_reports_validation_errors_without_dropping_messages(formatted, problem):
    row = formatted[problem, 0]
    assert (row.valid, row.problems) == (False, [problem])
    assert (
        row.n_messages
        == len(json.loads(row.json)["messages"])
        == len(CONVERSATIONS[problem])
    )


def test_splits_long_conversation_into_ordered_bounded_parts(formatted):
    parts = [summarize_messages(formatted[None, part]) for part in range(3)]
    assert list(map(len, parts)) == [10, 10, 5]
    assert sum(parts, []) == ["a", "result a", *map(str, range(1, 24))]


def test_splits_duplicate_messages_across_parts(formatted):
    parts = [summarize_messages(formatted["copies", part]) for part in range(4)]
    assert list(map(len, parts)) == [10, 10, 10, 5]
    assert sum(parts, []) == ["first", *["again"] * 33, "last"]


def test_handles_missing_tool_columns_and_empty_input(spark, tools):
    text_only_df = create_small_df(
        spark,
        [(7, 0, "user", "hi")],
        "conv_id long, turn long, role string, text string",
    )
    (row,) = chat.format_conversations(text_only_df, tools.limit(0)).collect()
    assert row.json == '{"messages":[{"content":"hi","role":"user"}]}'
    assert chat.format_conversations(text_only_df.limit(0), tools).isEmpty()


def test_validates_nested_arguments_against_schema(spark):
    violations = json_schema.find_violations(
        json_schema.parse_canonical_json(F.col("text")),
        json_schema.parse_canonical_json(F.lit(json.dumps(SCHEMA))),
    )
    assert (
        dict(
            create_small_df(spark, zip(ARGUMENT_CASES), "text string")
            .select("text", violations)
            .collect()
        )
        == ARGUMENT_CASES
    )
