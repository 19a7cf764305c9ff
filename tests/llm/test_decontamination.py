from __future__ import annotations

import random
import re
from unittest import mock

import numpy as np
import pytest

from casklake.llm import decontamination, queries
from casklake.llm.decontamination import (
    NgramIndex,
    remove_contaminated_spans,
    drop_contaminated_docs,
    find_contamination,
)
from casklake.operators.frames import create_small_df
from tests.llm.texts import (
    create_documents_df,
    replace_random_words,
    collect_sorted_by_id,
    random_text,
)
from tests.support import assert_matches_sql, get_query_plan

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(text: str | None, items: list[tuple], window: int) -> tuple:
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        width = min(window, len(item_words))
        ngrams = {
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words) - width + 1):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        bool(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("max_set_bytes", [2**20, 700], ids=["one set", "in parts"])
def test_contamination_matches_brute_force(spark, max_set_bytes):
    rng = random.Random(4)
    first_text = random_text(rng, 30)
    second_text = random_text(rng, 25)
    null_id_text = random_text(rng, 12)
    items = [
        (10, first_text),
        (9, f"{first_text} {second_text}"),
        (2, "Short one!"),
        (2, "ka"),
        (3, None),
        (4, "?!"),
        (None, null_id_text),
    ]
    texts = [
        f"{random_text(rng, 9)} {replace_random_words(rng, rng.choice([first_text, second_text]), rng.randint(0, 3))}"
        for _ in range(40)
    ]
    texts += [
        None,
        "",
        "SHORT_one short",
        "one",
        first_text.replace(" ", ",\n"),
        null_id_text,
        f"{random_text(rng, 80_000)} {second_text}",
    ]
    texts += [" ".join(first_text.split()[:9]), " ".join(first_text.split()[9:18])]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_small_df(spark, items * 2, ITEMS_SCHEMA),
        10,
        max_set_bytes,
    )
    actual = [
        (row.n_words, row.n_hit, row.contaminated, row["items"])
        for row in collect_sorted_by_id(result_df)
    ]
    assert actual == [brute_force(text, items, 10) for text in texts]


def test_hash_collisions_do_not_cause_false_positives():
    with mock.patch.object(
        decontamination,
        "window_hashes",
        lambda values, width: np.zeros_like(values[width - 1 :]),
    ):
        collision_result, match_result = NgramIndex(
            [("1", b"a b c"), ("2", b"d e f")], 3
        ).scan([b"x y z", b"x A b c"])
    assert collision_result == (3, [], [], []) and match_result == (
        4,
        [(1, 4)],
        [(2, 7)],
        ["1"],
    )


def test_removes_documents_or_spans_without_shuffle(spark):
    docs_df = create_documents_df(
        spark, ["é: What is two, plus two? Four.", "two plus three", None]
    )
    benchmark_df = create_small_df(spark, [(1, "what is two plus two")], ITEMS_SCHEMA)
    filtered_df = drop_contaminated_docs(docs_df, benchmark_df, 3)
    spans_removed_df = remove_contaminated_spans(docs_df, benchmark_df, 3)
    assert (
        "Exchange" not in get_query_plan(filtered_df) + get_query_plan(spans_removed_df)
        and get_query_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert collect_sorted_by_id(filtered_df) == [(1, "two plus three"), (2, None)]
    assert collect_sorted_by_id(spans_removed_df) == [
        (0, "é: ? Four."),
        (1, "two plus three"),
        (2, None),
    ]
    assert drop_contaminated_docs(docs_df, benchmark_df.limit(0)).count() == 3


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_contamination(spark, sample_dir),
        "benchmark_contamination",
        sample_dir,
    )
