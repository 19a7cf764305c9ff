from __future__ import annotations

import random
from itertools import pairwise

import pytest
import xxhash

from casklake.llm.line_dedup import remove_repeated_chunks
from tests.llm.texts import create_documents_df, collect_sorted_by_id, random_text
from tests.support import get_query_plan


def split_into_chunks(text: str, min_lines: int) -> list[list[str]]:
    first_line, *remaining_lines = text.split("\n")
    lines = [first_line]
    for line in remaining_lines:
        lines.append(line if line.strip(" \t\r") else f"{lines.pop()}\n{line}")
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    # Flip the sign bit so that the hashes compare as signed integers.
    rolling_hashes = [
        current ^ (previous << 1 | previous >> 63) % 2**64 ^ 2**63
        for previous, current in pairwise([0, *hashes])
    ]

    def is_local_minimum(index: int) -> bool:
        return index == min(
            range(index - min_lines + 1, index + min_lines),
            key=rolling_hashes.__getitem__,
        )

    boundaries = [
        index
        for index in range(min_lines, len(lines) - min_lines + 1)
        if is_local_minimum(index - 1)
    ]
    return [lines[start:end] for start, end in pairwise([0, *boundaries, len(lines)])]


def brute_force(texts: list[str], min_lines: int) -> list[str]:
    seen_chunks, results = set(), []
    for text in texts:
        retained_lines = []
        for chunk in map(tuple, split_into_chunks(text, min_lines)):
            if len(chunk) < min_lines or chunk not in seen_chunks:
                retained_lines += chunk
            seen_chunks.add(chunk)
        results.append("\n".join(retained_lines))
    return results


@pytest.mark.parametrize("min_lines", [2, 3])
def test_matches_sequential_deduplication_in_id_order(spark, min_lines):
    rng = random.Random(9)
    lines = [random_text(rng, 3) for _ in range(5)] + [
        "",
        " ",
        "case",
        "Case",
        "case\r",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(150)]
    texts += ["\n".join(rng.choices(lines, k=20_000)), "same\n" * 50, "", "\n"]
    result_df = remove_repeated_chunks(create_documents_df(spark, texts), min_lines)
    assert "Python" not in get_query_plan(result_df) and "Arrow" not in get_query_plan(
        result_df
    )
    rows = collect_sorted_by_id(result_df)
    assert [row.text for row in rows] == brute_force(texts, min_lines)
    assert all(
        row.n_bytes_removed == len(text.encode()) - len(row.text.encode())
        for row, text in zip(rows, texts)
    )


def test_removes_duplicate_block_at_any_offset_and_preserves_unique_lines(spark):
    shared_block = [f"shared line {i}" for i in range(60)]
    unique_prefixes = [
        [f"own line {doc_id} {i}" for i in range(doc_id + 1)] for doc_id in range(12)
    ]
    rows = collect_sorted_by_id(
        remove_repeated_chunks(
            create_documents_df(
                spark, ["\n".join([*lines, *shared_block]) for lines in unique_prefixes]
            )
        )
    )
    assert rows[0].n_lines_removed == 0 and all(
        row.n_lines_removed >= 52 for row in rows[1:]
    )
    assert all(
        row.text.startswith("\n".join(lines))
        for row, lines in zip(rows, unique_prefixes)
    )


def test_empties_exact_duplicates_but_preserves_single_line_documents(spark):
    rows = collect_sorted_by_id(
        remove_repeated_chunks(
            create_documents_df(spark, ["a\nb\nc", "a\nb\nc", "a", "a", None])
        )
    )
    assert [row[1:] for row in rows[:2]] == [("a\nb\nc", 3, 0, 0), ("", 3, 3, 5)]
    assert [row[1:] for row in rows[2:]] == [
        ("a", 1, 0, 0),
        ("a", 1, 0, 0),
        (None, 0, 0, 0),
    ]
