from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import compress
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casklake.llm import queries
from casklake.llm.repeated_bytes import remove_repeated_bytes
from casklake.llm.run_length_index import RunLengthIndex
from tests.llm.texts import (
    create_documents_df,
    replace_random_words,
    collect_sorted_by_id,
    random_text,
    runs,
    read_sample_table,
)


def brute_force(texts: list[str | None], length: int) -> list[tuple[list, bytes]]:
    """Remove repeated ``length``-byte substrings and return each text's removed spans and remaining bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[offset : offset + length]
        for data in encoded_texts
        for offset in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        duplicate_mask = [False] * len(data)
        for offset in range(len(data) - length + 1):
            if substring_counts[data[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = [True] * length
        results.append(
            (
                runs(duplicate_mask),
                bytes(
                    compress(
                        data, (not is_duplicate for is_duplicate in duplicate_mask)
                    )
                ),
            )
        )
    return results


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0", min_size=1, max_size=30), st.integers(1, 3)),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(corpus):
    texts = [text.encode() for text, _ in corpus]
    copy_counts = np.array([count for _, count in corpus])
    index = RunLengthIndex(texts, copy_counts)
    statistics = index.matching_statistics()
    suffixes = [
        text[offset:]
        for text, count in zip(texts, copy_counts)
        for offset in range(len(text))
        for _ in range(count)
    ]
    for text, start in zip(texts, index.starts):
        for offset in range(len(text)):
            other_suffixes = [*suffixes, b""]
            other_suffixes.remove(text[offset:])
            assert statistics[start + offset] == max(
                len(commonprefix([text[offset:], suffix])) for suffix in other_suffixes
            )


def test_duplicate_texts_do_not_increase_index_size():
    texts = [random_text(random.Random(seed), 30).encode() for seed in range(3)]
    assert (
        RunLengthIndex(texts, np.array([1, 1, 1])).runs
        == RunLengthIndex(texts, np.array([1, 10**12, 5])).runs
    )


@pytest.mark.parametrize(
    ("length", "max_anchor_bytes"),
    [(200, 2**20), (31, 150), (1, 2**20)],
    ids=["usual", "crowded", "tiny"],
)
def test_remove_repeated_bytes_matches_brute_force(spark, length, max_anchor_bytes):
    rng = random.Random(2)
    passage = random_text(rng, 120)
    shared_prefix = random_text(rng, 9)
    boundary_text = rng.randbytes(100).hex()
    texts = [
        random_text(rng, 20) + passage + random_text(rng, 5),
        replace_random_words(rng, passage, 2),
        None,
        "",
        "é" * 500,
        random_text(rng, 40) * 2,
    ]
    texts += (
        [shared_prefix + random_text(rng, 40) for _ in range(40)]
        + [random_text(rng, 50)] * 20
        + [random_text(rng, 25_000) + passage]
    )
    texts += [
        boundary_text,
        boundary_text[:-1],
        boundary_text[1:],
        boundary_text[:100],
        boundary_text[100:],
        "x" * 200,
        "y" * 201,
    ]
    rows = collect_sorted_by_id(
        remove_repeated_bytes(
            create_documents_df(spark, texts), length, max_anchor_bytes
        )
    )
    for row, text, (removed_spans, remaining_bytes) in zip(
        rows, texts, brute_force(texts, length), strict=True
    ):
        assert ([tuple(span) for span in row.spans], row.kept) == (
            removed_spans,
            remaining_bytes,
        )
        assert (row.n_bytes - row.n_removed, row.text) == (
            len(remaining_bytes),
            text and remaining_bytes.decode(errors="ignore"),
        )


def test_repeated_byte_removal_query_matches_brute_force_digests(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = read_sample_table(data_dir, "documents")
    expected = []
    for doc, (removed_spans, remaining_bytes) in zip(
        docs, brute_force([doc["text"] for doc in docs], 200)
    ):
        num_bytes = len(doc["text"].encode())
        expected.append(
            (
                doc["doc_id"],
                num_bytes,
                num_bytes - len(remaining_bytes),
                len(removed_spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert sorted(queries.repeated_byte_removal(spark, data_dir).collect()) == sorted(
        expected
    )
