from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from casklake.llm.minhash import LshBanding
from casklake.llm.passage_dedup import PassageDedupConfig, remove_repeated_passages
from tests.llm.texts import (
    create_documents_df,
    replace_random_words,
    collect_sorted_by_id,
    random_text,
    find_component_roots,
)


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


@pytest.mark.parametrize("tile_words", [2**16, 700], ids=["usual", "crowded"])
def test_paragraph_clusters_match_all_pairs_jaccard(spark, tile_words):
    rng = random.Random(7)
    texts = [random_text(rng, rng.choice([49, 80, 150])) for _ in range(12)]
    for _ in range(200):
        texts.append(
            replace_random_words(
                rng, rng.choice(texts[:2] * 30 + texts), rng.randint(0, 3)
            )
        )
    rng.shuffle(texts)
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = find_component_roots(len(texts), edges)

    paragraph_only_config = PassageDedupConfig(
        passage_words=1000, recall=0.99999, tile_words=tile_words
    )
    rows = collect_sorted_by_id(
        remove_repeated_passages(
            create_documents_df(spark, texts), paragraph_only_config
        )
    )
    for row, root in zip(rows, roots, strict=True):
        assert (row.text, row.kept_in) == (
            (texts[root], []) if root == row.doc_id else ("", [root])
        )
        assert row.repeated == (roots.count(root) > 1)


def test_removes_duplicate_passages_at_any_offset_and_preserves_other_text(spark):
    rng = random.Random(8)
    passages = [random_text(rng, 50) for _ in range(30)]
    texts_with_passages = [
        f"{random_text(rng, rng.randint(1, 90))} {passage} {random_text(rng, 60)}"
        for passage in passages * 2
    ]
    multiline_text = f"{random_text(rng, 40)} {passages[0].replace(' ', chr(10))}"
    short_passage = random_text(rng, 31)
    paragraph = random_text(rng, 60)
    clean_texts = [
        f"{random_text(rng, 50)} x{i} {short_passage} y{i} {random_text(rng, 50)}"
        for i in range(20)
    ]
    same_suffix_text = f"{paragraph}\nshort line\n{replace_random_words(rng, paragraph, 1)}\nshort line"
    other_paragraph = random_text(rng, 60)
    different_suffix_text = (
        f"{other_paragraph} one\nshort line\n{other_paragraph} two\nshort line"
    )
    texts = [
        *texts_with_passages,
        multiline_text,
        *clean_texts,
        same_suffix_text,
        "la " * 500,
        different_suffix_text,
    ]
    rows = collect_sorted_by_id(
        remove_repeated_passages(create_documents_df(spark, texts))
    )

    assert all(row.repeated and row.text == text for row, text in zip(rows[:30], texts))
    for row in rows[30:61]:
        (span,) = row.spans
        removed_text = " ".join(
            texts[row.doc_id].encode()[span.start : span.end].decode().split()
        )
        assert (
            row.kept_in == [row.doc_id % 30]
            and removed_text == passages[row.doc_id % 30]
        )
        assert len(row.text.encode()) == row.n_bytes - row.n_removed < row.n_bytes
    assert [(row.text, row.repeated, row.spans) for row in rows[61:81]] == [
        (text, False, []) for text in clean_texts
    ]
    # A short line is removed when an exact duplicate span extends into it, but kept when duplicated in isolation.
    assert same_suffix_text.split()[-32:] == f"{paragraph} short line".split()[-32:]
    assert rows[81].text == f"{paragraph}\nshort line\n"
    assert rows[83].text == f"{other_paragraph} one\nshort line\n\nshort line"
    # Only the first 32-word window is kept.
    assert rows[82].spans == [(32 * 3, 500 * 3 - 1)]


def test_removes_entire_passage_regardless_of_case_and_whitespace(spark):
    rng = random.Random(9)
    texts, expected = [], []
    for i in range(25):
        first_passage, second_passage, repeated_passage = (
            random_text(rng, rng.randint(50, 120)) for _ in range(3)
        )
        uppercase_variant = first_passage.encode().upper().decode().replace(" ", " \t")
        original = (
            f"{first_passage} first{i} {random_text(rng, 200)} last{i} {second_passage}"
        )
        unique_text = f" left{i} {random_text(rng, 200)} right{i} "
        texts += [
            original,
            second_passage + unique_text + uppercase_variant,
            f"{repeated_passage} {repeated_passage}",
        ]
        expected += [original, unique_text, f"{repeated_passage} "]
    rows = collect_sorted_by_id(
        remove_repeated_passages(create_documents_df(spark, texts))
    )
    assert [row.text for row in rows] == expected


def test_tuned_lsh_banding_meets_target_recall_at_threshold():
    banding = LshBanding.tuned(0.8, recall=0.99)
    n_pairs = 5000
    assert (
        banding.collision_chance(0.8) >= 0.99 and banding.collision_chance(0.2) < 0.02
    )
    hashes = np.random.default_rng(1).integers(
        2**64, size=(n_pairs, 50), dtype=np.uint64
    )
    left_keys, right_keys = (
        banding.keys(shingle_hashes.ravel(), np.full(n_pairs, 45))
        for shingle_hashes in (hashes[:, :45], hashes[:, 5:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.985
