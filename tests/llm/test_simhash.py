from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from casklake.llm import pigeonhole, queries
from casklake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.texts import (
    create_documents_df,
    replace_random_words,
    collect_sorted_by_id,
    random_text,
    read_sample_table,
    find_component_roots,
)
from tests.support import get_query_plan


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    binary_hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(bits)] for bits in zip(*binary_hashes)
        ),
        2,
    )


def brute_force(texts: list[str | None], max_distance: int) -> list[tuple[int, int]]:
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return list(zip(fingerprints, find_component_roots(len(texts), edges)))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(6)
    originals = [random_text(rng, 200) for _ in range(3)]
    near_duplicates = [
        replace_random_words(rng, rng.choice(originals), rng.randint(0, 4))
        for _ in range(300)
    ]
    return [
        *near_duplicates,
        None,
        "",
        " \t",
        "One",
        "one\x0b",
        "ÉÉ two",
        "éé two",
        "a\xa0b",
        random_text(rng, 40_000),
    ]


@pytest.mark.parametrize(
    ("distance", "tile_rows"),
    [(3, 4096), (4, 5), (0, 4096)],
    ids=["usual", "crowded", "equal"],
)
def test_near_duplicate_groups_match_brute_force(spark, texts, distance, tile_rows):
    rows = collect_sorted_by_id(
        near_duplicate_groups(create_documents_df(spark, texts), 3, distance, tile_rows)
    )
    assert [
        (row.fingerprint % 2**64, row.component_id) for row in rows
    ] == brute_force(texts, distance)


def test_deduplication_keeps_first_document_per_group_and_shuffles_text_once(
    spark, texts
):
    root_ids = sorted({root_id for _, root_id in brute_force(texts, 3)})
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, texts))
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((cast\()?key",
                get_query_plan(deduplicated_df),
            )
        )
        == 1
    )
    assert collect_sorted_by_id(deduplicated_df) == [
        (root_id, texts[root_id]) for root_id in root_ids
    ]


def build_probe_plan(
    fingerprints: np.ndarray, num_partitions: int
) -> tuple[list[list[int]], pigeonhole.ProbePlan]:
    bits = pigeonhole.unpack_bits(fingerprints).astype(float)
    bit_groups = pigeonhole.group_correlated_bits(
        bits.T @ bits, len(fingerprints), num_partitions
    )
    return bit_groups, pigeonhole.ProbePlan(
        bit_groups, pigeonhole.count_by_partition(fingerprints, bit_groups), 3
    )


@pytest.mark.parametrize("partitions", [2, 3, 4])
def test_probe_plan_groups_and_skips_correlated_bits_without_false_negatives(
    partitions,
):
    rng = np.random.default_rng(1)
    correlated_mask = np.uint64(0x1111111111111111)
    fingerprints = rng.integers(2**64, size=20_000, dtype=np.uint64)
    fingerprints = (
        fingerprints & ~correlated_mask | (fingerprints & 1) * correlated_mask
    )
    bit_groups, plan = build_probe_plan(fingerprints, partitions)
    thresholds = plan.thresholds(fingerprints)
    assert set(range(0, 64, 4)) <= set(bit_groups[0]) and sorted(
        sum(bit_groups, [])
    ) == list(range(64))
    assert (thresholds.sum(axis=0) == 3 - partitions + 1).all()
    assert partitions < 4 or (thresholds[0] == -1).all()

    for query in fingerprints[:100]:
        neighbour = query ^ np.uint64(
            sum(1 << int(bit) for bit in rng.choice(64, 3, replace=False))
        )
        row_indices, buckets, is_probe, is_indexed = plan.members(
            np.array([query, neighbour])
        )
        assert set(buckets[(row_indices == 0) & is_probe]) & set(
            buckets[(row_indices == 1) & is_indexed]
        )


def test_partition_count_decreases_as_fingerprint_count_grows():
    assert [
        pigeonhole.choose_partition_count(count, 3) for count in (10**5, 10**8, 10**11)
    ] == [4, 3, 2]


def test_simhash_groups_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = sorted(
        read_sample_table(data_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected_groups = brute_force([doc["text"] for doc in docs], 3)
    expected_rows = [
        (doc["doc_id"], f"{fingerprint:016x}", docs[root_index]["doc_id"])
        for doc, (fingerprint, root_index) in zip(docs, expected_groups)
    ]
    assert (
        collect_sorted_by_id(queries.simhash_groups(spark, data_dir)) == expected_rows
    )
