"""Synthetic text generators and shared helpers for the LLM tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from casklake.operators.frames import create_small_df

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sa",
    "té",
    "vü",
    "Bo",
    "Da",
    "zi",
    "po",
    "we",
    "gu",
    "fi",
    "ho",
]


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 6))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with random words."""
    words = text.split(" ")
    for position, word in zip(
        rng.sample(range(len(words)), num_replacements),
        random_words(rng, num_replacements),
    ):
        words[position] = word
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_small_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(num_partitions)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def read_sample_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def find_component_roots(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def runs(mask: Sequence[bool]) -> list[tuple[int, int]]:
    boundaries = [
        index
        for index, (previous, current) in enumerate(zip([False, *mask], [*mask, False]))
        if previous != current
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
