"""Near-duplicate detection using SimHash fingerprints (Charikar 2002; Manku et al. 2007).

Texts are scanned once. Fingerprints are deduplicated, candidate pairs are generated using the general pigeonhole
principle, and verified pairs are grouped into connected components. The result equals an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casklake.llm import pigeonhole
from casklake.llm.arrays import expand_counts, iter_slices_by_size
from casklake.llm.buckets import cluster_matches, find_candidate_buckets
from casklake.llm.corpus import MAX_ID, Corpus, join_findings
from casklake.llm.tasks import Batches, map_texts, broadcast_model, sum_counts
from casklake.operators.ranking import first_per_group
from casklake.sources.scratch import materialize, release, shuffle_files_freed

_SEED = 42
# Small enough that the per-bit counts fit in 16 bits.
_SHINGLE_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**18


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for every input row, including duplicates.

    Fingerprints match if their Hamming distance is at most ``max_distance``. The component ID is the minimum
    ``doc_id`` in the connected component, and is null only if all of its IDs are null. Null texts and texts without
    words have fingerprint 0 and are matched normally. ``tile_rows`` limits how many rows a task compares at once and
    does not affect the result.
    """
    corpus = Corpus(docs)
    with shuffle_files_freed(docs.sparkSession):
        fingerprints = materialize(
            _with_fingerprints(corpus, shingle_words).select(
                "key", corpus.doc_id, "fingerprint"
            )
        )
        nodes = _deduplicate_fingerprints(fingerprints)
        roots = _find_components(nodes, max_distance, tile_rows).toDF("node", "root")
        with_roots = nodes.join(roots.hint("merge"), "node", "left")
        labels = materialize(
            with_roots.select(
                "fingerprint", F.coalesce("root.id", "node.id").alias("first_id")
            )
        )
        release(nodes)
    component_id = F.when(F.col("first_id") != MAX_ID, F.col("first_id")).otherwise(
        F.col("doc_id")
    )
    labelled = fingerprints.join(labels.hint("merge"), "fingerprint")
    return labelled.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 4096,
) -> DataFrame:
    """Keep only the first document of each group from :func:`near_duplicate_groups`, with its columns unchanged."""
    corpus = Corpus(docs)
    with shuffle_files_freed(docs.sparkSession):
        nodes = _deduplicate_fingerprints(_with_fingerprints(corpus, shingle_words))
        duplicate_nodes = _find_components(nodes, max_distance, tile_rows).select(
            F.col("high").alias("node")
        )
    root_keys = nodes.join(duplicate_nodes.hint("merge"), "node", "left_anti").select(
        F.col("node").alias("key")
    )
    deduplicated = first_per_group(
        corpus.rows, ["key"], [F.col("carried").cast("string")]
    )
    return corpus.unpack(join_findings(deduplicated, root_keys, "left_semi"))


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Return the unsigned SimHash of a text. A bit is 1 if it is set in more than half of the shingles' XXH64 hashes.

    The text is split into words on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive
    words joined by spaces, or all the words if there are fewer.
    """
    words = (text or b"").lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(pigeonhole.BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += pigeonhole.unpack_bits(
            hashes[start : start + _SHINGLE_BATCH_SIZE]
        ).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def _with_fingerprints(corpus: Corpus, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: list[bytes | None]) -> np.ndarray:
        return np.array(
            [fingerprint(text, shingle_words) for text in texts], np.uint64
        ).view(np.int64)

    return corpus.rows.withColumn(
        "fingerprint", map_texts(compute_fingerprints, "long")
    )


def _deduplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return one row per fingerprint, with its minimum document key as ``node``."""
    return materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("node"))
    )


def _find_components(nodes: DataFrame, max_distance: int, tile_rows: int) -> DataFrame:
    plan = broadcast_model(
        nodes.sparkSession, _plan_probes(nodes.select("fingerprint"), max_distance)
    )

    def assign_buckets(batches: Batches) -> Batches:
        for batch in batches:
            rows, bucket, probes, indexed = plan.value.members(
                _get_unsigned_fingerprints(batch)
            )
            input_columns = dict(zip(batch.column_names, batch.take(rows).columns))
            yield pa.record_batch(
                input_columns | {"bucket": bucket, "probes": probes, "indexed": indexed}
            )

    schema = f"{nodes.schema.toDDL()}, bucket long, probes boolean, indexed boolean"
    members = nodes.mapInArrow(assign_buckets, schema)
    candidate_buckets = find_candidate_buckets(members.withColumn("weight", F.lit(1)))
    roots = cluster_matches(
        candidate_buckets,
        partial(_find_close_pairs, max_distance=max_distance),
        tile_rows,
    )
    release(candidate_buckets)
    return roots


def _plan_probes(fingerprints: DataFrame, max_distance: int) -> pigeonhole.ProbePlan:
    """Build a probe plan from the bit statistics of all fingerprints. Only fixed-size aggregates reach the driver."""
    if not 0 <= max_distance < pigeonhole.BITS:
        raise ValueError("max_distance must be from 0 to 63")

    def count_bit_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        # Append a column of ones so that the matrix also holds the row count.
        bits = np.c_[
            pigeonhole.unpack_bits(_get_unsigned_fingerprints(batch)),
            np.ones(len(batch)),
        ]
        return (bits.T @ bits).astype(np.int64)

    cooccurrences = sum_counts(
        fingerprints, count_bit_cooccurrences, (pigeonhole.BITS + 1,) * 2
    )
    n_fingerprints = int(cooccurrences[-1, -1])
    n_partitions = pigeonhole.choose_partition_count(n_fingerprints, max_distance)
    partitions = pigeonhole.group_correlated_bits(
        cooccurrences[:-1, :-1], n_fingerprints, n_partitions
    )
    shape = (len(partitions), 2**pigeonhole.COUNTED_BITS)
    counts = sum_counts(
        fingerprints,
        lambda batch: pigeonhole.count_by_partition(
            _get_unsigned_fingerprints(batch), partitions
        ),
        shape,
    )
    return pigeonhole.ProbePlan(partitions, counts, max_distance)


def _find_close_pairs(
    tiles: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    fingerprints = _get_unsigned_fingerprints(tiles)
    probes, indexed = (
        np.flatnonzero(tiles[side].to_numpy(zero_copy_only=False))
        for side in ("probes", "indexed")
    )
    tile = np.searchsorted(bounds, probes, side="right") - 1
    indexed_starts = np.searchsorted(indexed, bounds)
    candidate_counts = np.diff(indexed_starts)[tile]
    for probe_slice in iter_slices_by_size(candidate_counts, _PAIR_BATCH_SIZE):
        probe, offset = expand_counts(candidate_counts[probe_slice])
        left = probes[probe_slice][probe]
        right = indexed[indexed_starts[tile[probe_slice]][probe] + offset]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]


def _get_unsigned_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)
