"""Utilities for processing Arrow batches in Python workers with bounded memory."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from casklake.llm.arrays import iter_slices_by_size

Batches = Iterator[pa.RecordBatch]

# Process texts in slices of about this many bytes so that intermediate arrays fit in the CPU cache.
_SLICE_BYTES = 2**19
_BYTES_PER_ENTRY = 64


class BoundedCache(dict):
    """A memoization cache that evicts all entries once their estimated size exceeds ``max_bytes``."""

    def __init__(self, compute: Callable[[Any], Any], max_bytes: int = 48 * 2**20):
        super().__init__()
        self._compute = compute
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, key: Hashable) -> Any:
        if self._bytes > self._max_bytes:
            self.clear()
            self._bytes = 0
        value = self[key] = self._compute(key)
        self._bytes += sys.getsizeof(key) + sys.getsizeof(value) + _BYTES_PER_ENTRY
        return value


class _SelfContainedPickle:
    """A wrapper that unpickles to the wrapped object, even in a process that cannot import the object's class."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and reuses it and its caches across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[bytes | None]]]:
    """Yield slices of consecutive rows, each with its texts as UTF-8 bytes."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for rows in iter_slices_by_size(sizes, _SLICE_BYTES):
        yield rows, texts[rows].cast(pa.large_binary()).to_pylist()


def map_texts(
    func: Callable[[list[bytes | None]], pa.Array | Sequence], result_type: str
) -> Column:
    """Apply an Arrow UDF to the ``text`` column. ``func`` takes texts as UTF-8 bytes and returns one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield pa.array(func(texts), arrow_type)

    return F.arrow_udf(map_batches, result_type)("text")


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by integer ``keys`` into batches of about ``max_bytes`` without splitting any group.

    Each batch is yielded with an array of its groups' start offsets, followed by its row count.
    """

    def find_group_bounds(batch: pa.RecordBatch) -> np.ndarray:
        columns = [batch[key].to_numpy() for key in keys]
        key_changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
        return np.r_[0, np.flatnonzero(key_changed) + 1, len(batch)]

    pending_group = None
    for batch in filter(len, batches):
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        bounds = find_group_bounds(batch)[:-1]
        for groups in iter_slices_by_size(
            np.diff(bounds) * (batch.nbytes // len(batch)), max_bytes
        ):
            start = bounds[groups.start]
            end = bounds[groups.stop]
            yield batch[start:end], bounds[groups.start : groups.stop + 1] - start
        pending_group = batch[bounds[-1] :]
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def sum_counts(
    df: DataFrame,
    count_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the element-wise sum of the fixed-``shape`` integer arrays that ``count_batch`` computes per batch."""

    def sum_partition(batches: Batches) -> Batches:
        total = sum(map(count_batch, batches), np.zeros(shape, np.int64)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": total[nonzero_indices]}
        )

    sums = (
        df.mapInArrow(sum_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    counts = np.zeros(shape, np.int64)
    counts.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return counts


def build_list_array(
    values: pa.Array | np.ndarray,
    sizes: Iterable[int],
    null_mask: Sequence[bool] | None = None,
) -> pa.Array:
    """Build an Arrow list array from flat values and list sizes. Lists flagged in ``null_mask`` are null."""
    offsets = np.r_[0, np.cumsum(np.fromiter(sizes, np.int64))].astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets,
        values,
        mask=None if null_mask is None else pa.array(null_mask, pa.bool_()),
    )


def split_lists(lists: pa.Array) -> list[np.ndarray]:
    """Split a numeric list array into views of a single NumPy array. Null lists become empty arrays."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())
    return [values[start:end] for start, end in pairwise([0, *ends.tolist()])]
