"""Intermediate results, kept in the cluster's shared ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from casklake.operators.frames import run_concurrently
from casklake.sources.location import Location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        app_dir = Location(spark, checkpoint_dir) / f"casklake-{uuid.uuid4().hex}"
        app_dir.create_temporary_folder()
        _application_folders[cache_key] = str(app_dir)
    return str(Location(spark, _application_folders[cache_key]).new_folder(prefix))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to shared scratch storage and read it back.

    The result survives executor loss and can be reused without recomputation. Its files are kept until
    :func:`release` is called or the application exits.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized[materialized_df] = path
    return materialized_df


def materialize_all(spark: SparkSession, dfs: Iterable[DataFrame]) -> list[DataFrame]:
    """Run :func:`materialize` on several DataFrames concurrently."""
    return run_concurrently(spark, [partial(materialize, df) for df in dfs])


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if path := _materialized.pop(df, None):
            Location(df.sparkSession, path).remove_if_own()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the result of :func:`materialize` and release it on exit."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each job's shuffle files as soon as the job finishes.

    Otherwise they remain until garbage collection, and disk usage accumulates across pipeline steps.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
