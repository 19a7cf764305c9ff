"""A versioned Parquet table with atomic commits.

Spark cannot overwrite a directory that the same job reads, and an interrupted overwrite loses data. Instead,
each write goes to a new ``load=`` directory and then commits a numbered manifest listing the active files::

    daily_totals/load=000001-9f2c41d7/part-00000.parquet
    daily_totals/_versions/000001.json

Readers use the latest manifest, and all files are immutable. Concurrent writers are not supported. Files are
identified by their path relative to the table root.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casklake.operators.frames import create_small_df, union_all_by_name
from casklake.sources import footers
from casklake.sources.location import Location
from casklake.sources.parquet import write_parquet

# A row's partition column values, as strings.
Partition = tuple[str | None, ...]

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    partition_by: list[str]
    sort_by: list[str]
    files: list[str]
    mark: int | None


class VersionedTable:
    """A snapshot of the table at ``path``, as of this instance's creation or its most recent write.

    A write can include a progress marker, ``mark``, such as a batch ID. It is committed atomically with
    the data, so a restarted job can determine where to resume.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._location = Location(spark, path)
        manifests = self._location.matching("_versions/*.json")
        latest_manifest = max(
            manifests, key=lambda name: (len(name), name), default=None
        )
        self._newest = (
            _Version(**(self._location / latest_manifest).read_json())
            if latest_manifest
            else None
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version. Partial writes do not count."""
        return self._newest is not None

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._newest.number if self._newest else 0

    @property
    def mark(self) -> int | None:
        """The progress marker of the latest commit."""
        return self._newest.mark if self._newest else None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._current().schema)

    @property
    def partition_by(self) -> list[str]:
        return self._current().partition_by

    def files(self, partitions: Collection[Partition] | None = None) -> list[str]:
        """List the active Parquet files of the table or the given partitions, oldest load first."""
        return [
            file
            for file in self._current().files
            if partitions is None or parse_partition(file) in partitions
        ]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect the result."""
        return self.read_files(self.files(partitions)).select(*self.schema.names)

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given files, adding ``_file`` (relative path) and ``_row`` (zero-based index within the file)."""
        schema = self.schema
        if not files:
            return create_small_df(
                self.spark,
                [],
                StructType(list(schema)).add("_file", "string").add("_row", "long"),
            )
        reader = self.spark.read.schema(
            StructType(list(schema)).add("load", "string")
        ).option("basePath", self.path)
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -len(self.partition_by) - 2
        )
        decoded_path = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
        file_path = F.when(
            F.col("_metadata.file_path").contains("%"), decoded_path
        ).otherwise(relative_path)
        df = reader.parquet(*(f"{self.path}/{name}" for name in files))
        return df.select(
            *schema.names,
            file_path.alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )

    def row_counts(self, files: Collection[str] | None = None) -> dict[str, int]:
        """Return per-file row counts from Parquet footers, without a scan. Defaults to all active files."""
        files = self.files() if files is None else files
        return dict(
            zip(
                files,
                footers.row_counts(
                    self.spark, (f"{self.path}/{name}" for name in files)
                ),
            )
        )

    def bounding_values(self, column: str) -> DataFrame:
        """Return values whose min and max bound a string column. Only files without footer statistics are scanned."""
        files = self.files()
        stats = footers.read_string_bounds(
            self.spark, (f"{self.path}/{name}" for name in files), column
        )
        stats_df = create_small_df(
            self.spark,
            ([x] for bounds in stats if bounds for x in bounds),
            "value binary",
        )
        scan_df = self.read_files(
            [file for file, bounds in zip(files, stats) if bounds is None]
        )
        return union_all_by_name(
            [
                stats_df.select(F.col("value").cast("string").alias(column)),
                scan_df.select(column),
            ]
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the table partitions that the rows of ``df`` belong to."""
        keys_df = df.select(*self.partition_by).distinct()
        string_columns = [F.col(name).cast("string") for name in keys_df.columns]
        return {tuple(row) for row in keys_df.select(*string_columns).collect()}

    def create_if_missing(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> VersionedTable:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._record(_empty_version(schema, partition_by, sort_by))
        return self

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        mark: int | None = None,
        sort_by: Sequence[str] = (),
        **options,
    ) -> None:
        """Overwrite the table with ``df``. ``options`` are passed to :func:`write_parquet`."""
        manifest = _empty_version(df.schema, partition_by, sort_by)
        self._record(
            replace(manifest, files=self._load(df, manifest, options), mark=mark)
        )

    def append(
        self,
        df: DataFrame,
        replacing: Collection[str] = (),
        mark: int | None = None,
        **options,
    ) -> None:
        """Append ``df`` and remove the ``replacing`` files from the manifest in a single commit.

        Creates an unpartitioned table if none exists. If ``mark`` is omitted, the previous marker is kept.
        """
        if not self.exists():
            self.write(df, mark=mark, **options)
            return
        manifest, schema = self._current(), self.schema
        retained_files = sorted(set(manifest.files) - set(replacing))
        new_files = self._load(df.select(*schema.names).to(schema), manifest, options)
        self._record(
            replace(
                manifest,
                files=retained_files + new_files,
                mark=manifest.mark if mark is None else mark,
            )
        )

    def retired_files(self) -> list[str]:
        """List replaced or orphaned files, which can be deleted once no reader needs them."""
        active_files = set(self.files())
        pending_load_prefix = f"load={self.version + 1:06d}-"
        all_files = self._files_of("load=*", self.partition_by)
        return [
            file
            for file in all_files
            if file not in active_files and not file.startswith(pending_load_prefix)
        ]

    def free_retired(self) -> None:
        """Delete replaced or orphaned files written by this run. Those of earlier runs are left to a retention job."""
        for file in self.retired_files():
            (self._location / file).remove_if_own()

    def _current(self) -> _Version:
        if self._newest is None:
            raise FileNotFoundError(f"{self.path} holds no complete table")
        return self._newest

    def _load(self, df: DataFrame, manifest: _Version, options: dict) -> list[str]:
        """Write ``df`` to a new load directory and return its files, which stay invisible to readers until commit."""
        load_dir = str(self._location.new_folder(f"load={self.version + 1:06d}"))
        write_parquet(
            df, load_dir, manifest.partition_by, sort_by=manifest.sort_by, **options
        )
        return self._files_of(load_dir.rpartition("/")[2], manifest.partition_by)

    def _files_of(self, load_glob: str, partition_by: Sequence[str]) -> list[str]:
        return self._location.matching(
            "/".join([load_glob, *(f"{name}=*" for name in partition_by), "part-*"])
        )

    def _record(self, content: _Version) -> None:
        manifest = replace(content, number=self.version + 1)
        (self._location / f"_versions/{manifest.number:06d}.json").write_json(
            asdict(manifest)
        )
        self._newest = manifest


def parse_partition(file: str) -> Partition:
    values = (part.split("=", 1)[1] for part in file.split("/")[1:-1])
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in values
    )


def load_of(file: str) -> str:
    return file.partition("/")[0]


def _empty_version(
    schema: StructType, partition_by: Sequence[str], sort_by: Sequence[str]
) -> _Version:
    return _Version(
        0, schema.toNullable().jsonValue(), list(partition_by), list(sort_by), [], None
    )
