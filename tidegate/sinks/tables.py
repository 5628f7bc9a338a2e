"""Versioned Parquet and text tables with atomic writes.

``foreachBatch`` may replay a batch, and Spark's ``append`` and ``overwrite`` can both leave partial output. Here Spark
writes to a hidden staging directory, which is then renamed to ``version=N``. Readers therefore never see a partial
write, and a job may read a table while writing its next version. Each version has metadata, such as its batch ID,
that is committed by the same rename. A table supports one writer at a time and requires a file system with atomic
directory renames.

Replaced data is archived in ``_superseded``, which Spark ignores, so the table directory can be read directly.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import fields
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from tidegate.files import FileSystemClient

Metadata = dict[str, Any]

# The column that identifies the table version a row was read from.
VERSION_COLUMN = "_version"

_FOLDER_COLUMN = "version"
_FOLDER_PREFIX = f"{_FOLDER_COLUMN}="
_METADATA_FILE = "_notes.json"
_SUPERSEDED = "_superseded"
_METADATA_CACHE_SIZE = 4096
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPACTION_INTERVAL = 8


class Table:
    """An append-only table. Any Spark reader can read its directory directly."""

    file_format = "parquet"
    read_options: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, path: str, fs: FileSystemClient | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = fs or FileSystemClient(spark, self.path)
        self.versions = [
            int(name.removeprefix(_FOLDER_PREFIX))
            for name in self.files.names(self.path, _FOLDER_PREFIX)
        ]
        self._read_notes_file = lru_cache(_METADATA_CACHE_SIZE)(self.files.read_text)

    @property
    def latest(self) -> int:
        """The latest version number, or 0 before the first write."""
        return self.versions[-1] if self.versions else 0

    @property
    def last_batch(self) -> int:
        """The batch ID of the latest version, or -1 if there is none. Used to detect replayed batches."""
        return self.notes().get("batch", -1)

    def notes(self, version: int | None = None) -> Metadata:
        """Return the commit metadata of a version (default: latest), or an empty dict before the first write."""
        version = self.latest if version is None else version
        return (
            json.loads(
                self._read_notes_file(f"{self.folder(version)}/{_METADATA_FILE}")
            )
            if version
            else {}
        )

    def folder(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self.path}/{_FOLDER_PREFIX}{version:09d}"

    def live_folders(self) -> list[str]:
        """Return the directories in the current snapshot. All others may be cleaned up."""
        return [self.folder(version) for version in self.versions]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(self.live_folders())

    def read_versions(
        self, versions: Iterable[int], numbered: bool = False
    ) -> DataFrame:
        """Read the rows stored in the given versions, including ``VERSION_COLUMN`` if ``numbered`` is set."""
        return self._scan([self.folder(version) for version in versions], numbered)

    def added_by(self, version: int) -> DataFrame:
        """Read the rows written in a single version."""
        return self.read_versions([version])

    def write(self, df: DataFrame, **metadata: Any) -> None:
        """Commit ``df`` and its metadata as the next version."""
        self.commit(self._stage(df), df.schema, metadata)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, skipping it if it has already been committed."""
        if batch_id > self.last_batch:
            self.write(df, batch=batch_id)

    def follow(
        self, upstream: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Incrementally process an upstream table, writing one transformed version for each new write."""
        for version in range(self.notes().get("follows", 0) + 1, upstream.latest + 1):
            if not upstream.notes(version).get("restates"):
                self.write(transform(upstream.added_by(version)), follows=version)

    def commit(self, staging_dir: str, schema: StructType, metadata: Metadata) -> None:
        """Atomically commit a fully written staging directory as the next version."""
        version = self.latest + 1
        self.files.write_text(
            f"{staging_dir}/{_METADATA_FILE}",
            json.dumps({**metadata, "schema": schema.jsonValue()}),
        )
        self.files.make_folder(self.path)
        self.files.rename(staging_dir, self.folder(version))
        self.versions.append(version)

    def forget(self, versions: Iterable[int]) -> None:
        """Delete the given versions, except the latest and any written by an earlier run."""
        for version in list(versions):
            if version != self.latest and self.files.made(self.folder(version)):
                self.versions.remove(version)
                self.files.remove(self.folder(version))

    def _set_aside(self, directory: str) -> None:
        """Archive a directory under ``_superseded`` to hide it from readers."""
        self.files.make_folder(f"{self.path}/{_SUPERSEDED}")
        name = directory.removeprefix(f"{self.path}/").replace("/", ",")
        self.files.rename(directory, f"{self.path}/{_SUPERSEDED}/{name}")

    def _show_only(self, live_versions: Collection[int]) -> None:
        for version in sorted(set(self.versions) - {self.latest, *live_versions}):
            self._set_aside(self.folder(version))
            self.versions.remove(version)

    def _stage(self, df: DataFrame, *partition_by: str) -> str:
        if _FOLDER_COLUMN in map(str.lower, df.columns):
            raise ValueError(
                f"rename the column {_FOLDER_COLUMN!r}; readers would fill it from the folder names"
            )
        staging_dir = self.files.new_folder(self.path, "_staging")
        try:
            df.write.format(self.file_format).mode("append").partitionBy(
                *partition_by
            ).save(staging_dir)
        except Exception:
            self.files.remove(staging_dir)
            raise
        return staging_dir

    def _scan(self, paths: list[str], numbered: bool = False) -> DataFrame:
        if not self.versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = StructType.fromJson(self.notes()["schema"])
        if paths:
            reader = self.spark.read.format(self.file_format).schema(schema)
            df = reader.options(**self.read_options, basePath=self.path).load(paths)
        else:
            df = create_empty_df(self.spark, schema)
        # The version column comes from partition discovery, so it is missing if the directories contain no files.
        version = col(_FOLDER_COLUMN) if _FOLDER_COLUMN in df.columns else lit(0)
        return df.select(
            *schema.names, *([version.alias(VERSION_COLUMN)] if numbered else [])
        )


class SnapshotTable(Table):
    """A table that is fully overwritten by each write."""

    def live_folders(self) -> list[str]:
        return [
            self.folder(version)
            for version in self.versions
            if version >= self._first_live()
        ]

    def extend(self, df: DataFrame) -> None:
        """Append rows to the current snapshot instead of overwriting it."""
        self.write(df, extends=self._first_live())

    def commit(self, staging_dir: str, schema: StructType, metadata: Metadata) -> None:
        super().commit(staging_dir, schema, metadata)
        self._show_only(range(self._first_live(), self.latest))

    def _first_live(self) -> int:
        return self.notes().get("extends", self.latest)


class PartitionedTable(Table):
    """A table partitioned by a date or a simple string, with dynamic partition overwrite semantics."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        super().__init__(spark, path)
        self.column = partition_col

    def partitions(self) -> dict[str, int]:
        """Map each partition value, as a string, to the version that contains its rows."""
        return self.notes().get("partitions", {})

    def live_folders(self) -> list[str]:
        return self._folders_of(self.partitions())

    def read(self, partition_values: Collection[Any] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given partitions."""
        partition_names = (
            self.partitions()
            if partition_values is None
            else map(_partition_name, partition_values)
        )
        return self._scan(self._folders_of(partition_names))

    def write(
        self,
        df: DataFrame,
        clear: Collection[Any] = (),
        rebalance: bool = True,
        **metadata: Any,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``clear``.

        Rebalancing avoids small files while still splitting a large partition across tasks. Disable it to avoid the
        shuffle when ``df`` covers only a few partitions.
        """
        staging_dir = self._stage(
            df.hint("rebalance", self.column) if rebalance else df, self.column
        )
        prefix = f"{self.column}="
        written = {
            name.removeprefix(prefix): self.latest + 1
            for name in self.files.names(staging_dir, prefix)
        }
        cleared = set(map(_partition_name, clear))
        retained = {
            value: version
            for value, version in self.partitions().items()
            if value not in cleared
        }
        self.commit(
            staging_dir, df.schema, {**metadata, "partitions": retained | written}
        )
        self.hide_superseded()

    def hide_superseded(self) -> None:
        """Archive superseded data. Jobs with nothing to write also call this, in case a write was interrupted."""
        live_dirs = set(self.live_folders())
        self._show_only(self.partitions().values())
        for version_dir in map(self.folder, self.versions[:-1]):
            for name in self.files.names(version_dir, f"{self.column}="):
                if f"{version_dir}/{name}" not in live_dirs:
                    self._set_aside(f"{version_dir}/{name}")

    def _folders_of(self, values: Iterable[str]) -> list[str]:
        partitions = self.partitions()
        return [
            f"{self.folder(partitions[value])}/{self.column}={value}"
            for value in values
            if value in partitions
        ]


class UpsertTable(Table):
    """A merge-on-read table with one row per key. Write cost scales with the delta rather than the table.

    Each write is stored as a delta, and ``merge`` reduces each key's rows to one at read time. Every 8th write
    compacts the previous 7, every 64th the previous 63, and so on, which limits the number of live directories.
    ``merge`` must be associative. It may use ``VERSION_COLUMN`` and need not return it. After
    :meth:`consolidate`, the directory is a plain Parquet table until the next write.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, path)
        self.merge = merge

    def live_folders(self) -> list[str]:
        return [self.folder(version) for version in self._live(self.latest)]

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        previous: bool = False,
    ) -> DataFrame:
        """Return one merged row per key. ``key_filter`` optionally filters the stored rows by key before the merge.

        If ``previous`` is set, read the table as of the previous version.
        """
        versions = self._live(self.latest - 1 if previous else self.latest)
        df = self.read_versions(versions, numbered=True)
        df = key_filter(df) if key_filter and versions else df
        return (self.merge(df) if len(versions) > 1 else df).drop(VERSION_COLUMN)

    def write(self, df: DataFrame, **metadata: Any) -> None:
        """Upsert ``df``, which must have at most one row per key."""
        version = self.latest + 1
        previous_live = self._live(self.latest)
        live, write_count = dict(previous_live), 1
        while list(live.values()).count(write_count) == _COMPACTION_INTERVAL - 1:
            live = {
                live_version: count
                for live_version, count in live.items()
                if count != write_count
            }
            write_count *= _COMPACTION_INTERVAL
        if versions_to_compact := previous_live.keys() - live.keys():
            stored_df = self.read_versions(versions_to_compact, numbered=True)
            df = self.merge(
                stored_df.unionByName(df.withColumn(VERSION_COLUMN, lit(version)))
            ).drop(VERSION_COLUMN)
        super().write(df, **metadata, live=[*live.items(), (version, write_count)])
        # Retain the newly compacted versions until the next write, since in-flight readers may still need them.
        self.forget(set(self.versions) - set(previous_live))

    def consolidate(self) -> None:
        """Compact all deltas into one version so readers need no merge function. This rewrites the whole table."""
        if len(self._live(self.latest)) > 1:
            super().write(
                self.read(),
                **self.notes() | {"live": [(self.latest + 1, 0)], "restates": True},
            )
        self._show_only([])

    def _live(self, version: int) -> dict[int, int]:
        """Map each version that was live as of ``version`` to the number of writes it contains."""
        return dict(self.notes(version).get("live", []))


def newest_wins(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a last-write-wins merge function that keeps the latest row for each key."""

    def merge(df: DataFrame) -> DataFrame:
        columns = df.drop(VERSION_COLUMN).columns
        agg_exprs = [
            max_by(name, VERSION_COLUMN).alias(name)
            for name in columns
            if name not in keys
        ]
        return df.groupBy(*keys).agg(*agg_exprs).select(*columns)

    return merge


def values_add_up(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that sums the non-key columns for each key."""

    def merge(df: DataFrame) -> DataFrame:
        columns = df.drop(VERSION_COLUMN).columns
        agg_exprs = [
            F.sum(name).cast(df.schema[name].dataType).alias(name)
            for name in columns
            if name not in keys
        ]
        return df.groupBy(*keys).agg(*agg_exprs).select(*columns)

    return merge


class SplitTables:
    """Sibling tables written in a single pass over a DataFrame, with each row routed to one of them."""

    def __init__(
        self,
        spark: SparkSession,
        parent_dir: str,
        names: Sequence[str],
        kind: type[Table] = Table,
    ):
        self._parent = parent_dir.rstrip("/")
        self._files = FileSystemClient(spark, parent_dir)
        self._tables = {
            name: kind(spark, f"{self._parent}/{name}", self._files) for name in names
        }

    def __getitem__(self, name: str) -> Table:
        return self._tables[name]

    @property
    def last_batch(self) -> int:
        """The ID of the latest batch committed to all of the tables."""
        return min(table.last_batch for table in self._tables.values())

    def write(
        self,
        df: DataFrame,
        route: Column,
        *,
        columns: Mapping[str, Sequence[str]] | None = None,
        metrics: Mapping[str, Column] | None = None,
        review: Callable[[Metadata], Metadata | None] = dict,
        batch: int | None = None,
    ) -> None:
        """Write each row to the table named by ``route``, if any, and commit the tables in the order given.

        ``columns`` selects the columns each table exposes. ``metrics`` are observed during the write and passed to
        ``review``, which returns optional commit metadata or raises to abort the write. Tables that have already
        committed ``batch`` are skipped, so a replay completes a write that was interrupted between commits.
        """
        staging_dir = self._files.new_folder(self._parent, "_staging")
        try:
            observation = Observation()
            exprs = [metric.alias(name) for name, metric in (metrics or {}).items()]
            routed = (df.observe(observation, *exprs) if exprs else df).withColumn(
                "_route", route
            )
            routed.filter(col("_route").isNotNull()).write.mode("append").partitionBy(
                "_route"
            ).parquet(staging_dir)
            metadata = (review(observation.get if exprs else {}) or {}) | (
                {} if batch is None else {"batch": batch}
            )
            for name, table in self._tables.items():
                if batch is None or table.last_batch < batch:
                    schema = StructType(
                        [
                            df.schema[column]
                            for column in (columns or {}).get(name, df.columns)
                        ]
                    )
                    table.commit(f"{staging_dir}/_route={name}", schema, metadata)
        finally:
            self._files.remove(staging_dir)


def from_metadata[T](kind: type[T], metadata: Metadata) -> T:
    """Build the dataclass ``kind`` from commit metadata, using its defaults for missing fields."""
    return kind(
        **{
            field.name: metadata[field.name]
            for field in fields(kind)
            if field.name in metadata
        }
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def _partition_name(value: Any) -> str:
    return _NULL_PARTITION if value is None else str(value)
