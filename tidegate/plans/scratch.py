"""Intermediate results materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from tidegate.files import FileSystemClient
from tidegate.session import broadcast_rows, rows_per_task

_BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024

_application_folders: dict[tuple[str, str], str] = {}
_scoped_tables: ContextVar[list[Stored] | None] = ContextVar(
    "short_lived", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tidegate-"))
    return context.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's checkpoint subfolder, which is deleted when the application exits."""
    parent = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        fs = FileSystemClient(spark, parent)
        folder = fs.new_folder(parent, "tidegate")
        fs.remove(folder, at_exit=True)
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]


def create_scratch_folder(spark: SparkSession, prefix: str = "work") -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    parent = _get_application_folder(spark)
    return FileSystemClient(spark, parent).new_folder(parent, prefix)


def compact_partitions(df: DataFrame, rows: int) -> DataFrame:
    """Coalesce a narrow DataFrame of up to roughly ``rows`` rows, based on its row count and the default parallelism.

    Shuffle partitions are sized for a job's largest table, so a small table would otherwise produce many small files.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(rows / rows_per_task(spark)),
        )
    )


class SizedTable:
    """A DataFrame with an upper bound on its row count (``rows``) and, if known, its ``size`` on disk in bytes.

    Operators use these statistics to choose a plan, and assume that ``df`` is cheap to re-read.
    """

    def __init__(self, df: DataFrame, rows: int, size: int | None = None):
        self.df = df
        self.rows = rows
        self.size = size

    @property
    def fits_one_task(self) -> bool:
        """Whether the whole table fits in one task, so that no key can cause skew."""
        return self.rows <= rows_per_task(self.df.sparkSession)

    @property
    def can_broadcast(self) -> bool:
        """Whether both the row count and the byte size are within the broadcast thresholds."""
        within_size_limit = (
            self.size is not None and self.size <= _BROADCAST_THRESHOLD_BYTES
        )
        return within_size_limit and self.rows <= broadcast_rows(self.df.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the DataFrame, with a broadcast join hint if it is small enough."""
        return broadcast(self.df) if self.can_broadcast else self.df

    def view(self, df: DataFrame) -> SizedTable:
        """Wrap ``df`` with this table's statistics. It must be cheap to derive from the table and have no more rows."""
        return SizedTable(df, self.rows, self.size)

    def derive(self, df: DataFrame) -> SizedTable:
        """Like :meth:`view`, but for an expensive ``df``, which is materialized unless this table is small."""
        return self.view(df) if self.fits_one_task else Stored(df)

    def store(self, df: DataFrame, **metrics: Column) -> Stored:
        """Materialize a narrow ``df`` with no more rows than this table, after applying :func:`compact_partitions`."""
        return Stored(compact_partitions(df, self.rows), **metrics)


class Stored(SizedTable):
    """A DataFrame materialized to Parquet, for plans that read it several times or need its size.

    ``options`` are passed to the Parquet writer. Aggregates given as keyword arguments are observed during the write
    and exposed in ``metrics``.
    """

    def __init__(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        **metrics: Column,
    ):
        spark = df.sparkSession
        parent = _get_application_folder(spark)
        self._files = FileSystemClient(spark, parent)
        self._folder = self._files.new_folder(parent, "stored")
        if (scope := _scoped_tables.get()) is not None:
            scope.append(self)
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        observed_df = df.observe(
            observation, count("*").alias("_rows"), *metric_columns
        )
        observed_df.write.mode("append").options(**options or {}).partitionBy(
            *partition_by
        ).parquet(self._folder)
        self.metrics: dict[str, Any] = observation.get
        materialized_df = spark.read.schema(df.schema).parquet(self._folder)
        super().__init__(
            materialized_df, self.metrics.pop("_rows"), self._files.size(self._folder)
        )

    def release(self) -> None:
        """Delete the backing files early. ``df`` must not be read afterwards."""
        if self._files.made(self._folder):
            self._files.remove(self._folder)


def ensure_sized(table: DataFrame | SizedTable) -> SizedTable:
    """Materialize a table to collect its size statistics, unless it is already a :class:`SizedTable`."""
    return table if isinstance(table, SizedTable) else Stored(table)


@contextmanager
def short_lived_storage() -> Iterator[None]:
    """Release all tables materialized in the block on exit, so that a long-running stream does not fill the disk.

    Can also decorate a job, provided the job returns only data it has written to its own output.
    """
    tables: list[Stored] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.release()
