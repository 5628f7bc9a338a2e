"""Custom sinks for systems that have no Spark connector."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, Protocol

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tidegate.files import FileSystemClient
from tidegate.operators.arrow_rows import map_partition_rows, register_pickle_by_value
from tidegate.plans.scratch import Stored
from tidegate.plans.skew import lookup_join

_ROWS_PER_SESSION = 25_000

# The leading underscore makes readers of the output directory skip this folder.
_COUNTS = "_index/counts"


def write_rows(
    df: DataFrame,
    open_writer: Callable[[], AbstractContextManager[Callable[[Row], object]]],
) -> None:
    """Write every row of a DataFrame with a custom writer, on the executors and without a shuffle.

    ``open_writer`` returns a context manager that opens a connection, yields a function that writes one row, and closes
    the connection. It is entered once per non-empty partition. Errors propagate, and a retried task rewrites its rows.
    """

    def write_partition(rows: Iterator[Row]) -> None:
        first_row = next(rows, None)
        if first_row is not None:
            with open_writer() as write:
                for row in chain([first_row], rows):
                    write(row)

    df.foreachPartition(write_partition)


class SessionWriter(Protocol):
    """Protocol for writing rows in sessions identified by ID. Each task gets its own copy of the writer.

    A retry or replay repeats a session with the same ID and rows. A writer therefore achieves exactly-once semantics
    by committing a session only on close and skipping sessions that are already committed.
    """

    def open(self, session_id: str) -> bool | None:
        """Begin a session, or return ``False`` to skip it."""

    def write(self, row: Mapping[str, Any]) -> None:
        """Write one row. Timestamps are naive ``datetime`` values in UTC."""

    def close(self, error: BaseException | None) -> None:
        """End the session. If a write failed, ``error`` is its exception, which the caller then re-raises."""


def write_in_sessions(batch: DataFrame, writer: SessionWriter, name: str) -> DataFrame:
    """Return ``session_id`` and ``session_rows`` per session. The batch is written only when the result is evaluated.

    Rows are hash-partitioned into sessions whose IDs are prefixed with ``name``.
    """
    columns = batch.columns
    num_sessions = max(1, math.ceil(batch.count() / _ROWS_PER_SESSION))
    session_id_col = concat_ws(
        "-", lit(name), pmod(xxhash64(*columns), num_sessions)
    ).alias("_session")

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for session_id, session_rows in groupby(rows, itemgetter(0)):
            if writer.open(session_id) is False:
                yield session_id, sum(1 for _ in session_rows)
                continue
            rows_written = 0
            try:
                for rows_written, (_, *values) in enumerate(session_rows, 1):
                    writer.write(dict(zip(columns, values)))
            except BaseException as error:
                writer.close(error)
                raise
            writer.close(None)
            yield session_id, rows_written

    partitioned_df = (
        batch.select(session_id_col, *columns)
        .repartition(num_sessions, "_session")
        .sortWithinPartitions("_session")
    )
    return map_partition_rows(
        partitioned_df,
        write_partition,
        StructType.fromDDL("session_id string, session_rows bigint"),
    )


class JsonLinesWriter:
    """A :class:`SessionWriter` that writes one JSON Lines file per session, ending with a row count footer.

    The footer is also written to ``_index/counts``, so counts can be read without scanning the rows.
    ``folder`` is an absolute path or a URI that PyArrow can open from every executor.
    """

    def __init__(self, folder: str):
        self._folder = folder

    def open(self, session_id: str) -> bool:
        self._files, folder = fs.FileSystem.from_uri(self._folder)
        self._session_id, self._rows = session_id, 0
        self._draft, self._path = (
            f"{folder}/.{uuid.uuid4().hex}",
            f"{folder}/{session_id}.json",
        )
        self._count_path = f"{folder}/{_COUNTS}/{session_id}.json"
        if self._files.get_file_info(self._path).is_file:
            return False
        self._files.create_dir(f"{folder}/{_COUNTS}")
        self._stream = self._files.open_output_stream(
            self._draft, buffer_size=1024 * 1024
        )
        return True

    def write(self, row: Mapping[str, Any]) -> None:
        self._stream.write(self._line(row=row))
        self._rows += 1

    def close(self, error: BaseException | None) -> None:
        with self._stream:
            self._stream.write(self._line(session_rows=self._rows))
        if error is None:
            self._store_count()
            self._files.move(self._draft, self._path)
        else:
            self._files.delete_file(self._draft)

    def _store_count(self) -> None:
        """Write the count file before the session is committed, unless an interrupted attempt already wrote it."""
        if not self._files.get_file_info(self._count_path).is_file:
            temp_path = f"{self._draft}-count"
            with self._files.open_output_stream(temp_path) as stream:
                stream.write(self._line(session_rows=self._rows))
            self._files.move(temp_path, self._count_path)

    def _line(self, **fields: Any) -> bytes:
        return f"{json.dumps({'session_id': self._session_id, **fields}, default=str)}\n".encode()


def read_json_sessions(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the rows written by a :class:`JsonLinesWriter`, each with its ``session_id`` and session row count."""
    line_schema = StructType.fromDDL("session_id string, session_rows bigint").add(
        "row", StructType.fromDDL(schema)
    )
    reader = spark.read.schema(line_schema).option("mode", "FAILFAST")
    lines_df = reader.json(folder)
    count_source_df = (
        reader.json(f"{folder}/{_COUNTS}") if _is_indexed(spark, folder) else lines_df
    )
    session_counts = Stored(
        count_source_df.filter(col("session_rows").isNotNull()).drop("row")
    )
    records_df = lines_df.filter(isnull("session_rows")).drop("session_rows")
    return lookup_join(records_df, session_counts, ["session_id"]).select(
        "row.*", "session_id", "session_rows"
    )


def _is_indexed(spark: SparkSession, folder: str) -> bool:
    """Return whether sessions exist and all have a count file. False if any were written without the index."""
    fs_client = FileSystemClient(spark, folder)
    session_files = {
        name for name in fs_client.names(folder) if not name.startswith(("_", "."))
    }
    return bool(session_files) and session_files <= set(
        fs_client.names(f"{folder}/{_COUNTS}")
    )


register_pickle_by_value(__name__)
