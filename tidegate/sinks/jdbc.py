"""Exactly-once appends to a relational table that has no unique key.

The table stores timezone-naive timestamps in UTC. JDBC would convert them through the JVM's default time zone, which
corrupts values around daylight saving transitions, so they are written as strings and read back by component.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date
from itertools import accumulate, pairwise
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_format,
    floor,
    make_timestamp,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tidegate.plans.scratch import Stored, create_scratch_folder
from tidegate.session import configure, is_local, get_conf_by_prefix

_SETTING_PREFIX = "spark.tidegate.jdbc."
_TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)
_ROWS_PER_STATEMENT = 5000
_STAGING_ATTEMPTS = 3
_EMBEDDED_DB_CONNECTIONS = 4
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TIME_PARTS = ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")

# These databases use functions such as YEAR() instead of the standard EXTRACT, and TIMESTAMP() instead of a cast.
_URL_PREFIXES_WITH_TIME_FUNCTIONS = ("jdbc:derby:", "jdbc:mysql:", "jdbc:mariadb:")

ROWS_PER_TRANSACTION = 1_000_000


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties (``user``, ``password``, ``driver``) and a connection limit."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, spark: SparkSession, table: str, partition_column: str) -> DataFrame:
        """Read a whole table in parallel, using index-friendly ranges of the timestamp ``partition_column``."""
        reader = configure(spark).read
        properties = dict(self.properties)
        schema_df = reader.jdbc(self.url, table, properties=properties)
        timestamp_cols = [
            name for name, dtype in schema_df.dtypes if dtype == "timestamp"
        ]
        part_exprs = (
            f"{self._part(part, self.quoted(spark, name))} AS {self.quoted(spark, f'{name}_{part}')}"
            for name in timestamp_cols
            for part in _TIME_PARTS
        )
        subquery = f"(SELECT {', '.join(['stored_rows.*', *part_exprs])} FROM {table} stored_rows) with_parts"
        df = reader.jdbc(
            self.url,
            subquery,
            predicates=self._ranges(spark, table, partition_column),
            properties=properties,
        )
        return df.withColumns(
            {name: _timestamp_from_parts(name) for name in timestamp_cols}
        ).select(*schema_df.columns)

    def timestamp_from(self, expr: str) -> str:
        """Build SQL that converts a string column to a timestamp."""
        expr = f"CAST({expr} AS CHAR({len(_TIMESTAMP_FORMAT)}))"
        return (
            f"TIMESTAMP({expr})"
            if self.url.startswith(_URL_PREFIXES_WITH_TIME_FUNCTIONS)
            else f"CAST({expr} AS TIMESTAMP)"
        )

    def _part(self, part: str, column: str) -> str:
        return (
            f"{part}({column})"
            if self.url.startswith(_URL_PREFIXES_WITH_TIME_FUNCTIONS)
            else f"EXTRACT({part} FROM {column})"
        )

    def _ranges(
        self, spark: SparkSession, table: str, partition_column: str
    ) -> list[str]:
        """Build day-aligned predicates that roughly balance rows across connections, plus one for nulls."""
        column = self.quoted(spark, partition_column)
        date_parts = ", ".join(
            f"{self._part(part, column)} AS {alias}"
            for part, alias in zip(_TIME_PARTS, "ymd")
        )
        dates_sql = (
            f"(SELECT {date_parts} FROM {table} WHERE {column} IS NOT NULL) dated"
        )
        counts_sql = (
            f"(SELECT y, m, d, COUNT(*) AS n FROM {dates_sql} GROUP BY y, m, d) counted"
        )
        daily_counts = sorted(
            spark.read.jdbc(
                self.url, counts_sql, properties=dict(self.properties)
            ).collect()
        )
        offsets = list(
            accumulate((row_count for *_, row_count in daily_counts), initial=0)
        )
        start_days = {
            offset * self.connections // offsets[-1]: day
            for day, offset in reversed(list(zip(daily_counts, offsets)))
        }
        bounds = [
            f"{{ts '{date(*map(int, day[:3]))} 00:00:00'}}"
            for day in sorted(start_days.values())
        ]
        range_predicates = (
            f"{column} >= {lower} AND {column} < {upper}"
            for lower, upper in pairwise(bounds)
        )
        return [
            *range_predicates,
            *(f"{column} >= {lower}" for lower in bounds[-1:]),
            f"{column} IS NULL",
        ]

    def quoted(self, spark: SparkSession, column: str) -> str:
        """Quote a column name using Spark's JDBC dialect for this database."""
        return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows by column name from the executors, creating the table if it is missing."""
        writer = df.write.options(
            batchsize=_ROWS_PER_STATEMENT, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, "append", dict(self.properties))

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        jvm = spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    yield statement
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _timestamp_from_parts(column: str) -> Column:
    """Rebuild a timestamp from its components. Fractional seconds are zone-independent and come from the JDBC value."""
    truncated_ts = make_timestamp(
        *(floor(col(f"{column}_{part}")).cast("int") for part in _TIME_PARTS)
    )
    return timestamp_micros(
        unix_micros(truncated_ts) + pmod(unix_micros(column), 1_000_000)
    )


def get_connection_properties(spark: SparkSession) -> dict[str, str]:
    """Return connection properties, such as credentials, from the session's ``spark.tidegate.jdbc.*`` settings."""
    return {
        key: value
        for key, value in get_conf_by_prefix(spark, _SETTING_PREFIX).items()
        if key != "url"
    }


def get_session_database(spark: SparkSession) -> Database:
    """Return the database at ``spark.tidegate.jdbc.url``. In local mode, default to an embedded test database."""
    url = spark.conf.get(f"{_SETTING_PREFIX}url", None)
    if url:
        return Database(url, get_connection_properties(spark))
    if not is_local(spark):
        raise RuntimeError(
            f"set {_SETTING_PREFIX}url to a database that every executor can reach"
        )
    return _create_embedded_database(spark)


def _create_embedded_database(spark: SparkSession) -> Database:
    """Create a Derby database embedded in the driver process for the lifetime of the application.

    It is stored in the scratch folder to limit heap usage, or in memory if that folder is not on the local file system.
    """
    system_properties = spark.sparkContext._jvm.java.lang.System.getProperties()
    # Without this, Derby leaves a log file in the working directory.
    system_properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    scratch_uri = urlsplit(create_scratch_folder(spark, "database"))
    storage = "directory" if scratch_uri.scheme in ("", "file") else "memory"
    return Database(
        f"jdbc:derby:{storage}:{scratch_uri.path}/derby;create=true",
        connections=_EMBEDDED_DB_CONNECTIONS,
    )


class StagingMismatchError(RuntimeError):
    """Raised when a task retry leaves the staging table with a different row count than expected."""


class JdbcAppender:
    """Appends numbered batches to a table, each exactly once.

    Each batch is hash-partitioned into parts of about ``rows_per_transaction`` rows; this value must not change between
    a batch and its replay. Executors load each part into its own staging table. A single transaction then copies it
    into the target and records it in the commit log ``<table>_batches``, whose primary key rejects duplicate parts. All
    database errors propagate.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        table: str,
        rows_per_transaction: int = ROWS_PER_TRANSACTION,
    ):
        if not _TABLE_NAME.fullmatch(table):
            raise ValueError(f"not a plain table name: {table!r}")
        self._spark = configure(spark)
        self._rows_per_transaction = rows_per_transaction
        self._database = database
        self._table = table
        self._ledger = f"{table}_batches"

    def prepare(self, schema_df: DataFrame) -> None:
        """Create the commit log and the target table (with the schema of ``schema_df``) if they do not exist."""
        self._database.append(schema_df.limit(0), self._table)
        with self._database.transaction(self._spark) as statement:
            if not _table_exists(statement.getConnection(), self._ledger):
                statement.execute(
                    f"CREATE TABLE {self._ledger} (stream_id VARCHAR(36) NOT NULL, batch_id BIGINT NOT NULL, "
                    "part_no INTEGER NOT NULL, row_count BIGINT NOT NULL, PRIMARY KEY (stream_id, batch_id, part_no))"
                )

    def append(self, batch_df: DataFrame, stream_id: uuid.UUID, batch_id: int) -> None:
        """Append the parts of a batch that are not yet in the commit log."""
        row_count = batch_df.count()
        num_parts = math.ceil(row_count / self._rows_per_transaction)
        if num_parts <= 1:
            return self._append_part(batch_df, row_count, (stream_id, batch_id, 0))
        partitioned_batch = Stored(
            batch_df.withColumn(
                "part_no", pmod(xxhash64(*batch_df.columns), num_parts)
            ),
            ["part_no"],
        )
        for part_no in range(num_parts):
            part_df = partitioned_batch.df.filter(col("part_no") == part_no).drop(
                "part_no"
            )
            self._append_part(part_df, part_df.count(), (stream_id, batch_id, part_no))
        partitioned_batch.release()

    def _append_part(
        self, part_df: DataFrame, row_count: int, commit_key: tuple[uuid.UUID, int, int]
    ) -> None:
        if self._is_recorded(*commit_key):
            return
        min_partitions = min(
            self._database.connections, row_count // _ROWS_PER_STATEMENT
        )
        if part_df.rdd.getNumPartitions() < min_partitions:
            part_df = part_df.repartition(min_partitions, *part_df.columns)
        for attempts_left in reversed(range(_STAGING_ATTEMPTS)):
            try:
                return self._load(part_df, row_count, *commit_key)
            except StagingMismatchError:
                if not attempts_left:
                    raise

    def _is_recorded(self, stream_id: uuid.UUID, batch_id: int, part_no: int) -> bool:
        with self._database.transaction(self._spark) as statement:
            predicate = f"stream_id = '{stream_id}' AND batch_id = {batch_id:d} AND part_no = {part_no:d}"
            return statement.executeQuery(
                f"SELECT 1 FROM {self._ledger} WHERE {predicate}"
            ).next()

    def _load(
        self,
        part_df: DataFrame,
        row_count: int,
        stream_id: uuid.UUID,
        batch_id: int,
        part_no: int,
    ) -> None:
        database = self._database
        staging_table = f"{self._table}_stage_{uuid.uuid4().hex[:12]}"
        timestamp_cols = {
            name: date_format(name, _TIMESTAMP_FORMAT)
            for name, dtype in part_df.dtypes
            if dtype == "timestamp"
        }
        quoted_cols = {
            name: database.quoted(self._spark, name) for name in part_df.columns
        }
        select_exprs = (
            database.timestamp_from(column) if name in timestamp_cols else column
            for name, column in quoted_cols.items()
        )
        insert_sql = f"INSERT INTO {self._table} ({', '.join(quoted_cols.values())}) SELECT {', '.join(select_exprs)} FROM {staging_table}"
        commit_log_sql = f"INSERT INTO {self._ledger} VALUES ('{stream_id}', {batch_id:d}, {part_no:d}, {row_count:d})"
        try:
            database.append(part_df.withColumns(timestamp_cols), staging_table)
            with database.transaction(self._spark) as statement:
                statement.execute(commit_log_sql)
                if (
                    inserted_count := statement.executeLargeUpdate(insert_sql)
                ) != row_count:
                    raise StagingMismatchError(
                        f"a part of batch {batch_id} has {row_count} rows, but {inserted_count} were staged"
                    )
        finally:
            with database.transaction(self._spark) as statement:
                if _table_exists(statement.getConnection(), staging_table):
                    statement.execute(f"DROP TABLE {staging_table}")


def _table_exists(connection: Any, table: str) -> bool:
    metadata = connection.getMetaData()
    if metadata.storesUpperCaseIdentifiers():
        table = table.upper()
    elif metadata.storesLowerCaseIdentifiers():
        table = table.lower()
    schema, _, name = table.rpartition(".")
    with closing(
        metadata.getTables(
            connection.getCatalog(), schema or connection.getSchema(), name, None
        )
    ) as result_set:
        return result_set.next()
