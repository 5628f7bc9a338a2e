"""The raw feeds and their declared schemas.

A stored feed is a Parquet file or directory. ``seq`` is the order in which the rows were ingested, and
``arrival_time`` is the ingestion timestamp, which serves as processing time.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegate.files import FileSystemClient
from tidegate.session import configure
from tidegate.sources.kafka import read_topic_stream
from tidegate.sources.text import read_socket_stream, read_text_folder_stream

Source = str | DataFrame

# Parquet splits only at row group boundaries, so a file with less than roughly this much per core leaves cores idle.
_BYTES_PER_BUSY_CORE = 1024 * 1024
_BYTES_PER_PARSE_TASK = 256 * 1024

# Limits how much data a stream has to reprocess after a failure.
_BYTES_PER_BATCH = 128 * 1024**3


@dataclass(frozen=True)
class Feed:
    """A raw input definition. ``costly`` marks feeds whose rows are more expensive to parse than to shuffle."""

    name: str
    schema: str
    costly: bool = False

    def path(self, data_dir: str) -> str:
        """Return the feed's Parquet path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, source: Source, spread: bool = True
    ) -> DataFrame:
        """Read the stored feed at ``source`` in batch mode. A DataFrame is returned unchanged.

        A small file is repartitioned to parallelize parsing. Disable ``spread`` if the rows are cheap to process.
        """
        configure(spark)
        if isinstance(source, DataFrame):
            return source
        df = spark.read.schema(self.schema).parquet(source)
        return self._spread(df, source) if spread else df

    def read_stream(
        self,
        spark: SparkSession,
        source: Source,
        files_per_batch: int | None = None,
        spread: bool = True,
    ) -> DataFrame:
        """Read the feed as a stream, starting from the beginning. See :meth:`read` for ``spread``.

        ``source`` is a Parquet file or landing directory, ``text:<directory>``, ``socket://<host>:<port>``,
        ``kafka://<servers>/<topic>``, or a streaming DataFrame, which is returned unchanged.
        """
        configure(spark)
        if isinstance(source, DataFrame):
            return source
        uri = urlsplit(source)
        if uri.scheme == "kafka":
            return read_topic_stream(spark, uri.netloc, uri.path.lstrip("/"))
        if uri.scheme == "socket":
            return read_socket_stream(spark, uri.hostname, uri.port)
        if uri.scheme == "text":
            return read_text_folder_stream(
                spark, source.removeprefix("text:"), files_per_batch
            )
        opts = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
        )
        stream = (
            spark.readStream.schema(self.schema)
            .options(**opts)
            .parquet(_to_stream_path(spark, source))
        )
        return self._spread(stream, source) if spread else stream

    def check_columns(self, df: DataFrame) -> None:
        """Raise ``ValueError`` unless the column names and types of ``df`` exactly match the declared schema."""
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} should be {expected_types.get(name, 'absent')} but is {actual_types.get(name, 'absent')}"
            for name in expected_types | actual_types
            if expected_types.get(name) != actual_types.get(name)
        ]
        if mismatches:
            raise ValueError(f"not a {self.name} table: {'; '.join(mismatches)}")

    def _spread(self, df: DataFrame, path: str) -> DataFrame:
        """Repartition a ``costly`` feed that has too few input splits to use all cores. Large feeds are unchanged."""
        if not self.costly:
            return df
        fs = FileSystemClient(df.sparkSession, path)
        size = fs.size(path) if fs.is_file(path) else 0
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(num_cores, size // _BYTES_PER_PARSE_TASK)
        return (
            df.repartition(num_tasks, "seq")
            if num_tasks > 1 and size < num_cores * _BYTES_PER_BUSY_CORE
            else df
        )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to an exact-match glob, since file streams accept only directories and globs."""
    if not FileSystemClient(spark, path).is_file(path):
        return path
    parent_dir, separator, filename = path.rpartition("/")
    return f"{parent_dir}{separator}{{{filename}}}"


_LINES_SCHEMA = "seq bigint, arrival_time timestamp, raw_line string"

BEHAVIOR_TOPIC = Feed(
    "behavior_topic",
    "seq bigint, arrival_time timestamp, topic_partition int, topic_offset bigint, record_key string, payload binary",
    costly=True,
)
NAMED_EVENT_LINES = Feed("named_event_lines", _LINES_SCHEMA, costly=True)
TOKEN_LINES = Feed("token_lines", _LINES_SCHEMA, costly=True)
BEHAVIOR_LINES = Feed("behavior_lines", _LINES_SCHEMA)
USER_INFO_LINES = Feed("user_info_lines", _LINES_SCHEMA)

# The 16 columns of the fare-card table, in table order.
PAY_CARD_FEED = Feed(
    "pay_card_feed",
    "id string, line_name string, bus_no string, card_no string, card_kind string, "
    "discount_amount decimal(12,2), txn_amount decimal(12,2), txn_price decimal(12,2), "
    "txn_date timestamp, txn_type string, txn_kind string, run_date date, "
    "create_time timestamp, modify_time timestamp, org_name string, parent_org_name string",
)
