"""Text sinks that write each row as a tuple on one line of UTF-8 text."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.text import format_tuple_line
from tidegate.sinks.tables import SnapshotTable, Table


class TextLog(Table):
    """An append-only text table. Rows are formatted as ``(a,b,c)`` and read back as ``line_text``.

    Up to ``echo`` lines of each write are also printed to the console for monitoring.
    """

    file_format = "text"
    read_options = {"lineSep": "\n"}

    def __init__(self, spark: SparkSession, path: str, *, echo: int = 0):
        super().__init__(spark, path)
        self._echo = echo

    def write(self, df: DataFrame, **metadata: Any) -> None:
        super().write(
            df.select(format_tuple_line(*df.columns).alias("line_text")), **metadata
        )
        if self._echo:
            for (line,) in self.added_by(self.latest).take(self._echo):
                print(line, flush=True)


class TextExport(TextLog, SnapshotTable):
    """A text table that is fully overwritten by each write."""
