"""Simulate incremental ingestion by writing a feed to a landing directory in small batches."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.awkward_feeds import LINES, as_table
from tests.comparing import at


class LandingZone:
    """Landing directory with one Parquet file per batch and strictly increasing modification times."""

    def __init__(self, folder: Path):
        folder.mkdir(parents=True)
        self.path = str(folder)
        self._files = 0
        self._lines = 0

    def deliver(self, table: pa.Table) -> None:
        self._files += 1
        temp_path = f"{self.path}/.incomplete"
        pq.write_table(table, temp_path)
        os.utime(temp_path, (1_700_000_000 + self._files,) * 2)
        os.rename(temp_path, f"{self.path}/{self._files}.parquet")

    def deliver_lines(self, *lines: tuple[str, str]) -> None:
        """Write (arrival time, line) pairs as one batch, continuing the sequence numbers from earlier calls."""
        records = [
            (self._lines + offset, at(arrival), line)
            for offset, (arrival, line) in enumerate(lines, 1)
        ]
        self._lines += len(lines)
        self.deliver(as_table(records, LINES))


def split_feed(path: str, num_batches: int) -> list[pa.Table]:
    """Split a Parquet feed into consecutive batches, ordered by ``seq`` if that column exists."""
    table = pq.read_table(path)
    table = table.sort_by("seq") if "seq" in table.column_names else table
    batch_size = -(-table.num_rows // num_batches)
    return [table.slice(i * batch_size, batch_size) for i in range(num_batches)]


def read_output_lines(folder: Path) -> list[str]:
    """Return the sorted lines of all non-hidden text files, as an external consumer would see them."""
    files = (
        file
        for file in folder.rglob("*.txt")
        if _is_visible(file.relative_to(folder).parts)
    )
    return sorted(
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    )


def _is_visible(path_parts: Sequence[str]) -> bool:
    return not any(part.startswith(("_", ".")) for part in path_parts)
