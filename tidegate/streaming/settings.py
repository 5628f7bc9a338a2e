"""Validate that a resumed job's settings are compatible with its stored state."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import SparkSession

from tidegate.files import FileSystemClient
from tidegate.functions.durations import Duration, to_micros


class ChangedSettingError(ValueError):
    """Raised when a job's settings differ from those of an earlier run on the same output."""


def pin_durations(spark: SparkSession, output_dir: str, **durations: Duration) -> None:
    """Record a job's window sizes and delays on its first run, and raise if a later run changes them."""
    settings = {
        name: str(timedelta(microseconds=to_micros(duration)))
        for name, duration in durations.items()
    }
    _pin_settings(spark, f"{output_dir}/_settings.json", settings)


def pin_checkpoint(spark: SparkSession, folder: str, checkpoint_id: uuid.UUID) -> None:
    """Record the checkpoint ID for the tables in ``folder``, and raise if it has changed.

    A new checkpoint resets batch IDs, so the tables would mistake new batches for replays.
    """
    _pin_settings(
        spark, f"{folder}/_checkpoint.json", {"checkpoint id": str(checkpoint_id)}
    )


def _pin_settings(spark: SparkSession, path: str, settings: Mapping[str, str]) -> None:
    fs = FileSystemClient(spark, path)
    if not fs.exists(path):
        temp_path = f"{path}.{uuid.uuid4().hex}"
        fs.write_text(temp_path, json.dumps(settings))
        fs.rename(temp_path, path)
        return
    pinned = json.loads(fs.read_text(path))
    for name, value in settings.items():
        if pinned.get(name) != value:
            raise ChangedSettingError(
                f"{name} is {value}, but {path} records {pinned.get(name)}; restore it or choose a new output folder"
            )
