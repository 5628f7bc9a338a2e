"""Fault injection helpers that crash a job after each commit to verify that it recovers on restart."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame

from tidegate.sinks.tables import Table


class SimulatedCrash(Exception):
    pass


@contextmanager
def killed_after_every_commit() -> Iterator[None]:
    original_commit = Table.commit

    def commit_and_crash(*args: object) -> None:
        original_commit(*args)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Table, "commit", commit_and_crash)
        yield


def restart_until_done(job: Callable[[], DataFrame]) -> DataFrame:
    for _ in range(30):
        try:
            return job()
        except SimulatedCrash:
            continue
    raise AssertionError("the job makes no progress")
