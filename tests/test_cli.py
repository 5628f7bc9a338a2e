from __future__ import annotations

import pytest

from tests.landing import read_output_lines
from tidegate.cli import JOBS, main
from tidegate.sources.feeds import NAMED_EVENT_LINES, TOKEN_LINES


@pytest.mark.parametrize(
    "command", ["", *(job.__name__.replace("_", "-") for job in JOBS)]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command.split(), "--help"])
    assert f"usage: tidegate {command}" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, awkward_dir, tmp_path):
    path_args = [
        "--source",
        NAMED_EVENT_LINES.path(awkward_dir),
        "--output",
        str(tmp_path),
    ]
    assert (
        main(
            [
                "count-all-events",
                *path_args,
                "--size",
                "1 day",
                "--delay",
                "1 minute",
                "--until",
                "idle",
            ]
        )
        == 0
    )
    assert read_output_lines(tmp_path)[-1].startswith(
        "(2024-02-29 00:00:00,2024-03-01 00:00:00,"
    )


def test_echo_prints_requested_number_of_output_lines(
    spark, awkward_dir, tmp_path, capsys
):
    path_args = ["--source", TOKEN_LINES.path(awkward_dir), "--output", str(tmp_path)]
    assert main(["total-tokens", *path_args, "--echo", "2"]) == 0
    stdout_lines = capsys.readouterr().out.splitlines()
    assert len(stdout_lines) == 2 and set(stdout_lines) < set(
        read_output_lines(tmp_path)
    )


def test_write_report_saves_and_prints_report(spark, awkward_dir, tmp_path, capsys):
    path_args = ["--data-dir", awkward_dir, "--output", str(tmp_path)]
    assert (
        main(["write-report", "--report", "topic_offsets", *path_args, "--show", "3"])
        == 0
    )
    assert "missing_offsets" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "topic_offsets")).count() == 3


def test_bad_record_prints_error_and_returns_nonzero_exit_code(
    spark, awkward_dir, tmp_path, capsys
):
    path_args = [
        "--source",
        NAMED_EVENT_LINES.path(awkward_dir),
        "--output",
        str(tmp_path),
    ]
    assert (
        main(
            [
                "load-feed",
                "--feed",
                NAMED_EVENT_LINES.name,
                *path_args,
                "--on-error",
                "fail",
            ]
        )
        == 1
    )
    assert "bad record at seq" in capsys.readouterr().err
