"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame

from tidegate.jobs import (
    carts,
    event_counts,
    fares,
    ingestion,
    late_data,
    loads,
    models,
    profiles,
    summaries,
    tokens,
    wall_clock,
)
from tidegate.operators.ingest import ERROR_POLICIES
from tidegate.plans.skew import JOIN_TYPES
from tidegate.queries import reports
from tidegate.session import build_session
from tidegate.sinks.jdbc import Database, get_connection_properties
from tidegate.streaming.runs import TERMINATION_MODES, Run

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    event_counts.count_user_activity,
    event_counts.count_names,
    event_counts.count_names_cumulatively,
    event_counts.count_all_events,
    event_counts.count_distinct_deliveries,
    event_counts.count_category_behaviors,
    event_counts.count_users_today,
    event_counts.count_user_activity_periodically,
    event_counts.count_names_periodically,
    late_data.route_late_events,
    late_data.count_events_guarded,
    late_data.reconcile_user_activity,
    tokens.total_tokens,
    tokens.count_tokens,
    profiles.cogroup_users,
    profiles.join_in_windows,
    profiles.join_nearby,
    profiles.keep_profile_history,
    carts.alert_abandoned_carts,
    wall_clock.total_tokens_live,
    wall_clock.cogroup_users_live,
    wall_clock.run_on_wall_clock,
    fares.append_fares,
    fares.copy_fares,
    fares.upsert_fares,
    fares.keep_ridership,
    fares.validate_fares,
    fares.settle_fares,
    loads.backfill_user_activity,
    loads.load_user_activity,
    ingestion.load_feed,
    ingestion.repair_quarantined_actions,
    ingestion.quarantine_feeds,
    ingestion.load_feeds_strictly,
    ingestion.archive_topic,
    ingestion.collect_lines,
    ingestion.export_events,
    summaries.roll_up_events,
    summaries.estimate_active_users,
    models.train_model,
    models.apply_model,
    models.segment_users,
    reports.write_report,
)

_SOURCE_HELP = "a Parquet file or folder; for a stream also text:FOLDER, socket://HOST:PORT or kafka://SERVERS/TOPIC"
_OPTION_HELP = {
    "source": _SOURCE_HELP,
    "tokens": _SOURCE_HELP,
    "behaviors": _SOURCE_HELP,
    "infos": _SOURCE_HELP,
    "folder": "the folder in which text files land",
    "data_dir": "the folder that holds the stored feeds as NAME.parquet",
    "output": "the job's own folder, for its results and its state",
    "size": "the length of a window",
    "delay": "how far the watermark trails the greatest event time",
    "lateness": "how long a window that has fired still takes corrections",
    "clock_slack": "how long a window waits for a reader's clock that steps back",
    "on_error": "what to do about a bad record",
    "tolerance": "how far a record may be dated after its arrival and still move the watermark",
    "how": "the kind of join",
    "within": "how far apart in time two lines may be and still match",
    "wait": "how long a cart waits for its purchase",
    "check_every": "how often waiting carts are decided",
    "token_size": "the length of a window of tokens",
    "cogroup_size": "the length of a window of actions and profile lines",
    "trigger_every": "the time between batches",
    "files_per_batch": "the most files in one batch",
    "table": "the database table to append to",
    "load": "a name for this copy, under which a rerun adds only what is missing",
    "first_date": "the first date to take, as YYYY-MM-DD",
    "last_date": "the last date to take, as YYYY-MM-DD",
    "feed": "the kind of feed that the source holds",
    "minutes": "window lengths in minutes, each a multiple of the one before",
    "task": "what to predict",
    "clusters": "the number of groups",
    "report": "the report to compute",
}
_PYTHON_ONLY_PARAMS = {"spark", "finished"}
_OPTION_CHOICES = {
    "on_error": ERROR_POLICIES,
    "how": JOIN_TYPES,
    "feed": tuple(ingestion.TYPED_FEEDS),
    "task": tuple(models.TASKS),
    "report": tuple(reports.REPORTS),
}


def build_parser(
    jobs: Sequence[Job], program: str, summary: str
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving help and options from its docstring and signature."""
    parser = argparse.ArgumentParser(prog=program, description=summary)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_options(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print this many rows of the result",
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name, default = parameter.name, parameter.default
    if name in _PYTHON_ONLY_PARAMS:
        return
    if name == "run":
        _add_run_options(parser, default)
        return
    if name == "database":
        credentials_help = "credentials come from the Spark settings spark.tidegate.jdbc.user and .password"
        parser.add_argument(
            "--jdbc-url",
            required=True,
            help=f"the database's address; {credentials_help}",
        )
        return
    option = {"help": _OPTION_HELP.get(name, ""), "choices": _OPTION_CHOICES.get(name)}
    if default is inspect.Parameter.empty:
        option["required"] = True
    elif default is not None:
        option |= {
            "default": default,
            "help": f"{option['help']} (default: %(default)s)".strip(),
        }
    if isinstance(default, tuple):
        option |= {"nargs": "+", "type": type(default[0])}
    elif name.endswith("_date"):
        option["type"] = date.fromisoformat
    elif name == "files_per_batch":
        option["type"] = int
    elif isinstance(default, int | float):
        option["type"] = type(default)
    parser.add_argument(f"--{name.replace('_', '-')}", **option)


def _add_run_options(parser: argparse.ArgumentParser, default: Run) -> None:
    group = parser.add_argument_group("how the stream runs")
    group.add_argument(
        "--until",
        choices=TERMINATION_MODES,
        default=default.until,
        help="end: publish open windows once the source is read; idle: leave them open for the next run; "
        "stopped: keep running (default: %(default)s)",
    )
    group.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files in one batch (default: up to 128 GB)",
    )
    group.add_argument(
        "--trigger-every",
        default=default.trigger_every,
        help="the time between batches of a job that keeps running (default: %(default)s)",
    )
    group.add_argument(
        "--retention",
        help="in processing time, how much typed input to keep, such as '2 days' (default: all)",
    )
    group.add_argument(
        "--max-lag",
        help="with two feeds, how long the slower may hold up the windows (default: without limit)",
    )
    group.add_argument(
        "--echo",
        type=int,
        default=0,
        metavar="LINES",
        help="also show up to this many printed lines of each batch",
    )


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Job] = JOBS,
    program: str = "tidegate",
    summary: str = "Time-windowed analytics on event feeds.",
) -> int:
    """Run the job selected by the command-line arguments and return the exit status."""
    options = vars(build_parser(jobs, program, summary).parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tidegate").setLevel(logging.INFO)
    spark = build_session(f"tidegate {job.__name__}")
    if "until" in options:
        options["run"] = Run(
            **{field.name: options.pop(field.name) for field in fields(Run)}
        )
    if "jdbc_url" in options:
        options["database"] = Database(
            options.pop("jdbc_url"), get_connection_properties(spark)
        )
    try:
        result = job(spark, **options)
    except (ValueError, FileNotFoundError) as error:
        print(f"tidegate: {error}", file=sys.stderr)
        return 1
    if rows_to_show:
        result.show(rows_to_show, truncate=False)
    return 0
