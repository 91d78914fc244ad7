"""Command-line interface: `refresh` reloads the store, and `run` executes a single job."""

import argparse
import inspect
import logging
import re
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from bannerlake.jobs import JOBS, Job
from bannerlake.plans.refresh import (
    LOADED,
    audit_table,
    export_feeds,
    folder_feeds,
    refresh,
)
from bannerlake.plans.users import Exports
from bannerlake.session import build_session
from bannerlake.sinks.catalog import CatalogStore, SchemaConflictError
from bannerlake.sinks.connection import Connection
from bannerlake.sinks.database import DatabaseStore
from bannerlake.sinks.store import Store
from bannerlake.sources.csv_files import CsvHints
from bannerlake.sources.headers import HeaderError
from bannerlake.tables import SCHEMA, TABLES

log = logging.getLogger(__name__)

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse an integer duration in seconds, minutes, hours or days, such as `90s` or `7d`."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def dated_feeds(text: str) -> Exports:
    """Parse `feed:run_date` pairs, such as `raw_users:2024-06-01,raw_users_next:2024-06-04`."""
    pairs = (entry.split(":") for entry in text.split(","))
    return [(feed, date.fromisoformat(run_date)) for feed, run_date in pairs]


# Job parameters annotated with one of these types are exposed as CLI options.
_OPTION_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: duration,
    Exports: dated_feeds,
}


def _add_store_options(
    parser: argparse.ArgumentParser, required: bool, database: bool = True
) -> None:
    store_group = parser.add_mutually_exclusive_group(required=required)
    store_group.add_argument(
        "--store", metavar="PATH", help="the store is Parquet tables under this folder"
    )
    if database:
        store_group.add_argument(
            "--database",
            action="store_true",
            help="the store is the database at BANNERLAKE_JDBC_URL",
        )
    parser.add_argument(
        "--schema", default=SCHEMA, help="the store's schema (default: %(default)s)"
    )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    _, _, *parameters = inspect.signature(job).parameters.values()
    return [
        parameter for parameter in parameters if parameter.annotation in _OPTION_PARSERS
    ]


def _add_job_options(parser: argparse.ArgumentParser, job: Job, today: date) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument(
        "--input",
        metavar="PATH",
        required="folder" in parameters,
        help="the folder of raw feeds",
    )
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="a new Parquet table for the result, instead of a preview",
    )
    if "store" in parameters or "source" in parameters:
        needs_catalog = (
            "store" in parameters
            and parameters["store"].annotation == CatalogStore | None
        )
        _add_store_options(parser, required=False, database=not needs_catalog)
    for option in _get_job_options(job):
        default = today if option.name == "run_date" else option.default
        flag = f"--{option.name.replace('_', '-')}"
        parser.add_argument(
            flag,
            type=_OPTION_PARSERS[option.annotation],
            default=default,
            help="default: %(default)s",
        )


def _add_refresh_options(parser: argparse.ArgumentParser, today: date) -> None:
    parser.add_argument(
        "--input", metavar="PATH", required=True, help="the folder of raw feeds"
    )
    _add_store_options(parser, required=True)
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=today,
        help="default: today in UTC",
    )
    parser.add_argument(
        "--run-id",
        help="names the run; an interrupted run is resumed by giving its name again",
    )
    parser.add_argument(
        "--export-files",
        action="store_true",
        help="load the folder's export_files, not its feeds",
    )
    parser.add_argument(
        "--one-header",
        action="store_true",
        help="all CSV files of a feed have the same header",
    )
    parser.add_argument(
        "--single-line",
        nargs="+",
        default=(),
        choices=[table.name for table in TABLES],
        metavar="TABLE",
        help="these tables' CSV fields hold no line breaks, so large files can be split among tasks",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for `refresh` and `run`, deriving each job's options from its signature."""
    today = datetime.now(UTC).date()
    parser = argparse.ArgumentParser(
        prog="bannerlake",
        description="Load, check and analyse banner-advertising data.",
    )
    parser.set_defaults(store=None, database=False)
    command_parsers = parser.add_subparsers(required=True)

    subparser = command_parsers.add_parser(
        "refresh", help="reload all six tables; exits with 1 if one is refused"
    )
    subparser.set_defaults(command=_run_refresh)
    _add_refresh_options(subparser, today)

    job_parsers = command_parsers.add_parser(
        "run", help="start one job"
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = job_parsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=_run_job, job=job)
        _add_job_options(subparser, job, today)
    return parser


def _open_store(spark: SparkSession, arguments: argparse.Namespace) -> Store | None:
    if arguments.database:
        return DatabaseStore(spark, Connection.from_environment(), arguments.schema)
    return (
        CatalogStore(spark, arguments.schema, arguments.store)
        if arguments.store
        else None
    )


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> int:
    if arguments.export_files:
        feeds = export_feeds(spark, arguments.input)
    else:
        feeds = folder_feeds(
            spark,
            arguments.input,
            CsvHints(tuple(arguments.single_line), arguments.one_header),
        )
    outcomes = refresh(
        spark,
        feeds,
        arguments.run_date,
        _open_store(spark, arguments),
        arguments.run_id,
    )
    audit_table(spark, outcomes).show(truncate=False)
    return 0 if all(outcome.status == LOADED for outcome in outcomes.values()) else 1


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    job = arguments.job
    store = _open_store(spark, arguments)
    job_kwargs = {
        option.name: getattr(arguments, option.name) for option in _get_job_options(job)
    }
    if "store" in inspect.signature(job).parameters:
        job_kwargs["store"] = store
    result_df = job(spark, arguments.input or store, **job_kwargs)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    if not (arguments.input or arguments.store or arguments.database):
        parser.error("say where the data is, with --input, --store or --database")
    if arguments.database and not Connection.from_environment():
        parser.error("--database needs BANNERLAKE_JDBC_URL")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bannerlake").setLevel(logging.INFO)
    try:
        return arguments.command(
            SparkSession.getActiveSession() or build_session(), arguments
        )
    except (HeaderError, FileNotFoundError, SchemaConflictError) as error:
        log.error("%s", error)
        return 1
