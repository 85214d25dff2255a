"""Shared CLI arguments and helpers that convert them to job inputs."""

from __future__ import annotations

import json
from argparse import Namespace
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starweir.ingest.audited import FAILED, SUCCESS
from starweir.ingest.poll_series import POLL_INTERVAL
from starweir.ingest.polling import RetryPolicy
from starweir.ingest.tables import POSTS
from starweir.operators.constraints import enforce_constraints
from starweir.plans.analyses import FEED_CHECKS, WAREHOUSE_ANALYSES
from starweir.plans.report_run import REPORTS, read_report
from starweir.sources.http import HttpClient
from starweir.sources.jdbc import Database
from starweir.sources.store import TableStore
from starweir.sources.tables import Table, read_parquet
from starweir.sources.warehouse import (
    Source,
    Warehouse,
    open_database_warehouse,
    open_warehouse,
)

Command = Callable[[SparkSession, Namespace], int | None]


class CommandGroup:
    """A registry of commands. Each is named after its function and uses its docstring as help text."""

    def __init__(self) -> None:
        self._arguments: dict[Command, tuple[str, ...]] = {}

    def __iter__(self) -> Iterator[tuple[Command, tuple[str, ...]]]:
        return iter(self._arguments.items())

    def add(self, *arguments: str) -> Callable[[Command], Command]:
        """Return a decorator that registers a function as a command with the given `ARGUMENTS` keys."""

        def register(command: Command) -> Command:
            self._arguments[command] = arguments
            return command

        return register


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


ARGUMENTS = {
    # Locations
    "source": {
        "help": "folder of an extract or of a published warehouse, or a jdbc: address"
    },
    "target": {"help": "folder of the tables that the job maintains"},
    "name": {"help": "what tells this extract from all others, such as its date"},
    "landing": {"help": "folder in which Parquet files land"},
    "checkpoint": {"help": "shared folder for the stream's progress"},
    "feeds": {"help": "text file with one address per line"},
    "jdbc_url": {"help": "jdbc:postgresql: or jdbc:derby: address"},
    "--jdbc-properties": {
        "help": "JSON file of connection properties, such as user and password"
    },
    "--connections": {
        "type": int,
        "default": Database.connections,
        "help": "parallel database connections",
    },
    "--camel-case": {
        "action": "store_true",
        "help": "SQL names are spelled like FactFinance.DateKey",
    },
    # Results
    "report": {"choices": REPORTS, "metavar": "report", "help": "one of: %(choices)s"},
    "analysis": {
        "choices": WAREHOUSE_ANALYSES,
        "metavar": "analysis",
        "help": "one of: %(choices)s",
    },
    "check": {
        "choices": FEED_CHECKS,
        "metavar": "check",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "one SELECT statement"},
    "--rows": {"type": int, "default": 10, "help": "rows to print"},
    "--save": {
        "metavar": "TARGET",
        "help": "also save the whole result as a table in this folder",
    },
    "--count-distinct": {
        "action": "store_true",
        "help": "also count distinct rows, at the cost of a shuffle",
    },
    # Report and analysis parameters
    "--as-of": {
        "type": date.fromisoformat,
        "help": "date on which ages and stock are taken (default: today)",
    },
    "--start": {
        "type": date.fromisoformat,
        "help": "predict from this date, learn before it (default: today)",
    },
    "--stock-date": {
        "type": date.fromisoformat,
        "help": "date of the stock valuation (default: the latest)",
    },
    "--threshold-pct": {
        "type": float,
        "help": "share of safety stock from which to list (default: 80)",
    },
    "--territory-group": {"help": "limit the territory ranking to one group"},
    "--year": {"type": int, "help": "year of the quota drill-down"},
    "--quarter": {"type": int, "help": "quarter of the quota drill-down"},
    # Ingestion
    "--existing-posts": {"help": "Parquet posts from before the first poll"},
    "--dag-id": {"help": "workflow named in the audit log"},
    "--task-id": {"help": "task named in the audit log"},
    "--timeout": {
        "type": float,
        "default": HttpClient.timeout,
        "help": "seconds per request",
    },
    "--request-tasks": {
        "type": int,
        "help": "tasks that request at the same time (default: one per core)",
    },
    "--retries": {
        "type": int,
        "default": RetryPolicy.retries,
        "help": "further attempts after a failure",
    },
    "--retry-pause": {
        "type": float,
        "default": RetryPolicy.pause.seconds,
        "help": "seconds between attempts",
    },
    "--poller": {
        "type": int,
        "help": "0 to 255: keeps the poll ids of several landing folders apart",
    },
    "--runs": {"type": int, "required": True, "help": "runs of each feed"},
    "--interval": {
        "type": float,
        "default": POLL_INTERVAL.seconds,
        "help": "seconds from one run to the next",
    },
    "--user-id": {"type": int, "help": "only this author"},
    "--status": {"choices": (SUCCESS, FAILED), "help": "only runs with this status"},
    "--since": {
        "type": instant,
        "help": "start of the period, inclusive (UTC unless stated)",
    },
    "--until": {
        "type": instant,
        "help": "end of the period, exclusive (UTC unless stated)",
    },
    "--at": {
        "type": instant,
        "help": "only the versions in force at this instant (UTC unless stated)",
    },
    # Streams
    "--every": {"help": "interval between batches, such as '2 minutes'"},
    "--once": {"action": "store_true", "help": "do what is due now, then stop"},
    "--max-batch-bytes": {
        "type": int,
        "help": "work off a backlog in batches of this size",
    },
    "--max-delay": {
        "help": "ignore polls later than this, such as '1 day', to bound the state"
    },
}

DATABASE_ARGS = ("--jdbc-properties", "--connections")
SOURCE_ARGS = ("source", *DATABASE_ARGS, "--camel-case")
OUTPUT_ARGS = ("--rows", "--save")
ATTRIBUTION_ARGS = ("--dag-id", "--task-id")


def get_provided_options(args: Namespace, options: Iterable[str]) -> dict[str, object]:
    """Return the options that were set, as keyword arguments."""
    names = (option.removeprefix("--").replace("-", "_") for option in options)
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def build_database(spark: SparkSession, url: str, args: Namespace) -> Database:
    """Build a `Database` for a JDBC URL. Properties are read from a file to keep passwords out of `ps`."""
    properties = (
        json.loads(Path(args.jdbc_properties).read_text())
        if args.jdbc_properties
        else {}
    )
    return Database(spark, url, properties, args.connections)


def resolve_source(spark: SparkSession, args: Namespace) -> Source:
    """Resolve the `SOURCE_ARGS` arguments to a JDBC-backed warehouse or a directory path."""
    if args.source.startswith("jdbc:"):
        return open_database_warehouse(
            build_database(spark, args.source, args), camel_case=args.camel_case
        )
    return args.source


def load_source_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open and verify the current version of the source warehouse."""
    return open_warehouse(spark, resolve_source(spark, args), verify=True)


def existing_posts(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """The posts that `--existing-posts` names, once they have passed the constraints."""
    if not args.existing_posts:
        return None
    posts_df = read_parquet(spark, args.existing_posts, POSTS, verify=True)
    enforce_constraints(posts_df, POSTS.key, POSTS.required, args.existing_posts)
    return posts_df


def output_result(result_df: DataFrame, table_name: str, args: Namespace) -> None:
    """Print the first rows of a result. If `--save` is set, first save the full result as `table_name`."""
    if args.save:
        TableStore(result_df.sparkSession, args.save).replace(
            Table.holding(table_name, result_df), result_df
        )
        result_df = read_report(result_df.sparkSession, args.save, table_name)
    result_df.show(args.rows, truncate=False)
