"""Command-line interface. Run `python -m starweir COMMAND --help` for details on each job."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starweir.cli import feeds, streams, targets, warehouse
from starweir.cli.arguments import ARGUMENTS
from starweir.operators.constraints import ConstraintViolation
from starweir.session import build_session
from starweir.sources.store import ConcurrentCommit, MissingTable
from starweir.sources.tables import SchemaMismatch

# Exit code for a job that rejected its input or target without making any changes.
EXIT_REJECTED = 2


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(
        prog="starweir", description="Warehouse reports and feed ingestion on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in (
        *warehouse.commands,
        *feeds.commands,
        *streams.commands,
        *targets.commands,
    ):
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starweir").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"starweir {args.command.__name__}"
    )
    try:
        return args.command(spark, args) or 0
    except (
        ConcurrentCommit,
        ConstraintViolation,
        MissingTable,
        SchemaMismatch,
    ) as error:
        print(f"starweir: {error}", file=sys.stderr)
        return EXIT_REJECTED
