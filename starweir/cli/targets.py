"""Commands that list a target's data directories."""

from __future__ import annotations

import json
from argparse import Namespace

from pyspark.sql import SparkSession

from starweir.cli.arguments import CommandGroup
from starweir.sources.store import TableStore

commands = CommandGroup()


@commands.add("target")
def list_tables(spark: SparkSession, args: Namespace) -> None:
    """Print the current Parquet directories of each table or saved result, oldest first."""
    snapshot = TableStore(spark, args.target).snapshot()
    print(
        json.dumps(
            {name: snapshot.paths(name) for name in sorted(snapshot.folders)}, indent=2
        )
    )


@commands.add("target")
def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the directories that a target no longer references. They are never deleted automatically."""
    for path in TableStore(spark, args.target).superseded_folders():
        print(path)
