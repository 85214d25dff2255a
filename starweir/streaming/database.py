"""Streaming ingestion of polls into the posts tables of a relational database.

Each micro-batch loads only the polls that arrived since the previous one, in a single transaction. Pass
`every=None` to process the available data once and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starweir.ingest.database import ingest_into_database, overwrite_in_database
from starweir.ingest.tables import LANDED_POLLS, PLAIN_POSTS, POSTS
from starweir.operators.json_records import allow_duplicate_keys
from starweir.operators.layout import repartition_to_cores
from starweir.sources.jdbc import Database
from starweir.sources.tables import Table
from starweir.streaming.landing import LandingZone, start_foreach_batch


def start_database_ingestion(
    landing: LandingZone,
    database: Database,
    checkpoint: str,
    every: str | None = "5 minutes",
    dag_id: str | None = None,
    task_id: str | None = None,
) -> StreamingQuery:
    """Run `ingest_into_database` on each micro-batch of polls.

    A batch that the database rejects is logged as failed and terminates the query; it is retried on
    restart. Replaying a committed batch leaves both the posts and the log unchanged.
    """
    return start_foreach_batch(
        _create_table_and_read_polls(POSTS, landing, database),
        lambda batch_df, _: ingest_into_database(
            repartition_to_cores(batch_df), database, dag_id, task_id
        ),
        checkpoint,
        every,
    )


def start_database_overwrite(
    landing: LandingZone,
    database: Database,
    checkpoint: str,
    every: str | None = "10 minutes",
) -> StreamingQuery:
    """Run `overwrite_in_database` on each micro-batch of polls. A replayed batch rewrites the same values.

    The plain table does not track each post's source poll, so across batches the last write wins.
    """
    return start_foreach_batch(
        _create_table_and_read_polls(PLAIN_POSTS, landing, database),
        lambda batch_df, _: overwrite_in_database(
            repartition_to_cores(batch_df), database
        ),
        checkpoint,
        every,
    )


def _create_table_and_read_polls(
    table: Table, landing: LandingZone, database: Database
) -> DataFrame:
    """Return the poll stream, creating the target table first to fail fast on a bad URL or credentials."""
    database.create(table)
    allow_duplicate_keys(database.spark)
    return landing.stream(database.spark, LANDED_POLLS)
