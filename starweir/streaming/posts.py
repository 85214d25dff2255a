"""Continuous polling and ingestion. Pass `every=None` to process the available data once and stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starweir.ingest.audited import ingest_audited
from starweir.ingest.overwrite import ingest_overwrite
from starweir.ingest.polling import RetryPolicy, poll_feeds
from starweir.ingest.tables import API_POLLS, LANDED_POLLS
from starweir.operators.json_records import allow_duplicate_keys
from starweir.operators.layout import repartition_to_cores
from starweir.sources.http import HttpClient
from starweir.sources.store import TableStore
from starweir.streaming.landing import LandingZone, start_foreach_batch


def start_polling(
    feeds: DataFrame,
    landing: str,
    checkpoint: str,
    every: str | None = "5 minutes",
    client: HttpClient | None = None,
    policy: RetryPolicy | None = None,
    poller: int | None = None,
) -> StreamingQuery:
    """Poll the feeds at a fixed interval and write the responses to a landing folder.

    Each micro-batch of a rate source triggers one cycle, so cycles never overlap and missed ones are skipped.
    Poll IDs are independent of the checkpoint, so a poller can safely restart with a new checkpoint.
    """
    rate_df = (
        feeds.sparkSession.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_foreach_batch(
        rate_df,
        lambda *_: poll_feeds(feeds, landing, client, policy, poller),
        checkpoint,
        every,
    )


def start_audited_ingestion(
    landing: LandingZone,
    store: TableStore,
    checkpoint: str,
    every: str | None = "5 minutes",
    dag_id: str | None = None,
    task_id: str | None = None,
) -> StreamingQuery:
    """Run `ingest_audited` on each micro-batch of polls. On replay, polls that are already logged are skipped."""
    allow_duplicate_keys(store.spark)
    return start_foreach_batch(
        landing.stream(store.spark, LANDED_POLLS),
        lambda batch_df, _: ingest_audited(
            repartition_to_cores(batch_df), store, dag_id, task_id
        ),
        checkpoint,
        every,
    )


def start_overwrite_ingestion(
    landing: LandingZone,
    store: TableStore,
    checkpoint: str,
    every: str | None = "10 minutes",
) -> StreamingQuery:
    """Run `ingest_overwrite` on each micro-batch of polls. Late or duplicate polls never overwrite newer content."""
    allow_duplicate_keys(store.spark)
    return start_foreach_batch(
        landing.stream(store.spark, API_POLLS),
        lambda batch_df, _: ingest_overwrite(repartition_to_cores(batch_df), store),
        checkpoint,
        every,
    )
