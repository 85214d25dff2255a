"""Streaming volume and failure metrics for each feed over 30-minute tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, when, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampType

from starweir.functions.numbers import zero_if_null
from starweir.ingest.payloads import is_fetch_successful
from starweir.ingest.tables import API_POLLS, POLL_ORDER
from starweir.operators.copies import thin_out_copies
from starweir.sources.store import TableStore
from starweir.sources.tables import Table
from starweir.streaming.landing import LandingZone, start_foreach_batch

WINDOW = "30 minutes"

POLL_HEALTH = Table(
    "poll_health",
    {
        "url": StringType(),
        "window_start": TimestampType(),
        "poll_count": LongType(),
        "failed_polls": LongType(),
        "payload_bytes": LongType(),
        "last_answered_at": TimestampType(),
    },
    key=("url", "window_start"),
    updatable=True,
)


def poll_health(polls_df: DataFrame, max_delay: str | None = None) -> DataFrame:
    """Deduplicate a streaming or batch DataFrame of polls and aggregate it by URL and window.

    By default all late polls are counted, so every poll's ID and timestamp stay in state. A `max_delay`
    such as "1 day" sets a watermark: a stream evicts older windows and drops late polls that belong to them.
    """
    metrics_df = polls_df.select(
        "url",
        *POLL_ORDER,
        is_fetch_successful().alias("answered"),
        zero_if_null(octet_length("payload")).alias("size"),
    ).transform(thin_out_copies)
    if max_delay:
        metrics_df = metrics_df.withWatermark("polled_at", max_delay)
    return (
        metrics_df.dropDuplicates(list(POLL_ORDER))
        .groupBy("url", window("polled_at", WINDOW))
        .agg(
            count("*").alias("poll_count"),
            count_if(~col("answered")).alias("failed_polls"),
            F.sum("size").alias("payload_bytes"),
            F.max(when(col("answered"), col("polled_at"))).alias("last_answered_at"),
        )
        .withColumn("window_start", col("window.start"))
        .select(*POLL_HEALTH.columns)
    )


def start_poll_health(
    landing: LandingZone,
    store: TableStore,
    checkpoint: str,
    every: str | None = "1 minute",
    max_delay: str | None = None,
) -> StreamingQuery:
    """Maintain `poll_health`. Each batch upserts the totals of the windows it affects, so replays are idempotent."""
    health_df = poll_health(landing.stream(store.spark, API_POLLS), max_delay)
    return start_foreach_batch(
        health_df,
        lambda df, _: store.append(POLL_HEALTH, df),
        checkpoint,
        every,
        "update",
    )
