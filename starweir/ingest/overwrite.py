"""Overwrite ingestion: upsert every fetched record into the posts table.

Each post stores its latest record in poll order and the time it was first fetched. A narrow table tracks
each post's latest poll, so the result is unaffected by late polls, duplicate polls or batch boundaries.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from starweir.functions.dates import to_utc_timestamp_ntz
from starweir.ingest.batch import decoded_batch
from starweir.ingest.tables import (
    FETCHED_POSTS,
    LAST_FETCHES,
    PLAIN_POSTS,
    POLL_ORDER,
    POST_COLUMNS,
    POST_CONTENT_COLUMNS,
    POST_KEY,
    REJECTED_POLLS,
)
from starweir.operators.merge import latest_per_key
from starweir.sources.store import TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OverwriteSummary:
    """Row counts written by one `ingest_overwrite` call. Both are 0 when it only replays ingested polls."""

    posts_written: int
    rejected_polls: int


def create_fetched_posts(
    store: TableStore, existing_posts: DataFrame | None = None
) -> None:
    """Create the posts table if missing, seeded from `existing_posts` with `ingested_at` as `fetched_at`."""
    with store.transaction() as transaction:
        if transaction.create(FETCHED_POSTS) and existing_posts is not None:
            fetched_at = to_utc_timestamp_ntz("ingested_at").alias("fetched_at")
            transaction.append(
                FETCHED_POSTS, existing_posts.select(*POST_COLUMNS, fetched_at)
            )


def read_fetched_posts(store: TableStore) -> DataFrame:
    """Read the posts without the internal metadata columns."""
    return store.read(FETCHED_POSTS).select(*PLAIN_POSTS.columns)


def ingest_overwrite(polls: DataFrame, store: TableStore) -> OverwriteSummary:
    """Ingest polls in a single commit. An invalid poll writes no posts and is recorded in `rejected_polls`."""
    with store.transaction() as transaction, decoded_batch(
        polls, unique_ids=False
    ) as batch:
        for table in (FETCHED_POSTS, LAST_FETCHES, REJECTED_POLLS):
            transaction.create(table)
        stored, fetches = (
            transaction.read(table, batch.affected)
            for table in (FETCHED_POSTS, LAST_FETCHES)
        )
        upserts = build_post_upserts(stored, fetches, batch.records)
        written, _ = transaction.append_all(
            (FETCHED_POSTS, upserts), (LAST_FETCHES, batch.newer_sightings(fetches))
        )
        rejected = _get_new_rejected_polls(
            batch.polls, transaction.read(REJECTED_POLLS)
        )
        summary = OverwriteSummary(
            written,
            transaction.append(REJECTED_POLLS, rejected) if batch.rejected_rows else 0,
        )
    if summary.rejected_polls:
        log.warning(
            "Rejected %d polls; see rejected_polls in %s",
            summary.rejected_polls,
            store.root.path,
        )
    return summary


def build_post_upserts(
    stored: DataFrame, fetches: DataFrame, records: DataFrame
) -> DataFrame:
    """Build upsert rows for posts that are new, changed in a later poll, or have an earlier first fetch time."""
    content_cols = ("user_id", *POST_CONTENT_COLUMNS)
    value_cols = (*content_cols, *POLL_ORDER, "fetched_at")
    latest = latest_per_key(
        records,
        POST_KEY,
        [*POLL_ORDER, "pos"],
        fetched_at=to_utc_timestamp_ntz(F.min("polled_at")),
    )
    joined = (
        latest.select(*POST_KEY, struct(*value_cols).alias("new"))
        .join(
            stored.select(*POST_KEY, "imported", struct(*value_cols).alias("old")),
            list(POST_KEY),
            "left",
        )
        .join(fetches, list(POST_KEY), "left")
    )
    new, old = col("new"), col("old")
    imported = coalesce("imported", lit(False))

    def select_fields(row: Column, names: Sequence[str]) -> Column:
        return struct(*(row[name].alias(name) for name in names))

    # Nulls sort first within a struct, so any poll is later than an imported or a missing row.
    is_later = select_fields(new, POLL_ORDER) > greatest(
        select_fields(old, POLL_ORDER), struct(*POLL_ORDER)
    )
    should_overwrite = is_later & (
        select_fields(new, content_cols) != select_fields(old, content_cols)
    )
    fetched_at = when(imported, old["fetched_at"]).otherwise(
        least(old["fetched_at"], new["fetched_at"])
    )
    merged = (
        when(should_overwrite, new).otherwise(old).withField("fetched_at", fetched_at)
    )
    return (
        joined.filter(should_overwrite | (fetched_at < old["fetched_at"]))
        .select(*POST_KEY, merged.alias("merged"), imported.alias("imported"))
        .select(*POST_KEY, "merged.*", "imported")
    )


def _get_new_rejected_polls(
    validated: DataFrame, stored_rejections: DataFrame
) -> DataFrame:
    rejected = validated.filter(col("failed_stage").isNotNull()).select(
        *REJECTED_POLLS.columns
    )
    recent_rejections = stored_rejections.filter(
        col("polled_at") >= rejected.agg(F.min("polled_at")).scalar()
    )
    return rejected.join(recent_rejections, "poll_id", "left_anti").distinct()
