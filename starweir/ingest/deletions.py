"""Soft-delete posts that the feed no longer returns. Rows are flagged, never removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import BooleanType, LongType, TimestampType

from starweir.ingest.payloads import get_nonempty_accepted_polls
from starweir.ingest.tables import POLL_ORDER, POST_KEY, POSTS
from starweir.operators.merge import latest_per_key
from starweir.session import materialize, temporary_folder
from starweir.sources.store import TableStore
from starweir.sources.tables import Table

DELETION_FLAGS = Table(
    "deletion_flags",
    {"id": LongType(), "is_deleted": BooleanType(), "last_seen_at": TimestampType()},
    key=POST_KEY,
)
"""One row per stored or polled post."""


def flag_deleted_posts(
    polls: DataFrame, posts: DataFrame, store: TableStore
) -> DataFrame:
    """Compute each post's deletion flag, overwrite the `deletion_flags` table, and return it.

    A URL's current snapshot is its latest non-empty accepted poll, so a failed or empty poll deletes
    nothing. A polled post is marked deleted if it is missing from every current snapshot, and restored
    otherwise. A post that appears in no poll keeps its stored flag.
    """
    listed_ids = get_nonempty_accepted_polls(polls).select(
        "url", *POLL_ORDER, col("records.id").alias("ids")
    )
    with temporary_folder(store.spark, "listings") as folder:
        return store.replace(
            DELETION_FLAGS,
            _compute_deletion_flags(materialize(listed_ids, f"{folder}/ids"), posts),
        )


def apply_deletion_flags(store: TableStore) -> int:
    """Apply a store's `deletion_flags` to its `posts` table and return the number of posts changed."""
    with store.transaction() as transaction:
        flags = transaction.read(DELETION_FLAGS).select(
            *POST_KEY, col("is_deleted").alias("flag")
        )
        changed_posts = (
            transaction.read(POSTS)
            .join(flags, list(POST_KEY))
            .filter("is_deleted != flag")
        )
        return transaction.append(
            POSTS, changed_posts.withColumn("is_deleted", col("flag"))
        )


def _compute_deletion_flags(listed_ids: DataFrame, posts: DataFrame) -> DataFrame:
    exploded_id = explode("ids").alias("id")
    current_ids = latest_per_key(listed_ids, ["url"], POLL_ORDER).select(
        exploded_id, lit(True).alias("is_listed")
    )
    combined = (
        listed_ids.select(exploded_id, "polled_at")
        .unionByName(current_ids, allowMissingColumns=True)
        .unionByName(posts.select("id", "is_deleted"), allowMissingColumns=True)
    )
    last_seen_at = F.max("polled_at")
    is_deleted = (
        when(F.max("is_listed"), False)
        .when(last_seen_at.isNotNull(), True)
        .otherwise(F.max("is_deleted"))
    )
    return combined.groupBy("id").agg(
        is_deleted.alias("is_deleted"), last_seen_at.alias("last_seen_at")
    )
