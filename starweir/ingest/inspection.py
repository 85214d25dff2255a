"""Inspection queries for the posts table and the audit log. `since` is inclusive and `until` is exclusive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from starweir.functions.dates import in_period
from starweir.ingest.tables import POSTS
from starweir.sources.tables import read_table


def preview_posts(
    posts: DataFrame,
    n: int = 10,
    user_id: int | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the `n` matching posts with the smallest ids, each with `total_posts`, the count of all matches.

    The ids are ranked first, so text columns are read only from files that may contain those ids.
    """
    filtered = posts.filter(in_period("ingested_at", since, until))
    if user_id is not None:
        filtered = filtered.filter(col("user_id") == user_id)
    max_preview_id = (
        filtered.select("id").orderBy("id").limit(n).agg(F.max("id")).scalar()
    )
    total_posts = filtered.agg(count("*")).scalar()
    preview = filtered.filter(col("id") <= max_preview_id).withColumn(
        "total_posts", total_posts
    )
    return preview.orderBy("id").limit(n)


def summarize_author_activity(
    posts: DataFrame, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Count each author's posts ingested in a period, and how many were later updated or deleted."""
    return (
        posts.filter(in_period("ingested_at", since, until))
        .groupBy("user_id")
        .agg(
            count("*").alias("post_count"),
            count("updated_at").alias("updated_posts"),
            count_if("is_deleted").alias("deleted_posts"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def get_latest_runs(
    logs: DataFrame,
    n: int = 5,
    status: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the latest `n` audit log rows that match the filters, newest first."""
    filtered = logs.filter(in_period("run_at", since, until))
    if status is not None:
        filtered = filtered.filter(col("status") == status)
    return (
        filtered.select(
            "id",
            "run_at",
            "status",
            "records_fetched",
            "records_inserted",
            "records_updated",
        )
        .orderBy(desc("run_at"), desc("id"))
        .limit(n)
    )


def inspect_posts(
    spark: SparkSession,
    folder: str,
    user_id: int | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the first ten matching rows of an extract's posts table, with the count of all matches."""
    return preview_posts(
        read_table(spark, folder, POSTS), user_id=user_id, since=since, until=until
    )
