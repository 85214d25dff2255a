"""Commands that ingest and validate landed polls and inspect the target tables."""

from __future__ import annotations

import json
from argparse import Namespace
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from starweir.cli.arguments import (
    ATTRIBUTION_ARGS,
    DATABASE_ARGS,
    OUTPUT_ARGS,
    CommandGroup,
    build_database,
    existing_posts,
    output_result,
)
from starweir.functions.dates import in_period
from starweir.ingest import audited, deletions, history, inspection, overwrite
from starweir.ingest.database import ingest_into_database, overwrite_in_database
from starweir.ingest.polling import read_landed
from starweir.ingest.quarantine import quarantine_records
from starweir.ingest.tables import INGESTION_LOGS, POSTS_LAST_SEEN, POSTS
from starweir.operators.layout import repartition_to_cores
from starweir.plans.analyses import FEED_CHECKS
from starweir.sources.store import TableStore

PERIOD_ARGS = ("--since", "--until")

commands = CommandGroup()


@commands.add("target", "--existing-posts")
def create_tables(spark: SparkSession, args: Namespace) -> None:
    """Create the posts table and the audit log if they do not exist."""
    audited.create_tables(TableStore(spark, args.target), existing_posts(spark, args))


@commands.add("landing", "target")
def first_load(spark: SparkSession, args: Namespace) -> None:
    """Run the initial load of a new target using each post's earliest landed record."""
    print(
        json.dumps(
            {
                "posts": audited.first_load(
                    _load_polls(spark, args), TableStore(spark, args.target)
                )
            }
        )
    )


@commands.add("landing", "target", "--existing-posts", "--until", *ATTRIBUTION_ARGS)
def ingest(spark: SparkSession, args: Namespace) -> int:
    """Ingest landed polls with change detection and log each poll. Exits with 1 if a poll was rejected."""
    create_tables(spark, args)
    store = TableStore(spark, args.target)
    landed_df = read_landed(spark, args.landing).filter(
        in_period("polled_at", None, args.until)
    )
    polls_df = repartition_to_cores(audited.from_first_unlogged(landed_df, store))
    return _report_run(
        audited.ingest_audited(polls_df, store, args.dag_id, args.task_id)
    )


@commands.add("landing", "target", "--existing-posts", *PERIOD_ARGS)
def ingest_overwrite(spark: SparkSession, args: Namespace) -> int:
    """Ingest landed polls, overwriting each post with its latest record. Exits with 1 if a poll was rejected."""
    store = TableStore(spark, args.target)
    overwrite.create_fetched_posts(store, existing_posts(spark, args))
    summary = overwrite.ingest_overwrite(_load_polls_in_period(spark, args), store)
    print(json.dumps(asdict(summary)))
    return int(summary.rejected_polls > 0)


@commands.add("landing", "jdbc_url", *DATABASE_ARGS, *PERIOD_ARGS, *ATTRIBUTION_ARGS)
def ingest_database(spark: SparkSession, args: Namespace) -> int:
    """Upsert changed posts into a database and log each poll there. Exits with 1 if a poll was rejected."""
    database = build_database(spark, args.jdbc_url, args)
    return _report_run(
        ingest_into_database(
            _load_polls_in_period(spark, args), database, args.dag_id, args.task_id
        )
    )


@commands.add("landing", "jdbc_url", *DATABASE_ARGS, *PERIOD_ARGS)
def overwrite_database(spark: SparkSession, args: Namespace) -> None:
    """Overwrite posts in a database's unaudited posts table with their latest landed records."""
    counts = overwrite_in_database(
        _load_polls_in_period(spark, args), build_database(spark, args.jdbc_url, args)
    )
    print(json.dumps(counts._asdict()))


@commands.add("landing", "target", *PERIOD_ARGS)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine landed records that fail the feed's validation rules."""
    invalid_count = quarantine_records(
        _load_polls_in_period(spark, args), TableStore(spark, args.target)
    )
    print(json.dumps({"offending_records": invalid_count}))


@commands.add("landing", "target")
def flag_deleted(spark: SparkSession, args: Namespace) -> None:
    """Soft-delete posts that the feed no longer returns, and restore those that reappear."""
    store = TableStore(spark, args.target)
    deletions.flag_deleted_posts(_load_polls(spark, args), store.read(POSTS), store)
    print(json.dumps({"posts_changed": deletions.apply_deletion_flags(store)}))


@commands.add("target")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the posts, last-seen and audit log tables into one plain Parquet directory each, sorted by id."""
    store = TableStore(spark, args.target)
    for table in (POSTS, INGESTION_LOGS):
        store.compact(table)
    if POSTS_LAST_SEEN in store.snapshot():
        store.compact(POSTS_LAST_SEEN)


@commands.add("check", "landing", *PERIOD_ARGS, *OUTPUT_ARGS)
def check_feeds(spark: SparkSession, args: Namespace) -> None:
    """Run a check on landed polls without ingesting them."""
    output_result(
        FEED_CHECKS[args.check](_load_polls_in_period(spark, args)), args.check, args
    )


@commands.add("landing", "target", *OUTPUT_ARGS)
def preview_merge(spark: SparkSession, args: Namespace) -> None:
    """Dry-run a merge of the latest landed records and show the effect on each post."""
    preview_df = history.preview_merge(
        _load_polls(spark, args), TableStore(spark, args.target).read(POSTS)
    )
    output_result(preview_df, "preview_post_merge", args)


@commands.add("landing", "--existing-posts", "--at", *OUTPUT_ARGS)
def post_history(spark: SparkSession, args: Namespace) -> None:
    """Reconstruct the version history of each post."""
    posts_df = (
        existing_posts(spark, args) if args.existing_posts else POSTS.empty(spark)
    )
    history_df = history.build_change_history(
        read_landed(spark, args.landing), posts_df
    )
    output_result(
        history.get_posts_as_of(history_df, args.at) if args.at else history_df,
        "post_change_history",
        args,
    )


@commands.add("target", "--rows", "--user-id", *PERIOD_ARGS)
def show_posts(spark: SparkSession, args: Namespace) -> None:
    """Print the row count and first rows of the posts table."""
    posts_df = TableStore(spark, args.target).read(POSTS)
    inspection.preview_posts(
        posts_df, args.rows, args.user_id, args.since, args.until
    ).show(args.rows)


@commands.add("target", *PERIOD_ARGS, *OUTPUT_ARGS)
def show_authors(spark: SparkSession, args: Namespace) -> None:
    """Count the posts ingested in a period, grouped by author."""
    posts_df = TableStore(spark, args.target).read(POSTS)
    output_result(
        inspection.summarize_author_activity(posts_df, args.since, args.until),
        "posts_by_author",
        args,
    )


@commands.add("target", "--rows", "--status", *PERIOD_ARGS)
def show_runs(spark: SparkSession, args: Namespace) -> None:
    """Print the latest rows of the audit log."""
    logs_df = TableStore(spark, args.target).read(INGESTION_LOGS)
    inspection.get_latest_runs(
        logs_df, args.rows, args.status, args.since, args.until
    ).show(args.rows, False)


def _load_polls(spark: SparkSession, args: Namespace) -> DataFrame:
    return repartition_to_cores(read_landed(spark, args.landing))


def _load_polls_in_period(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the polls in the requested period. Predicate pushdown skips the payloads of batches outside it."""
    return repartition_to_cores(
        read_landed(spark, args.landing).filter(
            in_period("polled_at", args.since, args.until)
        )
    )


def _report_run(summary: audited.RunSummary) -> int:
    print(json.dumps({"status": summary.status, **asdict(summary)}))
    return int(summary.status != audited.SUCCESS)
