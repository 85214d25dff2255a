"""Streaming commands that run until stopped or, with `--once`, until all pending work is processed."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from starweir.cli.arguments import (
    ATTRIBUTION_ARGS,
    DATABASE_ARGS,
    OUTPUT_ARGS,
    SOURCE_ARGS,
    CommandGroup,
    build_database,
    existing_posts,
    get_provided_options,
    resolve_source,
    output_result,
    load_source_warehouse,
)
from starweir.ingest import audited, overwrite
from starweir.ingest.poll_series import run_poll_series, summarize_runs
from starweir.ingest.polling import RetryPolicy
from starweir.sources.http import HttpClient
from starweir.sources.store import TableStore
from starweir.streaming import poll_health, posts, sales_summary, stock_alerts
from starweir.streaming.database import (
    start_database_ingestion,
    start_database_overwrite,
)
from starweir.streaming.landing import LandingZone

TRIGGER_ARGS = ("checkpoint", "--every", "--once")
POLLING_ARGS = (
    "feeds",
    "landing",
    "--timeout",
    "--request-tasks",
    "--retries",
    "--retry-pause",
    "--poller",
)
STREAM_ARGS = ("target", *TRIGGER_ARGS, "--max-batch-bytes")
DATABASE_STREAM_ARGS = ("jdbc_url", *TRIGGER_ARGS, "--max-batch-bytes", *DATABASE_ARGS)

commands = CommandGroup()


@commands.add(*POLLING_ARGS, *TRIGGER_ARGS)
def poll(spark: SparkSession, args: Namespace) -> None:
    """Poll feed URLs into a landing directory every 5 minutes, retrying failures."""
    query = posts.start_polling(
        _read_feeds(spark, args),
        args.landing,
        args.checkpoint,
        **_build_trigger_options(args),
        **_build_request_options(args),
    )
    query.awaitTermination()


@commands.add(*POLLING_ARGS, "--runs", "--interval", *OUTPUT_ARGS)
def poll_series(spark: SparkSession, args: Namespace) -> None:
    """Poll feed URLs for a fixed number of runs in one job, retrying failures, and show each run's outcome."""
    interval = timedelta(seconds=args.interval)
    attempts_df = run_poll_series(
        _read_feeds(spark, args),
        args.landing,
        args.runs,
        interval,
        **_build_request_options(args),
    )
    output_result(summarize_runs(attempts_df), "poll_runs", args)


@commands.add("landing", *STREAM_ARGS, "--existing-posts", *ATTRIBUTION_ARGS)
def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Run the audited ingestion every 5 minutes as polls land."""
    store = TableStore(spark, args.target)
    audited.create_tables(store, existing_posts(spark, args))
    posts.start_audited_ingestion(
        _build_landing(args),
        store,
        args.checkpoint,
        **_build_trigger_options(args),
        dag_id=args.dag_id,
        task_id=args.task_id,
    ).awaitTermination()


@commands.add("landing", *STREAM_ARGS, "--existing-posts")
def stream_ingest_overwrite(spark: SparkSession, args: Namespace) -> None:
    """Run the overwrite ingestion every 10 minutes as polls land."""
    store = TableStore(spark, args.target)
    overwrite.create_fetched_posts(store, existing_posts(spark, args))
    posts.start_overwrite_ingestion(
        _build_landing(args), store, args.checkpoint, **_build_trigger_options(args)
    ).awaitTermination()


@commands.add("landing", *DATABASE_STREAM_ARGS, *ATTRIBUTION_ARGS)
def stream_ingest_database(spark: SparkSession, args: Namespace) -> None:
    """Upsert changed posts into a database every 5 minutes as polls land, and log each poll there."""
    database = build_database(spark, args.jdbc_url, args)
    start_database_ingestion(
        _build_landing(args),
        database,
        args.checkpoint,
        **_build_trigger_options(args),
        dag_id=args.dag_id,
        task_id=args.task_id,
    ).awaitTermination()


@commands.add("landing", *DATABASE_STREAM_ARGS)
def stream_overwrite_database(spark: SparkSession, args: Namespace) -> None:
    """Overwrite posts in a database's unaudited posts table every 10 minutes as polls land."""
    database = build_database(spark, args.jdbc_url, args)
    start_database_overwrite(
        _build_landing(args), database, args.checkpoint, **_build_trigger_options(args)
    ).awaitTermination()


@commands.add("landing", *STREAM_ARGS, "--max-delay")
def stream_poll_health(spark: SparkSession, args: Namespace) -> None:
    """Aggregate each feed's volume and failures over 30-minute windows as polls land."""
    store = TableStore(spark, args.target)
    poll_health.start_poll_health(
        _build_landing(args),
        store,
        args.checkpoint,
        **_build_trigger_options(args),
        max_delay=args.max_delay,
    ).awaitTermination()


@commands.add("landing", *SOURCE_ARGS, *STREAM_ARGS)
def stream_sales_summary(spark: SparkSession, args: Namespace) -> None:
    """Update monthly sales by territory group as order lines land."""
    store = TableStore(spark, args.target)
    sales_summary.start_sales_summary(
        _build_landing(args),
        load_source_warehouse(spark, args),
        store,
        args.checkpoint,
        **_build_trigger_options(args),
    ).awaitTermination()


@commands.add("landing", *SOURCE_ARGS, *STREAM_ARGS)
def stream_stock_alerts(spark: SparkSession, args: Namespace) -> None:
    """Update the list of products below their safety stock level as stock counts land."""
    store = TableStore(spark, args.target)
    stock_alerts.start_stock_alerts(
        _build_landing(args),
        resolve_source(spark, args),
        store,
        args.checkpoint,
        **_build_trigger_options(args),
    ).awaitTermination()


def _read_feeds(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        spark.read.text(args.feeds).selectExpr("trim(value) AS url").filter("url != ''")
    )


def _build_request_options(args: Namespace) -> dict[str, object]:
    policy = RetryPolicy(args.retries, timedelta(seconds=args.retry_pause))
    return {
        "client": HttpClient(args.timeout, args.request_tasks),
        "policy": policy,
        "poller": args.poller,
    }


def _build_landing(args: Namespace) -> LandingZone:
    return LandingZone(args.landing, args.max_batch_bytes)


def _build_trigger_options(args: Namespace) -> dict[str, object]:
    """Return the `every` keyword argument, or an empty dict to use the stream's default trigger interval."""
    return {"every": None} if args.once else get_provided_options(args, ["--every"])
