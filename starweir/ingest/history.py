"""Post change history and dry-run previews of merges and ingestion runs."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, lit

from starweir.functions.dates import in_period
from starweir.ingest.audited import post_versions, run_log, run_status
from starweir.ingest.inspection import get_latest_runs
from starweir.ingest.payloads import (
    explode_accepted_records,
    get_latest_records,
    read_polls,
    validate_polls,
)
from starweir.ingest.tables import (
    API_POLLS,
    POLL_ORDER,
    POST_COLUMNS,
    POST_CONTENT_COLUMNS,
    POST_KEY,
    POSTS,
)
from starweir.operators.layout import repartition_to_cores
from starweir.operators.merge import merge_counts, narrow_to_batch, upsert_changed
from starweir.operators.timeline import Timeline, cut_candidates, following, ordinal
from starweir.session import materialize_measured, create_scratch_folder
from starweir.sources.tables import read_table


def build_change_history(polls: DataFrame, posts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each post under the audited ingestion, with versions numbered from 1.

    The stored row is the first version. Reverting to earlier content creates a new version. `valid_to` is
    null for the current version.
    """
    # Sample at the poll level so that detecting hot keys parses very few payloads.
    timeline = Timeline.fit(
        explode_accepted_records(validate_polls(cut_candidates(polls))),
        POST_KEY,
        POLL_ORDER,
    )
    records = explode_accepted_records(validate_polls(repartition_to_cores(polls)))
    versions = post_versions(posts, records, timeline).select(
        *POST_COLUMNS,
        *POLL_ORDER,
        coalesce("polled_at", "updated_at", "ingested_at").alias("valid_from"),
    )
    numbered = timeline.annotate(
        versions, version=ordinal(), valid_to=following(col("valid_from"))
    )
    version = col("version").cast("int")
    return numbered.select(
        "id", version, "user_id", *POST_CONTENT_COLUMNS, "valid_from", "valid_to"
    )


def get_posts_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each post that was valid at `as_of`, given the output of `build_change_history`."""
    as_of_ts = lit(as_of)
    is_valid = (col("valid_from") <= as_of_ts) & (
        col("valid_to").isNull() | (col("valid_to") > as_of_ts)
    )
    return history.filter(is_valid)


def preview_merge(polls: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each post after upserting the latest records with change detection, with the `action` taken."""
    return upsert_changed(
        posts.select(*POST_COLUMNS),
        get_latest_records(polls),
        POST_KEY,
        POST_CONTENT_COLUMNS,
    )


def count_merge_actions(polls: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the `merge_counts` for `preview_merge`. Posts in no poll are not counted and are pruned at the scan."""
    latest, metrics = materialize_measured(
        get_latest_records(polls),
        f"{create_scratch_folder(polls.sparkSession, 'merge-counts')}/latest",
        rows_kept=count("*"),
    )
    affected = narrow_to_batch(
        posts.select(*POST_COLUMNS), latest, POST_KEY, metrics["rows_kept"]
    )
    return merge_counts(
        upsert_changed(
            affected, latest, POST_KEY, POST_CONTENT_COLUMNS, with_retained=False
        )
    )


def preview_runs(
    polls: DataFrame,
    posts: DataFrame,
    n: int = 5,
    status: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return what `get_latest_runs` would show after an audited ingestion of these polls, without writing anything.

    The runs are selected first, so versions are rebuilt from earlier polls only for the posts in those runs.
    """
    eligible = polls.filter(in_period("polled_at", since, until))
    if status is not None:
        eligible = validate_polls(eligible).filter(
            run_status(col("error_message")) == status
        )
    latest_polls = (
        eligible.select(*POLL_ORDER).distinct().orderBy(*map(desc, POLL_ORDER)).take(n)
    )
    selected = validate_polls(
        polls.filter(col("poll_id").isin([poll.poll_id for poll in latest_polls]))
    )
    selected_records = explode_accepted_records(selected)
    prune = partial(
        narrow_to_batch,
        batch=selected_records,
        key=POST_KEY,
        batch_rows=selected_records.count(),
    )
    timeline = Timeline.fit(
        explode_accepted_records(validate_polls(cut_candidates(polls))),
        POST_KEY,
        POLL_ORDER,
    )
    records = explode_accepted_records(validate_polls(repartition_to_cores(polls)))
    return get_latest_runs(
        run_log(
            selected, post_versions(prune(posts), prune(records), timeline), None, None
        ),
        n,
    )


def post_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Run `build_change_history` on an extract's posts and polls."""
    return build_change_history(
        read_table(spark, folder, API_POLLS), read_table(spark, folder, POSTS)
    )


def preview_post_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Show what merging an extract's latest records would do to each post, without writing anything."""
    return preview_merge(read_polls(spark, folder), read_table(spark, folder, POSTS))


def post_merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records an extract's merge would fetch, insert and update, as a check before applying it."""
    return count_merge_actions(
        read_polls(spark, folder), read_table(spark, folder, POSTS)
    )
