from __future__ import annotations
from random import Random

import pytest

from starweir.ingest import audited_sql, history, overwrite_sql
from starweir.ingest.overwrite import (
    OverwriteSummary,
    create_fetched_posts,
    ingest_overwrite,
    read_fetched_posts,
)
from starweir.ingest.tables import INGESTION_LOGS, POSTS, REJECTED_POLLS
from starweir.plans import presets
from starweir.sources.store import TableStore
from tests import odd_data, one_by_one
from tests.building import at_minute, make_polls_df, make_posts_df
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


class FailingLogStore(TableStore):
    def write_files(self, table, df, run_dir):
        if table is INGESTION_LOGS:
            raise OSError("disk full")
        return super().write_files(table, df, run_dir)


def assert_audited_ingestion_matches(
    store: TableStore, expected: one_by_one.AuditedIngestionResult
) -> None:
    assert_same_rows(store.read(POSTS), expected.post_rows)
    assert_same_rows(
        store.read(INGESTION_LOGS).drop("error_message", "dag_id", "task_id"),
        expected.log,
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (presets.ingest_posts_audited, audited_sql.AUDITED_POSTS),
        (presets.ingest_posts_overwrite, overwrite_sql.OVERWRITTEN_POSTS),
        (presets.posts_first_load, audited_sql.FIRST_LOADED_POSTS),
        (presets.recent_runs, audited_sql.RECENT_RUNS),
    ],
    ids=["audited", "overwrite", "first load", "recent runs"],
)
def test_matches_sql(spark, extract, job, statement):
    assert_matches_sql(job(spark, extract), extract, statement)


def test_log_matches_sql_and_only_failures_have_error_messages(spark, sample_extract):
    logs_df = presets.ingestion_run_log(spark, sample_extract)
    counts_df = logs_df.select(
        "id",
        "run_at",
        "status",
        "records_fetched",
        "records_inserted",
        "records_updated",
    )
    assert_matches_sql(counts_df, sample_extract, audited_sql.RUN_COUNTS)
    assert_same_rows(
        logs_df.selectExpr(
            "status", "error_message IS NULL", "dag_id", "task_id"
        ).distinct(),
        [
            ("success", True, "posts_dag", "ingest_posts_task"),
            ("failed", False, "posts_dag", "ingest_posts_task"),
        ],
    )


@pytest.mark.parametrize("status", ["success", "failed"])
def test_preview_runs_filters_by_status_and_time_range(spark, status):
    feed = odd_data.generate_feed_tables(seed=1)
    polls_df = make_polls_df(spark, *feed["api_polls"])
    posts_df = make_posts_df(spark, *feed["posts"])
    log_rows = [
        row
        for row in one_by_one.simulate_audited_ingestion(**feed).log
        if row[-1] == status and at_minute(9) <= row[1] < at_minute(60)
    ]
    expected = [
        (run_id, run_at, status, *counts)
        for run_id, run_at, *counts, _ in log_rows[:-8:-1]
    ]
    assert (
        collect_rows(
            history.preview_runs(
                polls_df, posts_df, 7, status, at_minute(9), at_minute(60)
            )
        )
        == expected
    )


def test_overwrite_ingestion_is_independent_of_arrival_order(spark, store):
    feed = odd_data.generate_feed_tables(seed=3)
    polls = feed["api_polls"]
    create_fetched_posts(store, make_posts_df(spark, *feed["posts"]))
    for batch in (polls[:40], polls[30:120], polls[120:]):
        ingest_overwrite(make_polls_df(spark, *batch), store)
    assert_same_rows(
        read_fetched_posts(store), one_by_one.simulate_overwrite_ingestion(**feed)
    )
    failed_stages = [
        (row["poll_id"], one_by_one.validate_poll(row)[0])
        for row in one_by_one.deduplicate_and_sort_polls(polls)
    ]
    assert_same_rows(
        store.read(REJECTED_POLLS).select("poll_id", "failed_stage"),
        [
            (poll_id, stage)
            for poll_id, stage in failed_stages
            if stage not in (None, "repeated_id")
        ],
    )

    version = store.snapshot().version
    assert ingest_overwrite(make_polls_df(spark, *polls), store) == OverwriteSummary(
        0, 0
    )
    assert store.snapshot().version == version


def test_empty_input_produces_no_rows(spark, empty_extract):
    for job in (
        presets.ingest_posts_audited,
        presets.ingest_posts_overwrite,
        presets.posts_first_load,
    ):
        assert collect_rows(job(spark, empty_extract)) == []
