from __future__ import annotations

from datetime import timedelta

import pytest

from starweir.ingest import (
    deletions_sql,
    history,
    history_sql,
    inspection,
    inspection_sql,
    monitoring,
    monitoring_sql,
)
from starweir.ingest.tables import INGESTION_LOGS
from starweir.plans import presets
from tests import odd_data, one_by_one
from tests.building import (
    make_df,
    at_minute,
    make_poll,
    make_polls_df,
    make_post,
    make_posts_df,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

JOBS = {
    history.post_change_history: history_sql.CHANGE_HISTORY,
    history.preview_post_merge: history_sql.MERGE_PREVIEW,
    history.post_merge_counts: history_sql.MERGE_COUNTS,
    inspection.inspect_posts: inspection_sql.POSTS_PREVIEW,
    monitoring.failed_runs: monitoring_sql.FAILED_RUNS,
    monitoring.feed_outages: monitoring_sql.FEED_OUTAGES,
    monitoring.payload_schema_drift: monitoring_sql.SCHEMA_DRIFT,
    monitoring.feed_conflicts: monitoring_sql.FEED_CONFLICTS,
    presets.posts_as_of: history_sql.POSTS_AT_HALF_PAST_ONE,
    presets.posts_by_author: inspection_sql.AUTHOR_ACTIVITY_IN_MAY,
    presets.soft_delete_posts: deletions_sql.DELETION_FLAGS,
}


def job_name(job) -> str:
    return job.__name__


@pytest.mark.parametrize("job", JOBS, ids=job_name)
def test_matches_sql(spark, extract, job):
    assert_matches_sql(job(spark, extract), extract, JOBS[job])


@pytest.mark.parametrize("job", JOBS, ids=job_name)
def test_matches_sql_on_empty_tables(spark, empty_extract, job):
    assert_matches_sql(job(spark, empty_extract), empty_extract, JOBS[job])


def test_history_records_all_changes_and_supports_point_in_time_queries(spark):
    polls = odd_data.generate_feed_tables(seed=4)["api_polls"]
    history_df = history.build_change_history(
        make_polls_df(spark, *polls), make_posts_df(spark)
    )
    assert_same_rows(
        history_df.drop("version", "valid_to"),
        one_by_one.simulate_audited_ingestion(polls, []).changes,
    )

    expected_snapshot = one_by_one.simulate_audited_ingestion(
        [row for row in polls if row["polled_at"] <= at_minute(60)], []
    )
    snapshot_df = history.get_posts_as_of(history_df, at_minute(60)).select(
        "id", "user_id", "title", "body"
    )
    assert_same_rows(snapshot_df, [row[:4] for row in expected_snapshot.post_rows])


def test_outage_threshold_is_exclusive_at_microsecond_precision(spark):
    past_threshold = at_minute(30) + timedelta(microseconds=1)
    polls_df = make_polls_df(
        spark,
        make_poll(1, None, at=-60, http_status=500),
        make_poll(2, "not judged", at=0),
        make_poll(3, None, at=15, http_status=500),
        make_poll(4, [], at=15),
        make_poll(5, None, at=15, http_status=None),
        make_poll(6, [], polled_at=past_threshold),
        make_poll(7, [], at=50, url="other"),
    )
    assert_same_rows(
        monitoring.outages(polls_df),
        [("feed", at_minute(15), past_threshold, 1), ("feed", past_threshold, None, 0)],
    )
    assert collect_rows(monitoring.outages(polls_df, timedelta(hours=1))) == []


def test_post_filters(spark):
    posts_df = make_posts_df(
        spark, *(make_post(n, author=n % 2, ingested_at=at_minute(n)) for n in range(9))
    )
    preview_df = inspection.preview_posts(
        posts_df, n=2, user_id=1, since=at_minute(1), until=at_minute(7)
    )
    assert collect_rows(preview_df.select("id", "total_posts")) == [(1, 3), (3, 3)]
    assert_same_rows(
        inspection.summarize_author_activity(posts_df, at_minute(1), at_minute(4)),
        [
            (0, 1, 0, 0, at_minute(2), at_minute(2)),
            (1, 2, 0, 0, at_minute(1), at_minute(3)),
        ],
    )


def test_run_filters(spark):
    runs = [
        {
            "id": n,
            "run_at": at_minute(n // 2),
            "status": "failed" if n % 3 else "success",
        }
        for n in range(12)
    ]
    latest_runs_df = inspection.get_latest_runs(
        make_df(spark, INGESTION_LOGS, runs), 3, "failed", at_minute(1), at_minute(4)
    )
    assert collect_rows(latest_runs_df.select("id")) == [(7,), (5,), (4,)]
