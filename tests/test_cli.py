from __future__ import annotations

import json
import re
import uuid
from pathlib import Path

import pytest

from starweir.analytics.stock_sql import STOCK_COVER
from starweir.cli import build_parser, main
from starweir.ingest.overwrite import read_fetched_posts
from starweir.ingest.polling import read_landed
from starweir.ingest.tables import API_POLLS, INGESTION_LOGS, POSTS
from starweir.plans.report_run import read_report
from starweir.streaming.poll_health import POLL_HEALTH
from starweir.streaming.sales_summary import SALES_SUMMARY
from starweir.streaming.stock_alerts import STOCK_ALERTS
from tests.building import make_poll, make_post, record, write_rows
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> tuple[int, str]:
        return main([str(arg) for arg in args]), capsys.readouterr().out

    return run_command


@pytest.fixture
def landing(tmp_path) -> Path:
    polls = [
        make_poll(1, [record(1, "edited"), record(2)]),
        make_poll(2, [record(1, "edited")]),
        make_poll(3, [record("3")]),
    ]
    return Path(
        write_rows(tmp_path / "landing" / "polls.parquet", API_POLLS, polls)
    ).parent


def test_ingest_reports_counts_and_supports_follow_up_commands(
    run, landing, store, tmp_path
):
    existing_posts_path = write_rows(tmp_path / "posts.parquet", POSTS, [make_post(1)])
    target = store.root.path
    exit_code, output = run(
        "ingest",
        landing,
        target,
        "--existing-posts",
        existing_posts_path,
        "--dag-id",
        "flow",
    )
    assert (exit_code, json.loads(output)) == (
        1,
        {
            "status": "partial",
            "polls": 3,
            "failed_polls": 1,
            "records_fetched": 4,
            "records_inserted": 1,
            "records_updated": 1,
            "last_error": "record 0 has no usable id",
        },
    )
    assert run("ingest", landing, target)[0] == 0
    assert collect_rows(store.read(INGESTION_LOGS).select("dag_id")) == [("flow",)] * 3
    assert (
        "success"
        not in run("show-runs", target, "--status", "failed", "--since", "2025-06-15")[
            1
        ]
    )
    assert json.loads(run("flag-deleted", landing, target)[1]) == {"posts_changed": 1}
    assert json.loads(run("quarantine", landing, target)[1]) == {"offending_records": 1}
    assert run("compact", target)[0] == 0 and len(store.snapshot().paths("posts")) == 1
    assert "edited" in run("show-posts", target, "--user-id", 1)[1]


def test_ingest_until_defers_later_polls(run, landing, store):
    assert (
        json.loads(
            run("ingest", landing, store.root.path, "--until", "2025-06-15T00:02")[1]
        )["polls"]
        == 1
    )
    assert json.loads(run("ingest", landing, store.root.path)[1])["polls"] == 2


def test_stream_once_processes_available_files_and_stops(run, landing, store, tmp_path):
    assert (
        run(
            "stream-ingest-overwrite",
            landing,
            store.root.path,
            tmp_path / "progress",
            "--once",
        )[0]
        == 0
    )
    assert_same_rows(
        read_fetched_posts(store).select("id", "title"), [(1, "edited"), (2, "title")]
    )
    exit_code, output = run("ingest-overwrite", landing, store.root.path)
    assert (exit_code, json.loads(output)) == (
        0,
        {"posts_written": 0, "rejected_polls": 0},
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [("stream-ingest", INGESTION_LOGS), ("stream-poll-health", POLL_HEALTH)],
)
def test_poll_streams_populate_target_tables(
    run, landing, store, tmp_path, command, table
):
    assert (
        run(command, landing, store.root.path, tmp_path / "progress", "--once")[0] == 0
    )
    assert not store.read(table).isEmpty()


@pytest.mark.parametrize(
    ("command", "fact", "table"),
    [
        ("stream-sales-summary", "fact_internet_sales", SALES_SUMMARY),
        ("stream-stock-alerts", "fact_product_inventory", STOCK_ALERTS),
    ],
)
def test_fact_streams_populate_target_tables(
    run, odd_extract, store, tmp_path, command, fact, table
):
    source_glob = f"{odd_extract}/{fact}.*"
    assert (
        run(
            command,
            source_glob,
            odd_extract,
            store.root.path,
            tmp_path / "progress",
            "--once",
        )[0]
        == 0
    )
    assert not store.read(table).isEmpty()


def test_run_reports_applies_all_parameters(spark, run, sample_extract, store):
    date_args = ["--as-of", "2100-01-01", "--stock-date", "1999-01-01"]
    filter_args = [
        "--threshold-pct",
        "1e12",
        "--territory-group",
        "nowhere",
        "--year",
        2022,
    ]
    output = run(
        "run-reports", sample_extract, store.root.path, *date_args, *filter_args
    )[1]
    counts = {
        name: int(count) for name, count in re.findall(r"\|(\w+) *\|(\d+)", output)
    }
    empty_reports = {
        "inventory_valuation",
        "safety_stock_status",
        "sales_by_territory",
        "quota_by_month",
    }
    assert (
        len(counts) == 35
        and {name for name in counts if not counts[name]} == empty_reports
    )
    assert collect_rows(
        read_report(spark, store.root.path, "quota_by_age_range").select("age_range")
    ) == [(">50",)]


def test_poll_records_failure_for_invalid_url(spark, run, tmp_path):
    (tmp_path / "feeds.txt").write_text("unusable address\n\n")
    paths = [tmp_path / name for name in ("feeds.txt", "landing", "progress")]
    assert (
        run(
            "poll",
            *paths,
            "--once",
            "--retries",
            1,
            "--retry-pause",
            0,
            "--request-tasks",
            1,
        )[0]
        == 0
    )
    polls_df = read_landed(spark, str(tmp_path / "landing")).select(
        "url", "http_status"
    )
    assert collect_rows(polls_df) == [("unusable address", None)] * 2


def test_poll_series_shows_status_of_each_run(run, tmp_path):
    (tmp_path / "feeds.txt").write_text("unusable address\n")
    schedule_args = ["--runs", 3, "--interval", 0, "--retry-pause", 0]
    assert (
        run(
            "poll-series", tmp_path / "feeds.txt", tmp_path / "landing", *schedule_args
        )[1].count("|failed")
        == 3
    )


@pytest.mark.parametrize(
    ("command", "count"),
    [("ingest-database", "records_inserted"), ("overwrite-database", "inserted")],
)
def test_database_commands(spark, run, landing, tmp_path, command, count):
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    properties_path = tmp_path / "properties.json"
    properties_path.write_text('{"create": "true"}')
    output = run(
        command,
        landing,
        f"jdbc:derby:memory:{uuid.uuid4().hex}",
        "--jdbc-properties",
        properties_path,
    )[1]
    assert json.loads(output)[count] == 2


def test_show_report_forwards_parameters(run, sample_extract):
    output = run("show-report", "quota_by_quarter", sample_extract, "--year", 2022)[1]
    assert "|2022 " in output and "|2024 " not in output


def test_show_report_output_is_unchanged_by_save(run, odd_extract, store, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    command = ["show-report", "calls_by_date_shift", odd_extract, "--rows", 99]
    assert run(*command, "--save", store.root.path) == run(*command)


def test_missing_table_prints_one_line_error_and_exits_with_code_2(
    spark, store, capsys
):
    assert main(["show-runs", store.root.path]) == 2
    assert (
        capsys.readouterr().err
        == f"starweir: {store.root.path} has no table ingestion_logs\n"
    )


def test_show_report_rejects_unsupported_parameter(run, sample_extract):
    with pytest.raises(SystemExit, match="sales_by_year does not take year"):
        run("show-report", "sales_by_year", sample_extract, "--year", 2022)


def test_analyze_saves_result_from_loaded_warehouse(run, odd_extract, store, tmp_path):
    assert (
        "|fact_finance          |440 "
        in run("load-warehouse", odd_extract, tmp_path / "warehouse")[1]
    )
    run(
        "analyze",
        "current_stock_cover",
        tmp_path / "warehouse",
        "--as-of",
        "2025-06-15",
        "--save",
        store.root.path,
    )
    saved_df = store.spark.read.parquet(*store.snapshot().paths("current_stock_cover"))
    assert_matches_sql(saved_df, odd_extract, STOCK_COVER)


def test_ad_hoc_query_results_can_be_saved_listed_and_superseded(
    spark, run, odd_extract, store
):
    target = store.root.path
    run(
        "query", "SELECT count(amount) FROM fact_finance", odd_extract, "--save", target
    )
    (first_result_path,) = json.loads(run("list-tables", target)[1])["query_result"]
    run(
        "query",
        "SELECT max(ScenarioKey) FROM DimScenario",
        odd_extract,
        "--camel-case",
        "--save",
        target,
    )
    assert collect_rows(
        spark.read.parquet(*json.loads(run("list-tables", target)[1])["query_result"])
    ) == [(11,)]
    assert run("list-superseded", target)[1].split() == [
        str(Path(first_result_path).parent)
    ]


def test_feed_inspection_before_and_after_initial_load(run, landing, store):
    target = store.root.path
    assert "|record" in run("check-feeds", "failed_runs", landing)[1]
    assert run("create-tables", target) == (0, "")
    assert run("preview-merge", landing, target)[1].count("|inserted") == 2
    assert json.loads(run("first-load", landing, target)[1]) == {"posts": 2}
    assert run("preview-merge", landing, target)[1].count("|unchanged") == 2
    assert "|1      |2  " in run("show-authors", target)[1]
    assert "edited" in run("post-history", landing, "--at", "2025-06-15T00:01")[1]
    assert "edited" not in run("post-history", landing, "--at", "2025-06-15")[1]


def test_show_report_rejects_unknown_report(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["show-report", "nonsense", "somewhere"])
    assert "sales_by_year" in capsys.readouterr().err
