from __future__ import annotations

import os
import time
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from starweir.ingest.overwrite import create_fetched_posts, read_fetched_posts
from starweir.ingest.tables import API_POLLS
from starweir.sources.files import Folder
from starweir.sources.store import TableStore
from starweir.sources.tables import Table
from starweir.sources.warehouse_tables import WAREHOUSE_TABLES
from starweir.streaming.landing import LandingZone
from starweir.streaming.poll_health import POLL_HEALTH, start_poll_health
from starweir.streaming.posts import start_audited_ingestion, start_overwrite_ingestion
from starweir.streaming.sales_summary import SALES_SUMMARY, start_sales_summary
from starweir.streaming.stock_alerts import get_open_alerts, start_stock_alerts
from tests import odd_data, one_by_one
from tests.building import (
    make_df,
    at_minute,
    make_poll,
    make_posts_df,
    make_warehouse,
    write_rows,
)
from tests.comparing import assert_same_rows, collect_rows


class BackfillStreamHarness:
    """Write files to a landing directory and restart the streaming query for each delivery.

    To simulate a backfill, each file gets a modification time one month older than the previous file's.
    """

    def __init__(self, base_dir: Path, table: Table, start, **kwargs):
        self.folder, self.table = base_dir, table
        self.start = partial(
            start, checkpoint=str(base_dir / "progress"), every=None, **kwargs
        )
        self.files = 0

    def land(self, rows: list[dict]) -> None:
        self.files += 1
        path = write_rows(
            self.folder / "landing" / f"{self.files}.parquet", self.table, rows
        )
        os.utime(
            path, (time.time() - timedelta(days=30 * self.files).total_seconds(),) * 2
        )

    def catch_up(self, max_bytes: int | None = None):
        query = self.start(LandingZone(str(self.folder / "landing"), max_bytes))
        query.awaitTermination()
        return query

    def deliver(self, rows: list[dict]) -> None:
        self.land(rows)
        self.catch_up()

    def deliver_with_replay(self, rows: list[dict]) -> None:
        """Fail between the table commit and the checkpoint commit, then restart to replay the micro-batch."""
        original_create_text = Folder.create_text

        def commit_and_crash(folder, name, text):
            original_create_text(folder, name, text)
            raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Folder, "create_text", commit_and_crash)
            self.deliver(rows)
        self.catch_up()


def test_overwrite_ingestion_processes_out_of_order_backlog_in_micro_batches(
    spark, store, tmp_path
):
    feed_tables = odd_data.generate_feed_tables(seed=6)
    polls = one_by_one.deduplicate_and_sort_polls(feed_tables["api_polls"])
    create_fetched_posts(store, make_posts_df(spark, *feed_tables["posts"]))
    harness = BackfillStreamHarness(
        tmp_path, API_POLLS, start_overwrite_ingestion, store=store
    )
    harness.land(polls[:90])
    harness.land(polls[80:])
    assert harness.catch_up(max_bytes=1).lastProgress["batchId"] == 1
    assert_same_rows(
        read_fetched_posts(store),
        one_by_one.simulate_overwrite_ingestion(**feed_tables),
    )


def test_poll_health_counts_late_and_duplicate_polls_once(store, tmp_path):
    harness = BackfillStreamHarness(tmp_path, API_POLLS, start_poll_health, store=store)
    harness.deliver(
        [make_poll(1, "é"), make_poll(30, None, http_status=None), make_poll(9000, [])]
    )
    harness.deliver_with_replay(
        [
            make_poll(1, "é"),
            make_poll(29, "oops", http_status=500),
            make_poll(2, [], url="Feed"),
        ]
    )
    assert_same_rows(
        store.read(POLL_HEALTH),
        [
            ("feed", at_minute(0), 2, 1, 6, at_minute(1)),
            ("feed", at_minute(30), 1, 1, 0, None),
            ("feed", at_minute(9000), 1, 0, 2, at_minute(9000)),
            ("Feed", at_minute(0), 1, 0, 2, at_minute(2)),
        ],
    )


def test_duplicate_polls_are_not_all_shuffled_to_one_task(store, tmp_path):
    harness = BackfillStreamHarness(tmp_path, API_POLLS, start_poll_health, store=store)
    for minute in (2, 3):
        harness.land(
            [make_poll(1, [])] * 15_000 + [make_poll(minute, None, http_status=None)]
        )
    state_operators = {
        op["operatorName"]: op
        for op in harness.catch_up().lastProgress["stateOperators"]
    }
    assert (
        0 < state_operators["dedupe"]["customMetrics"]["numDroppedDuplicateRows"] < 10
    )
    assert collect_rows(store.read(POLL_HEALTH)) == [
        ("feed", at_minute(0), 3, 2, 2, at_minute(1))
    ]


def test_poll_health_watermark_evicts_expired_windows(store, tmp_path):
    harness = BackfillStreamHarness(
        tmp_path, API_POLLS, start_poll_health, store=store, max_delay="1 hour"
    )
    harness.deliver([make_poll(1, []), make_poll(9000, [])])
    harness.land([make_poll(2, []), make_poll(9001, [])])
    progress = harness.catch_up().lastProgress
    assert_same_rows(
        store.read(POLL_HEALTH).select("window_start", "poll_count"),
        [(at_minute(0), 1), (at_minute(9000), 2)],
    )
    assert sorted(op["numRowsTotal"] for op in progress["stateOperators"]) == [1, 2]


def test_late_sales_lines_update_monthly_totals_without_shuffling_fact_rows(
    spark, store, tmp_path, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dimensions = make_warehouse(
        spark,
        dim_date=[
            {"date_key": month, "calendar_year": 2025, "month_number_of_year": month}
            for month in (1, 2)
        ],
        dim_sales_territory=[{"sales_territory_key": 1}],
    )
    sales_line = {
        "order_date_key": 1,
        "sales_territory_key": 1,
        "sales_amount": 10,
        "tax_amt": 1,
        "freight": 2,
    }
    harness = BackfillStreamHarness(
        tmp_path,
        WAREHOUSE_TABLES["fact_internet_sales"],
        start_sales_summary,
        dimensions=dimensions,
        store=store,
    )
    harness.deliver(
        [
            sales_line,
            {**sales_line, "order_date_key": 2, "freight": None},
            {**sales_line, "order_date_key": 404},
        ]
    )
    assert_same_rows(
        store.read(SALES_SUMMARY),
        [(2025, 1, None, 1, 10, 7), (2025, 2, None, 1, 10, None)],
    )
    harness.deliver_with_replay([sales_line, sales_line])
    assert_same_rows(
        store.read(SALES_SUMMARY),
        [(2025, 1, None, 3, 30, 21), (2025, 2, None, 1, 10, None)],
    )
    harness.land([sales_line])
    harness.catch_up().explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("BroadcastHashJoin") == 2
        and plan.count("Exchange hashpartitioning") == 1
    )


def test_stock_alerts_open_and_close_based_on_latest_balance(spark, store, tmp_path):
    safety_stock_levels = {1: 10, 2: 10, 3: 10, 4: None}
    dimensions = make_warehouse(
        spark,
        dim_product=[
            {"product_key": key, "safety_stock_level": level}
            for key, level in safety_stock_levels.items()
        ],
    )
    harness = BackfillStreamHarness(
        tmp_path,
        WAREHOUSE_TABLES["fact_product_inventory"],
        start_stock_alerts,
        dimensions=dimensions,
        store=store,
    )

    def make_inventory_rows(*balances):
        return [
            {
                "product_key": key,
                "movement_date": date(2025, 1, day),
                "units_balance": units,
            }
            for key, day, units in balances
        ]

    harness.deliver(
        make_inventory_rows((1, 5, 3), (2, 5, 10), (3, 5, 50), (4, 5, 0), (404, 5, 0))
    )
    assert collect_rows(get_open_alerts(store)) == [(1, date(2025, 1, 5), 3, 10, 7)]
    harness.deliver_with_replay(
        make_inventory_rows((1, 6, 10), (2, 4, 0), (2, 9, None), (3, 5, -(2**31)))
    )
    assert collect_rows(get_open_alerts(store)) == [
        (3, date(2025, 1, 5), -(2**31), 10, 2**31 + 10)
    ]


def test_running_alert_stream_picks_up_newly_published_products(spark, store, tmp_path):
    product_table = WAREHOUSE_TABLES["dim_product"]
    inventory_table = WAREHOUSE_TABLES["fact_product_inventory"]
    warehouse = TableStore(spark, str(tmp_path / "warehouse"))
    landing_dir = tmp_path / "landing"

    def publish_products_and_land_inventory(max_product_key: int) -> None:
        product_rows = [
            {"product_key": key, "safety_stock_level": 10}
            for key in range(max_product_key + 1)
        ]
        warehouse.replace(product_table, make_df(spark, product_table, product_rows))
        inventory_row = {
            "product_key": max_product_key,
            "movement_date": date(2025, 1, 1),
            "units_balance": 3,
        }
        Path(
            write_rows(landing_dir / "_draft", inventory_table, [inventory_row])
        ).rename(landing_dir / f"{max_product_key}.parquet")

    publish_products_and_land_inventory(0)
    checkpoint_dir = str(tmp_path / "progress")
    query = start_stock_alerts(
        LandingZone(str(landing_dir)),
        warehouse.root.path,
        store,
        checkpoint_dir,
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        publish_products_and_land_inventory(1)
        # The first call may return based on a directory listing that started before the file landed.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        get_open_alerts(store).select("product_key", "shortfall"), [(0, 7), (1, 7)]
    )
