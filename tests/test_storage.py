from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import LongType, StringType

from starweir.ingest.tables import INGESTION_LOGS, POSTS
from starweir.operators.constraints import ConstraintViolation
from starweir.plans import presets
from starweir.plans.warehouse_load import (
    extend_warehouse,
    publish_warehouse,
    table_sizes,
)
from starweir.plans.warehouse_load_sql import TABLE_SIZES
from starweir.reports import finance, finance_sql
from starweir.session import CHECKPOINT_DIR, create_scratch_folder
from starweir.sources.files import Folder
from starweir.sources.store import ConcurrentCommit, TableStore
from starweir.sources.tables import SchemaMismatch, Table
from starweir.sources.warehouse import open_external_warehouse, open_warehouse
from tests.building import (
    at_minute,
    make_post,
    make_posts_df,
    df_from_tuples,
    write_extract,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

NOTES = Table(
    "notes", {"id": LongType(), "text": StringType()}, key=("id",), updatable=True
)
EVENTS = Table("events", NOTES.columns)


def make_notes_df(spark, *rows):
    return df_from_tuples(spark, list(rows), "id long, text string")


def test_multi_table_transaction_is_atomic_with_snapshot_isolation(spark, store):
    store.append(NOTES, make_notes_df(spark, (1, "old")))
    initial_snapshot = store.snapshot()
    with store.transaction() as transaction:
        transaction.append(NOTES, make_notes_df(spark, (1, "new")))
        transaction.append(EVENTS, make_notes_df(spark, (1, "edited")))
        assert collect_rows(transaction.read(NOTES)) == [(1, "new")]
        assert store.snapshot().folders == initial_snapshot.folders
    assert (collect_rows(store.read(NOTES)), collect_rows(store.read(EVENTS))) == (
        [(1, "new")],
        [(1, "edited")],
    )
    assert collect_rows(initial_snapshot.read(NOTES)) == [(1, "old")]
    with pytest.raises(LookupError, match="no table events"):
        initial_snapshot.read(EVENTS)


def test_transaction_aborts_on_concurrent_commit(spark, store):
    with pytest.raises(ConcurrentCommit), store.transaction() as stale_transaction:
        stale_transaction.append(NOTES, make_notes_df(spark, (1, "slow")))
        store.append(NOTES, make_notes_df(spark, (2, "fast")))
    assert collect_rows(store.read(NOTES)) == [(2, "fast")]


def test_small_commits_are_compacted_without_rewriting_base_data(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), max_folders=3)
    expected = {n: f"note {n}" for n in range(5000)}
    store.append(NOTES, make_notes_df(spark, *expected.items()))
    (base_path,) = store.snapshot().paths("notes")
    for batch_index in range(5):
        changes = {0: f"turn {batch_index}", 5000 + batch_index: "added"}
        store.append(NOTES, make_notes_df(spark, *changes.items()))
        expected |= changes
        paths = store.snapshot().paths("notes")
        assert paths[0] == base_path and len(paths) <= 3
    assert_same_rows(store.read(NOTES), expected.items())
    active_folders = {str(Path(path).parent) for path in paths}
    assert (
        set(store.superseded_folders())
        == set(map(str, tmp_path.glob("v*"))) - active_folders
    )


def test_latest_commit_is_found_without_directory_listing(
    spark, store, tmp_path, monkeypatch
):
    store.append(NOTES, make_notes_df(spark, (1, "first")))
    commits_dir = tmp_path / "store" / "_commits"
    monkeypatch.delattr(Folder, "names")
    for version in range(2, 40):
        (commits_dir / f"{version:010d}.json").write_text("{}")
        assert store.snapshot().version == version


def test_store_is_readable_after_early_commits_expire(store, tmp_path):
    (tmp_path / "store" / "_commits").mkdir(parents=True)
    (tmp_path / "store" / "_commits" / "0000000007.json").write_text('{"notes": []}')
    assert store.snapshot().version == 7 and NOTES in store.snapshot()


def test_compaction_produces_single_plain_parquet_folder(spark, store):
    for size in (9000, 2000, 1):
        store.append(
            NOTES,
            make_notes_df(spark, *((n, f"note {n} of {size}") for n in range(size))),
        )
    expected = collect_rows(store.read(NOTES))
    store.compact(NOTES)
    (compacted_path,) = store.snapshot().paths("notes")
    assert_same_rows(spark.read.parquet(compacted_path), expected)


def test_compaction_preserves_all_rows_of_append_only_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), max_folders=2)
    for _ in range(3):
        store.append(EVENTS, make_notes_df(spark, (1, "again")))
    assert len(store.snapshot().paths("events")) == 2
    assert collect_rows(store.read(EVENTS)) == [(1, "again")] * 3


def test_insert_fills_in_defaults(spark, store):
    with store.transaction() as transaction:
        transaction.create(INGESTION_LOGS)
        transaction.insert(
            INGESTION_LOGS,
            df_from_tuples(spark, [("success", 1)], "status string, id int"),
            at_minute(3),
        )
        with pytest.raises(SchemaMismatch, match="no default for status"):
            transaction.insert(INGESTION_LOGS, spark.range(1))
    assert collect_rows(store.read(INGESTION_LOGS)) == [
        (1, at_minute(3), 0, 0, 0, "success", None, None, None)
    ]


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([make_post(2), make_post(2)], "repeated key"),
        ([make_post(1)], "repeated key"),
        ([make_post(None)], "null id"),
        ([make_post(2, body=None)], "null body"),
        ([make_post(2, is_deleted=None)], "null is_deleted"),
    ],
)
def test_insert_rejects_constraint_violations(spark, store, rows, complaint):
    store.append(POSTS, make_posts_df(spark, make_post(1)))
    with pytest.raises(
        ConstraintViolation, match=complaint
    ), store.transaction() as transaction:
        transaction.insert(POSTS, make_posts_df(spark, *rows))
    assert store.snapshot().version == 1


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark, "test").startswith(checkpoint_dir)

    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "test"
        )


def test_loaded_tables_match_sql(spark, sample_extract):
    assert_matches_sql(
        presets.load_warehouse(spark, sample_extract), sample_extract, TABLE_SIZES
    )


def test_full_load_overwrites_previous_load_and_serves_reports(
    spark, odd_extract, empty_extract, tmp_path
):
    target_path = str(tmp_path)
    for extract in (odd_extract, empty_extract):
        assert_matches_sql(
            table_sizes(publish_warehouse(spark, extract, target_path)),
            extract,
            TABLE_SIZES,
        )
        assert_matches_sql(
            finance.top_currencies(spark, target_path),
            extract,
            finance_sql.TOP_CURRENCIES,
        )


def test_incremental_load_appends_facts_once_and_overwrites_dimensions(spark, tmp_path):
    def make_extract(scenario: str, amount: int) -> str:
        return write_extract(
            tmp_path / scenario,
            fact_finance=[{"scenario_key": 1, "amount": amount}],
            dim_lookup=[
                {"dim_name": "scenario", "member_key": 1, "scenario_name": scenario}
            ],
        )

    target_path = str(tmp_path / "target")
    publish_warehouse(spark, make_extract("Plan", 5), target_path)
    for _ in range(2):
        warehouse = extend_warehouse(
            spark, make_extract("Budget", 2), target_path, "2025-06-16"
        )
        assert collect_rows(finance.finance_by_scenario(spark, warehouse)) == [
            ("Budget", 7)
        ]


def test_load_reports_all_schema_mismatches_and_writes_nothing(spark, tmp_path):
    extract = write_extract(tmp_path / "extract")
    responses_table = pa.table({"date_key": ["20250101"], "customer_key": [1]})
    pq.write_table(responses_table, f"{extract}/fact_survey_response.parquet")
    with pytest.raises(
        SchemaMismatch,
        match="date_key is string, not bigint; column product_category_key is missing",
    ):
        publish_warehouse(spark, extract, str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()


def test_narrow_numeric_types_are_widened(spark, tmp_path):
    int16_columns = dict.fromkeys(
        ["employee_key", "date_key", "calendar_year", "calendar_quarter"],
        pa.array([4], "int16"),
    )
    quota_table = pa.table(
        {
            **int16_columns,
            "sales_amount_quota": [Decimal("1.25")],
            "remark": ["ignored"],
        }
    )
    pq.write_table(quota_table, tmp_path / "fact_sales_quota.parquet")
    quota_df = open_warehouse(spark, str(tmp_path), verify=True)["fact_sales_quota"]
    assert collect_rows(quota_df) == [(4, 4, 4, 4, Decimal("1.25"))]


def test_reports_run_on_catalog_tables(spark, odd_extract):
    warehouse = open_warehouse(spark, odd_extract)
    for name in ("fact_finance", "dim_scenario"):
        warehouse[name].createOrReplaceTempView(name)
    report_df = finance.finance_by_scenario(spark, open_external_warehouse(spark.table))
    assert_matches_sql(report_df, odd_extract, finance_sql.FINANCE_BY_SCENARIO)
