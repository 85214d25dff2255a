"""Tests for the physical plan properties that jobs need in order to scale to very large tables."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from starweir.analytics import (
    budget,
    fulfilment,
    loyalty,
    organization,
    quality,
    revenue,
    sketches,
    stock,
)
from starweir.ingest import history, inspection, monitoring, payloads
from starweir.operators import hierarchy, merge
from starweir.operators.copies import deduplicate_by_key
from starweir.operators.layout import sort_skewed
from starweir.plans import presets
from starweir.plans.report_run import REPORTS
from starweir.reports import inventory, quotas, sales
from tests.comparing import physical_plan, collect_rows

PAYLOAD_JOBS = [
    payloads.check_payloads,
    payloads.extract_post_records,
    history.post_change_history,
    history.preview_post_merge,
    monitoring.failed_runs,
    monitoring.feed_conflicts,
    monitoring.payload_schema_drift,
]
LAZY_JOBS = [
    *REPORTS.values(),
    *PAYLOAD_JOBS,
    budget.finance_budget_variance,
    fulfilment.order_backlog,
    inspection.inspect_posts,
    loyalty.cohort_retention,
    loyalty.survey_conversion,
    monitoring.feed_outages,
    organization.quota_attainment,
    presets.sales_forecast,
    quality.warehouse_key_check,
    revenue.product_margin,
    revenue.sales_growth,
    revenue.sales_rollup,
    revenue.top_products_per_territory,
    sketches.approx_frequent_products,
    stock.current_stock_cover,
    stock.month_end_inventory,
    stock.stockout_periods,
]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
}


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    return physical_plan(df)


def test_jobs_avoid_cross_joins_python_udfs_and_unpartitioned_windows(
    spark, sample_extract, configure
):
    configure(NO_BROADCAST_CONF)
    expensive_pattern = r"CartesianProduct|NestedLoopJoin|EvalPython|Window .*\n.*Sort .*\n.*SinglePartition"
    expensive_jobs = [
        job.__name__
        for job in LAZY_JOBS
        if re.search(expensive_pattern, physical_plan(job(spark, sample_extract)))
    ]
    assert expensive_jobs == []


def test_reports_do_not_force_broadcast(spark, sample_extract, configure):
    configure(NO_BROADCAST_CONF)
    assert not any(
        "Broadcast" in physical_plan(report(spark, sample_extract))
        for report in REPORTS.values()
    )


@pytest.mark.parametrize("job", PAYLOAD_JOBS, ids=lambda job: job.__name__)
def test_payload_is_parsed_once(spark, sample_extract, job):
    plan = physical_plan(job(spark, sample_extract))
    assert plan.count("parseJson") == 1
    assert plan.count("from_json(StructField(parts") <= 1
    assert plan.count("from_json(StructField(fault") == 1


def test_deduplication_shuffles_only_duplicate_payloads(spark, configure):
    configure(NO_BROADCAST_CONF)
    deduplicated_df = deduplicate_by_key(
        spark.range(9).selectExpr(
            "greatest(id, 3) AS poll_id", "hex(id div 4) AS payload"
        ),
        "poll_id",
    )
    assert sorted(collect_rows(deduplicated_df)) == [
        (3, "0"),
        (4, "1"),
        (5, "1"),
        (6, "1"),
        (7, "1"),
        (8, "2"),
    ]
    assert re.search(
        r"Union\n.*BroadcastHashJoin .*LeftAnti", physical_plan(deduplicated_df)
    )


@pytest.mark.parametrize(
    "job",
    [history.post_merge_counts, presets.recent_runs],
    ids=lambda job: job.__name__,
)
def test_counting_changes_shuffles_only_affected_posts(
    spark, sample_extract, configure, job
):
    configure(NO_BROADCAST_CONF)
    plan = physical_plan(job(spark, sample_extract))
    plan_above_scan = plan[: plan.index("posts.parquet")]
    assert "FullOuter" not in plan
    assert plan_above_scan.rfind("LeftSemi") > plan_above_scan.rfind(
        "Exchange hashpartitioning"
    )


def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, sample_extract, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_plan(job, *args) -> str:
        return physical_plan(job(spark, sample_extract, *args))

    assert "struct<product_key:bigint,sales_amount:decimal(19,4)>" in get_plan(
        sales.top_products_by_sales
    )
    assert "EqualTo(dim_name,date)" in get_plan(sales.sales_by_year)
    assert "EqualTo(calendar_year,2024), EqualTo(calendar_quarter,2)" in get_plan(
        quotas.quota_by_month, 2024, 2
    )
    assert "EqualTo(movement_date,2025-01-01)" in get_plan(
        inventory.inventory_valuation, date(2025, 1, 1)
    )
    assert "FileScan" not in get_plan(quotas.quota_by_year, 2024)
    assert "payload" not in get_plan(monitoring.feed_outages)


def test_rollup_shuffles_each_order_once(spark, sample_extract):
    plan = physical_plan(revenue.sales_rollup(spark, sample_extract))
    assert (
        plan.count("Exchange hashpartitioning(sales_order_number") == 1
        and "Expand" not in plan
    )


def test_current_stock_cover_avoids_sort_aggregate(spark, sample_extract):
    assert "SortAggregate" not in physical_plan(
        stock.current_stock_cover(spark, sample_extract)
    )


def test_ranking_applies_partial_limit_before_shuffle(spark, sample_extract):
    assert "10, Partial" in physical_plan(
        revenue.top_products_per_territory(spark, sample_extract)
    )


def test_batch_keys_are_broadcast_only_within_limit(spark, configure):
    configure(NO_BROADCAST_CONF)
    target_df = spark.range(100)
    batch_df = spark.range(5)
    under_limit_df, over_limit_df = (
        merge.narrow_to_batch(target_df, batch_df, ["id"], n)
        for n in (5, merge.MAX_BROADCAST_KEYS + 1)
    )
    assert "BroadcastHashJoin" in physical_plan(under_limit_df)
    assert "Broadcast" not in physical_plan(over_limit_df)
    assert (
        sorted(collect_rows(under_limit_df))
        == sorted(collect_rows(over_limit_df))
        == collect_rows(batch_df)
    )


def test_sort_skewed_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_df = spark.range(0, 64_000, 1, 32).selectExpr(
        "if(id % 2 = 0, 7, id) AS value"
    )
    partition_sizes = (
        sort_skewed(skewed_df, "value")
        .rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)])
        .collect()
    )
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) < 16_000


def test_survey_conversion_uses_skew_join_for_hot_product_key(spark, configure):
    configure(LOW_SKEW_THRESHOLD_CONF)
    date_literal = "DATE '2025-01-01'"
    warehouse = {
        "dim_date": spark.range(1).selectExpr(
            "id AS date_key", f"{date_literal} AS full_date_alternate_key"
        ),
        "dim_product": spark.range(60_000).selectExpr(
            "id AS product_key", "id % 2 AS product_category_key"
        ),
        "fact_survey_response": spark.range(9).selectExpr(
            "id div 9 AS date_key",
            "id AS customer_key",
            "id div 9 AS product_category_key",
        ),
        "fact_internet_sales": spark.range(0, 60_000, 1, 8).selectExpr(
            "if(id % 3 = 0, 0, id) AS product_key",
            "id AS customer_key",
            "1 AS order_quantity",
            f"{date_literal} AS order_date",
        ),
    }
    conversion_df = loyalty.survey_conversion(spark, warehouse)
    assert re.search(r"Join\(skew=true\) \[product_key", get_final_plan(conversion_df))
    assert collect_rows(conversion_df) == [(0, 9, 6, 6 / 9)]


def test_hierarchy_operators_use_skew_joins_for_hot_parent_key(
    spark, configure, monkeypatch
):
    configure({**LOW_SKEW_THRESHOLD_CONF, "spark.sql.files.minPartitionNum": "8"})
    plans = []
    materialize_measured = hierarchy.materialize_measured

    def record_plan(rows, path, **aggregates):
        plans.append(get_final_plan(rows))
        return materialize_measured(rows, path, **aggregates)

    monkeypatch.setattr(hierarchy, "materialize_measured", record_plan)
    parent_col = expr(
        "CASE WHEN id = 0 THEN 1 WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 2 THEN id - 1 END"
    )
    nodes_df = spark.range(0, 60_000, 1, 8).select(
        col("id").alias("node"), parent_col.alias("parent")
    )
    hierarchy.ancestors(nodes_df)
    assert ["skew=true" in plan for plan in plans] == [True, True]
    plans.clear()
    hierarchy.subtree_totals(nodes_df.withColumn("one", lit(1)), {"size": "one"})
    assert ["skew=true" in plan for plan in plans[:2]] == [True, True]


def test_quota_by_manager_uses_skew_join_for_hot_parent_key(spark, configure):
    configure(LOW_SKEW_THRESHOLD_CONF)
    period_exprs = ["2025 AS calendar_year", "1 AS calendar_quarter"]
    warehouse = {
        "dim_date": spark.range(1).selectExpr(
            "id AS date_key", "1 AS month_number_of_year", "'' english_month_name"
        ),
        "dim_employee": spark.range(0, 60_000, 1, 8).selectExpr(
            "id AS employee_key",
            "if(id % 3 = 0, 0, id) AS parent_employee_key",
            "hex(id) first_name",
            "'' last_name",
        ),
        "fact_sales_quota": spark.range(9).selectExpr(
            "id AS employee_key",
            "id div 9 AS date_key",
            *period_exprs,
            "1 AS sales_amount_quota",
        ),
    }
    assert re.search(
        r"Join\(skew=true\) \[parent_employee_key",
        get_final_plan(quotas.quota_by_manager(spark, warehouse)),
    )
