from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql.functions import expr, when

from starweir.analytics import sketches
from starweir.analytics.sketches_sql import (
    EXACT_REACH,
    LINES_PER_PRODUCT,
    SORTED_METRICS,
)
from tests.building import make_warehouse
from tests.comparing import assert_same_rows, collect_rows, run_sql


def assert_frequent_item_estimates(
    estimates: list[tuple], exact_counts: dict[int, int], total: int
) -> None:
    assert {key for key, count in exact_counts.items() if count >= 0.005 * total} <= {
        row[0] for row in estimates
    }
    assert len({row[0] for row in estimates}) == len(estimates)
    for key, estimate, total_lines in estimates:
        assert total_lines == total
        assert exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.0005 * total


def test_reach_approximates_exact_distinct_count(spark, extract):
    exact_counts = {
        row[:2]: row[2:] for row in collect_rows(run_sql(extract, EXACT_REACH))
    }
    estimates = collect_rows(sketches.approx_customer_reach(spark, extract))
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for territory, period, estimate, line_count in estimates:
        exact_customer_count, exact_line_count = exact_counts[territory, period]
        assert line_count == exact_line_count
        assert abs(estimate - exact_customer_count) <= max(
            1, 0.03 * exact_customer_count
        )


def test_appended_reach_sketches_count_returning_customer_once(spark, store):
    for customer_keys in ([1, 2], [2, 3]):
        sales_rows = [
            {
                "sales_territory_key": 1,
                "customer_key": n,
                "order_date": datetime(2025, 1, 1),
            }
            for n in customer_keys
        ]
        batch_df = make_warehouse(spark, fact_internet_sales=sales_rows)[
            "fact_internet_sales"
        ]
        store.append(sketches.MONTHLY_REACH, sketches.build_monthly_reach(batch_df))
    reach_df = sketches.estimate_reach_by_period(store.read(sketches.MONTHLY_REACH))
    assert_same_rows(
        reach_df, [(1, period, 3, 4) for period in ("2025-01", "2025", "all")]
    )


def test_reach_stays_accurate_at_high_cardinality(spark):
    sales_df = spark.range(600_000).selectExpr(
        "1L AS sales_territory_key",
        "id div 2 AS customer_key",
        "make_date(2024 + id % 2, 1, 1) AS order_date",
    )
    for _, _, estimate, _ in collect_rows(
        sketches.estimate_reach_by_period(sketches.build_monthly_reach(sales_df))
    ):
        assert estimate == pytest.approx(300_000, rel=0.03)


def test_percentile_rank_error_is_within_tolerance(spark, extract):
    values_by_group = {
        row[:2]: row[2] for row in collect_rows(run_sql(extract, SORTED_METRICS))
    }
    estimates = collect_rows(sketches.approx_sales_percentiles(spark, extract))
    assert {row[:3] for row in estimates} == {
        (*group, percentile) for group in values_by_group for percentile in (50, 90, 99)
    }
    for territory, metric, percentile, count, estimate in estimates:
        sorted_values = values_by_group[territory, metric]
        assert count == len(sorted_values)
        assert bisect_left(sorted_values, estimate) <= (percentile + 0.5) / 100 * count
        assert bisect_right(sorted_values, estimate) >= (percentile - 0.5) / 100 * count


def test_frequent_product_estimates_are_within_error_bounds(spark, extract):
    exact_counts = dict(collect_rows(run_sql(extract, LINES_PER_PRODUCT)))
    assert_frequent_item_estimates(
        collect_rows(sketches.approx_frequent_products(spark, extract)),
        exact_counts,
        sum(exact_counts.values()),
    )


@pytest.mark.parametrize(
    "position",
    ["id", "399999 - id", "id * 7919 % 400000"],
    ids=["first", "last", "scattered"],
)
def test_frequent_products_are_detected_in_long_tail_distribution(spark, position):
    pos_col = expr(position)
    product_col = (
        when(pos_col < 2000, -1)
        .when(pos_col < 3599, -2)
        .when(pos_col < 50_000, -3)
        .otherwise(pos_col)
    )
    warehouse = {
        "fact_internet_sales": spark.range(0, 400_000, 1, 3).select(
            product_col.alias("product_key")
        )
    }
    estimates = collect_rows(sketches.approx_frequent_products(spark, warehouse))
    assert_frequent_item_estimates(estimates, {-1: 2000, -2: 1599, -3: 46_401}, 400_000)


def test_empty_input_returns_no_estimates(spark, empty_extract):
    jobs = (
        sketches.approx_customer_reach,
        sketches.approx_sales_percentiles,
        sketches.approx_frequent_products,
    )
    assert [collect_rows(job(spark, empty_extract)) for job in jobs] == [[], [], []]
