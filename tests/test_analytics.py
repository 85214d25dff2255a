from __future__ import annotations

from datetime import date, datetime

import pytest

from starweir.analytics import (
    assortment,
    assortment_sql,
    budget,
    budget_sql,
    fulfilment,
    fulfilment_sql,
    loyalty,
    loyalty_sql,
    organization,
    organization_sql,
    quality,
    quality_sql,
    revenue,
    revenue_sql,
    stock,
    stock_sql,
)
from starweir.models import staffing, staffing_sql
from starweir.plans import presets
from tests.building import make_warehouse
from tests.comparing import assert_matches_sql, assert_same_rows

ANALYSES = {
    assortment.product_abc_classes: assortment_sql.PRODUCT_CLASSES,
    budget.finance_budget_variance: budget_sql.BUDGET_VARIANCE,
    fulfilment.order_backlog: fulfilment_sql.ORDER_BACKLOG,
    loyalty.cohort_retention: loyalty_sql.COHORT_RETENTION,
    loyalty.survey_conversion: loyalty_sql.SURVEY_CONVERSION,
    organization.management_chain: organization_sql.MANAGEMENT_CHAIN,
    organization.quota_attainment: organization_sql.QUOTA_ATTAINMENT,
    organization.quota_hierarchy_rollup: organization_sql.QUOTA_HIERARCHY_ROLLUP,
    presets.current_stock_cover: stock_sql.STOCK_COVER,
    quality.warehouse_key_check: quality_sql.KEY_CHECK,
    quality.warehouse_profile: quality_sql.WAREHOUSE_PROFILE,
    quality.order_line_violations: quality_sql.ORDER_LINE_VIOLATIONS,
    revenue.product_margin: revenue_sql.PRODUCT_MARGIN,
    revenue.sales_growth: revenue_sql.SALES_GROWTH,
    revenue.sales_rollup: revenue_sql.SALES_ROLLUP,
    revenue.top_products_per_territory: revenue_sql.TOP_PRODUCTS_PER_TERRITORY,
    staffing.call_volume_model: staffing_sql.CALL_VOLUME_MODEL,
    stock.month_end_inventory: stock_sql.MONTH_END_INVENTORY,
    stock.stockout_periods: stock_sql.STOCKOUT_PERIODS,
}
parametrize_analyses = pytest.mark.parametrize(
    "analysis", ANALYSES, ids=lambda analysis: analysis.__name__
)


@parametrize_analyses
def test_analysis_matches_sql(spark, extract, analysis):
    result = analysis(spark, extract).toArrow()
    assert result.num_rows
    assert_matches_sql(result, extract, ANALYSES[analysis])


@parametrize_analyses
def test_analysis_matches_sql_on_empty_warehouse(spark, empty_extract, analysis):
    assert_matches_sql(
        analysis(spark, empty_extract), empty_extract, ANALYSES[analysis]
    )


def test_sales_growth_compares_calendar_months_across_gaps(spark):
    monthly_sales = {(2023, 11): -50, (2024, 1): 10, (2024, 10): 20, (2024, 11): 100}
    lines = [
        {"product_key": 1, "order_date": datetime(*month, 28), "sales_amount": amount}
        for month, amount in monthly_sales.items()
    ]
    assert_same_rows(
        revenue.sales_growth(
            spark, make_warehouse(spark, fact_internet_sales=lines)
        ).drop("product_key"),
        [
            (date(2023, 11, 1), -50, 0, 0, -50, None),
            (date(2024, 1, 1), 10, 0, 0, 10, None),
            (date(2024, 10, 1), 20, 0, 0, 30, None),
            (date(2024, 11, 1), 100, 20, -50, 130, 300.0),
        ],
    )


def test_margin_uses_cost_as_of_order_date(spark):
    line = {
        "product_key": 1,
        "order_quantity": 2,
        "sales_amount": 100,
        "tax_amt": 7,
        "freight": 3,
    }
    costs = [
        (date(2022, 5, 1), 10),
        (date(2022, 5, 1), 12),
        (date(2023, 1, 1), None),
        (date(2023, 5, 2), 99),
    ]
    warehouse = make_warehouse(
        spark,
        dim_product=[{"product_key": 1, "standard_cost": 5}],
        fact_internet_sales=[
            {**line, "order_date": datetime(year, 5, 1)} for year in (2021, 2022, 2023)
        ],
        fact_product_inventory=[
            {"product_key": 1, "movement_date": day, "unit_cost": cost}
            for day, cost in costs
        ],
    )
    assert_same_rows(
        revenue.product_margin(spark, warehouse),
        [(1, 2021, 1, 90, 10, 80), (1, 2022, 1, 90, 24, 66), (1, 2023, 1, 90, 24, 66)],
    )


def test_conversion_window_bounds_are_inclusive(spark):
    order_dates = [
        datetime(2024, 12, 31, 23),
        datetime(2025, 1, 1),
        datetime(2025, 1, 31, 23),
        datetime(2025, 2, 1),
    ]
    warehouse = make_warehouse(
        spark,
        dim_date=[
            {"date_key": 1, "full_date_alternate_key": date(2025, 1, 1)},
            {"date_key": 2},
        ],
        dim_product=[{"product_key": n, "product_category_key": n} for n in range(4)],
        fact_survey_response=[
            {"date_key": day, "customer_key": 1, "product_category_key": n}
            for n in range(4)
            for day in (1, 2)
        ],
        fact_internet_sales=[
            {
                "customer_key": 1,
                "product_key": n,
                "order_quantity": 1,
                "order_date": order_date,
            }
            for n, order_date in enumerate(order_dates)
        ],
    )
    assert_same_rows(
        loyalty.survey_conversion(spark, warehouse),
        [(0, 2, 0, 0.0), (1, 2, 1, 0.5), (2, 2, 1, 0.5), (3, 2, 0, 0.0)],
    )


def test_latest_stock_count_prefers_latest_date_then_lowest_balance(spark):
    int_min, int_max = -(2**31), 2**31 - 1
    counts = [
        (1, date(1969, 12, 31), int_min),
        (1, date(1970, 1, 1), int_max),
        (1, date(1970, 1, 2), None),
    ]
    counts += [(2, date(9999, 12, 31), balance) for balance in (int_max, int_min, 0)]
    rows = [
        {"product_key": key, "movement_date": day, "units_balance": balance}
        for key, day, balance in counts
    ]
    inventory_df = make_warehouse(spark, fact_product_inventory=rows)[
        "fact_product_inventory"
    ]
    assert_same_rows(
        stock.get_latest_stock_counts(inventory_df),
        [(1, date(1970, 1, 1), int_max), (2, date(9999, 12, 31), int_min)],
    )


def test_month_end_inventory_forward_fills_missing_months(spark):
    counts = [
        (1, date(2024, 1, 9), 5, None),
        (1, date(2024, 1, 9), 5, 2),
        (1, date(2024, 1, 9), 6, 1),
    ]
    counts += [(2, date(2024, 3, 1), 1, None), (3, date(2030, 1, 1), None, 1)]
    columns = ("product_key", "movement_date", "units_balance", "unit_cost")
    rows = [dict(zip(columns, count, strict=True)) for count in counts]
    forward_filled = [
        (1, date(2024, *month_end), date(2024, 1, 9), 5, 10)
        for month_end in ((1, 31), (2, 29), (3, 31))
    ]
    assert_same_rows(
        stock.month_end_inventory(
            spark, make_warehouse(spark, fact_product_inventory=rows)
        ),
        [*forward_filled, (2, date(2024, 3, 31), date(2024, 3, 1), 1, None)],
    )


def test_stockout_ends_on_first_day_with_all_balances_positive(spark):
    counts = [(1, 5), (2, 0), (3, -1), (4, 9), (4, 0), (6, 1), (7, None), (8, 0)]
    rows = [
        {
            "product_key": 1,
            "movement_date": date(2025, 1, day),
            "units_balance": balance,
        }
        for day, balance in counts
    ]
    assert_same_rows(
        stock.stockout_periods(
            spark, make_warehouse(spark, fact_product_inventory=rows)
        ),
        [(1, date(2025, 1, 2), date(2025, 1, 6), 4), (1, date(2025, 1, 8), None, None)],
    )


def test_backlog_keeps_unshipped_lines_and_never_goes_negative(spark):
    ship_dates = [
        datetime(2025, 1, 1),
        datetime(2025, 1, 2, 23),
        datetime(2025, 1, 5),
        None,
    ]
    lines = [
        {"order_date": datetime(2025, 1, 2, 12), "ship_date": ship_date}
        for ship_date in ship_dates
    ]
    assert_same_rows(
        fulfilment.order_backlog(
            spark, make_warehouse(spark, fact_internet_sales=lines)
        ),
        [(None, date(2025, 1, 2), 4, 2, 2), (None, date(2025, 1, 5), 0, 1, 1)],
    )
