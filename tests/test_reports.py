from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from starweir.plans import presets
from starweir.plans.report_run import (
    REPORTS,
    ReportParameters,
    build_report,
    read_report,
    run_reports,
)
from starweir.plans.report_run_sql import REPORT_ROW_COUNTS, REPORT_SQL
from starweir.reports import call_center, customers, inventory, quotas, sales
from tests.building import make_warehouse
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

PARAMETERS = ReportParameters(as_of=presets.EXTRACT_DATE, year=2024, quarter=2)

# Sort columns for each report. A leading minus means descending; nulls sort as the lowest value.
SORT_ORDERS = {
    "finance_by_ownership": "percentage_of_ownership",
    "finance_by_quarter": "calendar_year calendar_quarter",
    "finance_by_month": "calendar_year month_number_of_year",
    "finance_by_week": "calendar_year week_number_of_year",
    "top_currencies": "-total_amount currency_name",
    "finance_by_organization": "-total_amount",
    "finance_by_department": "-total_amount",
    "finance_by_scenario": "-total_amount",
    "finance_by_account": "-total_amount",
    "call_center_totals": "",
    "calls_by_date_shift": "-call_date shift",
    "calls_by_month_day_type": "calendar_year month_number_of_year day_type",
    "responses_by_gender": "gender",
    "first_purchase_cohorts": "first_purchase_year first_purchase_month",
    "categories_by_demographic": "calendar_year month_number_of_year gender marital_status",
    "categories_by_age_range": "age_range",
    "inventory_valuation": "-total_units_balance",
    "safety_stock_status": "-pct_of_safety_stock",
    "top_finished_goods": "-total_units_balance english_product_name standard_cost list_price dealer_price",
    "slowest_moving_products": "total_units_out english_product_name",
    "sales_by_year": "calendar_year",
    "sales_by_quarter": "calendar_year calendar_quarter",
    "sales_by_month": "calendar_year month_number_of_year",
    "top_products_by_sales": "-total_sales_amount english_product_name",
    "sales_by_territory": "-total_sales_amount",
    "net_sales_lines": "sales_order_number",
    "days_to_ship": "-days_to_ship",
    "quota_by_year": "calendar_year",
    "quota_by_quarter": "calendar_quarter",
    "quota_by_month": "month_number_of_year",
    "quota_by_department": "-total_sales_quota",
    "quota_by_employee": "-total_sales_quota",
    "quota_by_manager": "parent_employee child_employee calendar_year calendar_quarter month_number_of_year",
    "employee_vacation_value": "last_name first_name",
    "quota_by_age_range": "age_range",
}


def assert_sorted(rows: list[dict], sort_order: str) -> None:
    sorted_rows = list(rows)
    for term in reversed(sort_order.split()):
        column = term.lstrip("-")
        sorted_rows.sort(
            key=lambda row, column=column: (row[column] is not None, row[column]),
            reverse=term != column,
        )
    assert rows == sorted_rows


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_and_is_sorted(spark, extract, name):
    result = build_report(spark, extract, name, PARAMETERS).toArrow()
    assert result.num_rows
    assert_matches_sql(result, extract, REPORT_SQL[name])
    assert_sorted(result.to_pylist(), SORT_ORDERS[name])


def test_saved_reports_are_complete_sorted_and_overwritten_on_rerun(
    spark, odd_extract, empty_extract, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    target_path = str(tmp_path)
    assert_matches_sql(
        run_reports(spark, odd_extract, target_path, PARAMETERS),
        odd_extract,
        REPORT_ROW_COUNTS,
    )
    for name in REPORTS:
        saved_report = read_report(spark, target_path, name).toArrow()
        assert_matches_sql(saved_report, odd_extract, REPORT_SQL[name])
        assert_sorted(saved_report.to_pylist(), SORT_ORDERS[name])

    row_counts = dict(collect_rows(run_reports(spark, empty_extract, target_path)))
    assert row_counts == {name: int(name == "call_center_totals") for name in REPORTS}
    assert collect_rows(read_report(spark, target_path, "call_center_totals")) == [
        (None, None, None)
    ]
    assert_matches_sql(
        read_report(spark, target_path, "quota_by_month"),
        empty_extract,
        REPORT_SQL["quota_by_month"],
    )


def test_mean_handling_time_is_truncated_toward_zero(spark):
    times_by_wage_type = {"a": [1, 2, None], "b": [-1, -2], "c": [None]}
    shifts = [
        {"date_key": 1, "wage_type": wage_type, "average_time_per_issue": seconds}
        for wage_type, times in times_by_wage_type.items()
        for seconds in times
    ]
    warehouse = make_warehouse(
        spark, fact_call_center=shifts, dim_date=[{"date_key": 1}]
    )
    result_df = call_center.calls_by_month_day_type(spark, warehouse).select(
        "day_type", "avg_time_per_issue"
    )
    assert collect_rows(result_df) == [("a", 1), ("b", -1), ("c", None)]


def test_age_counts_calendar_years_and_defaults_to_today(spark):
    current_year = date.today().year
    birth_dates = [date(current_year - 14, 6, 1), date(current_year - 20, 12, 31), None]
    warehouse = make_warehouse(
        spark,
        dim_customer=[
            {"customer_key": key, "birth_date": birth_date}
            for key, birth_date in enumerate(birth_dates)
        ],
        fact_survey_response=[
            {"customer_key": key, "product_category_key": key} for key in range(3)
        ],
    )
    assert collect_rows(customers.categories_by_age_range(spark, warehouse)) == [
        ("16-25", 1),
        ("<16", 1),
        (">40", 1),
    ]
    future_df = customers.categories_by_age_range(
        spark, warehouse, date(current_year + 6, 1, 1)
    )
    assert collect_rows(future_df) == [("16-25", 1), ("26-40", 1), (">40", 1)]


def test_safety_stock_status_uses_unrounded_percentage(spark):
    cases = {
        "just short": (79_996, 100_000),
        "at threshold": (4, 5),
        "nearly full": (99_996, 100_000),
        "full": (7, 7),
        "half a cent": (100_005, 100_000),
        "both negative": (-9, -10),
        "huge": (2_000_000_000, 1),
        "no level": (5, 0),
    }
    warehouse = make_warehouse(
        spark,
        dim_product=[
            {
                "product_key": key,
                "english_product_name": name,
                "safety_stock_level": cases[name][1],
            }
            for key, name in enumerate(cases)
        ],
        fact_product_inventory=[
            {"product_key": key, "units_balance": cases[name][0]}
            for key, name in enumerate(cases)
        ],
    )
    columns = ["english_product_name", "pct_of_safety_stock", "stock_status"]
    assert collect_rows(
        inventory.safety_stock_status(spark, warehouse).select(columns)
    ) == [
        ("half a cent", Decimal("100.01"), inventory.STATUS_EXCEEDING),
        ("full", Decimal("100.00"), inventory.STATUS_EXCEEDING),
        ("nearly full", Decimal("100.00"), inventory.STATUS_NEARING),
        ("both negative", Decimal("90.00"), inventory.STATUS_NEARING),
        ("at threshold", Decimal("80.00"), inventory.STATUS_NEARING),
        ("huge", None, inventory.STATUS_EXCEEDING),
    ]
    assert (
        inventory.safety_stock_status(spark, warehouse, threshold_pct=79.996).count()
        == 7
    )
    assert (
        inventory.safety_stock_status(spark, warehouse, threshold_pct=100).count() == 3
    )


def test_valuation_uses_latest_fact_date_or_specified_date(spark):
    earlier_date = date(2025, 1, 1)
    latest_date = date(2025, 1, 2)
    stock_row = {
        "product_key": 1,
        "movement_date": earlier_date,
        "units_balance": 3,
        "unit_cost": Decimal("1.5"),
    }
    warehouse = make_warehouse(
        spark,
        dim_product=[{"product_key": 1, "english_product_name": "bolt"}],
        fact_product_inventory=[
            stock_row,
            stock_row,
            {"product_key": 404, "movement_date": latest_date},
        ],
    )
    assert collect_rows(inventory.inventory_valuation(spark, warehouse)) == []
    assert collect_rows(
        inventory.inventory_valuation(spark, warehouse, earlier_date)
    ) == [("bolt", None, 6, Decimal(9))]


def test_products_are_grouped_by_name_before_ranking(spark):
    product_sales = [("twin", 4), ("twin", 4), ("b", 7), ("a", 7)]
    warehouse = make_warehouse(
        spark,
        dim_product=[
            {"product_key": key, "english_product_name": name}
            for key, (name, _) in enumerate(product_sales)
        ],
        fact_internet_sales=[
            {"product_key": key, "sales_amount": amount}
            for key, (_, amount) in enumerate(product_sales)
        ],
    )
    assert collect_rows(sales.top_products_by_sales(spark, warehouse, n=2)) == [
        ("twin", 8),
        ("a", 7),
    ]


def test_territory_filter_ignores_case_and_trailing_spaces_but_grouping_does_not(spark):
    groups = ["Süd", "SÜD  ", " Süd", "Sud", None]
    warehouse = make_warehouse(
        spark,
        dim_sales_territory=[
            {"sales_territory_key": n, "sales_territory_group": g}
            for n, g in enumerate(groups)
        ],
        fact_internet_sales=[
            {"sales_territory_key": n, "sales_amount": n} for n in range(len(groups))
        ],
    )
    filtered_df = sales.sales_by_territory(spark, warehouse, "süd ")
    assert collect_rows(filtered_df) == [
        ("SÜD  ", None, None, 1),
        ("Süd", None, None, 0),
    ]


def test_days_to_ship_uses_calendar_date_difference(spark):
    order_date = datetime(2025, 3, 8, 23, 59)
    ship_dates = [
        datetime(2025, 3, 9, 0, 1),
        datetime(2025, 3, 8, 0, 0),
        datetime(2025, 3, 7, 23, 59),
        None,
    ]
    warehouse = make_warehouse(
        spark,
        fact_internet_sales=[
            {"order_date": order_date, "ship_date": s} for s in ship_dates
        ],
    )
    assert collect_rows(
        sales.days_to_ship(spark, warehouse).select("days_to_ship")
    ) == [(1,), (0,), (-1,), (None,)]


@pytest.mark.parametrize(
    ("year", "quarter", "filled"),
    [
        (None, None, [1, 0, 0]),
        (2024, None, [0, 1, 0]),
        (2024, 2, [0, 0, 1]),
        (None, 2, [0, 0, 0]),
    ],
)
def test_quota_drill_down_returns_rows_only_for_selected_level(
    spark, year, quarter, filled
):
    warehouse = make_warehouse(
        spark,
        fact_sales_quota=[
            {"date_key": 1, "calendar_year": 2024, "calendar_quarter": 2}
        ],
        dim_date=[{"date_key": 1, "calendar_year": 2023, "calendar_quarter": 4}],
    )
    reports = (quotas.quota_by_year, quotas.quota_by_quarter, quotas.quota_by_month)
    assert [
        report(spark, warehouse, year, quarter).count() for report in reports
    ] == filled


def test_quota_by_manager_uses_direct_manager_and_concatenates_names_after_grouping(
    spark,
):
    employees = [
        (1, None, "Top", "Boss"),
        (2, 1, "Ann Lee", "Ray"),
        (3, 1, "Ann", "Lee Ray"),
        (4, 2, None, "Solo"),
    ]
    warehouse = make_warehouse(
        spark,
        dim_employee=[
            {
                "employee_key": key,
                "parent_employee_key": parent_key,
                "first_name": first_name,
                "last_name": last_name,
            }
            for key, parent_key, first_name, last_name in employees
        ],
        fact_sales_quota=[
            {"employee_key": key, "date_key": 1, "sales_amount_quota": key}
            for key in range(1, 5)
        ],
        dim_date=[{"date_key": 1}],
    )
    assert_same_rows(
        quotas.quota_by_manager(spark, warehouse).select(
            "parent_employee", "child_employee", "total_sales_quota"
        ),
        [
            ("Top Boss", "Ann Lee Ray", 2),
            ("Top Boss", "Ann Lee Ray", 3),
            ("Ann Lee Ray", None, 4),
        ],
    )
