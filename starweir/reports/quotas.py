"""Sales quota and employee reports.

`quota_by_year`, `quota_by_quarter` and `quota_by_month` are the levels of one drill-down. They take the
same filter parameters, and only the level matching those filters returns rows. A quota's year and quarter
are the period it applies to; its month is the month in which it was set.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from starweir.functions.dates import age_range
from starweir.functions.numbers import sum_money, round_to_two_places
from starweir.operators.star import sort_by_measure_desc, aggregate_by_dimension
from starweir.sources.warehouse import Source, Warehouse, open_warehouse
from starweir.sources.warehouse_tables import QUARTER

# Employee age buckets: inclusive upper bound to label, plus the label for ages above the last bound.
EMPLOYEE_AGE_BUCKETS = {30: "<=30", 40: "31-40", 50: "41-50"}
OLDEST_EMPLOYEE_BUCKET = ">50"

# Display labels for gender codes, plus the fallback for any other value.
GENDER_LABELS = {"M": "Male", "F": "Female"}
OTHER_GENDER = "Unknown"

_QUOTA_MONTH = (*QUARTER, "month_number_of_year", "english_month_name")


def quota_by_year(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    quarter: int | None = None,
) -> DataFrame:
    """Sum quotas by year. Returns rows only when neither `year` nor `quarter` is set."""
    quotas = open_warehouse(spark, source)["fact_sales_quota"].filter(
        lit(year is None and quarter is None)
    )
    return quotas.groupBy("calendar_year").agg(_total_quota()).orderBy("calendar_year")


def quota_by_quarter(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    quarter: int | None = None,
) -> DataFrame:
    """Sum one year's quotas by quarter. Returns rows only when `year` is set and `quarter` is not."""
    period_filter = (col("calendar_year") == lit(year)) & lit(quarter is None)
    quotas = open_warehouse(spark, source)["fact_sales_quota"].filter(period_filter)
    return quotas.groupBy(*QUARTER).agg(_total_quota()).orderBy(*QUARTER)


def quota_by_month(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    quarter: int | None = None,
) -> DataFrame:
    """Sum one quarter's quotas by month. Returns rows only when both `year` and `quarter` are set."""
    warehouse = open_warehouse(spark, source)
    period_filter = (col("calendar_year") == lit(year)) & (
        col("calendar_quarter") == lit(quarter)
    )
    quotas = warehouse["fact_sales_quota"].filter(period_filter)
    dates = warehouse["dim_date"]
    totals = aggregate_by_dimension(
        quotas, dates, "date_key", _QUOTA_MONTH, total_sales_quota=_total_quota()
    )
    return totals.orderBy(*_QUOTA_MONTH)


def quota_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by their employees' total quota."""
    warehouse = open_warehouse(spark, source)
    totals = _quota_by(warehouse, warehouse["dim_employee"], ["department_name"])
    return sort_by_measure_desc(totals, "total_sales_quota")


def quota_by_employee(spark: SparkSession, source: Source) -> DataFrame:
    """Rank employees by total quota. Employees with the same name and title are grouped together."""
    warehouse = open_warehouse(spark, source)
    totals = _quota_by(
        warehouse, warehouse["dim_employee"], ["first_name", "last_name", "title"]
    )
    return sort_by_measure_desc(totals, "total_sales_quota")


def quota_by_manager(spark: SparkSession, source: Source) -> DataFrame:
    """Sum monthly quotas by manager and direct report. Employees without a manager are excluded."""
    warehouse = open_warehouse(spark, source)
    employees = warehouse["dim_employee"]
    managers = employees.selectExpr(
        "employee_key AS parent_employee_key",
        "first_name AS manager_first_name",
        "last_name AS manager_last_name",
    )
    totals = aggregate_by_dimension(
        warehouse["fact_sales_quota"].join(
            warehouse["dim_date"].drop(*QUARTER), "date_key"
        ),
        employees.join(managers, "parent_employee_key"),
        "employee_key",
        [
            "manager_first_name",
            "manager_last_name",
            "first_name",
            "last_name",
            *_QUOTA_MONTH,
        ],
        total_sales_quota=_total_quota(),
    )
    return totals.select(
        _full_name("manager_first_name", "manager_last_name").alias("parent_employee"),
        _full_name("first_name", "last_name").alias("child_employee"),
        *_QUOTA_MONTH,
        "total_sales_quota",
    ).orderBy("parent_employee", "child_employee", *_QUOTA_MONTH)


def employee_vacation_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee with their sales region, if any, and the monetary value of their vacation hours."""
    warehouse = open_warehouse(spark, source)
    gender_cases = [
        when(col("gender") == code, label) for code, label in GENDER_LABELS.items()
    ]
    return (
        warehouse["dim_employee"]
        .join(warehouse["dim_sales_territory"], "sales_territory_key", "left")
        .orderBy("last_name", "first_name", "employee_key")
        .select(
            "first_name",
            "last_name",
            coalesce(*gender_cases, lit(OTHER_GENDER)).alias("gender"),
            "hire_date",
            col("department_name").alias("department"),
            "sales_territory_region",
            "vacation_hours",
            round_to_two_places(col("vacation_hours") * col("base_rate")).alias(
                "vacation_value_amount"
            ),
        )
    )


def quota_by_age_range(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Sum quotas by employee age range. Age is computed on `as_of` (default today), not on the quota date."""
    warehouse = open_warehouse(spark, source)
    employees = warehouse["dim_employee"].withColumn(
        "age_range",
        age_range("birth_date", as_of, EMPLOYEE_AGE_BUCKETS, OLDEST_EMPLOYEE_BUCKET),
    )
    return _quota_by(warehouse, employees, ["age_range"]).orderBy("age_range")


def _quota_by(
    warehouse: Warehouse, employees: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    quotas = warehouse["fact_sales_quota"]
    return aggregate_by_dimension(
        quotas, employees, "employee_key", group_cols, total_sales_quota=_total_quota()
    )


def _total_quota() -> Column:
    return sum_money("sales_amount_quota").alias("total_sales_quota")


def _full_name(first_name_col: str, last_name_col: str) -> Column:
    """Concatenate first and last name. Null if either is null, as a partial name could match someone else."""
    return concat(first_name_col, lit(" "), last_name_col)
