"""Run all 35 warehouse reports in one job and read the saved results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from starweir.parallel import map_concurrently
from starweir.plans.shared_totals import write_shared_aggregates
from starweir.plans.warehouse_load import row_counts
from starweir.reports import call_center, customers, finance, inventory, quotas, sales
from starweir.session import temporary_folder
from starweir.sources.store import TableStore
from starweir.sources.tables import Table
from starweir.sources.warehouse import Source, open_warehouse

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        finance.finance_by_ownership,
        finance.finance_by_quarter,
        finance.finance_by_month,
        finance.finance_by_week,
        finance.top_currencies,
        finance.finance_by_organization,
        finance.finance_by_department,
        finance.finance_by_scenario,
        finance.finance_by_account,
        call_center.call_center_totals,
        call_center.calls_by_date_shift,
        call_center.calls_by_month_day_type,
        customers.responses_by_gender,
        customers.first_purchase_cohorts,
        customers.categories_by_demographic,
        customers.categories_by_age_range,
        inventory.inventory_valuation,
        inventory.safety_stock_status,
        inventory.top_finished_goods,
        inventory.slowest_moving_products,
        sales.sales_by_year,
        sales.sales_by_quarter,
        sales.sales_by_month,
        sales.top_products_by_sales,
        sales.sales_by_territory,
        sales.net_sales_lines,
        sales.days_to_ship,
        quotas.quota_by_year,
        quotas.quota_by_quarter,
        quotas.quota_by_month,
        quotas.quota_by_department,
        quotas.quota_by_employee,
        quotas.quota_by_manager,
        quotas.employee_vacation_value,
        quotas.quota_by_age_range,
    )
}

# The upper levels of the quota drill-down are also saved, with the filters for deeper levels cleared.
_DRILL_DOWN_LEVELS = {
    "quota_by_year": {"year": None, "quarter": None},
    "quota_by_quarter": {"quarter": None},
}


@dataclass(frozen=True)
class ReportParameters:
    """Parameters for a report run. Each report receives only those declared in its signature."""

    as_of: date | None = None
    stock_date: date | None = None
    threshold_pct: float = inventory.DEFAULT_THRESHOLD_PCT
    territory_group: str | None = None
    year: int | None = None
    quarter: int | None = None


def build_report(
    spark: SparkSession, source: Source, name: str, parameters: ReportParameters
) -> DataFrame:
    """Build the named report with the same arguments it receives in a full report run."""
    report = REPORTS[name]
    all_kwargs = asdict(parameters) | _DRILL_DOWN_LEVELS.get(name, {})
    report_kwargs = {
        key: value
        for key, value in all_kwargs.items()
        if key in signature(report).parameters
    }
    return report(spark, source, **report_kwargs)


def run_reports(
    spark: SparkSession,
    source: Source,
    target: str,
    parameters: ReportParameters | None = None,
) -> DataFrame:
    """Write each report to its own folder under `target` and return the row count per report.

    Previous results are replaced in one atomic commit, so a failed run leaves them intact.
    """
    warehouse = open_warehouse(spark, source, verify=True)
    parameters = parameters or ReportParameters()

    with (
        temporary_folder(spark, "report-totals") as scratch_folder,
        TableStore(spark, target).transaction() as transaction,
    ):
        aggregated_sources = write_shared_aggregates(spark, warehouse, scratch_folder)

        def write_report(name: str) -> DataFrame:
            df = build_report(
                spark, aggregated_sources.get(name, warehouse), name, parameters
            )
            table = Table.holding(name, df)
            transaction.replace(table, df)
            return transaction.read(table)

        saved_reports = dict(
            zip(REPORTS, map_concurrently(spark, write_report, REPORTS), strict=True)
        )
    return row_counts(saved_reports).withColumnRenamed("table_name", "report")


def read_report(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read a saved report, restoring its sort order from the file number and the row index within each file."""
    df = spark.read.parquet(*TableStore(spark, target).snapshot().paths(name))
    file_name = col("_metadata.file_name")
    return df.orderBy(length(file_name), file_name, "_metadata.row_index")
