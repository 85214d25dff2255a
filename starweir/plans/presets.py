"""Preset runs for the 15 June 2025 extract. Each takes a Spark session and the extract folder.

Presets fix the dates and filters that the jobs otherwise take as arguments. Jobs that write output use
a new scratch folder and read their result back from it, so they serve as dry runs and as short
end-to-end examples.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from starweir.analytics import stock
from starweir.ingest import (
    audited,
    deletions,
    history,
    inspection,
    overwrite,
    quarantine,
)
from starweir.ingest.payloads import read_polls
from starweir.ingest.tables import API_POLLS, INGESTION_LOGS, POSTS
from starweir.models import forecast, segments, shipping
from starweir.plans.report_run import ReportParameters, run_reports
from starweir.plans.warehouse_load import publish_warehouse, table_sizes
from starweir.reports import customers, quotas
from starweir.session import create_scratch_folder
from starweir.sources.store import TableStore
from starweir.sources.tables import read_table

EXTRACT_DATE = date(2025, 6, 15)
EXTRACT_TIME = datetime(2025, 6, 15, 3, tzinfo=UTC)
EXTRACT_MIDPOINT = datetime(2025, 6, 15, 1, 30, tzinfo=UTC)
YEAR_START = date(2025, 1, 1)
LAST_FULL_MONTH = (datetime(2025, 5, 1, tzinfo=UTC), datetime(2025, 6, 1, tzinfo=UTC))
QUOTA_YEAR, QUOTA_QUARTER = 2024, 2

# The DAG and task IDs recorded in the audit log for these runs.
DAG_ID, TASK_ID = "posts_dag", "ingest_posts_task"


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sixteen warehouse tables and return their total and distinct row counts."""
    return table_sizes(
        publish_warehouse(spark, folder, create_scratch_folder(spark, "warehouse"))
    )


def run_warehouse_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write all 35 reports and return their row counts."""
    parameters = ReportParameters(
        as_of=EXTRACT_DATE, year=QUOTA_YEAR, quarter=QUOTA_QUARTER
    )
    return run_reports(
        spark, folder, create_scratch_folder(spark, "reports"), parameters
    )


def categories_by_age_range(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct product categories in survey responses by customer age range on the extract date."""
    return customers.categories_by_age_range(spark, folder, EXTRACT_DATE)


def quota_by_age_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return quotas by employee age range as of the extract date."""
    return quotas.quota_by_age_range(spark, folder, EXTRACT_DATE)


def quota_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarterly quotas for the last full year."""
    return quotas.quota_by_quarter(spark, folder, QUOTA_YEAR)


def quota_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly quotas for the same quarter as the extract, one year earlier."""
    return quotas.quota_by_month(spark, folder, QUOTA_YEAR, QUOTA_QUARTER)


def current_stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's stock and days of cover as of the extract date."""
    return stock.current_stock_cover(spark, folder, EXTRACT_DATE)


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast January to May sales from prior years and return the forecast alongside actuals."""
    return forecast.sales_forecast(spark, folder, YEAR_START)


def late_shipment_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Score the extract year's orders with a model trained on prior years."""
    return shipping.late_shipment_risk(spark, folder, YEAR_START)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute four customer segments as of the extract date."""
    return segments.customer_segments(spark, folder, EXTRACT_DATE)


def ingest_posts_audited(spark: SparkSession, folder: str) -> DataFrame:
    """Run audited ingestion on all polls and return the posts table."""
    return _run_audited_ingestion(spark, folder).read(POSTS)


def ingestion_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run audited ingestion on all polls and return the audit log."""
    return _run_audited_ingestion(spark, folder).read(INGESTION_LOGS)


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the audit log's five latest runs without ingesting any data."""
    return history.preview_runs(
        read_table(spark, folder, API_POLLS), read_table(spark, folder, POSTS)
    )


def ingest_posts_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Run overwrite ingestion on all polls and return the resulting posts."""
    store = _scratch_store(spark, "plain-ingestion")
    overwrite.create_fetched_posts(store, read_table(spark, folder, POSTS))
    overwrite.ingest_overwrite(read_polls(spark, folder), store)
    return overwrite.read_fetched_posts(store)


def posts_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posts after an initial load and a repeated table setup, which must leave them unchanged."""
    store = _scratch_store(spark, "first-load")
    audited.first_load(read_polls(spark, folder), store, EXTRACT_TIME)
    audited.create_tables(store)
    return store.read(POSTS)


def quarantine_post_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid records and return their field-level validation errors."""
    store = _scratch_store(spark, "quarantine")
    quarantine.quarantine_records(read_polls(spark, folder), store)
    return quarantine.read_quarantine_errors(store)


def soft_delete_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Soft-delete posts that the feed no longer returns."""
    polls = read_polls(spark, folder)
    posts = read_table(spark, folder, POSTS)
    return deletions.flag_deleted_posts(
        polls, posts, _scratch_store(spark, "deletions")
    )


def posts_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's version as of the midpoint of the extract's polling window."""
    return history.get_posts_as_of(
        history.post_change_history(spark, folder), EXTRACT_MIDPOINT
    )


def posts_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the posts ingested per author in the last full month."""
    return inspection.summarize_author_activity(
        read_table(spark, folder, POSTS), *LAST_FULL_MONTH
    )


def _run_audited_ingestion(spark: SparkSession, folder: str) -> TableStore:
    store = _scratch_store(spark, "audited-ingestion")
    audited.create_tables(store, read_table(spark, folder, POSTS))
    audited.ingest_audited(read_polls(spark, folder), store, DAG_ID, TASK_ID)
    return store


def _scratch_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, create_scratch_folder(spark, label))
