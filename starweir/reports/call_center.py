"""Reports on call center volume and handling time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from starweir.functions.numbers import truncated_mean
from starweir.operators.star import aggregate_by_dimension
from starweir.sources.warehouse import Source, open_warehouse
from starweir.sources.warehouse_tables import MONTH


def call_center_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with total calls, issues raised and operator shifts."""
    return open_warehouse(spark, source)["fact_call_center"].agg(
        F.sum("calls").alias("total_calls"),
        F.sum("issues_raised").alias("total_issues_raised"),
        F.sum("total_operators").alias("total_operators"),
    )


def calls_by_date_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Sum calls by date and shift, most recent date first."""
    warehouse = open_warehouse(spark, source)
    dates = warehouse["dim_date"].withColumnRenamed(
        "full_date_alternate_key", "call_date"
    )
    totals = aggregate_by_dimension(
        warehouse["fact_call_center"],
        dates,
        "date_key",
        ["call_date", "shift"],
        total_calls=F.sum("calls"),
    )
    return totals.orderBy(desc("call_date"), "shift")


def calls_by_month_day_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return total calls and average handling time by month and day type.

    Handling time is averaged over shifts, not weighted by issue count, and truncated to whole seconds.
    """
    warehouse = open_warehouse(spark, source)
    totals = aggregate_by_dimension(
        warehouse["fact_call_center"].withColumnRenamed("wage_type", "day_type"),
        warehouse["dim_date"],
        "date_key",
        [*MONTH, "day_type"],
        total_calls=F.sum("calls"),
        seconds=F.sum("average_time_per_issue"),
        timed_shifts=count("average_time_per_issue"),
    )
    return (
        totals.withColumn(
            "avg_time_per_issue", truncated_mean(col("seconds"), col("timed_shifts"))
        )
        .drop("seconds", "timed_shifts")
        .orderBy("calendar_year", "month_number_of_year", "day_type")
    )
