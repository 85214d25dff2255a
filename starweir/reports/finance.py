"""Reports on finance postings. Amounts are summed as posted, across all scenarios and without currency conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starweir.functions.numbers import ratio, sum_money
from starweir.operators.star import sort_by_measure_desc, aggregate_by_dimension
from starweir.sources.warehouse import Source, open_warehouse
from starweir.sources.warehouse_tables import MONTH, QUARTER, WEEK


def finance_by_ownership(spark: SparkSession, source: Source) -> DataFrame:
    """Count, sum and average postings by the organization's ownership percentage, treated as categorical."""
    warehouse = open_warehouse(spark, source)
    totals = aggregate_by_dimension(
        warehouse["fact_finance"],
        warehouse["dim_organization"],
        "organization_key",
        ["percentage_of_ownership"],
        record_count=count("*"),
        total_amount=sum_money("amount"),
        amount_count=count("amount"),
    )
    return (
        totals.withColumn("avg_amount", ratio(col("total_amount"), col("amount_count")))
        .drop("amount_count")
        .orderBy("percentage_of_ownership")
    )


def finance_by_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Sum posted amounts by calendar quarter."""
    return _sum_amounts_by(spark, source, "date", QUARTER).orderBy(*QUARTER)


def finance_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Sum posted amounts by calendar month."""
    return _sum_amounts_by(spark, source, "date", MONTH).orderBy(*MONTH)


def finance_by_week(spark: SparkSession, source: Source) -> DataFrame:
    """Sum posted amounts by week as defined in the date dimension, which is not the ISO week."""
    return _sum_amounts_by(spark, source, "date", WEEK).orderBy(*WEEK)


def top_currencies(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """Return the top `n` currencies by the total amount posted by organizations that use them."""
    warehouse = open_warehouse(spark, source)
    totals = aggregate_by_dimension(
        warehouse["fact_finance"],
        warehouse["dim_organization"].join(warehouse["dim_currency"], "currency_key"),
        "organization_key",
        ["currency_name"],
        total_amount=sum_money("amount"),
    )
    return sort_by_measure_desc(totals, "total_amount").limit(n)


def finance_by_organization(spark: SparkSession, source: Source) -> DataFrame:
    """Rank organizations by total posted amount."""
    return _rank_by_amount(spark, source, "organization", ["organization_name"])


def finance_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Rank department groups by total posted amount."""
    return _rank_by_amount(spark, source, "department_group", ["department_group_name"])


def finance_by_scenario(spark: SparkSession, source: Source) -> DataFrame:
    """Rank scenarios, such as actual, budget and forecast, by total posted amount."""
    return _rank_by_amount(spark, source, "scenario", ["scenario_name"])


def finance_by_account(spark: SparkSession, source: Source) -> DataFrame:
    """Rank accounts by total posted amount."""
    return _rank_by_amount(
        spark, source, "account", ["account_description", "account_type"]
    )


def _rank_by_amount(
    spark: SparkSession, source: Source, dim_name: str, group_by: Sequence[str]
) -> DataFrame:
    return sort_by_measure_desc(
        _sum_amounts_by(spark, source, dim_name, group_by), "total_amount"
    )


def _sum_amounts_by(
    spark: SparkSession, source: Source, dim_name: str, group_by: Sequence[str]
) -> DataFrame:
    warehouse = open_warehouse(spark, source)
    postings = warehouse["fact_finance"]
    dimension = warehouse[f"dim_{dim_name}"]
    return aggregate_by_dimension(
        postings,
        dimension,
        f"{dim_name}_key",
        group_by,
        total_amount=sum_money("amount"),
    )
