"""Budget vs. actual variance analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starweir.functions.numbers import zero_if_null, percent, sum_money
from starweir.sources.warehouse import Source, open_warehouse
from starweir.sources.warehouse_tables import QUARTER


def finance_budget_variance(
    spark: SparkSession, source: Source, actual: str = "Actual", budget: str = "Budget"
) -> DataFrame:
    """Compute the variance between two scenarios, matched by exact name, per organization, account type and quarter.

    The percentage is relative to the absolute budget amount, so it has the same sign as the variance.
    """
    warehouse = open_warehouse(spark, source)

    def sum_for_scenario(scenario: str) -> Column:
        return zero_if_null(
            sum_money(when(col("scenario_name") == scenario, col("amount")))
        )

    return (
        warehouse["fact_finance"]
        .join(
            warehouse["dim_scenario"].filter(col("scenario_name").isin(actual, budget)),
            "scenario_key",
        )
        .join(warehouse["dim_date"], "date_key")
        .join(warehouse["dim_organization"], "organization_key")
        .join(warehouse["dim_account"], "account_key")
        .groupBy("organization_name", "account_type", *QUARTER)
        .agg(
            sum_for_scenario(actual).alias("actual_amount"),
            sum_for_scenario(budget).alias("budget_amount"),
        )
        .withColumn("variance_amount", col("actual_amount") - col("budget_amount"))
        .withColumn(
            "variance_pct", percent(col("variance_amount"), F.abs("budget_amount"))
        )
    )
