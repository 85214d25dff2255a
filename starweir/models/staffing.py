"""Model call volume per shift as a function of the number of operators on duty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_r2, regr_slope, when

from starweir.sources.warehouse import Source, open_warehouse


def call_volume_model(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear regression per shift and day type: calls = base_calls + calls_per_operator * operators.

    The coefficients are null if staffing is constant, and `r_squared` is null if either variable is constant.
    """
    calls = col("calls")
    operators = col("total_operators")

    def has_variance(column: Column) -> Column:
        return F.min(column) < F.max(column)

    return (
        open_warehouse(spark, source)["fact_call_center"]
        .dropna(subset=["calls", "total_operators"])
        .groupBy("shift", "wage_type")
        .agg(
            count("*").alias("row_count"),
            when(has_variance(operators), regr_slope(calls, operators)).alias(
                "calls_per_operator"
            ),
            when(has_variance(operators), regr_intercept(calls, operators)).alias(
                "base_calls"
            ),
            when(
                has_variance(operators) & has_variance(calls), regr_r2(calls, operators)
            ).alias("r_squared"),
        )
    )
