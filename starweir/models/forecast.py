"""Monthly sales forecasts: a linear trend per territory with multiplicative seasonality shared by all territories.

A single territory has only a few noisy observations of each calendar month. Pooling the seasonality leaves
just two parameters to estimate per territory, so even a small one gets a stable forecast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    map_from_entries,
    month,
    sequence,
    struct,
    try_divide,
    when,
)

from starweir.functions.dates import date_or_today, month_from_index, month_index
from starweir.functions.numbers import clamp, zero_if_null, sum_money
from starweir.sources.warehouse import Source, open_warehouse

HALF_LIFE_MONTHS = 60.0

# A longer gap between sales means that the territory was closed or the earlier date is wrong.
_MAX_GAP_MONTHS = 12

# Clamp seasonal factors to these bounds so that sparse history cannot produce extreme forecasts.
_WEAKEST_SEASON, _STRONGEST_SEASON = 0.1, 10.0


def sales_forecast(
    spark: SparkSession,
    source: Source,
    start: date | None = None,
    months: int = 5,
    half_life_months: float = HALF_LIFE_MONTHS,
) -> DataFrame:
    """Forecast each territory's sales for `months` months from the month of `start` (default: the current month).

    The model is fitted on all earlier months only, with weights that halve every `half_life_months`.
    `actual_amount` holds each month's sales to date, so a `start` in the past produces a backtest.
    """
    first_month = month_index(date_or_today(start))
    series_df = _monthly_series(
        open_warehouse(spark, source)["fact_internet_sales"], first_month, months
    )
    t = col("t")
    sales = col("actual_amount").cast("double")
    weight = col("weight")
    series_df = series_df.withColumn(
        "weight", when(t < 0, col("credit") * F.pow(2.0, t / half_life_months))
    )

    factor = try_divide(F.sum(weight * sales), F.sum(weight * col("trend")))
    bounded_factor = clamp(
        coalesce(factor, lit(1.0)), _WEAKEST_SEASON, _STRONGEST_SEASON
    )
    seasonality_df = (
        series_df.withColumn("trend", _trend(sales))
        .groupBy("month_of_year")
        .agg(bounded_factor.alias("season"))
    )
    seasonal_factor = col("season")
    return (
        series_df.join(broadcast(seasonality_df), "month_of_year")
        .withColumn(
            "forecast_amount", _trend(sales / seasonal_factor) * seasonal_factor
        )
        .filter(t >= 0)
        .select(
            "sales_territory_key", "month_start", "actual_amount", "forecast_amount"
        )
    )


def _monthly_series(
    order_lines_df: DataFrame, first_month: Column, months: int
) -> DataFrame:
    """Return each territory's monthly totals through the forecast horizon. `t` is 0 in the first forecast month.

    Months without sales are zero-filled, except for long gaps, which split the history into active periods. Earlier
    periods are weighted by their share of the order lines (`credit`), so a few misdated lines cannot skew the trend.
    """
    t = col("t")
    territory_window = Window.partitionBy("sales_territory_key")
    month_window = territory_window.orderBy(t)
    period_window = Window.partitionBy("sales_territory_key", "spells_after")
    next_sale = lead(t).over(month_window)
    has_gap = next_sale - t > _MAX_GAP_MONTHS + 1
    history_df = (
        order_lines_df.dropna(
            subset=["sales_territory_key", "order_date", "sales_amount"]
        )
        .groupBy(
            "sales_territory_key", (month_index("order_date") - first_month).alias("t")
        )
        .agg(sum_money("sales_amount").alias("total"), count("*").alias("lines"))
        .withColumn(
            "totals",
            map_from_entries(collect_list(struct(t, "total")).over(territory_window)),
        )
        .filter(t < 0)
        .withColumns(
            {
                "pauses": has_gap,
                "until": coalesce(when(has_gap, t), next_sale - 1, lit(months - 1)),
            }
        )
        .withColumn(
            "spells_after", count_if("pauses").over(territory_window.orderBy(t.desc()))
        )
    )
    line_share = F.sum("lines").over(period_window) / F.sum("lines").over(
        territory_window
    )
    weighted_df = history_df.withColumn(
        "credit", when(col("spells_after") > 0, line_share).otherwise(1.0)
    )
    month_start = month_from_index(first_month + t)
    return weighted_df.withColumn("t", explode(sequence(t, "until"))).select(
        "sales_territory_key",
        t,
        "credit",
        month_start.alias("month_start"),
        month(month_start).alias("month_of_year"),
        zero_if_null(col("totals")[t]).alias("actual_amount"),
    )


def _trend(value: Column) -> Column:
    """Fit a weighted least-squares line to each territory's history and evaluate it at each row, floored at 0."""
    territory_window = Window.partitionBy("sales_territory_key")
    t = col("t").cast("double")

    def mean(term: Column) -> Column:
        return F.sum(col("weight") * term).over(territory_window) / F.sum(
            "weight"
        ).over(territory_window)

    variance = mean(t * t) - mean(t) * mean(t)
    slope = when(
        variance > 1e-6, (mean(t * value) - mean(t) * mean(value)) / variance
    ).otherwise(0.0)
    return greatest(mean(value) + slope * (t - mean(t)), lit(0.0))
