"""Inventory analyses based on each product's stock counts.

A stock count is an inventory row with a non-null product, date and balance. Counts for the same product
and day are deduplicated by keeping the lowest balance, so recounts and duplicate rows are never summed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    lag,
    last_day,
    lead,
    max_by,
    sequence,
    struct,
    unix_date,
    when,
)

from starweir.functions.dates import date_or_today, month_from_index, month_index
from starweir.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null, ratio
from starweir.sources.warehouse import Source, open_warehouse

SALES_WINDOW_DAYS = 90


def filter_valid_stock_counts(inventory_df: DataFrame) -> DataFrame:
    """Drop inventory rows with a null product key, date or balance."""
    return inventory_df.dropna(subset=["product_key", "movement_date", "units_balance"])


def get_latest_stock_counts(inventory_df: DataFrame) -> DataFrame:
    """Return each product's latest `movement_date` and `units_balance` from a batch or streaming DataFrame."""
    # Scale the date so that it dominates any 32-bit balance. Ordering by a struct would make Spark sort all counts.
    ordering_key = unix_date("movement_date").cast("long") * 2**32 - col(
        "units_balance"
    )
    return (
        filter_valid_stock_counts(inventory_df)
        .groupBy("product_key")
        .agg(
            F.max("movement_date").alias("movement_date"),
            max_by("units_balance", ordering_key).alias("units_balance"),
        )
    )


def current_stock_cover(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return each product's latest balance before `as_of` (default: today) and its days of cover.

    The sales rate is based on the preceding `SALES_WINDOW_DAYS` days. Cover is null unless net sales are positive.
    """
    warehouse = open_warehouse(spark, source)
    as_of_date = date_or_today(as_of)
    balances_df = get_latest_stock_counts(
        warehouse["fact_product_inventory"].filter(col("movement_date") < as_of_date)
    )
    start, end = (
        bound.cast("timestamp_ntz")
        for bound in (date_sub(as_of_date, SALES_WINDOW_DAYS), as_of_date)
    )
    recent_sales_df = (
        warehouse["fact_internet_sales"]
        .filter((col("order_date") >= start) & (col("order_date") < end))
        .groupBy("product_key")
        .agg(F.sum("order_quantity").alias("units_sold"))
    )
    balance = col("units_balance")
    units_sold = col("units_sold")
    return (
        balances_df.join(warehouse["dim_product"], "product_key")
        .join(recent_sales_df, "product_key", "left")
        .select(
            "product_key",
            "movement_date",
            balance,
            (balance < col("safety_stock_level")).alias("below_safety_stock"),
            zero_if_null(units_sold).alias("units_sold"),
            when(
                units_sold > 0,
                ratio(balance.cast("long") * SALES_WINDOW_DAYS, units_sold),
            ).alias("days_of_cover"),
        )
    )


def month_end_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's month-end balance and value, from its first count to the latest month in the data.

    Months without a count are forward-filled. Counts are first deduplicated to one per product and
    month, and each is then exploded into one row per month until the next count.
    """
    counts_df = filter_valid_stock_counts(
        open_warehouse(spark, source)["fact_product_inventory"]
    )
    cost = col("unit_cost")
    ordering_key = struct(
        -unix_date("movement_date"),
        "units_balance",
        cost.isNull(),
        cost,
        "movement_date",
    )
    monthly_df = counts_df.groupBy(
        "product_key", month_index("movement_date").alias("month")
    ).agg(F.min(ordering_key).alias("count"))
    next_count_month = lead("month").over(
        Window.partitionBy("product_key").orderBy("month")
    )
    last_month = counts_df.agg(month_index(F.max("movement_date"))).scalar()
    return (
        monthly_df.withColumn(
            "valid_through", coalesce(next_count_month - 1, last_month)
        )
        .withColumn("month", explode(sequence("month", "valid_through")))
        .select(
            "product_key",
            last_day(month_from_index(col("month"))).alias("month_end"),
            col("count.movement_date").alias("counted_on"),
            "count.units_balance",
            (col("count.units_balance") * col("count.unit_cost"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("stock_value"),
        )
    )


def stockout_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the periods in which each product was out of stock (a counted balance of 0 or less).

    `restocked_on` is the next date with a positive balance. It and `days_out` are null for ongoing stockouts.
    """
    product_window = Window.partitionBy("product_key").orderBy("movement_date")
    is_out = col("is_out")
    status_changes_df = (
        filter_valid_stock_counts(
            open_warehouse(spark, source)["fact_product_inventory"]
        )
        .groupBy("product_key", "movement_date")
        .agg((F.min("units_balance") <= 0).alias("is_out"))
        .withColumn("was_out", lag(is_out, default=False).over(product_window))
        .filter(is_out != col("was_out"))
    )
    return (
        status_changes_df.withColumn(
            "restocked_on", lead("movement_date").over(product_window)
        )
        .filter(is_out)
        .select(
            "product_key",
            col("movement_date").alias("out_since"),
            "restocked_on",
            datediff("restocked_on", "movement_date").alias("days_out"),
        )
    )
