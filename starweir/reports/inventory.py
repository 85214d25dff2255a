"""Reports on stock on hand and stock movement.

Only `inventory_valuation` uses a single day's snapshot. The other reports sum over all daily snapshots;
for each product's latest balance, see `starweir.analytics.stock`.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starweir.functions.numbers import exact_percent, sum_money, round_to_two_places
from starweir.operators.star import sort_by_measure_desc, aggregate_by_dimension
from starweir.sources.warehouse import Source, open_warehouse

# Minimum percentage of safety stock for a product to be listed, and the statuses for < 100% and >= 100%.
DEFAULT_THRESHOLD_PCT = 80.0
STATUS_NEARING = "Nearing Stock Level"
STATUS_EXCEEDING = "EXCEEDS Stock Level"


def inventory_valuation(
    spark: SparkSession, source: Source, stock_date: date | None = None
) -> DataFrame:
    """Return units on hand and their cost on `stock_date` (default: the latest snapshot date)."""
    warehouse = open_warehouse(spark, source)
    inventory = warehouse["fact_product_inventory"]
    snapshot_date = (
        lit(stock_date)
        if stock_date
        else inventory.agg(F.max("movement_date")).scalar()
    )
    totals = aggregate_by_dimension(
        inventory.filter(col("movement_date") == snapshot_date),
        warehouse["dim_product"],
        "product_key",
        ["english_product_name", "list_price"],
        total_units_balance=F.sum("units_balance"),
        unit_cost_value_of_units_balance=sum_money(
            col("units_balance") * col("unit_cost")
        ),
    )
    return sort_by_measure_desc(totals, "total_units_balance")


def safety_stock_status(
    spark: SparkSession, source: Source, threshold_pct: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Return products whose summed balance is at least `threshold_pct` percent of their safety stock level.

    The threshold and status use the unrounded percentage, so 99.996 shows as 100.00 with `STATUS_NEARING`.
    """
    warehouse = open_warehouse(spark, source)
    totals = aggregate_by_dimension(
        warehouse["fact_product_inventory"],
        warehouse["dim_product"],
        "product_key",
        ["english_product_name", "safety_stock_level"],
        current_units_balance=F.sum("units_balance"),
    )
    safety_stock_pct = exact_percent(
        col("current_units_balance"), col("safety_stock_level")
    )
    flagged_products = totals.filter(
        safety_stock_pct >= lit(Decimal(str(threshold_pct)))
    ).withColumns(
        {
            "pct_of_safety_stock": round_to_two_places(safety_stock_pct),
            "stock_status": when(safety_stock_pct >= 100, STATUS_EXCEEDING).otherwise(
                STATUS_NEARING
            ),
        }
    )
    return sort_by_measure_desc(flagged_products, "pct_of_safety_stock")


def top_finished_goods(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """Return the top `n` finished goods by summed balance, with their cost and prices."""
    warehouse = open_warehouse(spark, source)
    totals = aggregate_by_dimension(
        warehouse["fact_product_inventory"],
        warehouse["dim_product"].filter("finished_goods_flag"),
        "product_key",
        ["english_product_name", "standard_cost", "list_price", "dealer_price"],
        total_units_balance=F.sum("units_balance"),
    )
    return sort_by_measure_desc(totals, "total_units_balance").limit(n)


def slowest_moving_products(
    spark: SparkSession, source: Source, n: int = 10
) -> DataFrame:
    """Return the `n` stocked products with the fewest units issued. Null totals sort first."""
    warehouse = open_warehouse(spark, source)
    totals = aggregate_by_dimension(
        warehouse["fact_product_inventory"],
        warehouse["dim_product"],
        "product_key",
        ["english_product_name"],
        total_units_out=F.sum("units_out"),
    )
    return totals.orderBy("total_units_out", "english_product_name").limit(n)
