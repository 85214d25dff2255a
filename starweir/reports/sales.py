"""Internet sales reports. Returns are order lines with negative amounts, so they reduce the totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collate, desc

from starweir.functions.numbers import sum_money
from starweir.functions.order_lines import net_amount, shipping_days
from starweir.operators.layout import sort_skewed
from starweir.operators.star import sort_by_measure_desc, aggregate_by_dimension
from starweir.sources.warehouse import Source, Warehouse, open_warehouse
from starweir.sources.warehouse_tables import MONTH, QUARTER


def sales_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Sum sales by order year."""
    return _sales_by_period(open_warehouse(spark, source), ["calendar_year"])


def sales_by_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Sum sales by order quarter."""
    return _sales_by_period(open_warehouse(spark, source), QUARTER)


def sales_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Sum sales by order month."""
    return _sales_by_period(open_warehouse(spark, source), MONTH)


def top_products_by_sales(
    spark: SparkSession, source: Source, n: int = 10
) -> DataFrame:
    """Return the top `n` products by sales. Versions of a product share a name and are grouped together."""
    warehouse = open_warehouse(spark, source)
    totals = _sales_by(
        warehouse, warehouse["dim_product"], "product_key", ["english_product_name"]
    )
    return sort_by_measure_desc(totals, "total_sales_amount").limit(n)


def sales_by_territory(
    spark: SparkSession, source: Source, territory_group: str | None = None
) -> DataFrame:
    """Rank territories by sales. `territory_group` filters to one group, ignoring case and trailing spaces."""
    warehouse = open_warehouse(spark, source)
    territories = warehouse["dim_sales_territory"]
    if territory_group is not None:
        collated_group = collate("sales_territory_group", "UTF8_LCASE_RTRIM")
        territories = territories.filter(collated_group == territory_group)
    territory_cols = [
        "sales_territory_group",
        "sales_territory_country",
        "sales_territory_region",
    ]
    totals = _sales_by(warehouse, territories, "sales_territory_key", territory_cols)
    return sort_by_measure_desc(totals, "total_sales_amount")


def net_sales_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order line with its amount net of tax and freight, sorted by order number."""
    order_lines = open_warehouse(spark, source)["fact_internet_sales"].select(
        "sales_order_number",
        "sales_order_line_number",
        "sales_amount",
        "tax_amt",
        "freight",
    )
    return sort_skewed(order_lines, "sales_order_number").withColumn(
        "net_amount", net_amount()
    )


def days_to_ship(spark: SparkSession, source: Source) -> DataFrame:
    """Return calendar days from order to shipment per order line, sorted descending with unshipped lines last."""
    order_lines = open_warehouse(spark, source)["fact_internet_sales"].select(
        "sales_order_number",
        "order_date",
        "ship_date",
        shipping_days().alias("days_to_ship"),
    )
    return sort_skewed(order_lines, desc("days_to_ship"))


def order_date_dimension(warehouse: Warehouse) -> DataFrame:
    """Return the date dimension with its join key renamed to `order_date_key` to match the order lines."""
    return warehouse["dim_date"].withColumnRenamed("date_key", "order_date_key")


def _sales_by_period(warehouse: Warehouse, period_cols: Sequence[str]) -> DataFrame:
    return _sales_by(
        warehouse, order_date_dimension(warehouse), "order_date_key", period_cols
    ).orderBy(*period_cols)


def _sales_by(
    warehouse: Warehouse, dimension: DataFrame, key: str, group_cols: Sequence[str]
) -> DataFrame:
    sales = warehouse["fact_internet_sales"]
    return aggregate_by_dimension(
        sales, dimension, key, group_cols, total_sales_amount=sum_money("sales_amount")
    )
