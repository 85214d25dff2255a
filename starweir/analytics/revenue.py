"""Sales rollups, period-over-period growth, top products by region and product margins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    flatten,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    to_date,
    transform,
    when,
    year,
)

from starweir.functions.dates import month_from_index, month_index
from starweir.functions.numbers import zero_if_null, percent, sum_money
from starweir.functions.order_lines import net_amount
from starweir.operators.asof import asof_join
from starweir.operators.star import aggregate_by_dimension
from starweir.reports.sales import order_date_dimension
from starweir.sources.warehouse import Source, Warehouse, open_warehouse

_GROUP = "sales_territory_group"
_PERIOD = ("calendar_year", "calendar_quarter", "month_number_of_year")
_ROLLUP_GRAIN = (*_PERIOD, _GROUP)
_TIME_LEVELS = {
    "all": (),
    "year": _PERIOD[:1],
    "quarter": _PERIOD[:2],
    "month": _PERIOD,
}


def sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up lines, orders and sales by month, quarter, year and all time, per territory group and overall.

    Distinct order counts are not additive across months or groups, and computing them per grouping set
    would shuffle every order eight times. Instead, each order is shuffled once to collect its set of cells
    (month and territory group), whose size is bounded by dimension cardinality regardless of line count.
    Orders with the same set are counted together, leaving a small table to roll up into the eight grouping sets.
    """
    lines = join_date_and_territory(open_warehouse(spark, source))
    cell = struct(*_ROLLUP_GRAIN)
    totals = (
        lines.groupBy(*_ROLLUP_GRAIN)
        .agg(count("*").alias("lines"), sum_money("sales_amount").alias("amount"))
        .select(array(cell).alias("cells"), "lines", "amount")
    )
    order_counts = (
        lines.select("sales_order_number", cell.alias("cell"))
        .groupBy("sales_order_number")
        .agg(sort_array(collect_set("cell")).alias("cells"))
        .groupBy("cells")
        .agg(count("*").alias("orders"))
    )
    rollup_groups = array_distinct(flatten(transform("cells", _build_rollup_groups)))
    return (
        totals.unionByName(order_counts, allowMissingColumns=True)
        .select(inline(rollup_groups), "lines", "orders", "amount")
        .groupBy("time_level", "all_territories", *_ROLLUP_GRAIN)
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("orders").alias("order_count"),
            F.sum("amount").alias("total_sales_amount"),
        )
    )


def sales_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's monthly sales with the prior-month, same-month-last-year and year-to-date amounts.

    Offsets are in calendar months: a month without sales counts as 0 rather than being skipped.
    """
    monthly_sales = (
        open_warehouse(spark, source)["fact_internet_sales"]
        .dropna(subset=["product_key", "order_date", "sales_amount"])
        .groupBy("product_key", month_index("order_date").alias("month"))
        .agg(sum_money("sales_amount").alias("total_sales_amount"))
        .withColumn("month_start", month_from_index(col("month")))
    )
    total = col("total_sales_amount")

    def lag_sales(months: int) -> Column:
        lag_window = (
            Window.partitionBy("product_key")
            .orderBy("month")
            .rangeBetween(-months, -months)
        )
        return zero_if_null(F.sum(total).over(lag_window))

    ytd_window = Window.partitionBy("product_key", year("month_start")).orderBy("month")
    previous_year_amount = col("previous_year_amount")
    return monthly_sales.select(
        "product_key",
        "month_start",
        total,
        lag_sales(1).alias("previous_month_amount"),
        lag_sales(12).alias("previous_year_amount"),
        F.sum(total).over(ytd_window).alias("year_to_date_amount"),
    ).withColumn(
        "yearly_growth_pct",
        percent(total - previous_year_amount, F.abs(previous_year_amount)),
    )


def top_products_per_territory(
    spark: SparkSession, source: Source, n: int = 10
) -> DataFrame:
    """Return the top `n` product names by sales for each region and year.

    Each task keeps only its local top `n` per group before the window shuffle.
    """
    warehouse = open_warehouse(spark, source)
    group_keys = ["sales_territory_region", "calendar_year"]
    totals = aggregate_by_dimension(
        join_date_and_territory(warehouse),
        warehouse["dim_product"],
        "product_key",
        [*group_keys, "english_product_name"],
        total_sales_amount=sum_money("sales_amount"),
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("total_sales_amount"), "english_product_name"
    )
    rank = row_number().over(rank_window).alias("sales_rank")
    return totals.select(
        *group_keys, rank, "english_product_name", "total_sales_amount"
    ).filter(col("sales_rank") <= n)


def product_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's yearly net sales, cost and margin.

    Each line uses the latest inventory unit cost as of its order date, taking the maximum if a day has several
    records. Lines with no inventory cost yet fall back to the standard cost; lines with neither are excluded.
    """
    warehouse = open_warehouse(spark, source)
    daily_sales = (
        warehouse["fact_internet_sales"]
        .dropna(
            subset=[
                "order_date",
                "order_quantity",
                "sales_amount",
                "tax_amt",
                "freight",
            ]
        )
        .groupBy("product_key", to_date("order_date").alias("day"))
        .agg(
            count("*").alias("lines"),
            F.sum("order_quantity").alias("units"),
            sum_money(net_amount()).alias("net"),
        )
    )
    daily_costs = (
        warehouse["fact_product_inventory"]
        .dropna(subset=["unit_cost"])
        .groupBy("product_key", col("movement_date").alias("day"))
        .agg(F.max("unit_cost").alias("unit_cost"))
    )
    unit_cost = coalesce("unit_cost", "standard_cost")
    return (
        asof_join(daily_sales, daily_costs, ["product_key"], "day")
        .join(warehouse["dim_product"], "product_key")
        .filter(unit_cost.isNotNull())
        .groupBy("product_key", year("day").alias("order_year"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("net").alias("net_amount"),
            sum_money(col("units") * unit_cost).alias("cost_amount"),
        )
        .withColumn("margin_amount", col("net_amount") - col("cost_amount"))
    )


def join_date_and_territory(
    warehouse: Warehouse, lines: DataFrame | None = None
) -> DataFrame:
    """Join order lines (`fact_internet_sales` by default) to the date and territory dimensions."""
    lines = warehouse["fact_internet_sales"] if lines is None else lines
    lines_with_date = lines.join(order_date_dimension(warehouse), "order_date_key")
    return lines_with_date.join(warehouse["dim_sales_territory"], "sales_territory_key")


def _build_rollup_groups(cell: Column) -> Column:
    """Build a cell's group key for each of the eight grouping sets. Columns outside a grouping set are null."""

    def build_group_key(time_level: str, all_territories: bool) -> Column:
        grouping_set = [
            *_TIME_LEVELS[time_level],
            *([] if all_territories else [_GROUP]),
        ]
        return struct(
            lit(time_level).alias("time_level"),
            lit(all_territories).alias("all_territories"),
            *(
                when(lit(name in grouping_set), cell[name]).alias(name)
                for name in _ROLLUP_GRAIN
            ),
        )

    return array(
        *(
            build_group_key(level, is_overall)
            for level in _TIME_LEVELS
            for is_overall in (False, True)
        )
    )
