"""Order fulfilment backlog analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, to_date, when

from starweir.functions.numbers import zero_if_null
from starweir.sources.warehouse import Source, open_warehouse


def order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count the lines ordered, shipped and open at end of day, for each territory and day with activity.

    A line whose ship date precedes its order date is treated as shipped on the order date.
    To avoid a range join between lines and the days they were open, the backlog is computed as a
    running total: each line contributes +1 on its order date and -1 on its ship date.
    """
    order_date = to_date("order_date")
    ship_date = to_date("ship_date")
    interval_counts = (
        open_warehouse(spark, source)["fact_internet_sales"]
        .dropna(subset=["order_date"])
        .groupBy(
            "sales_territory_key",
            order_date.alias("ordered"),
            when(ship_date.isNotNull(), greatest(order_date, ship_date)).alias(
                "shipped"
            ),
        )
        .count()
    )
    event_types = ["ordered", "shipped"]
    running_window = Window.partitionBy("sales_territory_key").orderBy("day")
    return (
        interval_counts.unpivot(
            ["sales_territory_key", "count"], event_types, "movement", "day"
        )
        .dropna(subset=["day"])
        .groupBy("sales_territory_key", "day")
        .agg(
            *(
                zero_if_null(F.sum(when(col("movement") == event, col("count")))).alias(
                    f"{event}_lines"
                )
                for event in event_types
            )
        )
        .withColumn(
            "open_lines",
            F.sum(col("ordered_lines") - col("shipped_lines")).over(running_window),
        )
    )
