"""Monthly sales by territory group, updated incrementally as order lines arrive."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType

from starweir.analytics.revenue import join_date_and_territory
from starweir.functions.numbers import sum_money
from starweir.functions.order_lines import net_amount
from starweir.session import setting
from starweir.sources.store import TableStore
from starweir.sources.tables import Table
from starweir.sources.warehouse import Source, Warehouse, open_warehouse
from starweir.sources.warehouse_tables import WAREHOUSE_TABLES
from starweir.streaming.landing import LandingZone, start_foreach_batch

# State size is bounded by the date dimension. Each extra partition would only add another file per batch.
STATE_PARTITIONS = 4
MAX_BROADCAST_MEMBERS = 1_000_000

SALES_SUMMARY = Table(
    "sales_summary",
    {
        "calendar_year": IntegerType(),
        "month_number_of_year": IntegerType(),
        "sales_territory_group": StringType(),
        "line_count": LongType(),
        "total_sales_amount": DecimalType(38, 4),
        "total_net_amount": DecimalType(38, 4),
    },
    key=("calendar_year", "month_number_of_year", "sales_territory_group"),
)


def sales_summary(order_lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Aggregate a streaming or batch DataFrame of order lines by month and territory group."""
    return (
        join_date_and_territory(warehouse, order_lines_df)
        .groupBy(*SALES_SUMMARY.key)
        .agg(
            count("*").alias("line_count"),
            sum_money("sales_amount").alias("total_sales_amount"),
            sum_money(net_amount()).alias("total_net_amount"),
        )
    )


def start_sales_summary(
    landing: LandingZone,
    dimensions: Source,
    store: TableStore,
    checkpoint: str,
    every: str | None = "1 minute",
) -> StreamingQuery:
    """Maintain `sales_summary` incrementally, without rereading earlier order lines.

    The state holds one running total per month and group. It is small enough to retain indefinitely and
    write in full after each batch, so an order line updates its month no matter how late it arrives.
    Dimensions are loaded at startup, so restart the query after adding dates or territories.

    Both dimensions are broadcast after a row count check, so only partial aggregates are shuffled. If either is
    too large to broadcast, the join uses the session's configured number of shuffle partitions.
    """
    order_lines_df = landing.stream(
        store.spark, WAREHOUSE_TABLES["fact_internet_sales"]
    )
    warehouse = open_warehouse(store.spark, dimensions)
    dimension_dfs = {
        name: warehouse[name] for name in ("dim_date", "dim_sales_territory")
    }
    shuffle_partitions_override = nullcontext()
    if all(df.count() <= MAX_BROADCAST_MEMBERS for df in dimension_dfs.values()):
        dimension_dfs = {name: broadcast(df) for name, df in dimension_dfs.items()}
        shuffle_partitions_override = setting(
            store.spark, "spark.sql.shuffle.partitions", str(STATE_PARTITIONS)
        )
    summary_df = sales_summary(order_lines_df, dimension_dfs)
    with shuffle_partitions_override:
        return start_foreach_batch(
            summary_df,
            lambda batch_df, _: store.replace(SALES_SUMMARY, batch_df),
            checkpoint,
            every,
            "complete",
        )
