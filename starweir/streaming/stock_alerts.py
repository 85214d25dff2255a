"""Streaming alerts for products whose latest stock count is below their safety stock level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType

from starweir.analytics.stock import get_latest_stock_counts
from starweir.sources.store import TableStore
from starweir.sources.tables import Table
from starweir.sources.warehouse import Source, open_warehouse
from starweir.sources.warehouse_tables import WAREHOUSE_TABLES
from starweir.streaming.landing import LandingZone, start_foreach_batch

STOCK_ALERTS = Table(
    "stock_alerts",
    {
        "product_key": LongType(),
        "movement_date": DateType(),
        "units_balance": IntegerType(),
        "safety_stock_level": IntegerType(),
        "shortfall": LongType(),
    },
    key=("product_key",),
    updatable=True,
)
"""The status of every product with a stock count. A new row without a shortfall clears the product's alert."""


def start_stock_alerts(
    landing: LandingZone,
    dimensions: Source,
    store: TableStore,
    checkpoint: str,
    every: str | None = "1 minute",
) -> StreamingQuery:
    """Maintain `stock_alerts` from stock counts, which may arrive out of order.

    The state holds each product's latest count, and each batch writes only the products it affects.
    If `dimensions` is a path, it is reloaded for every batch, so counts are joined to the products and
    safety stock levels published at the time they arrive.
    """
    shortfall = col("safety_stock_level").cast("long") - col("units_balance")

    def upsert_stock_status(batch_df: DataFrame, _: int) -> None:
        products_df = open_warehouse(store.spark, dimensions, verify=True)[
            "dim_product"
        ]
        levels_df = products_df.select("product_key", "safety_stock_level")
        store.append(
            STOCK_ALERTS,
            batch_df.join(levels_df, "product_key", "left").withColumn(
                "shortfall", shortfall
            ),
        )

    latest_counts_df = get_latest_stock_counts(
        landing.stream(store.spark, WAREHOUSE_TABLES["fact_product_inventory"])
    )
    return start_foreach_batch(
        latest_counts_df, upsert_stock_status, checkpoint, every, "update"
    )


def get_open_alerts(store: TableStore) -> DataFrame:
    """Return the products currently below their safety stock level, with the shortfall in units."""
    return store.read(STOCK_ALERTS).filter(col("shortfall") > 0)
