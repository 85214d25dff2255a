"""Approximate aggregations using fixed-size sketches. Order lines are scanned once and only sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import BinaryType, DateType, LongType

from starweir.functions.dates import month_start
from starweir.functions.order_lines import net_amount, shipping_days
from starweir.session import create_scratch_folder
from starweir.sources.store import TableStore
from starweir.sources.tables import Table
from starweir.sources.warehouse import Source, open_warehouse

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8%.
REACH_SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# Frequent-items sketches are partially merged in this many tasks before a single task does the final merge.
_MERGE_FAN_IN = 256

MONTHLY_REACH = Table(
    "monthly_reach",
    {
        "sales_territory_key": LongType(),
        "month_start": DateType(),
        "customers": BinaryType(),
        "line_count": LongType(),
    },
)
"""HyperLogLog sketches of customers per territory and month. Sketches of new lines can be appended incrementally."""


def build_monthly_reach(lines: DataFrame) -> DataFrame:
    """Aggregate order lines into `MONTHLY_REACH` rows."""
    return (
        lines.dropna(subset=["sales_territory_key", "customer_key", "order_date"])
        .groupBy("sales_territory_key", month_start("order_date").alias("month_start"))
        .agg(
            hll_sketch_agg("customer_key", REACH_SKETCH_BITS).alias("customers"),
            count("*").alias("line_count"),
        )
    )


def estimate_reach_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate each territory's distinct customers by month, year and all time, using only the monthly sketches."""
    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("sales_territory_key", "period")
        .agg(
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
            F.sum("line_count").alias("line_count"),
        )
    )


def approx_customer_reach(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the monthly sketches to `target` (a scratch folder by default) and estimate reach for all periods."""
    store = TableStore(spark, target or create_scratch_folder(spark, "customer-reach"))
    lines = open_warehouse(spark, source)["fact_internet_sales"]
    return estimate_reach_by_period(
        store.replace(MONTHLY_REACH, build_monthly_reach(lines))
    )


def approx_sales_percentiles(
    spark: SparkSession, source: Source, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of shipping time and net line amount for each territory."""
    metrics = {"days_to_ship": shipping_days(), "net_amount": net_amount()}
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarize_metric(metric: str) -> Column:
        estimates = percentile_approx(metric, probabilities, PERCENTILE_ACCURACY)
        return struct(
            lit(metric).alias("metric"),
            count(metric).alias("value_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )

    return (
        open_warehouse(spark, source)["fact_internet_sales"]
        .withColumns({name: metric.cast("double") for name, metric in metrics.items()})
        .groupBy("sales_territory_key")
        .agg(array(*map(summarize_metric, metrics)).alias("summaries"))
        .select("sales_territory_key", inline("summaries"))
        .select("*", explode("estimates").alias("percentile", "approx_value"))
        .select(
            "sales_territory_key", "metric", "percentile", "value_count", "approx_value"
        )
    )


def approx_frequent_products(
    spark: SparkSession,
    source: Source,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find products that appear on at least `min_share` of order lines, with their estimated line counts.

    Regardless of input order, the estimation error is less than `tolerance / 2` times the total line count.
    There are therefore no false negatives, and no product with a share below `min_share - tolerance` is returned.
    """
    # A frequent-items sketch that tracks m items has a count error of at most 3.5 / m times the input size.
    max_tracked = math.ceil(8 / tolerance)
    cutoff = min_share - tolerance / 2
    max_candidates = math.ceil(1 / (min_share - tolerance))
    return (
        open_warehouse(spark, source)["fact_internet_sales"]
        .dropna(subset=["product_key"])
        .select(
            "product_key",
            pmod(spark_partition_id(), lit(_MERGE_FAN_IN)).alias("merge_task"),
        )
        .groupBy("merge_task")
        .agg(
            expr(f"approx_top_k_accumulate(product_key, {max_tracked}) AS sketch"),
            count("*").alias("lines"),
        )
        # Group by a constant so that empty input yields no rows: Spark cannot merge an empty set of sketches.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("lines").alias("total_lines"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_candidates}))", "total_lines"
        )
        .filter(col("count") >= cutoff * col("total_lines"))
        .selectExpr("item AS product_key", "count AS approx_lines", "total_lines")
    )
