"""Customer segmentation by recency, frequency and monetary value (RFM) using k-means."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
    rint,
    stddev_pop,
    struct,
)

from starweir.functions.dates import calendar_days_between, date_or_today
from starweir.functions.numbers import sum_money
from starweir.session import materialize_measured, create_scratch_folder
from starweir.sources.warehouse import Source, Warehouse, open_warehouse

MEASURES = ("recency_days", "order_count", "total_sales_amount")

# Customers are binned into a grid before clustering, at the first resolution (cells per standard deviation) that
# yields enough cells. The last is finer than the features' precision, so it groups only identical points.
_GRID_RESOLUTIONS = (2**3, 2**9, 2**20, 2**50)
_CELLS_PER_SEGMENT = 25


def customer_segments(
    spark: SparkSession, source: Source, as_of: date | None = None, segments: int = 4
) -> DataFrame:
    """Return each purchasing customer's `MEASURES` on `as_of` (default: today) and segment (0 is the lowest spend).

    Features are log-transformed and standardized so that a few outliers do not get their own segments.
    K-means runs on grid cells weighted by customer count, so the cost of an iteration is independent of the
    number of customers. The grid is refined when customers are tightly clustered, so a segment is empty only if
    there are fewer distinct customers than segments. Each customer is then assigned to the nearest centroid.
    """
    scratch_dir = create_scratch_folder(spark, "customer-segments")
    log_features = {
        name: log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in MEASURES
    }
    customers_df, stats = materialize_measured(
        compute_rfm_metrics(open_warehouse(spark, source), as_of),
        f"{scratch_dir}/customers",
        **{f"mean_{name}": avg(feature) for name, feature in log_features.items()},
        **{
            f"spread_{name}": stddev_pop(feature)
            for name, feature in log_features.items()
        },
    )
    scaled_features = [
        (
            (feature - stats[f"mean_{name}"]) / stddev
            if (stddev := stats[f"spread_{name}"])
            else lit(0.0)
        )
        for name, feature in log_features.items()
    ]
    for resolution in _GRID_RESOLUTIONS:
        binned_df = _grid_cells(customers_df, scaled_features, resolution)
        cells_df, metrics = materialize_measured(
            binned_df, f"{scratch_dir}/cells-{resolution}", cells=count("*")
        )
        if metrics["cells"] >= _CELLS_PER_SEGMENT * segments:
            break
    if metrics["cells"] < 2:
        return customers_df.withColumn("segment", lit(0))
    kmeans = KMeans(
        k=min(segments, metrics["cells"]),
        weightCol="customers",
        seed=0,
        maxIter=50,
        tol=0.08 / resolution,
    )
    centroids = [
        centroid.tolist() for centroid in kmeans.fit(cells_df).clusterCenters()
    ]
    centroids_by_spend = sorted(centroids, key=lambda centroid: centroid[::-1])
    return customers_df.withColumn(
        "segment", _nearest_centroid(scaled_features, centroids_by_spend)
    )


def compute_rfm_metrics(warehouse: Warehouse, as_of: date | None) -> DataFrame:
    """Compute the `MEASURES` for every customer in `dim_customer` who has an order line with a date and an amount."""
    return (
        warehouse["fact_internet_sales"]
        .dropna(subset=["order_date", "sales_amount"])
        .groupBy("customer_key")
        .agg(
            calendar_days_between(F.max("order_date"), date_or_today(as_of)).alias(
                "recency_days"
            ),
            count_distinct("sales_order_number").alias("order_count"),
            sum_money("sales_amount").alias("total_sales_amount"),
        )
        .join(warehouse["dim_customer"].select("customer_key"), "customer_key")
    )


def _grid_cells(
    customers_df: DataFrame, features: Sequence[Column], resolution: int
) -> DataFrame:
    """Return each non-empty cell's mean feature vector and weight, sorted so seeded initialization is reproducible."""
    return (
        customers_df.groupBy(
            array(*(rint(col * float(resolution) - 0.5) for col in features)).alias(
                "cell"
            )
        )
        .agg(
            array_to_vector(array(*map(avg, features))).alias("features"),
            count("*").alias("customers"),
        )
        .sortWithinPartitions("cell")
    )


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, centroid, strict=True)
        )

    distances = (
        struct(squared_distance(centroid), lit(i).alias("number"))
        for i, centroid in enumerate(centroids)
    )
    return array_min(array(*distances))["number"]
