"""Predict late-shipment risk using logistic regression on features available at order time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, to_date, weekday, when

from starweir.functions.dates import date_or_today
from starweir.functions.numbers import clamp
from starweir.functions.order_lines import shipping_days
from starweir.session import materialize, create_scratch_folder
from starweir.sources.warehouse import Source, open_warehouse

LATE_AFTER_DAYS = 7

# All features are categorical. Sizes of `_LARGE_ORDER` or more share one bucket.
FEATURES = ("territory", "weekday", "month", "largest_quantity", "lines")
_LARGE_ORDER = 6

_HASHED_FEATURES = 1 << 13
_RIDGE_PENALTY = 1e-3
_PROBABILITY_PLACES = 6


def late_shipment_risk(
    spark: SparkSession, source: Source, start: date | None = None
) -> DataFrame:
    """Score orders placed on or after `start` (default: today) with a model trained on earlier shipped orders.

    `was_late` is the outcome so far: whether any line took more than `LATE_AFTER_DAYS` days, or null
    if none has shipped. It does not affect the order's score.
    """
    orders_df = build_order_features(
        open_warehouse(spark, source)["fact_internet_sales"]
    )
    new_order_number = when(
        col("placed_on") >= date_or_today(start), col("sales_order_number")
    )
    # Aggregate historical orders with the same features and label into one weighted row. The order lines are
    # scanned once, and the cost of an optimizer iteration does not grow with the history.
    samples_df = orders_df.groupBy(
        new_order_number.alias("sales_order_number"), *FEATURES, "was_late"
    ).count()
    path = f"{create_scratch_folder(spark, 'late-shipments')}/cases"
    samples_df = materialize(samples_df, path)

    is_historical = col("sales_order_number").isNull()
    hash_features = FeatureHasher(
        inputCols=list(FEATURES),
        categoricalCols=list(FEATURES),
        numFeatures=_HASHED_FEATURES,
        outputCol="features",
    ).transform
    # Fit in a separate session: a fitted model is sent to the executors with its training session, and
    # Spark 4.1 cannot serialize a session that has used an `Observation`.
    history_df = (
        spark.newSession()
        .read.schema(samples_df.schema)
        .parquet(path)
        .filter(is_historical)
    )
    training_df = _with_laplace_smoothing(history_df.dropna(subset=["was_late"]))
    model = LogisticRegression(
        weightCol="count", regParam=_RIDGE_PENALTY, tol=1e-4
    ).fit(
        hash_features(training_df.withColumn("label", col("was_late").cast("double")))
    )
    # Round to hide floating-point noise from nondeterministic summation order.
    late_probability = F.round(
        vector_to_array(col("probability"))[1], _PROBABILITY_PLACES
    )
    scored_df = model.transform(hash_features(samples_df.filter(~is_historical)))
    return scored_df.select(
        "sales_order_number", "was_late", late_probability.alias("late_probability")
    )


def build_order_features(order_lines_df: DataFrame) -> DataFrame:
    """Aggregate dated order lines to one row per order, with `placed_on`, the `FEATURES` and `was_late`."""
    placed_on = to_date(F.min("order_date"))
    return (
        order_lines_df.dropna(subset=["order_date"])
        .groupBy("sales_order_number")
        .agg(
            placed_on.alias("placed_on"),
            F.max("sales_territory_key").alias("territory"),
            weekday(placed_on).alias("weekday"),
            month(placed_on).alias("month"),
            clamp(F.max("order_quantity"), 0, _LARGE_ORDER).alias("largest_quantity"),
            clamp(count("*"), 1, _LARGE_ORDER).alias("lines"),
            (F.max(shipping_days()) > LATE_AFTER_DAYS).alias("was_late"),
        )
    )


def _with_laplace_smoothing(training_df: DataFrame) -> DataFrame:
    """Add one row with null features per label, so the fit stays finite when the history has only one class."""
    prior_df = training_df.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id = 1 AS was_late", "1L AS count"
    )
    return training_df.unionByName(prior_df, allowMissingColumns=True)
