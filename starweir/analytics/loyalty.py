"""Customer cohort retention and survey-to-purchase conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, to_date, when

from starweir.functions.dates import month_index, month_start
from starweir.functions.numbers import zero_if_null, sum_money
from starweir.operators.asof import asof_join
from starweir.sources.warehouse import Source, open_warehouse


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each monthly first-purchase cohort that orders 0, 1, 2, ... months later."""
    warehouse = open_warehouse(spark, source)
    customers = (
        warehouse["dim_customer"]
        .dropna(subset=["date_first_purchase"])
        .select(
            "customer_key", month_start("date_first_purchase").alias("cohort_month")
        )
    )
    # Pre-aggregate by customer and month to reduce join skew and count each customer only once per month.
    active_months = (
        warehouse["fact_internet_sales"]
        .groupBy("customer_key", month_index("order_date").alias("month"))
        .agg(sum_money("sales_amount").alias("amount"))
    )
    cohort_activity = (
        active_months.join(customers, "customer_key")
        .withColumn("months_since", col("month") - month_index("cohort_month"))
        .filter(col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("active_customers"),
            F.sum("amount").alias("total_sales_amount"),
        )
    )
    cohort_sizes = customers.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        "total_sales_amount",
    )


def survey_conversion(
    spark: SparkSession, source: Source, within_days: int = 30
) -> DataFrame:
    """Count each category's survey responses that were followed by a purchase in it within `within_days` days.

    Only the customer's next purchase in the category matters, so an as-of join avoids a many-to-many join
    between responses and order lines.
    """
    warehouse = open_warehouse(spark, source)
    join_keys = ["customer_key", "product_category_key"]
    responses = (
        warehouse["fact_survey_response"]
        .dropna(subset=join_keys)
        .join(warehouse["dim_date"], "date_key")
        .groupBy(*join_keys, col("full_date_alternate_key").alias("day"))
        .agg(count("*").alias("responses"))
    )
    purchases = (
        warehouse["fact_internet_sales"]
        .filter(col("order_quantity") > 0)
        .join(warehouse["dim_product"], "product_key")
        .select(*join_keys, to_date("order_date").alias("day"))
        .distinct()
        .withColumn("next_purchase", col("day"))
    )
    converted = when(datediff("next_purchase", "day") <= within_days, col("responses"))
    return (
        asof_join(responses, purchases, join_keys, "day", forward=True)
        .groupBy("product_category_key")
        .agg(
            F.sum("responses").alias("response_count"),
            zero_if_null(F.sum(converted)).alias("converted_count"),
        )
        .withColumn("conversion_rate", col("converted_count") / col("response_count"))
    )
