"""Reports on customers and their survey responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from starweir.functions.dates import age_range
from starweir.operators.star import aggregate_by_dimension
from starweir.sources.warehouse import Source, open_warehouse
from starweir.sources.warehouse_tables import MONTH

# Age bucket labels keyed by inclusive upper bound, followed by the label for all older customers.
CUSTOMER_AGE_BUCKETS = {15: "<16", 25: "16-25", 40: "26-40"}
OLDEST_CUSTOMER_BUCKET = ">40"


def responses_by_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Count survey responses, not customers, by the customer's raw gender value."""
    warehouse = open_warehouse(spark, source)
    responses = warehouse["fact_survey_response"]
    customers = warehouse["dim_customer"]
    totals = aggregate_by_dimension(
        responses, customers, "customer_key", ["gender"], number_of_responses=count("*")
    )
    return totals.orderBy("gender")


def first_purchase_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Count new customers by first purchase month, excluding dates missing from the date dimension."""
    warehouse = open_warehouse(spark, source)
    cohort_columns = ["first_purchase_year", "first_purchase_month", "month_name"]
    # Customer keys are unique, so with the date dimension deduplicated, a plain count equals a distinct count.
    dates = warehouse["dim_date"].select("full_date_alternate_key", *MONTH).distinct()
    totals = aggregate_by_dimension(
        warehouse["dim_customer"],
        dates.toDF("date_first_purchase", *cohort_columns),
        "date_first_purchase",
        cohort_columns,
        number_of_customers=count("*"),
    )
    return totals.orderBy(*cohort_columns)


def categories_by_demographic(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct product categories in survey responses by month, gender and marital status."""
    warehouse = open_warehouse(spark, source)
    # Deduplicate to one row per customer, month and category to limit skew in the customer join.
    customer_categories = (
        warehouse["fact_survey_response"]
        .join(warehouse["dim_date"], "date_key")
        .select("customer_key", "product_category_key", *MONTH)
        .distinct()
    )
    return (
        customer_categories.join(warehouse["dim_customer"], "customer_key")
        .groupBy(*MONTH, "gender", "marital_status")
        .agg(count_distinct("product_category_key").alias("number_of_products"))
        .orderBy("calendar_year", "month_number_of_year", "gender", "marital_status")
    )


def categories_by_age_range(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Count distinct product categories in survey responses by customer age range on `as_of` (default: today)."""
    warehouse = open_warehouse(spark, source)
    customer_categories = (
        warehouse["fact_survey_response"]
        .select("customer_key", "product_category_key")
        .distinct()
    )
    return (
        customer_categories.join(warehouse["dim_customer"], "customer_key")
        .groupBy(
            age_range(
                "birth_date", as_of, CUSTOMER_AGE_BUCKETS, OLDEST_CUSTOMER_BUCKET
            ).alias("age_range")
        )
        .agg(count_distinct("product_category_key").alias("number_of_products"))
        .orderBy("age_range")
    )
