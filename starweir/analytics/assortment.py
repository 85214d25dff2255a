"""ABC classification of products by share of category sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from starweir.functions.numbers import percent, sum_money
from starweir.operators.star import aggregate_by_dimension
from starweir.operators.timeline import Timeline, total_after, total_before
from starweir.session import materialize_measured, create_scratch_folder
from starweir.sources.warehouse import Source, open_warehouse

# A product gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked products.
CLASS_LIMITS = {"A": 80, "B": 95}
DEFAULT_CLASS = "C"

_CATEGORY = "product_category_key"


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify products as A, B or C by cumulative share of category sales, in descending order of sales.

    Products without a category or without positive total sales are excluded. Ties are broken by
    ascending product key.
    """
    warehouse = open_warehouse(spark, source)
    sales = col("total_sales_amount")
    totals = aggregate_by_dimension(
        warehouse["fact_internet_sales"],
        warehouse["dim_product"].dropna(subset=[_CATEGORY]),
        "product_key",
        [_CATEGORY, "product_key"],
        total_sales_amount=sum_money("sales_amount"),
    )
    product_sales, stats = materialize_measured(
        totals.filter(sales > 0).withColumn("best_first", -sales),
        f"{create_scratch_folder(spark, 'product-classes')}/sellers",
        products=count("*"),
    )
    ranking = Timeline.of(
        product_sales,
        [_CATEGORY],
        ["best_first", "product_key"],
        most_per_key=stats["products"],
    )
    ranked = ranking.annotate(
        product_sales, better_sales=total_before(sales), lesser_sales=total_after(sales)
    )
    preceding_sales = col("better_sales")
    category_sales = preceding_sales + sales + col("lesser_sales")
    classes = [
        when(preceding_sales * 100 < category_sales * limit, name)
        for name, limit in CLASS_LIMITS.items()
    ]
    return ranked.select(
        _CATEGORY,
        "product_key",
        sales,
        percent(preceding_sales + sales, category_sales).alias("running_share_pct"),
        coalesce(*classes, lit(DEFAULT_CLASS)).alias("abc_class"),
    )
