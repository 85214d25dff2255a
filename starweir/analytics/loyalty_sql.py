"""DuckDB reference queries for cohort retention and survey conversion over a warehouse extract."""

from starweir.sources.warehouse_sql import DIM_DATE

COHORT_RETENTION = """
WITH cohorts AS (
    SELECT customer_key, date_trunc('month', date_first_purchase)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_customer
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       count(DISTINCT customer_key) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
       sum(sales_amount) AS total_sales_amount
FROM cohorts JOIN fact_internet_sales USING (customer_key)
WHERE order_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
"""

SURVEY_CONVERSION = f"""
WITH responses AS (
    SELECT product_category_key, EXISTS (
        FROM fact_internet_sales line JOIN dim_product product USING (product_key)
        WHERE line.customer_key = response.customer_key AND order_quantity > 0
          AND product.product_category_key = response.product_category_key
          AND order_date::DATE - full_date_alternate_key BETWEEN 0 AND 30
    ) AS converted
    FROM fact_survey_response response JOIN {DIM_DATE} USING (date_key)
    WHERE customer_key IS NOT NULL AND product_category_key IS NOT NULL
)
SELECT product_category_key, count(*) AS response_count, count(*) FILTER (converted) AS converted_count,
       avg(converted::INTEGER) AS conversion_rate
FROM responses
GROUP BY ALL
"""
