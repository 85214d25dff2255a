"""DuckDB reference query for product ABC classification over a warehouse extract."""

PRODUCT_CLASSES = """
WITH sellers AS (
    SELECT product_category_key, product_key, sum(sales_amount) AS total_sales_amount
    FROM fact_internet_sales JOIN dim_product USING (product_key)
    WHERE product_category_key IS NOT NULL
    GROUP BY ALL
    HAVING total_sales_amount > 0
), ranked AS (
    SELECT *, sum(total_sales_amount) OVER category AS whole,
           sum(total_sales_amount) OVER (category ORDER BY total_sales_amount DESC, product_key) AS running
    FROM sellers
    WINDOW category AS (PARTITION BY product_category_key)
)
SELECT product_category_key, product_key, total_sales_amount, 100 * running / whole AS running_share_pct,
       CASE WHEN (running - total_sales_amount) * 100 < whole * 80 THEN 'A'
            WHEN (running - total_sales_amount) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""
