"""DuckDB SQL over an extract: the RFM metrics for customer segmentation as of 15 June 2025."""

RFM_METRICS = """
SELECT customer_key, (DATE '2025-06-15' - max(order_date)::DATE)::INTEGER AS recency_days,
       count(DISTINCT sales_order_number) AS order_count, sum(sales_amount) AS total_sales_amount
FROM fact_internet_sales JOIN dim_customer USING (customer_key)
WHERE order_date IS NOT NULL AND sales_amount IS NOT NULL
GROUP BY ALL
"""
