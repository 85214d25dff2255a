"""DuckDB reference queries over a warehouse extract for the exact values that the sketches approximate."""

EXACT_REACH = """
SELECT sales_territory_key, period, count(DISTINCT customer_key), count(*)
FROM (
    SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
    FROM fact_internet_sales
    WHERE sales_territory_key IS NOT NULL AND customer_key IS NOT NULL AND order_date IS NOT NULL
)
GROUP BY ALL
"""

SORTED_METRICS = """
SELECT sales_territory_key, metric, list(value ORDER BY value)
FROM (
    SELECT sales_territory_key, unnest(['days_to_ship', 'net_amount']) AS metric,
           unnest([ship_date::DATE - order_date::DATE, (sales_amount - tax_amt - freight)::TEXT::DOUBLE]) AS value
    FROM fact_internet_sales
)
WHERE value IS NOT NULL
GROUP BY ALL
"""

LINES_PER_PRODUCT = "SELECT product_key, count(*) FROM fact_internet_sales WHERE product_key NOT NULL GROUP BY ALL"
