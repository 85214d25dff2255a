"""DuckDB SQL over an extract: orders placed from 2025 onward and their late-shipment outcomes to date."""

NEW_ORDERS = """
SELECT sales_order_number, bool_or(ship_date::DATE - order_date::DATE > 7) AS was_late
FROM fact_internet_sales
GROUP BY ALL
HAVING min(order_date) >= '2025-01-01'
"""
