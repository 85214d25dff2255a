"""DuckDB SQL over an extract: monthly sales from January to May of `year` for each territory with history."""

MONTHLY_ACTUALS = """
SELECT sales_territory_key, make_date(2025, month, 1) AS month_start,
       coalesce(sum(sales_amount) FILTER (year(order_date) = {year} AND month(order_date) = month), 0) AS actual_amount
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS month FROM fact_internet_sales)
WHERE sales_territory_key IS NOT NULL AND sales_amount IS NOT NULL
GROUP BY ALL
HAVING min(order_date) < '2025-01-01'
"""
