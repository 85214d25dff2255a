"""DuckDB reference queries for the sales reports with default arguments, run against an extract."""

from starweir.sources.warehouse_sql import SALES_WITH_DATE, DIM_SALES_TERRITORY

SALES_BY_YEAR = f"""
SELECT calendar_year, sum(sales_amount) AS total_sales_amount FROM {SALES_WITH_DATE} GROUP BY ALL
"""

SALES_BY_QUARTER = f"""
SELECT calendar_year, calendar_quarter, sum(sales_amount) AS total_sales_amount FROM {SALES_WITH_DATE} GROUP BY ALL
"""

SALES_BY_MONTH = f"""
SELECT calendar_year, month_number_of_year, english_month_name, sum(sales_amount) AS total_sales_amount
FROM {SALES_WITH_DATE}
GROUP BY ALL
"""

TOP_PRODUCTS_BY_SALES = """
SELECT english_product_name, sum(sales_amount) AS total_sales_amount
FROM fact_internet_sales JOIN dim_product USING (product_key)
GROUP BY ALL
ORDER BY total_sales_amount DESC NULLS LAST, english_product_name NULLS FIRST
LIMIT 10
"""

SALES_BY_TERRITORY = f"""
SELECT sales_territory_group, sales_territory_country, sales_territory_region,
       sum(sales_amount) AS total_sales_amount
FROM fact_internet_sales JOIN {DIM_SALES_TERRITORY} USING (sales_territory_key)
GROUP BY ALL
"""

NET_SALES_LINES = """
SELECT sales_order_number, sales_order_line_number, sales_amount, tax_amt, freight,
       (sales_amount - tax_amt - freight)::DECIMAL(21, 4) AS net_amount
FROM fact_internet_sales
"""

DAYS_TO_SHIP = """
SELECT sales_order_number, order_date, ship_date, (ship_date::DATE - order_date::DATE)::INTEGER AS days_to_ship
FROM fact_internet_sales
"""
