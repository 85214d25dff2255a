"""DuckDB reference queries for the sales analyses over a warehouse extract."""

from starweir.sources.warehouse_sql import SALES_WITH_DATE_AND_TERRITORY

SALES_ROLLUP = f"""
SELECT CASE grouping(calendar_year, calendar_quarter, month_number_of_year)
           WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS time_level,
       grouping(sales_territory_group) = 1 AS all_territories,
       calendar_year, calendar_quarter, month_number_of_year, sales_territory_group,
       count(*) AS line_count, count(DISTINCT sales_order_number) AS order_count,
       sum(sales_amount) AS total_sales_amount
FROM {SALES_WITH_DATE_AND_TERRITORY}
GROUP BY ROLLUP (calendar_year, calendar_quarter, month_number_of_year), ROLLUP (sales_territory_group)
HAVING count(*) > 0
"""

SALES_GROWTH = """
WITH monthly AS (
    SELECT product_key, date_trunc('month', order_date)::DATE AS month_start, sum(sales_amount) AS total
    FROM fact_internet_sales
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL AND sales_amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * (total_sales_amount - previous_year_amount)::DOUBLE / nullif(abs(previous_year_amount), 0)
              AS yearly_growth_pct
FROM (
    SELECT product_key, shown.month_start, shown.total AS total_sales_amount,
           coalesce(sum(other.total) FILTER (date_diff('month', other.month_start, shown.month_start) = 1), 0)
               AS previous_month_amount,
           coalesce(sum(other.total) FILTER (date_diff('month', other.month_start, shown.month_start) = 12), 0)
               AS previous_year_amount,
           sum(other.total) FILTER (other.month_start >= date_trunc('year', shown.month_start))
               AS year_to_date_amount
    FROM monthly shown JOIN monthly other USING (product_key)
    WHERE other.month_start <= shown.month_start
    GROUP BY ALL
)
"""

TOP_PRODUCTS_PER_TERRITORY = f"""
SELECT sales_territory_region, calendar_year,
       row_number() OVER (
           PARTITION BY sales_territory_region, calendar_year
           ORDER BY total_sales_amount DESC NULLS LAST, english_product_name NULLS FIRST
       )::INTEGER AS sales_rank,
       english_product_name, total_sales_amount
FROM (
    SELECT sales_territory_region, calendar_year, english_product_name, sum(sales_amount) AS total_sales_amount
    FROM {SALES_WITH_DATE_AND_TERRITORY} JOIN dim_product USING (product_key)
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
"""

PRODUCT_MARGIN = """
WITH costs AS (
    SELECT product_key, movement_date AS day, max(unit_cost) AS unit_cost
    FROM fact_product_inventory
    WHERE unit_cost IS NOT NULL AND movement_date IS NOT NULL
    GROUP BY ALL
), priced AS (
    SELECT product_key, year(order_date)::INTEGER AS order_year, sales_amount - tax_amt - freight AS net,
           order_quantity * coalesce(unit_cost, standard_cost) AS cost
    FROM (SELECT *, order_date::DATE AS day FROM fact_internet_sales WHERE order_date IS NOT NULL)
    ASOF LEFT JOIN costs USING (product_key, day)
    JOIN dim_product USING (product_key)
)
SELECT product_key, order_year, count(*) AS line_count, sum(net) AS net_amount, sum(cost) AS cost_amount,
       sum(net - cost) AS margin_amount
FROM priced
WHERE net IS NOT NULL AND cost IS NOT NULL
GROUP BY ALL
"""
