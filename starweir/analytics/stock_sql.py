"""DuckDB SQL equivalents of the stock analyses, run against an extract. Stock cover is as of 15 June 2025."""

STOCK_COUNTS = """(
    FROM fact_product_inventory
    WHERE product_key IS NOT NULL AND movement_date IS NOT NULL AND units_balance IS NOT NULL
)"""

STOCK_COVER = f"""
WITH balances AS (
    FROM {STOCK_COUNTS}
    WHERE movement_date < DATE '2025-06-15'
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY movement_date DESC, units_balance) = 1
), pace AS (
    SELECT product_key, sum(order_quantity)::BIGINT AS sold
    FROM fact_internet_sales
    WHERE DATE '2025-06-15' - order_date::DATE BETWEEN 1 AND 90
    GROUP BY ALL
)
SELECT product_key, movement_date, units_balance, units_balance < safety_stock_level AS below_safety_stock,
       coalesce(sold, 0) AS units_sold, CASE WHEN sold > 0 THEN units_balance::DOUBLE * 90 / sold END AS days_of_cover
FROM balances JOIN dim_product USING (product_key) LEFT JOIN pace USING (product_key)
"""

MONTH_END_INVENTORY = f"""
WITH counts AS (
    FROM {STOCK_COUNTS}
    QUALIFY row_number() OVER (PARTITION BY product_key, movement_date ORDER BY units_balance, unit_cost NULLS LAST) = 1
), spans AS (
    SELECT product_key, date_trunc('month', min(movement_date)) AS first_month,
           max(max(movement_date)) OVER () AS last_count
    FROM counts
    GROUP BY product_key
), month_ends AS (
    SELECT product_key, last_day(unnest(generate_series(first_month, last_count, INTERVAL 1 MONTH))) AS month_end
    FROM spans
)
SELECT month_ends.product_key, month_end, movement_date AS counted_on, units_balance,
       (units_balance * unit_cost)::DECIMAL(38, 4) AS stock_value
FROM month_ends ASOF JOIN counts ON counts.product_key = month_ends.product_key AND month_end >= movement_date
"""

STOCKOUT_PERIODS = f"""
WITH days AS (SELECT product_key, movement_date, min(units_balance) AS balance FROM {STOCK_COUNTS} GROUP BY ALL)
SELECT short.product_key, min(short.movement_date) AS out_since, stocked.movement_date AS restocked_on,
       (stocked.movement_date - min(short.movement_date))::INTEGER AS days_out
FROM (FROM days WHERE balance <= 0) short
ASOF LEFT JOIN (FROM days WHERE balance > 0) stocked
    ON stocked.product_key = short.product_key AND short.movement_date < stocked.movement_date
GROUP BY short.product_key, stocked.movement_date
"""
