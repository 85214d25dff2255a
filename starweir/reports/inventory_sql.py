"""Reference DuckDB SQL for the inventory reports with default parameters, run against an extract."""

_INVENTORY_WITH_PRODUCT = "fact_product_inventory JOIN dim_product USING (product_key)"

INVENTORY_VALUATION = f"""
SELECT english_product_name, list_price, sum(units_balance)::BIGINT AS total_units_balance,
       sum(units_balance * unit_cost) AS unit_cost_value_of_units_balance
FROM {_INVENTORY_WITH_PRODUCT}
WHERE movement_date = (SELECT max(movement_date) FROM fact_product_inventory)
GROUP BY ALL
"""

# DuckDB divides decimals as doubles, so the percentage is compared and rounded with integer arithmetic.
SAFETY_STOCK_STATUS = f"""
WITH balances AS (
    SELECT english_product_name, safety_stock_level, sum(units_balance) AS units
    FROM {_INVENTORY_WITH_PRODUCT}
    WHERE safety_stock_level != 0
    GROUP BY ALL
), fractions AS (
    SELECT *, units * sign(safety_stock_level) AS part, abs(safety_stock_level::BIGINT) AS whole FROM balances
)
SELECT english_product_name, safety_stock_level, units::BIGINT AS current_units_balance,
       try_cast(((20000 * part + whole) // (2 * whole))::DECIMAL(30, 0) * 0.01 AS DECIMAL(10, 2))
           AS pct_of_safety_stock,
       if(part >= whole, 'EXCEEDS Stock Level', 'Nearing Stock Level') AS stock_status
FROM fractions
WHERE 100 * part >= 80 * whole
"""

TOP_FINISHED_GOODS = f"""
SELECT english_product_name, standard_cost, list_price, dealer_price,
       sum(units_balance)::BIGINT AS total_units_balance
FROM {_INVENTORY_WITH_PRODUCT}
WHERE finished_goods_flag
GROUP BY ALL
ORDER BY 5 DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST
LIMIT 5
"""

SLOWEST_MOVING_PRODUCTS = f"""
SELECT english_product_name, sum(units_out)::BIGINT AS total_units_out
FROM {_INVENTORY_WITH_PRODUCT}
GROUP BY ALL
ORDER BY total_units_out NULLS FIRST, english_product_name NULLS FIRST
LIMIT 10
"""
