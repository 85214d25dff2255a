"""DuckDB reference queries for the hierarchy and quota analyses over a warehouse extract."""

from starweir.sources.warehouse_sql import SALES_WITH_DATE, DIM_SALES_TERRITORY

_MANAGEMENT_CHAINS_CTE = """
WITH RECURSIVE chains AS (
    SELECT employee_key, employee_key AS manager_key, [employee_key] AS path FROM dim_employee
    UNION ALL
    SELECT chains.employee_key, boss.employee_key, list_append(path, boss.employee_key)
    FROM chains
    JOIN dim_employee reached ON reached.employee_key = chains.manager_key
    JOIN dim_employee boss ON boss.employee_key = reached.parent_employee_key
    WHERE NOT list_contains(path, boss.employee_key)
)"""

MANAGEMENT_CHAIN = f"""{_MANAGEMENT_CHAINS_CTE}
SELECT employee_key, manager_key, (len(path) - 1)::INTEGER AS distance,
       manager_key NOT IN (SELECT employee_key FROM chains WHERE len(path) = 2) AS is_top
FROM chains
WHERE len(path) > 1
"""

QUOTA_HIERARCHY_ROLLUP = f"""{_MANAGEMENT_CHAINS_CTE}, own AS (
    SELECT employee_key, sum(sales_amount_quota) AS quota FROM fact_sales_quota GROUP BY ALL
)
SELECT manager_key AS employee_key, count(*) AS team_size,
       coalesce(sum(quota) FILTER (len(path) = 1), 0) AS own_quota, coalesce(sum(quota), 0) AS team_quota
FROM chains LEFT JOIN own USING (employee_key)
GROUP BY manager_key
"""

QUOTA_ATTAINMENT = f"""
SELECT sales_territory_key, calendar_year, calendar_quarter, sum(sales_amount) AS total_sales_amount,
       sum(sales_amount_quota) AS total_sales_quota,
       100 * total_sales_amount::DOUBLE / nullif(total_sales_quota, 0) AS attainment_pct
FROM (FROM {SALES_WITH_DATE} UNION ALL BY NAME FROM fact_sales_quota JOIN dim_employee USING (employee_key))
SEMI JOIN {DIM_SALES_TERRITORY} USING (sales_territory_key)
WHERE calendar_year IS NOT NULL AND calendar_quarter IS NOT NULL
GROUP BY sales_territory_key, calendar_year, calendar_quarter
"""
