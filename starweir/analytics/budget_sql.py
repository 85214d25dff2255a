"""DuckDB reference query for budget variance over a warehouse extract."""

from starweir.sources.warehouse_sql import (
    DIM_DATE,
    DIM_ORGANIZATION,
    dimension_subquery,
)

BUDGET_VARIANCE = f"""
SELECT *, actual_amount - budget_amount AS variance_amount,
       100 * variance_amount::DOUBLE / nullif(abs(budget_amount), 0) AS variance_pct
FROM (
    SELECT organization_name, account_type, calendar_year, calendar_quarter,
           coalesce(sum(amount) FILTER (scenario_name = 'Actual'), 0) AS actual_amount,
           coalesce(sum(amount) FILTER (scenario_name = 'Budget'), 0) AS budget_amount
    FROM fact_finance
    JOIN {DIM_DATE} USING (date_key)
    JOIN {DIM_ORGANIZATION} USING (organization_key)
    JOIN {dimension_subquery("account")} USING (account_key)
    JOIN {dimension_subquery("scenario")} USING (scenario_key)
    WHERE scenario_name IN ('Actual', 'Budget')
    GROUP BY ALL
)
"""
