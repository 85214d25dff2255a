"""Reference DuckDB SQL for the finance reports, run against an extract."""

from starweir.sources.warehouse_sql import (
    DIM_DATE,
    DIM_ORGANIZATION,
    dimension_subquery,
)

FINANCE_BY_OWNERSHIP = f"""
SELECT percentage_of_ownership, count(*) AS record_count, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM fact_finance JOIN {DIM_ORGANIZATION} USING (organization_key)
GROUP BY ALL
"""

FINANCE_BY_QUARTER = f"""
SELECT calendar_year, calendar_quarter, sum(amount) AS total_amount
FROM fact_finance JOIN {DIM_DATE} USING (date_key)
GROUP BY ALL
"""

FINANCE_BY_MONTH = f"""
SELECT calendar_year, month_number_of_year, english_month_name, sum(amount) AS total_amount
FROM fact_finance JOIN {DIM_DATE} USING (date_key)
GROUP BY ALL
"""

FINANCE_BY_WEEK = f"""
SELECT calendar_year, week_number_of_year, sum(amount) AS total_amount
FROM fact_finance JOIN {DIM_DATE} USING (date_key)
GROUP BY ALL
"""

TOP_CURRENCIES = f"""
SELECT currency_name, sum(amount) AS total_amount
FROM fact_finance JOIN {DIM_ORGANIZATION} USING (organization_key) JOIN {dimension_subquery("currency")} USING (currency_key)
GROUP BY ALL
ORDER BY total_amount DESC NULLS LAST, currency_name NULLS FIRST
LIMIT 5
"""

FINANCE_BY_ORGANIZATION = f"""
SELECT organization_name, sum(amount) AS total_amount
FROM fact_finance JOIN {DIM_ORGANIZATION} USING (organization_key)
GROUP BY ALL
"""

FINANCE_BY_DEPARTMENT = f"""
SELECT department_group_name, sum(amount) AS total_amount
FROM fact_finance JOIN {dimension_subquery("department_group")} USING (department_group_key)
GROUP BY ALL
"""

FINANCE_BY_SCENARIO = f"""
SELECT scenario_name, sum(amount) AS total_amount
FROM fact_finance JOIN {dimension_subquery("scenario")} USING (scenario_key)
GROUP BY ALL
"""

FINANCE_BY_ACCOUNT = f"""
SELECT account_description, account_type, sum(amount) AS total_amount
FROM fact_finance JOIN {dimension_subquery("account")} USING (account_key)
GROUP BY ALL
"""
