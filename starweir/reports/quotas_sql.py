"""DuckDB reference queries for the quota reports, run against an extract.

The drill-down queries filter on 2024 and then on Q2 2024. Ages are computed as of 2025.
"""

from starweir.sources.warehouse_sql import DIM_DATE, DIM_SALES_TERRITORY

_QUOTAS_WITH_EMPLOYEE = "fact_sales_quota JOIN dim_employee USING (employee_key)"
_MONTHS = f"(SELECT date_key, month_number_of_year, english_month_name FROM {DIM_DATE})"

QUOTA_BY_YEAR = """
SELECT calendar_year, sum(sales_amount_quota) AS total_sales_quota FROM fact_sales_quota GROUP BY ALL
"""

QUOTA_BY_QUARTER = """
SELECT calendar_year, calendar_quarter, sum(sales_amount_quota) AS total_sales_quota
FROM fact_sales_quota
WHERE calendar_year = 2024
GROUP BY ALL
"""

QUOTA_BY_MONTH = f"""
SELECT calendar_year, calendar_quarter, month_number_of_year, english_month_name,
       sum(sales_amount_quota) AS total_sales_quota
FROM fact_sales_quota JOIN {_MONTHS} USING (date_key)
WHERE calendar_year = 2024 AND calendar_quarter = 2
GROUP BY ALL
"""

QUOTA_BY_DEPARTMENT = f"""
SELECT department_name, sum(sales_amount_quota) AS total_sales_quota FROM {_QUOTAS_WITH_EMPLOYEE} GROUP BY ALL
"""

QUOTA_BY_EMPLOYEE = f"""
SELECT first_name, last_name, title, sum(sales_amount_quota) AS total_sales_quota
FROM {_QUOTAS_WITH_EMPLOYEE}
GROUP BY ALL
"""

QUOTA_BY_MANAGER = f"""
WITH pairs AS (
    SELECT report.employee_key, [boss.first_name, boss.last_name, report.first_name, report.last_name] AS parts
    FROM dim_employee report JOIN dim_employee boss ON boss.employee_key = report.parent_employee_key
)
SELECT parts[1] || ' ' || parts[2] AS parent_employee, parts[3] || ' ' || parts[4] AS child_employee,
       * EXCLUDE (parts)
FROM (
    SELECT parts, calendar_year, calendar_quarter, month_number_of_year, english_month_name,
           sum(sales_amount_quota) AS total_sales_quota
    FROM fact_sales_quota JOIN pairs USING (employee_key) JOIN {_MONTHS} USING (date_key)
    GROUP BY ALL
)
"""

EMPLOYEE_VACATION_VALUE = f"""
SELECT first_name, last_name, if(gender = 'M', 'Male', if(gender = 'F', 'Female', 'Unknown')) AS gender,
       hire_date, department_name AS department, sales_territory_region, vacation_hours,
       try_cast(round(vacation_hours * base_rate, 2) AS DECIMAL(10, 2)) AS vacation_value_amount
FROM dim_employee LEFT JOIN {DIM_SALES_TERRITORY} USING (sales_territory_key)
"""

QUOTA_BY_AGE_RANGE = f"""
SELECT CASE WHEN year(birth_date) >= 1995 THEN '<=30' WHEN year(birth_date) >= 1985 THEN '31-40'
            WHEN year(birth_date) >= 1975 THEN '41-50' ELSE '>50' END AS age_range,
       sum(sales_amount_quota) AS total_sales_quota
FROM {_QUOTAS_WITH_EMPLOYEE}
GROUP BY ALL
"""
