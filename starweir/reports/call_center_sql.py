"""Reference DuckDB SQL for the call center reports, run against an extract."""

from starweir.sources.warehouse_sql import DIM_DATE

CALL_CENTER_TOTALS = """
SELECT sum(calls)::BIGINT AS total_calls, sum(issues_raised)::BIGINT AS total_issues_raised,
       sum(total_operators)::BIGINT AS total_operators
FROM fact_call_center
"""

CALLS_BY_DATE_SHIFT = f"""
SELECT full_date_alternate_key AS call_date, shift, sum(calls)::BIGINT AS total_calls
FROM fact_call_center JOIN {DIM_DATE} USING (date_key)
GROUP BY ALL
"""

CALLS_BY_MONTH_DAY_TYPE = f"""
SELECT calendar_year, month_number_of_year, english_month_name, wage_type AS day_type,
       sum(calls)::BIGINT AS total_calls, trunc(avg(average_time_per_issue))::BIGINT AS avg_time_per_issue
FROM fact_call_center JOIN {DIM_DATE} USING (date_key)
GROUP BY ALL
"""
