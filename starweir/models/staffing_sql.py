"""DuckDB SQL over an extract: the regressions of call volume on staffing."""

CALL_VOLUME_MODEL = """
SELECT shift, wage_type, count(*) AS row_count,
       CASE WHEN count(DISTINCT total_operators) > 1 THEN regr_slope(calls, total_operators) END
           AS calls_per_operator,
       avg(calls) - calls_per_operator * avg(total_operators) AS base_calls,
       CASE WHEN count(DISTINCT total_operators) > 1 AND count(DISTINCT calls) > 1
            THEN corr(calls, total_operators) ^ 2 END AS r_squared
FROM fact_call_center
WHERE calls IS NOT NULL AND total_operators IS NOT NULL
GROUP BY shift, wage_type
"""
