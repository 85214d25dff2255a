"""Reference DuckDB SQL for the customer reports, run against an extract. Ages are computed as of 2025."""

from starweir.sources.warehouse_sql import DIM_DATE

RESPONSES_BY_GENDER = """
SELECT gender, count(*) AS number_of_responses
FROM fact_survey_response JOIN dim_customer USING (customer_key)
GROUP BY ALL
"""

FIRST_PURCHASE_COHORTS = f"""
SELECT calendar_year AS first_purchase_year, month_number_of_year AS first_purchase_month,
       english_month_name AS month_name, count(DISTINCT customer_key) AS number_of_customers
FROM dim_customer JOIN {DIM_DATE} ON full_date_alternate_key = date_first_purchase
GROUP BY ALL
"""

CATEGORIES_BY_DEMOGRAPHIC = f"""
SELECT calendar_year, month_number_of_year, english_month_name, gender, marital_status,
       count(DISTINCT product_category_key) AS number_of_products
FROM fact_survey_response JOIN dim_customer USING (customer_key) JOIN {DIM_DATE} USING (date_key)
GROUP BY ALL
"""

CATEGORIES_BY_AGE_RANGE = """
SELECT CASE WHEN year(birth_date) >= 2010 THEN '<16' WHEN year(birth_date) >= 2000 THEN '16-25'
            WHEN year(birth_date) >= 1985 THEN '26-40' ELSE '>40' END AS age_range,
       count(DISTINCT product_category_key) AS number_of_products
FROM fact_survey_response JOIN dim_customer USING (customer_key)
GROUP BY ALL
"""
