"""DuckDB reference queries for the data quality checks over a warehouse extract."""

from starweir.sources.warehouse_sql import table_source_sql
from starweir.sources.warehouse_tables import WAREHOUSE_TABLES

_DIMENSION_ROLES_BY_FACT = {
    "fact_finance": ("date", "organization", "department_group", "scenario", "account"),
    "fact_call_center": ("date",),
    "fact_survey_response": ("date", "customer"),
    "fact_product_inventory": ("product",),
    "fact_internet_sales": ("order_date", "product", "customer", "sales_territory"),
    "fact_sales_quota": ("date", "employee"),
}


def _build_key_check_sql(fact: str, role: str) -> str:
    entity = role.removeprefix("order_")
    dimension_sql = table_source_sql(f"dim_{entity}")
    return f"""
    SELECT '{fact}' AS table_name, '{role}_key' AS column_name, count(*) AS row_count,
           count(*) - count(key) AS null_rows, count(key) - count(member) AS unmatched_rows,
           count(DISTINCT key) - count(DISTINCT member) AS unmatched_keys
    FROM (SELECT {role}_key AS key FROM {fact})
    LEFT JOIN (SELECT {entity}_key AS member FROM {dimension_sql}) ON member = key
    """


KEY_CHECK = "UNION ALL".join(
    _build_key_check_sql(fact, role)
    for fact, roles in _DIMENSION_ROLES_BY_FACT.items()
    for role in roles
)

ORDER_LINE_VIOLATIONS = """
SELECT sales_order_number, sales_order_line_number, violation, count(*) AS row_count
FROM (
    SELECT *, unnest([
        'repeated key',
        CASE WHEN sales_amount IS NULL THEN 'null sales_amount' END,
        CASE WHEN tax_amt IS NULL THEN 'null tax_amt' END,
        CASE WHEN freight IS NULL THEN 'null freight' END
    ]) AS violation
    FROM fact_internet_sales
)
GROUP BY ALL
HAVING violation LIKE 'null %' OR violation = 'repeated key' AND row_count > 1
"""

WAREHOUSE_PROFILE = "UNION ALL".join(f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, '{dtype.simpleString()}' AS data_type,
           count(*) AS row_count, count(*) FILTER ({name} IS NULL) AS null_rows,
           min({name})::TEXT AS min_value, max({name})::TEXT AS max_value
    FROM {table_source_sql(table.name)}
    """ for table in WAREHOUSE_TABLES.values() for name, dtype in table.columns.items())
