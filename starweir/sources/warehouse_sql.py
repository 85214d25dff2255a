"""DuckDB subqueries for an extract's small dimensions, used in the reference SQL that jobs are tested against."""

from starweir.sources.warehouse_tables import SMALL_DIMENSIONS, WAREHOUSE_TABLES


def dimension_subquery(dim_name: str) -> str:
    """Return a subquery that selects one dimension's key and attributes from `dim_lookup`."""
    key, *attributes = WAREHOUSE_TABLES[f"dim_{dim_name}"].columns
    columns = ", ".join([f"member_key AS {key}", *attributes])
    return f"(SELECT {columns} FROM dim_lookup WHERE dim_name = '{dim_name}')"


def table_source_sql(name: str) -> str:
    """Return the table name or subquery to use in a FROM clause for any warehouse table."""
    return (
        dimension_subquery(name.removeprefix("dim_"))
        if WAREHOUSE_TABLES[name] in SMALL_DIMENSIONS
        else name
    )


DIM_DATE = dimension_subquery("date")
DIM_SALES_TERRITORY = dimension_subquery("sales_territory")
DIM_ORGANIZATION = dimension_subquery("organization")
SALES_WITH_DATE = f"fact_internet_sales JOIN {DIM_DATE} ON date_key = order_date_key"
SALES_WITH_DATE_AND_TERRITORY = (
    f"{SALES_WITH_DATE} JOIN {DIM_SALES_TERRITORY} USING (sales_territory_key)"
)
