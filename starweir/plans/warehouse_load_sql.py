"""Reference DuckDB SQL for the row counts of the published tables, run against their source extract."""

from starweir.sources.warehouse_sql import table_source_sql
from starweir.sources.warehouse_tables import WAREHOUSE_TABLES

TABLE_SIZES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows "
    f"FROM {table_source_sql(name)} whole_row"
    for name in WAREHOUSE_TABLES
)
