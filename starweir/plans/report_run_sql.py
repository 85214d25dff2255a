"""Reference DuckDB SQL for the row counts of the saved reports, run against an extract."""

from starweir.plans.report_run import REPORTS
from starweir.reports import (
    call_center_sql,
    customers_sql,
    finance_sql,
    inventory_sql,
    quotas_sql,
    sales_sql,
)

REPORT_SQL = {
    name.lower(): statement
    for module in (
        finance_sql,
        call_center_sql,
        customers_sql,
        inventory_sql,
        sales_sql,
        quotas_sql,
    )
    for name, statement in vars(module).items()
    if name.lower() in REPORTS
}

REPORT_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({REPORT_SQL[name]})"
    for name in REPORTS
)
