"""Management hierarchies of arbitrary depth, quota rollups and quota attainment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starweir.functions.numbers import zero_if_null, percent, sum_money
from starweir.operators.hierarchy import ancestors, subtree_totals
from starweir.operators.star import aggregate_by_dimension
from starweir.reports.sales import order_date_dimension
from starweir.sources.warehouse import Source, Warehouse, open_warehouse
from starweir.sources.warehouse_tables import QUARTER


def management_chain(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's direct and indirect managers, with their distance and whether each is a root.

    For an employee in a cycle, every other member appears once and none is flagged as a root.
    """
    ancestor_pairs = ancestors(_employee_manager_edges(open_warehouse(spark, source)))
    return ancestor_pairs.selectExpr(
        "node AS employee_key", "ancestor AS manager_key", "distance", "is_top"
    )


def quota_hierarchy_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's own quota, team size and total team quota.

    A team is the employee plus all direct and indirect reports. Employees in a cycle share the same team.
    """
    warehouse = open_warehouse(spark, source)
    quotas = (
        warehouse["fact_sales_quota"]
        .groupBy(col("employee_key").alias("node"))
        .agg(sum_money("sales_amount_quota").alias("own_quota"))
    )
    employees = (
        _employee_manager_edges(warehouse)
        .join(quotas, "node", "left")
        .withColumns(
            {"own_quota": zero_if_null("own_quota"), "person": lit(1).cast("long")}
        )
    )
    team_totals = subtree_totals(
        employees, {"team_size": "person", "team_quota": "own_quota"}
    )
    return team_totals.selectExpr(
        "node AS employee_key", "team_size", "own_quota", "team_quota"
    )


def quota_attainment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each territory's quarterly internet sales with the total quota of its employees."""
    warehouse = open_warehouse(spark, source)
    group_keys = ["sales_territory_key", *QUARTER]
    sales = aggregate_by_dimension(
        warehouse["fact_internet_sales"],
        order_date_dimension(warehouse),
        "order_date_key",
        group_keys,
        total_sales_amount=sum_money("sales_amount"),
    )
    quotas = aggregate_by_dimension(
        warehouse["fact_sales_quota"],
        warehouse["dim_employee"],
        "employee_key",
        group_keys,
        total_sales_quota=sum_money("sales_amount_quota"),
    )
    return (
        sales.join(quotas, group_keys, "full_outer")
        .dropna(subset=group_keys)
        .join(warehouse["dim_sales_territory"], "sales_territory_key", "left_semi")
        .withColumn(
            "attainment_pct",
            percent(col("total_sales_amount"), col("total_sales_quota")),
        )
    )


def _employee_manager_edges(warehouse: Warehouse) -> DataFrame:
    return warehouse["dim_employee"].selectExpr(
        "employee_key AS node", "parent_employee_key AS parent"
    )
