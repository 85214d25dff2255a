"""Pre-aggregations that let several reports share one fact table scan.

A report that only sums measures by a set of keys returns the same result from a fact table pre-aggregated
by those keys. The aggregate's size is bounded by dimension cardinality, regardless of fact table size.
"""

from __future__ import annotations

from collections import ChainMap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweir.functions.numbers import sum_money
from starweir.parallel import map_concurrently
from starweir.session import materialize
from starweir.sources.warehouse import Warehouse
from starweir.sources.warehouse_tables import MONEY, WAREHOUSE_TABLES


class SharedAggregate(NamedTuple):
    """A fact table's `measures` summed by `keys`, and the reports that can read this instead of the full table."""

    fact: str
    keys: list[str]
    measures: list[str]
    reports: list[str]

    def compute(self, warehouse: Warehouse) -> DataFrame:
        return (
            warehouse[self.fact]
            .groupBy(*self.keys)
            .agg(*map(self._total, self.measures))
        )

    def _total(self, measure: str) -> Column:
        sum_func = (
            sum_money
            if WAREHOUSE_TABLES[self.fact].columns[measure] == MONEY
            else F.sum
        )
        return sum_func(measure).alias(measure)


SHARED_AGGREGATES = [
    SharedAggregate(
        "fact_finance",
        keys=["date_key"],
        measures=["amount"],
        reports=["finance_by_quarter", "finance_by_month", "finance_by_week"],
    ),
    SharedAggregate(
        "fact_finance",
        keys=[
            "organization_key",
            "department_group_key",
            "scenario_key",
            "account_key",
        ],
        measures=["amount"],
        reports=[
            "top_currencies",
            "finance_by_organization",
            "finance_by_department",
            "finance_by_scenario",
            "finance_by_account",
        ],
    ),
    SharedAggregate(
        "fact_internet_sales",
        keys=["order_date_key", "sales_territory_key"],
        measures=["sales_amount"],
        reports=[
            "sales_by_year",
            "sales_by_quarter",
            "sales_by_month",
            "sales_by_territory",
        ],
    ),
    SharedAggregate(
        "fact_product_inventory",
        keys=["product_key"],
        measures=["units_balance", "units_out"],
        reports=[
            "safety_stock_status",
            "top_finished_goods",
            "slowest_moving_products",
        ],
    ),
    SharedAggregate(
        "fact_sales_quota",
        keys=["calendar_year", "calendar_quarter", "date_key"],
        measures=["sales_amount_quota"],
        reports=["quota_by_year", "quota_by_quarter", "quota_by_month"],
    ),
    SharedAggregate(
        "fact_sales_quota",
        keys=["employee_key"],
        measures=["sales_amount_quota"],
        reports=["quota_by_department", "quota_by_employee", "quota_by_age_range"],
    ),
]


def write_shared_aggregates(
    spark: SparkSession, warehouse: Warehouse, folder: str
) -> dict[str, Warehouse]:
    """Materialize `SHARED_AGGREGATES` in a scratch folder and return the warehouse each of their reports reads."""

    def write_aggregate(aggregate: SharedAggregate) -> Warehouse:
        path = f"{folder}/{aggregate.fact}-by-{aggregate.keys[0]}"
        return ChainMap(
            {aggregate.fact: materialize(aggregate.compute(warehouse), path)}, warehouse
        )

    materialized = zip(
        SHARED_AGGREGATES,
        map_concurrently(spark, write_aggregate, SHARED_AGGREGATES),
        strict=True,
    )
    return {
        report: source
        for aggregate, source in materialized
        for report in aggregate.reports
    }
