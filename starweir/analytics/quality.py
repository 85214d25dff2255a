"""Data quality checks for the assumptions that the reports rely on."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, lit, when

from starweir.functions.numbers import zero_if_null
from starweir.operators.constraints import check_constraints
from starweir.operators.layout import union_all
from starweir.sources.warehouse import Source, open_warehouse
from starweir.sources.warehouse_tables import FACTS, WAREHOUSE_TABLES


class ForeignKey(NamedTuple):
    """A foreign key column in a fact table and the dimension it references."""

    fact: str
    column: str
    dimension: str


_DIMENSION_BY_KEY = {
    table.key[0]: name for name, table in WAREHOUSE_TABLES.items() if table.key
}
_DIMENSION_BY_KEY["order_date_key"] = "dim_date"

FOREIGN_KEYS = [
    ForeignKey(fact.name, column, _DIMENSION_BY_KEY[column])
    for fact in FACTS
    for column in fact.columns
    if column in _DIMENSION_BY_KEY
]


def warehouse_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check referential integrity: for each foreign key, count the fact rows an inner join would silently drop.

    Each table is scanned once for all its keys. Fact and dimension keys are then matched in a single
    aggregation, which identifies each foreign key by index rather than by table and column name.
    """
    warehouse = open_warehouse(spark, source)

    def extract_keys(table: str) -> DataFrame:
        fact_keys = {
            i: fk.column for i, fk in enumerate(FOREIGN_KEYS) if fk.fact == table
        }
        dim_keys = {
            i: WAREHOUSE_TABLES[table].key[0]
            for i, fk in enumerate(FOREIGN_KEYS)
            if fk.dimension == table
        }
        structs = ", ".join(
            f"named_struct('link', {i}, 'key', {key})"
            for i, key in (fact_keys or dim_keys).items()
        )
        return warehouse[table].selectExpr(
            f"inline(array({structs}))", f"{bool(fact_keys)} AS is_use"
        )

    # Add a null dimension key per foreign key so that each appears in the result, even if its tables are empty.
    null_keys = spark.range(0, len(FOREIGN_KEYS), 1, 1).selectExpr(
        "int(id) AS link", "NULL AS key", "false AS is_use"
    )
    tables = dict.fromkeys(
        table for fk in FOREIGN_KEYS for table in (fk.fact, fk.dimension)
    )
    is_fact_row = col("is_use")
    fact_row_count = col("uses")
    fk_index = col("link")
    return (
        union_all([*map(extract_keys, tables), null_keys])
        .groupBy(fk_index, "key")
        .agg(count_if(is_fact_row).alias("uses"), every(is_fact_row).alias("unmatched"))
        .groupBy(fk_index)
        .agg(
            lit([fk.fact for fk in FOREIGN_KEYS])[fk_index].alias("table_name"),
            lit([fk.column for fk in FOREIGN_KEYS])[fk_index].alias("column_name"),
            F.sum(fact_row_count).alias("row_count"),
            F.sum(when(col("key").isNull(), fact_row_count)).alias("null_rows"),
            zero_if_null(F.sum(when(col("unmatched"), fact_row_count))).alias(
                "unmatched_rows"
            ),
            count_if("unmatched").alias("unmatched_keys"),
        )
        .drop("link")
    )


def order_line_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find order lines with a duplicate key or a null in a column required for the net amount.

    The reports silently count duplicate lines and ignore null values.
    """
    lines = open_warehouse(spark, source)["fact_internet_sales"]
    line_key = ["sales_order_number", "sales_order_line_number"]
    return check_constraints(
        lines, line_key, not_null=["sales_amount", "tax_amt", "freight"]
    )


def warehouse_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every warehouse column: data type, row and null counts, min and max. Each column is scanned once.

    Useful as a first check on a new extract, to spot empty tables, blank columns and placeholder dates.
    """
    warehouse = open_warehouse(spark, source)

    def profile_columns(table: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
        stats_sql = ", ".join(
            f"""named_struct(
                'column_name', '{name}', 'data_type', '{dtype}',
                'row_count', count(*), 'null_rows', count(*) - count({name}),
                'min_value', string(min({name})), 'max_value', string(max({name})))"""
            for name, dtype in columns
        )
        column_stats = warehouse[table].selectExpr(f"array({stats_sql}) AS columns")
        return column_stats.selectExpr(f"'{table}' AS table_name", "inline(columns)")

    # String min/max requires Spark's slower sort-based aggregation, so profile string columns separately.
    return union_all(
        profile_columns(table, columns)
        for table, df in warehouse.items()
        for is_string in (False, True)
        if (
            columns := [
                (name, dtype)
                for name, dtype in df.dtypes
                if (dtype == "string") == is_string
            ]
        )
    )
