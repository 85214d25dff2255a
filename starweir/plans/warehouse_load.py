"""Full and incremental loads of the reporting warehouse."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit
from pyspark.sql.types import StringType

from starweir.functions.numbers import zero_if_null
from starweir.operators.layout import union_all
from starweir.parallel import map_concurrently
from starweir.sources.store import TableStore, Transaction
from starweir.sources.tables import Table
from starweir.sources.warehouse import Source, Warehouse, open_warehouse
from starweir.sources.warehouse_tables import FACTS, WAREHOUSE_TABLES

ADDED_EXTRACTS = Table("added_extracts", {"name": StringType()}, key=("name",))
"""Tracks the extracts that `extend_warehouse` has already loaded into a target."""


def publish_warehouse(spark: SparkSession, source: Source, target: str) -> Warehouse:
    """Copy the sixteen tables to `target` unchanged and return the published warehouse.

    A missing column or incompatible type raises `SchemaMismatch` before anything is written. All tables
    are replaced in one atomic commit, so reports never join new facts to stale dimensions.
    """
    warehouse = _open_verified_warehouse(spark, source)
    with TableStore(spark, target).transaction() as transaction:
        _write_tables(transaction, warehouse, appended=())
    return open_warehouse(spark, target)


def extend_warehouse(
    spark: SparkSession, source: Source, target: str, extract_name: str
) -> Warehouse:
    """Like `publish_warehouse`, but for an incremental extract with only new facts and full dimensions.

    Published facts are neither read nor rewritten, apart from occasional compaction of small folders.
    Facts have no key to deduplicate on, so the load is made idempotent by `extract_name`, such as the
    extract date: loading the same name again is a no-op.
    """
    warehouse = _open_verified_warehouse(spark, source)
    with TableStore(spark, target).transaction() as transaction:
        transaction.create(ADDED_EXTRACTS)
        if (
            transaction.read(ADDED_EXTRACTS)
            .filter(col("name") == extract_name)
            .isEmpty()
        ):
            _write_tables(transaction, warehouse, appended=FACTS)
            transaction.append(
                ADDED_EXTRACTS, spark.range(1).select(lit(extract_name).alias("name"))
            )
    return open_warehouse(spark, target)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each table in a single job, without reading any columns."""
    tagged_rows = union_all(
        df.selectExpr(f"'{name}' AS table_name", "1 AS row")
        for name, df in tables.items()
    )
    table_names = tagged_rows.sparkSession.range(1).select(
        explode(lit(list(tables))).alias("table_name")
    )
    return (
        tagged_rows.unionByName(table_names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(count("row").alias("row_count"))
    )


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the total and distinct row counts of each table."""

    def count_rows(name: str) -> DataFrame:
        df = warehouse[name]
        return (
            df.groupBy(*df.columns)
            .count()
            .agg(
                lit(name).alias("table_name"),
                zero_if_null(F.sum("count")).alias("row_count"),
                count("*").alias("distinct_rows"),
            )
        )

    return union_all(map(count_rows, warehouse))


def _open_verified_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    warehouse = open_warehouse(spark, source, verify=True)
    map_concurrently(
        spark,
        lambda table: table.verify(warehouse[table.name].schema),
        WAREHOUSE_TABLES.values(),
    )
    return warehouse


def _write_tables(
    transaction: Transaction, warehouse: Warehouse, appended: Collection[Table]
) -> None:
    def write_table(table: Table) -> int:
        df = warehouse[table.name]
        if table.lookups:
            # Sorting within partitions needs no shuffle and enables data skipping when reports filter by period.
            df = df.sortWithinPartitions(*table.lookups)
        return (
            transaction.append(table, df)
            if table in appended
            else transaction.replace(table, df)
        )

    map_concurrently(transaction.store.spark, write_table, WAREHOUSE_TABLES.values())
