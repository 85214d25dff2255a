"""Load the warehouse from any supported source as sixteen DataFrames with declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starweir.sources.files import Folder
from starweir.sources.jdbc import Database
from starweir.sources.store import TableStore
from starweir.sources.tables import Table, read_table
from starweir.sources.warehouse_tables import (
    KEY,
    SMALL_DIMENSIONS,
    STACKED_DIMENSIONS,
    WAREHOUSE_TABLES,
)

Warehouse = Mapping[str, DataFrame]
"""A mapping of table names to DataFrames, such as a plain dict."""

Source = str | Warehouse
"""A warehouse, or the path to an extract or a published warehouse."""


def open_warehouse(
    spark: SparkSession, source: Source, *, verify: bool = False
) -> Warehouse:
    """Open a source. `verify` validates an extract's files against the declared schemas on first access."""
    if isinstance(source, Mapping):
        return source
    if TableStore.is_at(Folder(spark, source)):
        return _LazyWarehouse(TableStore(spark, source).snapshot().read)
    return _open_extract(spark, source, verify)


def open_external_warehouse(
    read: Callable[[str], DataFrame], *, camel_case: bool = False
) -> Warehouse:
    """Open a warehouse managed by an external system, such as a Spark catalog.

    `read` returns the table with a given name. Set `camel_case` if the source names tables and columns
    like `FactFinance.DateKey`. Columns are cast to their declared types. A missing column affects
    only the reports that use it.
    """
    format_name = _camel_case if camel_case else str
    return _LazyWarehouse(
        lambda table: _conform_to_schema(
            read(format_name(table.name)), table, format_name
        )
    )


def open_database_warehouse(
    database: Database, *, camel_case: bool = False
) -> Warehouse:
    """Like `open_external_warehouse`, but over JDBC. Reads run in parallel, partitioned on the key columns."""
    format_name = _camel_case if camel_case else str

    def load(table: Table) -> DataFrame:
        available_columns = _conform_to_schema(
            database.scan(format_name(table.name)), table, format_name
        ).columns
        key_columns = [
            format_name(name)
            for name in available_columns
            if table.columns[name] == KEY
        ]
        return _conform_to_schema(
            database.scan(format_name(table.name), *key_columns), table, format_name
        )

    return _LazyWarehouse(load)


def create_views(warehouse: Warehouse, *, camel_case: bool = False) -> None:
    """Register the tables as temporary views for `spark.sql`, optionally named like `FactFinance.DateKey`."""
    format_name = _camel_case if camel_case else str
    for name, df in warehouse.items():
        df.toDF(*map(format_name, df.columns)).createOrReplaceTempView(
            format_name(name)
        )


def _camel_case(name: str) -> str:
    return name.title().replace("_", "")


def _conform_to_schema(
    df: DataFrame, table: Table, format_name: Callable[[str], str]
) -> DataFrame:
    source_columns = {name.lower(): name for name in df.columns}
    return df.select(
        [
            df[source_column].cast(data_type).alias(name)
            for name, data_type in table.columns.items()
            if (source_column := source_columns.get(format_name(name).lower()))
        ]
    )


def _open_extract(spark: SparkSession, folder: str, verify: bool) -> Warehouse:
    def load(table: Table) -> DataFrame:
        if table not in SMALL_DIMENSIONS:
            return read_table(spark, folder, table, verify=verify)
        key, *attributes = table.columns
        return (
            read_table(spark, folder, STACKED_DIMENSIONS, verify=verify)
            .filter(col("dim_name") == table.name.removeprefix("dim_"))
            .selectExpr(f"member_key AS {key}", *attributes)
        )

    return _LazyWarehouse(load)


class _LazyWarehouse(Warehouse):
    """Loads each table on first access, so a report only lists files for the tables it uses."""

    def __init__(self, load: Callable[[Table], DataFrame]):
        self._load = load
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._load(WAREHOUSE_TABLES[name])
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(WAREHOUSE_TABLES)

    def __len__(self) -> int:
        return len(WAREHOUSE_TABLES)
