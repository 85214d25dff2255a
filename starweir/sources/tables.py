"""Table definitions and Parquet readers that apply their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starweir.functions.dates import to_utc_timestamp_ntz

LOAD_TIME = object()
"""Sentinel default that fills a column with the load timestamp."""

_INTEGERS_BY_WIDTH = (ByteType(), ShortType(), IntegerType(), LongType())


class SchemaMismatch(ValueError):
    """A declared column is missing from the data, or has a type that cannot be read losslessly."""


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    `key` is the primary key: unique and non-null. `required` lists additional non-null columns. `defaults`
    gives the value of each column that a writer may omit. An `updatable` table supports upserts by key;
    other tables can only be appended to or fully overwritten. `lookups` are non-key columns that are
    often used in filters, and so are worth indexing or sorting by.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    updatable: bool = False
    lookups: tuple[str, ...] = ()

    @classmethod
    def holding(cls, name: str, df: DataFrame) -> Table:
        """Create a table definition from a DataFrame's schema, with no constraints."""
        return cls(name, {column.name: column.dataType for column in df.schema})

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins and unions."""
        null_exprs = [
            f"CAST(NULL AS {dtype.simpleString()}) AS `{name}`"
            for name, dtype in self.columns.items()
        ]
        return spark.range(1).selectExpr(*null_exprs).limit(0)

    def conform(self, df: DataFrame, load_time: datetime | None = None) -> DataFrame:
        """Select and cast columns to match the declared schema, filling omitted columns with their defaults."""
        input_types = {column.name: column.dataType for column in df.schema}
        if list(input_types.items()) == list(self.columns.items()):
            return df
        missing_cols = [
            name
            for name in self.columns
            if name not in input_types and name not in self.defaults
        ]
        if missing_cols:
            raise SchemaMismatch(
                f"{self.name}: no value and no default for {', '.join(missing_cols)}"
            )

        def resolve_column(name: str) -> Column:
            if name in input_types:
                return col(name)
            if self.defaults[name] is not LOAD_TIME:
                return lit(self.defaults[name])
            timestamp = lit(load_time) if load_time else current_timestamp()
            return (
                to_utc_timestamp_ntz(timestamp)
                if self.columns[name] == TimestampNTZType()
                else timestamp
            )

        return df.select(
            [
                resolve_column(name).cast(dtype).alias(name)
                for name, dtype in self.columns.items()
            ]
        )

    def verify(self, actual_schema: StructType) -> None:
        """Validate a schema, raising `SchemaMismatch` that lists every missing or incompatible column."""
        actual_types = {
            column.name.lower(): column.dataType for column in actual_schema
        }
        errors = []
        for name, expected in self.columns.items():
            actual = actual_types.get(name)
            if actual is None:
                errors.append(f"column {name} is missing")
            elif not _is_compatible_type(actual, expected):
                errors.append(
                    f"column {name} is {actual.simpleString()}, not {expected.simpleString()}"
                )
        if errors:
            raise SchemaMismatch(f"{self.name}: {'; '.join(errors)}")


def read_table(
    spark: SparkSession, folder: str, table: Table, *, verify: bool = False
) -> DataFrame:
    """Read `<folder>/<table name>.parquet`, a file or a folder of files, with the declared schema."""
    return read_parquet(spark, f"{folder}/{table.name}.parquet", table, verify=verify)


def read_parquet(
    spark: SparkSession, path: str, table: Table, *, verify: bool = False
) -> DataFrame:
    """Read Parquet with a declared schema.

    Spark reads columns missing from the files as nulls. Set `verify` to reject such data instead, at the
    cost of reading one file footer.
    """
    if verify:
        table.verify(spark.read.parquet(path).schema)
    return spark.read.schema(table.schema).parquet(path)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if actual in _INTEGERS_BY_WIDTH and expected in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(expected)
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= expected.precision - expected.scale
        )
        return integer_digits_fit and actual.scale <= expected.scale
    return actual == expected
