"""Operators for aggregating a fact table by dimension attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc


def aggregate_by_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    group_by: Sequence[str],
    **measures: Column,
) -> DataFrame:
    """Join a fact table to a dimension on `key` and aggregate the measures by the `group_by` columns.

    Measures must be sums or counts over fact columns; `group_by` may mix columns from both tables. The
    fact table is pre-aggregated by join key, so only partial aggregates are shuffled regardless of table
    size or key skew, and performance depends little on whether Spark can broadcast the dimension.
    """
    fact_columns = [name for name in group_by if name in fact.columns and name != key]
    dimension_columns = [name for name in group_by if name not in fact.columns]
    pre_aggregated = fact.groupBy(key, *fact_columns).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    return (
        pre_aggregated.join(dimension.select(key, *dimension_columns), key)
        .groupBy(*group_by)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def sort_by_measure_desc(df: DataFrame, measure: str) -> DataFrame:
    """Sort by a measure, descending with nulls last. The other columns break ties deterministically."""
    return df.orderBy(desc(measure), *(name for name in df.columns if name != measure))
