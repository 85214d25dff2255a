"""Partitioning and data layout helpers. None of them changes which rows a DataFrame contains."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan that has far fewer partitions than the cluster has cores, before expensive per-row work.

    Highly compressed files yield few input splits relative to the work they need. A large input already has
    enough partitions and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 <= num_cores else df
    )


def sort_skewed(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Globally sort a DataFrame whose sort key may be heavily skewed.

    Range partitioning sends rows with equal keys to one task. Breaking ties by input partition id lets it
    split a hot key across tasks, even when the rows are exact duplicates.
    """
    tiebreaker_col = unique_column_name(df, "split")
    return (
        df.withColumn(tiebreaker_col, spark_partition_id())
        .orderBy(*sort_cols, tiebreaker_col)
        .drop(tiebreaker_col)
    )
