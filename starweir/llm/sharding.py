"""Sharding by jump consistent hashing (Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm").

A row's shard depends only on its key and the shard count. Going from n to n + 1 shards moves 1 / (n + 1) of the
keys, all of them to the new shard. No assignment table is stored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from starweir.llm.corpus import prepare_join_lookup, save
from starweir.llm.tasks import ship_package
from starweir.operators.layout import unique_column_name, sort_skewed

# Multiplier of the linear congruential generator used in the paper.
_MULTIPLIER = np.uint64(2862933555777941757)
# `monotonically_increasing_id` stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key. Vectorized over all keys, with about ln(num_shards) jumps per key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_indices):
        states = states * _MULTIPLIER + np.uint64(1)
        targets = (shard_ids[active_indices] + 1.0) * (2.0**31 / ((states >> 33) + 1))
        in_range = targets < num_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shard_ids[active_indices] = targets[in_range]
    return shard_ids


def with_shard(
    df: DataFrame, num_shards: int, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add or replace a column with each row's shard. Equal keys share a shard, and so do all null keys."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    ship_package(df.sparkSession)
    jump_hash_udf = arrow_udf(
        lambda keys: pa.array(jump_hash(keys.to_numpy(), num_shards)), "int"
    )
    return df.withColumn(name, jump_hash_udf(_stable_hash(key)))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add or replace `shard` and `slot`, a contiguous zero-based row index within the shard.

    Slots are ordered by key hash, which gives each shard a deterministic pseudorandom order. Rows with equal keys,
    including duplicate rows, get adjacent slots in arbitrary order. The text does not affect the assignment, all
    columns pass through, and empty input gives empty output. The work of numbering a shard or a hot key is spread
    across many tasks.
    """
    row_id_col, task_col, offset_col = (
        unique_column_name(df, name) for name in ("place", "task", "shift")
    )
    indexed_df = save(
        _sort_by_shard(df, num_shards, key).withColumn(
            row_id_col, monotonically_increasing_id()
        ),
        "shards",
    )
    with_task_df = indexed_df.withColumn(task_col, shiftright(row_id_col, _ROW_BITS))
    task_stats_df = with_task_df.groupBy("shard", task_col).agg(
        F.min(row_id_col).alias("first"), count("*").alias("rows")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy(task_col)
    ) - col("rows")
    offsets_df = prepare_join_lookup(
        task_stats_df.select(
            "shard", task_col, (preceding_rows - col("first")).alias(offset_col)
        ),
        "slots",
    )
    joined_df = with_task_df.join(offsets_df, ["shard", task_col]).select(
        indexed_df["*"], offset_col
    )
    return joined_df.withColumn("slot", col(row_id_col) + col(offset_col)).drop(
        row_id_col, offset_col
    )


def write_shards(
    df: DataFrame, folder: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet partitions to `<folder>/shard=N/`. Reading a shard's files in name order gives slot order."""
    _sort_by_shard(df, num_shards, key).write.partitionBy("shard").parquet(folder)


def get_rows_to_reshard(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their `shard` and `new_shard`."""
    assignments_df = with_shard(
        with_shard(df, num_shards, key), new_num_shards, key, "new_shard"
    )
    return assignments_df.filter(col("shard") != col("new_shard"))


def _stable_hash(key: str) -> Column:
    """Hash the key as a string, so that widening its type does not change shard assignments."""
    return xxhash64(col(key).cast("string"))


def _sort_by_shard(df: DataFrame, num_shards: int, key: str) -> DataFrame:
    return sort_skewed(with_shard(df, num_shards, key), "shard", _stable_hash(key))
