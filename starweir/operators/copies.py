"""Efficient deduplication for both low and high duplicate rates."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from starweir.operators.merge import MAX_BROADCAST_KEYS


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per non-null key of a wide table, shuffling only the rows with duplicate keys.

    Duplicate keys are found and counted from the key column alone. If there are too many to broadcast,
    this falls back to a full shuffle.
    """
    duplicate_keys = rows.groupBy(key).count().filter("count > 1").select(key)
    duplicate_key_count = duplicate_keys.count()
    if not duplicate_key_count:
        return rows
    if duplicate_key_count > MAX_BROADCAST_KEYS:
        return rows.dropDuplicates([key])
    unique_df, duplicates_df = (
        rows.join(broadcast(duplicate_keys), key, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates([key]))


def thin_out_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream within each Arrow batch, without a shuffle. Every distinct row is preserved.

    In a batch query, `dropDuplicates` starts with this kind of partial aggregation. In a stream it does not, and
    would send all duplicates of a row to one task. Select only the required columns first, as they pass through Arrow.
    """
    if not rows.isStreaming:
        return rows

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)
