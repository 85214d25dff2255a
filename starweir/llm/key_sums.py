"""Score texts against a lookup table of any size: count the keys in a corpus, then sum their values for each text.

A key is whatever a model looks up, such as a word or a byte with its context. The table grows with the corpus, so
it cannot be broadcast, and a plain join would be skewed by sending every occurrence of a hot key to one task.
Instead, a bounded number of the most frequent keys are broadcast and summed map-side. Only the remaining keys,
none of which can be hot, are shuffled and joined. The broadcast cutoff does not affect the sums.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from starweir.llm.arrays import list_array, find_indices, row_sums
from starweir.llm.corpus import save
from starweir.llm.tasks import select_id_and_text, map_slices
from starweir.operators.layout import union_all

MAX_BROADCAST_KEYS = 600_000
MAX_BROADCAST_KEY_BYTES = 16 << 20
_SLICE_BYTES = 4 << 20


class EncodedKeys(NamedTuple):
    """Dictionary-encoded keys for a slice of texts. Text `t` has keys `distinct[codes[offsets[t]:offsets[t + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


class KeyValueModel(NamedTuple):
    """A key extraction function and a saved lookup table of each `key`, its `occurrences` and numeric values."""

    keys_of: Callable[[pa.Array], EncodedKeys]
    table: DataFrame

    @property
    def names(self) -> list[str]:
        return [
            name for name in self.table.columns if name not in ("key", "occurrences")
        ]


def count_keys(
    documents: DataFrame,
    is_training: Column,
    extract_keys: Callable[[pa.Array], EncodedKeys],
    key_type: str,
) -> DataFrame:
    """Count each `key` across all documents (`occurrences`) and across training documents (`trained`)."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = extract_keys(batch["text"])
        train_mask = np.repeat(
            batch["training"].to_numpy(zero_copy_only=False), np.diff(keys.offsets)
        )
        counts = np.bincount(
            2 * keys.codes + train_mask, minlength=2 * len(keys.distinct)
        )
        n_train = counts[1::2]
        return pa.record_batch(
            {
                "key": keys.distinct,
                "occurrences": counts[::2] + n_train,
                "trained": n_train,
            }
        )

    texts = select_id_and_text(
        documents, is_training.eqNullSafe(True).alias("training")
    )
    counts = map_slices(
        texts,
        count_batch,
        f"key {key_type}, occurrences long, trained long",
        _SLICE_BYTES,
    )
    return counts.groupBy("key").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("trained").alias("trained")
    )


def sum_values(
    documents: DataFrame,
    models: Sequence[KeyValueModel],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return one row per input row, with `doc_id` and each model's value columns summed over the text's keys."""
    broadcast_tables = documents.sparkSession.sparkContext.broadcast(
        [
            _collect_most_frequent_keys(model.table, max_broadcast_keys)
            for model in models
        ]
    )
    key_extractors = [model.keys_of for model in models]

    def sum_frequent_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {"doc_id": batch["doc_id"]}
        for model_index, (extract_keys, table) in enumerate(
            zip(key_extractors, broadcast_tables.value)
        ):
            sums, columns[f"rare_{model_index}"] = _sum_matched_keys(
                extract_keys(batch["text"]), table
            )
            columns.update(sums)
        return pa.record_batch(columns)

    fields = ["doc_id long"]
    for model_index, model in enumerate(models):
        fields.append(f"rare_{model_index} array<{dict(model.table.dtypes)['key']}>")
        fields.extend(f"{name} double" for name in model.names)
    map_side_sums = map_slices(
        select_id_and_text(documents),
        sum_frequent_keys,
        ", ".join(fields),
        _SLICE_BYTES,
    )
    partial_sums = save(
        map_side_sums.withColumn("row", monotonically_increasing_id()), "partial-sums"
    )
    value_cols = [name for model in models for name in model.names]
    value_dfs = [partial_sums.select("row", "doc_id", *value_cols)]
    for model_index, model in enumerate(models):
        rare_values = partial_sums.select(
            "row", explode(f"rare_{model_index}").alias("key")
        ).join(model.table, "key")
        null_cols = {
            name: lit(None)
            for name in ("doc_id", *value_cols)
            if name not in model.names
        }
        value_dfs.append(rare_values.select("row", *model.names).withColumns(null_cols))
    agg_exprs = [
        F.max("doc_id").alias("doc_id"),
        *(F.sum(name).alias(name) for name in value_cols),
    ]
    return union_all(value_dfs).groupBy("row").agg(*agg_exprs).drop("row")


def _collect_most_frequent_keys(table: DataFrame, max_keys: int) -> pa.Table:
    """Collect the rows for the most frequent keys, within both the key count and byte limits.

    To avoid a sort, the cutoff is chosen from a log-scale histogram with two buckets per power of two.
    """
    bucket = floor(2 * log2("occurrences"))
    histogram = table.groupBy(bucket).agg(
        count("*"), F.sum(octet_length(col("key").cast("string")))
    )
    total_keys, total_bytes, min_bucket = 0, 0, None
    for bucket_id, bucket_keys, bucket_bytes in sorted(
        histogram.collect(), reverse=True
    ):
        total_keys = total_keys + bucket_keys
        total_bytes = total_bytes + bucket_bytes
        if total_keys <= max_keys and total_bytes <= MAX_BROADCAST_KEY_BYTES:
            min_bucket = bucket_id
    return (
        table.filter(bucket >= lit(min_bucket))
        .drop("occurrences")
        .toArrow()
        .combine_chunks()
    )


def _sum_matched_keys(
    keys: EncodedKeys, table: pa.Table
) -> tuple[dict[str, np.ndarray], pa.Array]:
    """Return each text's value sums over the keys found in `table`, and a list of its unmatched keys."""
    indices = find_indices(table["key"], keys.distinct)
    values = table.drop_columns("key").take(pa.array(indices, mask=indices < 0))
    sums = {
        name: row_sums(
            values[name].fill_null(0).to_numpy()[keys.codes], keys.offsets, np.float64
        )
        for name in values.column_names
    }
    unmatched = np.flatnonzero((indices < 0)[keys.codes])
    return sums, list_array(
        np.searchsorted(unmatched, keys.offsets),
        keys.distinct.take(keys.codes[unmatched]),
    )
