"""Corpus table readers and DataFrame helpers shared by several operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from starweir.operators.layout import unique_column_name
from starweir.session import materialize, materialize_measured, create_scratch_folder
from starweir.sources.files import Folder

# For rows of a few numeric columns, this is a broadcast hash table of some tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
_BLOOM_FILTER_WORDS = 500_000
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `conversations` from `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read `documents`. Repartition it if it is too small for one split per core, as text is costly to process."""
    documents = read_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, folder).size_of("documents.parquet")
        < parallelism * _MIN_SPLIT_BYTES
    )
    return documents.repartition(parallelism) if is_small else documents


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def with_text(documents: DataFrame, new_text: Column) -> DataFrame:
    """Replace `text` wherever `new_text` is not null, and update `n_chars` to match if that column exists."""
    temp_col = unique_column_name(documents, "changed_text")
    updates = {"text": coalesce(temp_col, "text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = coalesce(
            length(temp_col).cast(documents.schema["n_chars"].dataType), "n_chars"
        )
    return documents.withColumn(temp_col, new_text).withColumns(updates).drop(temp_col)


def aggregate_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, with `good` true if any of its labels is good. Null labels are ignored."""
    valid_labels = labels.select("doc_id", (col("quality") == 1).alias("good")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("good").alias("good"))


def is_held_out(num_folds: int) -> Column:
    """Return true for one in `num_folds` documents, based on a hash of the id. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def count_text_bytes(documents: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def bounded_sample(rows: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Return a deterministic sample of at most `size` rows, deduplicated on `key_cols`.

    A hash filter first reduces the table to a few times that size. A plain top-k would collect `size` rows per task.
    """
    key_hash = xxhash64(*key_cols)
    num_buckets = max(1, rows.count() // (4 * size))
    return (
        rows.filter(key_hash % num_buckets == 0)
        .dropDuplicates(list(key_cols))
        .orderBy(key_hash)
        .limit(size)
    )


def save(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows to the shared scratch folder, so that they survive executor loss."""
    return materialize(rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows")


def save_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize rows like `save`, and count them in the same pass."""
    saved, metrics = save_with_metrics(rows, label, rows_saved=count("*"))
    return saved, metrics["rows_saved"]


def save_with_metrics(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize rows like `save`, and compute aggregates over all of them in the same pass."""
    return materialize_measured(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows", **aggregates
    )


def broadcast_if_small(lookup_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table with few enough rows, to avoid a shuffle. Join results are unchanged."""
    return broadcast(lookup_df) if row_count <= MAX_BROADCAST_ROWS else lookup_df


def prepare_join_lookup(lookup_df: DataFrame, label: str) -> DataFrame:
    """Materialize the smaller, narrow side of a join whose other side may be skewed.

    It is broadcast if it is small enough. Otherwise a plain scan replaces the aggregate that produced it, which
    matters because AQE can only split skewed partitions in a join between plain shuffles.
    """
    return broadcast_if_small(*save_with_count(lookup_df, label))


def join_with_prefilter(
    rows: DataFrame, lookup_df: DataFrame, lookup_count: int, key: str
) -> DataFrame:
    """Inner join `rows` with a narrow, materialized lookup table that matches only some of them.

    The join key must have the same type on both sides. If the lookup table is too large to broadcast, a fixed-size
    Bloom filter of its keys is broadcast instead. The filter has no false negatives, and for up to about ten million
    keys it removes most non-matching rows before the shuffle.
    """
    if lookup_count > MAX_BROADCAST_ROWS:
        word_index = pmod(xxhash64(key), lit(_BLOOM_FILTER_WORDS))
        bit_a, bit_b = (
            call_function("shiftleft", lit(1).cast("long"), F.hash(key, lit(n)))
            for n in range(2)
        )
        mask = bit_a.bitwiseOR(bit_b)
        bloom_df = lookup_df.groupBy(word_index.alias("filter_word")).agg(
            bit_or(mask).alias("filter_bits")
        )
        might_contain = (bloom_df["filter_word"] == word_index) & (
            bloom_df["filter_bits"].bitwiseAND(mask) == mask
        )
        rows = rows.join(broadcast(bloom_df), might_contain, "semi")
    return rows.join(broadcast_if_small(lookup_df, lookup_count), key)
