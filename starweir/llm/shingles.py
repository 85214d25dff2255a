"""Build word shingles and count how many of each document's shingles occur in other documents.

Each shingle is represented by a 64-bit hash, called a token in this module. For two documents of a thousand words,
the probability of a hash collision is about 5e-14.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, nullif

from starweir.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    mix64,
    run_start_mask,
)
from starweir.llm.corpus import count_text_bytes
from starweir.llm.tasks import coalesce_batches, ship_package, text_slices
from starweir.llm.words import Words, string_hashes

# Bytes of input text per bucket, which means comparing about 1.5 million tokens at a time.
BUCKET_TEXT_BYTES = 10 << 20
_MIN_BUCKETS = 32
_BUCKETS_PER_COUNT_PARTITION = 8
_CHUNK_BYTES = 8 << 20
_PARCEL_BYTES_AT_A_TIME = 12 << 20
# The row index replaces this many low bits of each token, so a chunk needs only one sort.
_ROW_BITS = 16
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_NO_ANCHOR = np.iinfo(np.int64).max
_NO_SIZE = -1

# Each input row has one count record with its shingle set size. Records added by buckets use `_NO_SIZE`.
_COUNT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("size", "<i4"), ("shared", "<u4"), ("anchor", "<i8")]
)
# The block a chunk of documents sends to one bucket: 32 bits of each token, its `doc_id` as a delta of `step_bytes`
# bytes from `first_id`, the tokens already counted, and a subset of the count records.
_SHUFFLE_BLOCK_SCHEMA = "bucket long, first_id long, step_bytes long, steps binary, keys binary, tallied binary, tallies binary"


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct tokens of each text, and their offsets.

    A text with at least one word but fewer than `width` produces a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = string_hashes(words.vocabulary)[words.codes]
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], width - 1), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for step in range(width):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    tokens = mix64(rolling_hashes[concat_ranges(starts, counts)]).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for row in np.split(tokens, offsets[1:-1]):
        row.sort()
    is_first = run_start_mask(tokens, offsets_to_row_indices(offsets))
    return tokens[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def compute_overlap_profiles(texts_df: DataFrame, width: int) -> DataFrame:
    """Compute each `doc_id`'s row count (`rows`), `largest` and `smallest` set size, and overlap with other rows.

    `shared` is an upper bound, almost always exact, on the number of its tokens that occur elsewhere. `anchor` is
    a MinHash of those tokens, so similar documents are likely to have the same anchor.

    Only four bytes of a token are shuffled with its `doc_id`, since the bucket implies further bits. Tokens are
    deduplicated within each chunk of documents, so a very common passage does not cause bucket skew. In a large
    corpus, nearly every token of a document falls in a different bucket. The buckets' partial counts are therefore
    packed too, and shuffled to count partitions (`ledger`), each of which aggregates a subset of the documents.
    """
    ship_package(texts_df.sparkSession)
    buckets = max(_MIN_BUCKETS, count_text_bytes(texts_df) // BUCKET_TEXT_BYTES)
    num_partitions = max(_MIN_BUCKETS, buckets // _BUCKETS_PER_COUNT_PARTITION)

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_shuffle_blocks(chunk, width, buckets)
            for chunk in _iter_chunks(batches)
        )

    def count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts_batch in _count_shared_tokens(batches):
            tallies = _build_count_records(
                *(column.to_numpy() for column in counts_batch.columns)
            )
            yield _build_non_empty_batch(
                {"ledger": np.arange(num_partitions)},
                {"tallies": _partition_by_doc_id(tallies, num_partitions)},
            )

    packed_df = (
        texts_df.mapInArrow(emit_blocks, _SHUFFLE_BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_bucket, "ledger long, tallies binary")
    )
    counts_df = packed_df.repartition("ledger").mapInArrow(
        _aggregate_counts, "doc_id long, size long, shared long, anchor long"
    )
    return counts_df.groupBy("doc_id").agg(
        count("size").alias("rows"),
        F.max("size").alias("largest"),
        F.min(nullif("size", lit(0))).alias("smallest"),
        F.sum("shared").alias("shared"),
        F.min("anchor").alias("anchor"),
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce text slices into chunks, to produce fewer and larger shuffle blocks."""
    for chunk in coalesce_batches(text_slices(batches), _CHUNK_BYTES):
        for start in range(0, len(chunk), 1 << _ROW_BITS):
            yield chunk.slice(start, 1 << _ROW_BITS)


def _build_shuffle_blocks(
    chunk: pa.RecordBatch, width: int, buckets: int
) -> pa.RecordBatch:
    """Count the tokens shared within the chunk, and partition its distinct tokens by bucket."""
    shingle_sets = (
        build_shingle_sets(batch["text"], width) for batch in text_slices([chunk])
    )
    entries, sizes = map(
        np.concatenate,
        zip(*((tokens, np.diff(offsets)) for tokens, offsets in shingle_sets)),
    )
    doc_ids = chunk["doc_id"].to_numpy()
    entries = entries.view(np.uint64) >> _ROW_BITS << _ROW_BITS
    entries |= np.repeat(np.arange(len(chunk), dtype=np.uint16), sizes)
    entries.sort()
    row_indices = entries.astype(np.uint16)
    entries >>= _ROW_BITS
    tokens = entries.view(np.int64)
    bucket_range = (1 << (64 - _ROW_BITS)) // buckets + 1
    is_first, is_duplicate = _first_and_duplicate_masks(tokens)
    shared_tokens = tokens[is_duplicate]
    shared_row_indices = row_indices[is_duplicate]
    anchors = np.full(len(chunk), _NO_ANCHOR)
    np.minimum.at(
        anchors,
        shared_row_indices,
        _encode_anchors(shared_tokens, shared_tokens // bucket_range),
    )
    tallies = _build_count_records(
        doc_ids, sizes, np.bincount(shared_row_indices, minlength=len(chunk)), anchors
    )
    # Tokens already counted are sent without a `doc_id`, only so that tokens from other chunks can match them.
    singleton_tokens = tokens[~is_duplicate]
    counted_tokens = tokens[is_duplicate & is_first]
    bounds = np.arange(buckets + 1) * bucket_range
    offsets = np.searchsorted(singleton_tokens, bounds)
    id_deltas = (doc_ids - doc_ids.min()).view(np.uint64)
    id_deltas = id_deltas.astype(np.min_scalar_type(id_deltas.max()).newbyteorder("<"))
    labels = {
        "bucket": np.arange(buckets),
        "first_id": np.full(buckets, doc_ids.min()),
        "step_bytes": np.full(buckets, id_deltas.itemsize),
    }
    payloads = {
        "steps": _pack_binary(offsets, id_deltas[row_indices[~is_duplicate]]),
        "keys": _pack_binary(offsets, singleton_tokens.astype("<u4")),
        "tallied": _pack_binary(
            np.searchsorted(counted_tokens, bounds), counted_tokens.astype("<u4")
        ),
        "tallies": _partition_by_doc_id(tallies, buckets),
    }
    return _build_non_empty_batch(labels, payloads)


def _count_shared_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each document's tokens that also occur in another chunk, and forward the chunks' own count records.

    After each batch of shuffle blocks, counted tokens are deduplicated and their `doc_id`s dropped. Memory use
    therefore scales with the bucket's distinct tokens, regardless of how many chunks send the same token.
    """
    keys = np.zeros(0, np.uint32)
    key_doc_ids = np.zeros(0, np.int64)
    counted_keys = np.zeros(0, np.uint32)
    for blocks in coalesce_batches(batches, _PARCEL_BYTES_AT_A_TIME):
        keys = np.append(keys, _unpack_binary(blocks["keys"], "<u4"))
        key_doc_ids = np.append(key_doc_ids, _decode_doc_ids(blocks))
        entries = np.concatenate(
            [keys, counted_keys, _unpack_binary(blocks["tallied"], "<u4")],
            dtype=np.uint64,
        )
        entries <<= 32
        entries |= np.arange(len(entries), dtype=np.uint32)
        entries.sort()
        sorted_keys = (entries >> 32).astype(np.uint32)
        source_indices = entries.astype(np.uint32)
        is_first, is_duplicate = _first_and_duplicate_masks(sorted_keys)
        has_doc_id = source_indices < len(keys)
        matched_indices = source_indices[is_duplicate & has_doc_id]
        match_records = _build_count_records(
            key_doc_ids[matched_indices],
            _NO_SIZE,
            1,
            _encode_anchors(keys[matched_indices], blocks["bucket"][0].as_py()),
        )
        doc_ids, shared_counts, anchors = _sum_counts_by_doc(match_records)
        tallies = np.append(
            _unpack_binary(blocks["tallies"], _COUNT_DTYPE),
            _build_count_records(doc_ids, _NO_SIZE, shared_counts, anchors),
        )
        yield pa.record_batch(
            {name: tallies[name].copy() for name in _COUNT_DTYPE.names}
        )
        keys = np.delete(keys, matched_indices)
        key_doc_ids = np.delete(key_doc_ids, matched_indices)
        counted_keys = sorted_keys[is_first & (is_duplicate | ~has_doc_id)]


def _aggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack count records, passing through those with a size and aggregating the rest by document per batch."""
    for batch in coalesce_batches(batches, _PARCEL_BYTES_AT_A_TIME):
        tallies = _unpack_binary(batch["tallies"], _COUNT_DTYPE)
        has_size = tallies["size"] != _NO_SIZE
        yield pa.record_batch(
            {
                name: tallies[name][has_size].astype(np.int64)
                for name in _COUNT_DTYPE.names
            }
        )
        doc_ids, shared_counts, anchors = _sum_counts_by_doc(tallies[~has_size])
        yield pa.record_batch(
            [doc_ids, pa.nulls(len(doc_ids), pa.int64()), shared_counts, anchors],
            list(_COUNT_DTYPE.names),
        )


def _first_and_duplicate_masks(
    sorted_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first occurrence of each value and for all occurrences of duplicated values."""
    is_first = run_start_mask(sorted_values)
    return is_first, ~(is_first & np.roll(is_first, -1))


def _decode_doc_ids(blocks: pa.RecordBatch) -> np.ndarray:
    """Decode the `doc_id` of each entry in `keys` by adding its delta to `first_id`."""
    counts = pc.binary_length(blocks["keys"]).to_numpy() // 4
    delta_sizes = blocks["step_bytes"].to_numpy()
    doc_ids = np.repeat(blocks["first_id"].to_numpy(), counts)
    for size in np.unique(delta_sizes):
        size_mask = delta_sizes == size
        doc_ids[np.repeat(size_mask, counts)] += _unpack_binary(
            blocks["steps"].filter(size_mask), f"<u{size}"
        ).astype(np.int64)
    return doc_ids


def _encode_anchors(tokens: np.ndarray, buckets: np.ndarray | int) -> np.ndarray:
    return (tokens.astype(np.int64) << 32) | buckets


def _build_count_records(doc_ids: np.ndarray, *fields: np.ndarray | int) -> np.ndarray:
    tallies = np.empty(len(doc_ids), _COUNT_DTYPE)
    for name, values in zip(_COUNT_DTYPE.names, (doc_ids, *fields), strict=True):
        tallies[name] = values
    return tallies


def _sum_counts_by_doc(
    tallies: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by `doc_id` and return the ids, the sum of `shared` and the minimum `anchor`."""
    doc_ids = pa.array(tallies["doc_id"].copy()).dictionary_encode()
    codes = doc_ids.indices.to_numpy()
    num_docs = len(doc_ids.dictionary)
    shared_counts = np.zeros(num_docs, np.int64)
    anchors = np.full(num_docs, _NO_ANCHOR)
    np.add.at(shared_counts, codes, tallies["shared"].astype(np.int64))
    np.minimum.at(anchors, codes, tallies["anchor"].copy())
    return doc_ids.dictionary.to_numpy(), shared_counts, anchors


def _partition_by_doc_id(tallies: np.ndarray, num_partitions: int) -> pa.Array:
    """Hash-partition count records by `doc_id`, and pack each partition into one binary value."""
    partition_ids = (
        mix64(tallies["doc_id"].astype(np.uint64)) % num_partitions
    ).astype(np.min_scalar_type(num_partitions))
    return _pack_binary(
        lengths_to_offsets(np.bincount(partition_ids, minlength=num_partitions)),
        tallies.take(np.argsort(partition_ids, kind="stable")),
    )


def _pack_binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return binary_array(values.itemsize * offsets, values.view(np.uint8)).cast(
        pa.binary()
    )


def _unpack_binary(packed: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    return get_bytes_and_offsets(packed)[0].view(dtype)


def _build_non_empty_batch(
    labels: dict[str, np.ndarray], payloads: dict[str, pa.Array]
) -> pa.RecordBatch:
    lengths = sum(pc.binary_length(payload).to_numpy() for payload in payloads.values())
    return pa.record_batch(labels | payloads).filter(lengths > 0)
