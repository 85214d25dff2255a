"""Detect and remove benchmark passages, using one FM-index per shard of the training texts.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A *window* is ten consecutive
words of a benchmark item, or all words of a shorter item. Each task splits its documents into shards and indexes
each shard's words. It then runs a backward search for the windows, locates the matches, and merges overlapping or
adjacent ones into removal spans. The training texts are read once and never shuffled, and matches are exact.

Every shard is checked against the whole benchmark, so two optimizations limit the cost of a large one. Consecutive
windows are grouped into a *bundle* and searched only if their common words occur in the shard, and the shard size
scales with the benchmark size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from starweir.llm.arrays import (
    list_array,
    lengths_to_offsets,
    find_indices,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from starweir.llm.corpus import text_or_empty, with_text
from starweir.llm.fm_index import FMIndex
from starweir.llm.spans import replace_spans_batch
from starweir.llm.tasks import to_arrow_uri, apply_text_udf, text_slices
from starweir.llm.words import Words
from starweir.session import create_scratch_folder
from starweir.sources.files import Folder

WINDOW_WORDS = 10
WORD_BYTES = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
MIN_SHARD_BYTES = 1 << 20
MAX_SHARD_BYTES = 8 << 20
# Stored as bundles, a benchmark uses about 1.5x its size in memory on every worker.
MAX_BROADCAST_BYTES = 32 << 20

_RESULT_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"
# Index symbols: 0 terminates the shard, 1 terminates a document, and word symbols start at 2.
_DOCUMENT_END, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class BenchmarkWindows:
    """The sliding windows of a block of benchmark items, grouped into bundles.

    Bundle `i` belongs to item `item_ids[items[i]]`. It has `sizes[i]` windows of `lengths[i]` words, starting at
    `codes[starts[i]]` with a stride of one word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.RecordBatch, window_words: int) -> BenchmarkWindows:
        words = Words.of(pc.ascii_lower(block["text"]), WORD_BYTES)
        lengths = np.minimum(words.counts, window_words)
        window_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        bundle_size = window_words // 2 + 1
        bundle_offsets = lengths_to_offsets(-(-window_counts // bundle_size))
        items = offsets_to_row_indices(bundle_offsets)
        first_window = bundle_size * (np.arange(len(items)) - bundle_offsets[items])
        starts = words.offsets[items] + first_window
        sizes = np.minimum(window_counts[items] - first_window, bundle_size)
        bundle_fields = (
            values.astype(np.int32) for values in (starts, sizes, lengths[items], items)
        )
        # Copy the ids, because pickling a column slice would serialize the entire column.
        return cls(
            words.vocabulary,
            words.codes,
            *bundle_fields,
            pa.concat_arrays([block["item_id"]]),
        )

    def search(
        self, index: FMIndex, shard_vocabulary: pa.Array
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the matching windows' first rows, counts and lengths as a 3-row array, along with their item ids."""
        codes = find_indices(shard_vocabulary, self.vocabulary)
        symbols = np.where(codes < 0, -1, codes + _FIRST_WORD).astype(np.int32)[
            self.codes
        ]
        _, common_phrase_counts = index.search(
            symbols, self.starts + self.sizes - 1, self.lengths - self.sizes + 1
        )
        candidates = np.flatnonzero(common_phrase_counts)
        bundles = np.repeat(candidates, self.sizes[candidates])
        starts = concat_ranges(self.starts[candidates], self.sizes[candidates])
        lengths = self.lengths[bundles]
        first_rows, counts = index.search(symbols, starts, lengths)
        matched = np.flatnonzero(counts)
        return np.stack([first_rows, counts, lengths])[:, matched], self.item_ids.take(
            self.items[bundles[matched]]
        )


class Decontaminator:
    """Checks documents for overlap with a benchmark that has `item_id` and `text` columns.

    A benchmark of up to `max_broadcast_bytes` is broadcast. A larger one is written to the shared folder, and tasks
    stream it one block at a time to query each index. `shard_bytes` defaults to the benchmark size, clamped to
    between 1 and 8 MB. Neither setting affects the results.

    Null and empty texts have no words, in both documents and benchmark. A window never spans two documents, and a
    very long document gets its own shard. Item ids are compared as strings: duplicates count once, and nulls become
    empty strings. Each document row is processed independently, regardless of its id, and no other column is read.
    Empty inputs produce no rows or no hits.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        window_words: int = WINDOW_WORDS,
        shard_bytes: int | None = None,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        item_id = coalesce(col("item_id").cast("string"), lit(""))
        items = benchmark.select(
            item_id.alias("item_id"), text_or_empty().alias("text")
        )
        size = (
            items.agg(
                F.sum(octet_length("item_id") + octet_length("text") + 8)
            ).first()[0]
            or 0
        )
        self._spark = benchmark.sparkSession
        self._shard_bytes = shard_bytes or min(
            max(size, MIN_SHARD_BYTES), MAX_SHARD_BYTES
        )
        self._blocks = (
            _make_broadcast_block_reader
            if size <= max_broadcast_bytes
            else _make_streaming_block_reader
        )(items, window_words)

    def report(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_hit` (matched word count), sorted `item_ids` and `spans` in code points."""
        result_col = self._from_matches(lambda _, matches: matches, _RESULT_SCHEMA)
        return documents.select("doc_id", result_col.alias("found")).select(
            "doc_id", "found.*"
        )

    def drop_documents(self, documents: DataFrame) -> DataFrame:
        """Drop rows that contain a removal span, preserving all columns."""

        def is_clean(_: pa.Array, matches: pa.StructArray) -> pa.Array:
            return pc.equal(pc.list_value_length(matches.field("spans")), 0)

        return documents.filter(self._from_matches(is_clean, "boolean"))

    def cut_passages(
        self, documents: DataFrame, replacement: str = "[removed]"
    ) -> DataFrame:
        """Replace each removal span with `replacement`, preserving all rows and columns.

        Including a word in `replacement` prevents the words on either side from becoming adjacent.
        """

        def replace_matches(texts: pa.Array, matches: pa.StructArray) -> pa.Array:
            return replace_spans_batch(
                texts, matches.field("spans").to_pylist(), replacement
            )

        return with_text(documents, self._from_matches(replace_matches, "string"))

    def _from_matches(
        self,
        transform: Callable[[pa.Array, pa.StructArray], pa.Array],
        result_type: str,
    ) -> Column:
        read_blocks = self._blocks
        return apply_text_udf(
            self._spark,
            lambda texts: transform(texts, match_shard(texts, read_blocks())),
            result_type,
            self._shard_bytes,
        )


def match_shard(texts: pa.Array, blocks: Iterable[BenchmarkWindows]) -> pa.StructArray:
    """Index one shard of texts and find all matching benchmark windows."""
    words = Words.of(pc.ascii_lower(texts), WORD_BYTES)
    index = FMIndex(
        np.insert(words.codes + _FIRST_WORD, words.offsets[1:], _DOCUMENT_END)
    )
    document_starts = words.offsets + np.arange(len(words.offsets))
    is_hit = np.zeros(len(words.codes), bool)
    item_ids = defaultdict(set)
    for windows in blocks:
        matches, matched_item_ids = windows.search(index, words.vocabulary)
        # Identical windows have the same rows and length. Deduplicate them so each phrase is located once.
        (first_rows, counts, lengths), window_to_phrase = np.unique(
            matches, axis=1, return_inverse=True
        )
        positions = index.locate(concat_ranges(first_rows, counts))
        phrases = np.repeat(np.arange(len(counts)), counts)
        doc_indices = np.searchsorted(document_starts, positions, "right") - 1
        is_hit[concat_ranges(positions - doc_indices, lengths[phrases])] = True
        items_by_phrase = defaultdict(set)
        for phrase, item_id in zip(
            window_to_phrase.ravel().tolist(), matched_item_ids.to_pylist()
        ):
            items_by_phrase[phrase].add(item_id)
        for doc, phrase in set(zip(doc_indices.tolist(), phrases.tolist())):
            item_ids[doc] |= items_by_phrase[phrase]
    columns = {
        "n_words": pa.array(words.counts),
        "n_hit": pa.array(np.bincount(words.owners[is_hit], minlength=len(texts))),
        "item_ids": pa.array(
            [sorted(item_ids.get(doc, ())) for doc in range(len(texts))],
            pa.list_(pa.string()),
        ),
        "spans": _find_removal_spans(words, np.flatnonzero(is_hit)),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _find_removal_spans(words: Words, hits: np.ndarray) -> pa.Array:
    """Return the spans of consecutive matched words in each text."""
    runs = run_offsets(hits - np.arange(len(hits)), words.owners[hits])
    first, last = hits[runs[:-1]], hits[runs[1:] - 1]
    spans = pa.StructArray.from_arrays(
        words.code_point_spans(first, last), ["start", "end"]
    )
    return list_array(np.searchsorted(first, words.offsets), spans)


def _make_broadcast_block_reader(
    items: DataFrame, window_words: int
) -> Callable[[], Iterable[BenchmarkWindows]]:
    """Broadcast all window blocks and return a function that tasks call to read them."""
    batches = items.toArrow().combine_chunks().to_batches()
    blocks = items.sparkSession.sparkContext.broadcast(
        list(_iter_window_blocks(batches, window_words))
    )
    return lambda: blocks.value


def _make_streaming_block_reader(
    items: DataFrame, window_words: int
) -> Callable[[], Iterable[BenchmarkWindows]]:
    """Write the items to the shared folder and return a function that tasks call to stream their window blocks."""
    folder = Folder(
        items.sparkSession, create_scratch_folder(items.sparkSession, "benchmark")
    )
    items.write.parquet(folder / "items")
    uri = to_arrow_uri(f"{folder.uri}/items")
    scan_options = {"batch_size": 8192, "batch_readahead": 1, "fragment_readahead": 1}
    return lambda: _iter_window_blocks(
        ds.dataset(uri).to_batches(**scan_options), window_words
    )


def _iter_window_blocks(
    batches: Iterable[pa.RecordBatch], window_words: int
) -> Iterator[BenchmarkWindows]:
    return (BenchmarkWindows.of(block, window_words) for block in text_slices(batches))
