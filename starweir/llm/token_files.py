"""Read and write a tokenized corpus as Simple-8b encoded binary files, sorted by ascending `doc_id`.

::

    <folder>/part-00000-<attempt>.s8b    concatenated segments
    <folder>/segments/                   Parquet index of each segment's location and id count

A segment contains whole documents and can be decoded independently. It consists of `_HEADER` followed by the
little-endian arrays in `_LAYOUT`. Each task attempt writes its own file, and only files listed in the segment index
committed by Spark belong to the corpus. Failed or retried tasks therefore cannot corrupt or duplicate data.
"""

from __future__ import annotations

import itertools
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from starweir.llm.arrays import binary_array, list_array
from starweir.llm.simple8b import PackedIds, pack
from starweir.llm.tasks import (
    to_arrow_uri,
    select_id_and_text,
    ship_package,
    text_slices,
)
from starweir.llm.token_ids import shared_encoder
from starweir.operators.layout import sort_skewed
from starweir.sources.files import Folder

SEGMENT_TEXT_BYTES = 4 << 20
_SEGMENTS_PER_READER = 8

_MAGIC = b"S8BIDS01"
_LAYOUT = {
    "doc_ids": "<i8",
    "document_offsets": "<i8",
    "words": "<u8",
    "word_offsets": "<u4",
    "escape_offsets": "<u4",
    "escapes": "<u4",
    "lacks_doc_id": "?",
}
# The magic bytes, then the length of each array.
_HEADER = struct.Struct(f"<8s{len(_LAYOUT)}Q")
_SEGMENT_INDEX_SCHEMA = (
    "part long, file string, byte_offset long, byte_length long, n_ids long"
)


@dataclass(frozen=True)
class Segment:
    """Packed token ids of consecutive documents. Document `i` spans positions `[offsets[i], offsets[i + 1])`."""

    doc_ids: pa.Array
    offsets: np.ndarray
    ids: PackedIds

    def to_bytes(self) -> bytes:
        arrays = {
            **vars(self.ids),
            "doc_ids": self.doc_ids.fill_null(0).to_numpy(),
            "document_offsets": self.offsets,
            "lacks_doc_id": self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        }
        header = _HEADER.pack(_MAGIC, *(len(arrays[name]) for name in _LAYOUT))
        return b"".join(
            [
                header,
                *(
                    arrays[name].astype(dtype).tobytes()
                    for name, dtype in _LAYOUT.items()
                ),
            ]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Segment:
        magic, *lengths = _HEADER.unpack_from(content)
        if magic != _MAGIC:
            raise ValueError("Not a segment of a token file.")
        arrays, byte_offset = {}, _HEADER.size
        for (name, dtype), length in zip(_LAYOUT.items(), lengths):
            arrays[name] = np.frombuffer(content, dtype, length, byte_offset)
            byte_offset += arrays[name].nbytes
        doc_ids = pa.array(arrays.pop("doc_ids"), mask=arrays.pop("lacks_doc_id"))
        offsets = arrays.pop("document_offsets")
        return cls(doc_ids, offsets, PackedIds(int(offsets[-1]), **arrays))


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    *,
    by_words: bool = False,
    segment_text_bytes: int = SEGMENT_TEXT_BYTES,
) -> None:
    """Tokenize each text in full, append `eos_token_id`, and write the ids to a new corpus in `folder`.

    `by_words` is several times faster for the tokenizers that `WordEncoder` supports. Executors
    write through PyArrow, so `folder` must be on a shared disk, HDFS or an object store that it supports.

    A null or empty text produces only the EOS token. Every row is written, including duplicates. Rows with a null
    `doc_id` sort first, and ties on `doc_id` are broken by text hash. Other columns are ignored. Empty input
    produces an empty corpus, and the write fails if the folder already contains a corpus.
    """
    spark = documents_df.sparkSession
    ship_package(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    uri = to_arrow_uri(Folder(spark, folder).uri)

    def build_segment(batch: pa.RecordBatch) -> Segment:
        ids, offsets = shared_encoder(tokenizer_broadcast.value, by_words).encode(
            batch["text"]
        )
        return Segment(
            batch["doc_id"],
            offsets + np.arange(len(offsets)),
            pack(np.insert(ids, offsets[1:], eos_token_id)),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_file(
            uri, map(build_segment, text_slices(batches, segment_text_bytes))
        )

    hashed_df = select_id_and_text(documents_df, xxhash64("text").alias("text_hash"))
    sorted_df = sort_skewed(hashed_df, "doc_id", "text_hash")
    sorted_df.mapInArrow(write_partition, _SEGMENT_INDEX_SCHEMA).write.parquet(
        f"{folder}/segments"
    )


def read_token_files(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read a corpus as one row per document: `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` is an array. With `as_bytes`, it is binary instead: little-endian unsigned 32-bit integers that a trainer
    can memory-map.
    """
    ship_package(spark)
    uri = to_arrow_uri(Folder(spark, folder).uri)
    segments_df = spark.read.schema(_SEGMENT_INDEX_SCHEMA).parquet(f"{folder}/segments")
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        segments_df.count() // _SEGMENTS_PER_READER,
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                segment = Segment.from_bytes(
                    file.read_at(entry["byte_length"], entry["byte_offset"])
                )
            ids = segment.ids.unpack()
            offsets = segment.offsets
            if as_bytes:
                ids_array = binary_array(
                    4 * offsets, ids.astype("<u4", copy=False)
                ).cast(pa.binary())
            else:
                ids_array = list_array(offsets, ids.astype(np.int64))
            starts = entry["start"] + offsets[:-1]
            counts = np.diff(offsets)
            yield pa.record_batch(
                {
                    "doc_id": segment.doc_ids,
                    "start": starts,
                    "n_tokens": counts,
                    "ids": ids_array,
                }
            )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}"
    return (
        _with_start_offsets(segments_df)
        .repartition(num_partitions)
        .mapInArrow(read_partition, schema)
    )


def _write_file(uri: str, segments: Iterator[Segment]) -> Iterator[pa.RecordBatch]:
    first_segment = next(segments, None)
    if first_segment is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:05d}-{uuid.uuid4().hex}.s8b"
    fs, path = FileSystem.from_uri(uri)
    index_entries = []
    with fs.open_output_stream(f"{path}/{file_name}") as file:
        for segment in itertools.chain([first_segment], segments):
            content = segment.to_bytes()
            index_entries.append(
                (partition_id, file_name, file.tell(), len(content), segment.ids.count)
            )
            file.write(content)
    yield pa.record_batch(
        list(map(pa.array, zip(*index_entries))),
        ["part", "file", "byte_offset", "byte_length", "n_ids"],
    )


def _with_start_offsets(segments_df: DataFrame) -> DataFrame:
    """Add each segment's global token offset. Only one row per file goes through the single-partition window."""

    def count_preceding_ids(window: WindowSpec) -> Column:
        return F.sum("n_ids").over(window) - col("n_ids")

    file_counts_df = segments_df.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    file_starts_df = file_counts_df.select(
        "part", count_preceding_ids(Window.orderBy("part")).alias("file_start")
    )
    offset_in_file = count_preceding_ids(
        Window.partitionBy("part").orderBy("byte_offset")
    )
    return segments_df.join(file_starts_df, "part").withColumn(
        "start", col("file_start") + offset_in_file
    )
