"""Helpers for running vectorized code in Spark tasks on size-limited batches of text.

Task code receives null text as an empty string, and invalid UTF-8 bytes as replacement characters.
"""

from __future__ import annotations

import io
import re
import weakref
import zipfile
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from starweir.llm.corpus import text_or_empty
from starweir.session import create_scratch_folder
from starweir.sources.files import Folder

# Vectorized code needs tens of bytes of working memory per byte of text.
SLICE_BYTES = 1 << 20

_PACKAGE = Path(__file__).resolve().parents[1]
_applications_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this library to the executors, once per application, so that it need not be installed there."""
    context = spark.sparkContext
    if context in _applications_with_package or not _PACKAGE.is_dir():
        return
    archive = io.BytesIO()
    name = f"{_PACKAGE.name}.zip"
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(_PACKAGE.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark, "package"))
    folder.create_file(name, archive.getvalue())
    context.addPyFile(f"{folder.uri}/{name}")
    _applications_with_package.add(context)


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark URI for use with PyArrow, which expects `s3://` instead of `s3a://` or `s3n://`."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def iter_with_memory_release(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches unchanged, releasing the worker's unused Arrow memory to the OS after each one."""
    for batch in batches:
        yield batch
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) bounds of slices with a total size of at most `limit`. An oversized item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + limit,
                    "right",
                )
            ),
        )
        yield start, end
        start = end


def text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `limit` bytes of `text`, preserving row order. A text is never split."""
    for batch in batches:
        for start, end in slice_bounds(
            pc.binary_length(batch["text"]).to_numpy() + 1, limit
        ):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they reach `min_bytes`. The last batch may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in iter_with_memory_release(batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def select_id_and_text(documents_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols`, to avoid name collisions with output columns."""
    return documents_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        _valid_text().alias("text"),
        *extra_cols,
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice produced by `text_slices`. The `text` column must not contain nulls."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(
            func, text_slices(iter_with_memory_release(batches), limit)
        ),
        schema,
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Return a column that applies `func` to slices of `text`. A large slice may span several Spark batches."""
    ship_package(spark)

    def apply_to_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = iter_with_memory_release(
            pa.record_batch({"text": texts}) for texts in arrays
        )
        slices = text_slices(batches, min(limit, SLICE_BYTES))
        for batch in (
            coalesce_batches(slices, limit - SLICE_BYTES)
            if limit > SLICE_BYTES
            else slices
        ):
            yield func(batch["text"])

    # Marked nondeterministic only to stop the optimizer from duplicating the expensive UDF call into a filter.
    return arrow_udf(apply_to_slices, result_type).asNondeterministic()(_valid_text())


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())
