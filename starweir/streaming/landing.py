"""Helpers for reading a landing zone as a stream and processing each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starweir.sources.tables import Table

# By default Spark ignores files over a week older than the newest one, which would skip backfilled files.
_UNLIMITED_FILE_AGE = "365000d"


@dataclass(frozen=True)
class LandingZone:
    """A folder where Parquet files arrive, either directly or in subfolders.

    `max_bytes_per_batch` splits a backlog into multiple micro-batches, oldest files first. Files are
    read regardless of age.
    """

    folder: str
    max_bytes_per_batch: int | None = None

    def stream(self, spark: SparkSession, table: Table) -> DataFrame:
        reader = spark.readStream.schema(table.schema).options(
            recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
        )
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return reader.parquet(self.folder)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` sequentially with each micro-batch and its batch ID.

    `every` is the trigger interval; if None, the query processes the available data and stops. Progress
    is saved to `checkpoint`. The last batch is replayed after a crash, so `process_batch` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
