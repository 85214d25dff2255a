"""Spark session configuration and scratch folders on shared storage."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starweir.sources.files import TempFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
ALLOW_DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key. Payload decoding enables this in any session.
    ALLOW_DUPLICATE_JSON_KEYS: "true",
    # Capturing the Python call site of every column expression slows down plan building for each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse cached generated code across all queries in a batch and across streaming sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Sketches are small and fixed-size, so keep thousands in the hash map before the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming state grows with the number of polls and products, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "starweir", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and shuffle partitions are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is accessible to all executors and is deleted when the application exits."""
    return TempFolder(spark, _shared_root(spark), label).path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch folder and delete it on exit, so long-running streams do not accumulate folders."""
    folder = TempFolder(spark, _shared_root(spark), label)
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new folder and read them back, truncating lineage in a way that survives executor loss."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, path: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Run `materialize` and collect `aggregates` over all rows as observed metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(value.alias(name) for name, value in aggregates.items())
    )
    return materialize(observed_df, path), observation.get


def _shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    return tempfile.gettempdir()
