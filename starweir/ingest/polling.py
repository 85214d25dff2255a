"""Poll feeds and write the responses to the landing folder that the ingestion jobs and streams read."""

from __future__ import annotations

import uuid
import zlib
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from time import sleep

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from starweir.ingest.payloads import (
    fetch_failure_reason,
    validate_polls,
    is_fetch_successful,
)
from starweir.ingest.tables import API_POLLS
from starweir.sources.files import Folder
from starweir.sources.http import HttpClient, fetch

# A poll id bit-packs the cycle, the poller and a per-cycle sequence number whose high bits hold the attempt.
POLLER_BITS, NUMBER_BITS = 8, 29
_ATTEMPT_BITS = 4
_FEED_BITS = NUMBER_BITS - _ATTEMPT_BITS
_CYCLE_EPOCH = datetime(2025, 1, 1, tzinfo=UTC)
_CLAIM_NAME_FORMAT = "{:09d}"


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed feed within a cycle, and the delay between attempts."""

    retries: int = 3
    pause: timedelta = timedelta(minutes=1)

    def __post_init__(self):
        if not 0 <= self.retries < 1 << _ATTEMPT_BITS:
            raise ValueError(f"retries must lie from 0 to {(1 << _ATTEMPT_BITS) - 1}")


def land_payloads(
    requests: DataFrame, landing: str, delivery: str, client: HttpClient | None = None
) -> DataFrame:
    """Fetch rows of `poll_id` and `url` into the folder `<landing>/<delivery>`, and return the landed polls.

    An optional `address` column overrides the request URL, for example to use a mirror. The delivery is
    written to a staging folder and renamed only when complete. An existing delivery is not fetched again,
    so the call is idempotent and safe to retry after a crash.
    """
    spark = requests.sparkSession
    folder = Folder(spark, landing)
    if not folder.contains(delivery):
        address_col = "address" if "address" in requests.columns else "url"
        # Spark's readers skip names that begin with an underscore.
        staging_dir = f"_fetching-{uuid.uuid4().hex}"
        API_POLLS.conform(fetch(requests, client, address_col)).write.parquet(
            folder / staging_dir
        )
        folder.rename(staging_dir, delivery)
    return spark.read.schema(API_POLLS.schema).parquet(folder / delivery)


def claim_cycle(
    spark: SparkSession, landing: str, poller: int | None = None
) -> tuple[str, int]:
    """Reserve a new cycle in a landing folder, and return its name and first poll id.

    The cycle number is the current minute or, if that is taken, the next free one. This keeps ids unique when old
    deliveries are archived, and pollers that share a folder never share a cycle. `poller` distinguishes pollers of
    different folders and defaults to a hash of the folder. Set it explicitly if their polls load into the same target.
    """
    claims = Folder(spark, f"{landing}/_cycles")
    poller = (
        zlib.crc32(claims.uri.encode()) % (1 << POLLER_BITS)
        if poller is None
        else poller
    )
    if not 0 <= poller < 1 << POLLER_BITS:
        raise ValueError(f"poller must lie from 0 to {(1 << POLLER_BITS) - 1}")
    while True:
        cycle = claims.first_free_number(
            _CLAIM_NAME_FORMAT,
            (datetime.now(UTC) - _CYCLE_EPOCH) // timedelta(minutes=1),
        )
        with suppress(FileExistsError):
            claims.create_text(_CLAIM_NAME_FORMAT.format(cycle), "")
            return f"cycle-{cycle:09d}", (cycle << POLLER_BITS | poller) << NUMBER_BITS


def poll_feeds(
    feeds: DataFrame,
    landing: str,
    client: HttpClient | None = None,
    policy: RetryPolicy | None = None,
    poller: int | None = None,
) -> None:
    """Poll every `url` in `feeds` once, then retry the failures. Each attempt lands as its own poll.

    An attempt fails if the audited ingestion would reject it, so an invalid record also triggers a retry.
    Retries run in rounds, so no executor is held during the delay and failures do not block successful responses.
    """
    policy = policy or RetryPolicy()
    cycle, first_id = claim_cycle(feeds.sparkSession, landing, poller)
    unique_feeds = (
        feeds.select([name for name in ("url", "address") if name in feeds.columns])
        .dropna()
        .distinct()
    )
    pending = unique_feeds
    for attempt in range(policy.retries + 1):
        requests = _with_poll_ids(pending, first_id + (attempt << _FEED_BITS))
        landed = land_payloads(requests, landing, f"{cycle}-{attempt:02d}", client)
        if attempt == policy.retries:
            return
        failed = validate_polls(landed).filter(col("failed_stage").isNotNull())
        if failed.isEmpty():
            return
        pending = unique_feeds.join(failed, "url", "left_semi")
        sleep(policy.pause.total_seconds())


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """Read all polls from a landing folder and its deliveries, or from a single Parquet file."""
    return (
        spark.read.schema(API_POLLS.schema)
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )


def with_fetch_outcomes(polls: DataFrame) -> DataFrame:
    """Return landed polls with `failed` and `error_message`, based only on the fetch status."""
    failed = (~is_fetch_successful()).alias("failed")
    error_message = fetch_failure_reason().alias("error_message")
    return polls.select(
        "poll_id", "url", "http_status", "payload", failed, error_message
    )


def _with_poll_ids(feeds: DataFrame, first_id: int) -> DataFrame:
    num_partitions = feeds.sparkSession.sparkContext.defaultParallelism
    # Sort deterministically so that a retried task assigns the same ids.
    sorted_feeds = feeds.repartition(num_partitions, "url").sortWithinPartitions(
        *feeds.columns
    )
    row_id = col("poll_id")
    poll_id = when(row_id < 1 << _FEED_BITS, first_id + row_id).otherwise(
        raise_error("Too many feeds per poller")
    )
    return sorted_feeds.withColumn(
        "poll_id", _unique_row_id(num_partitions)
    ).withColumn("poll_id", poll_id)


def _unique_row_id(num_partitions: int) -> Column:
    """Generate unique row ids whose maximum stays close to the row count, without counting or sorting the rows."""
    index_in_partition = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return index_in_partition * num_partitions + spark_partition_id()
