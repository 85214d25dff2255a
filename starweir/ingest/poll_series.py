"""Poll feeds repeatedly within a single Spark job.

`starweir.ingest.polling.poll_feeds` starts a job for every round of requests, which suits an interval of minutes.
Here each task handles all runs and retries for its own partition of the feeds. That suits a bounded series at a
short interval, such as probing a flaky feed or draining a paginated backlog.
"""

from __future__ import annotations

import itertools
import json
import sys
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, lit, max_by, when
from pyspark.sql.pandas.types import from_arrow_schema

from starweir.ingest.audited import FAILED, SUCCESS
from starweir.ingest.polling import NUMBER_BITS, RetryPolicy, claim_cycle
from starweir.ingest.tables import POST_FIELDS
from starweir.sources.files import Folder
from starweir.sources.http import (
    RESPONSE_SCHEMA,
    MIN_ERROR_STATUS,
    FetchResult,
    HttpClient,
    batch_responses,
)

POLL_INTERVAL = timedelta(minutes=5)

_ATTEMPT_SCHEMA = pa.schema(
    [
        ("poll_id", pa.int64()),
        ("url", pa.string()),
        *RESPONSE_SCHEMA,
        ("run_number", pa.int64()),
        ("request_number", pa.int64()),
        ("accepted", pa.bool_()),
    ]
)
_FIELD_TYPES = {
    field.key: {"integer": int, "string": str, "boolean": bool}[field.json_type]
    for field in POST_FIELDS
}

# Parts of this module run on the executors. Pickle it by value so they do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def run_poll_series(
    feeds: DataFrame,
    landing: str,
    runs: int | None = None,
    interval: timedelta = POLL_INTERVAL,
    client: HttpClient | None = None,
    policy: RetryPolicy | None = None,
    poller: int | None = None,
) -> DataFrame:
    """Poll every `url` in `feeds` for `runs` runs, land all attempts as one delivery, and return them.

    A run ends at the first attempt that the audited ingestion would accept, or when retries are exhausted. A feed's
    runs start `interval` apart and never overlap. An optional `max_requests` column sets a per-feed quota after which
    polling stops, and an optional `address` column overrides the request URL. Each landed poll also has a one-based
    `run_number` and `request_number` within its feed, and an `accepted` flag.
    """
    if runs is None and "max_requests" not in feeds.columns:
        raise ValueError(
            "A series needs an end: a number of runs, or max_requests for each feed."
        )
    spark, client, policy = (
        feeds.sparkSession,
        client or HttpClient(),
        policy or RetryPolicy(),
    )
    cycle, first_id = claim_cycle(spark, landing, poller)
    num_tasks = client.tasks or spark.sparkContext.defaultParallelism
    iter_attempts = partial(
        _iter_poll_attempts,
        runs=runs,
        interval=interval,
        retries=policy.retries,
        pause=policy.pause,
    )

    def poll_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_feeds = [feed for batch in batches for feed in batch.to_pylist()]
        poll_ids = range(
            first_id + TaskContext.get().partitionId(),
            first_id + (1 << NUMBER_BITS),
            num_tasks,
        )
        attempts = iter_attempts(
            partition_feeds, partial(client.get_all, client.opener())
        )
        return batch_responses(
            ({"poll_id": poll_ids[i], **attempt} for i, attempt in enumerate(attempts)),
            _ATTEMPT_SCHEMA,
        )

    quota = (
        F.min("max_requests") if "max_requests" in feeds.columns else lit(sys.maxsize)
    )
    address = F.min("address" if "address" in feeds.columns else "url")
    unique_feeds = (
        feeds.groupBy("url")
        .agg(address.alias("address"), quota.alias("max_requests"))
        .dropna()
    )
    folder = Folder(spark, landing)
    staging_dir = f"_fetching-{uuid.uuid4().hex}"
    unique_feeds.repartition(num_tasks, "url").mapInArrow(
        poll_partition, from_arrow_schema(_ATTEMPT_SCHEMA)
    ).write.parquet(folder / staging_dir)
    folder.rename(staging_dir, cycle)
    return spark.read.schema(from_arrow_schema(_ATTEMPT_SCHEMA)).parquet(folder / cycle)


def summarize_runs(attempts: DataFrame) -> DataFrame:
    """Return one row per `url` and `run_number` with its `attempts`, `last_poll_id` and `status`."""
    return attempts.groupBy("url", "run_number").agg(
        count("*").cast("int").alias("attempts"),
        max_by("poll_id", "request_number").alias("last_poll_id"),
        when(bool_or("accepted"), SUCCESS).otherwise(FAILED).alias("status"),
    )


def is_valid_response(response: FetchResult) -> bool:
    """Return whether `validate_polls` would accept a response. A task needs this to decide whether to retry."""
    if response.fetch_error is not None or response.http_status >= MIN_ERROR_STATUS:
        return False
    try:
        records = json.loads(
            response.payload, parse_int=_try_parse_long, parse_constant=int
        )
    except (ValueError, RecursionError):
        return False
    if not isinstance(records, list) or not all(map(_is_valid_record, records)):
        return False
    return len({record["id"] for record in records}) == len(records)


def _iter_poll_attempts(
    feeds: list[dict],
    get_all: Callable,
    runs: int | None,
    interval: timedelta,
    retries: int,
    pause: timedelta,
) -> Iterator[dict]:
    request_counts = Counter()
    next_start = time.monotonic()

    def filter_within_quota(candidates: list[dict]) -> list[dict]:
        return [
            feed
            for feed in candidates
            if request_counts[feed["url"]] < feed["max_requests"]
        ]

    for run_number in itertools.islice(itertools.count(1), runs):
        pending = feeds = filter_within_quota(feeds)
        if not pending:
            return
        time.sleep(max(next_start - time.monotonic(), 0))
        next_start = time.monotonic() + interval.total_seconds()
        for attempt in range(retries + 1):
            time.sleep(pause.total_seconds() if attempt else 0)
            failed = []
            for feed, response in zip(
                pending, get_all([feed["address"] for feed in pending]), strict=True
            ):
                request_counts[feed["url"]] += 1
                if not (accepted := is_valid_response(response)):
                    failed.append(feed)
                metadata = {
                    "url": feed["url"],
                    "run_number": run_number,
                    "request_number": request_counts[feed["url"]],
                }
                yield {**metadata, **response._asdict(), "accepted": accepted}
            if not (pending := filter_within_quota(failed)):
                break


def _try_parse_long(digits: str) -> int | None:
    return (
        number
        if len(digits) <= 20 and -(2**63) <= (number := int(digits)) < 2**63
        else None
    )


def _is_valid_record(element: object) -> bool:
    return isinstance(element, dict) and all(
        type(element.get(key)) is field_type for key, field_type in _FIELD_TYPES.items()
    )
