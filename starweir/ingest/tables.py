"""The feed's record schema and the tables that the ingestion reads and maintains."""

from dataclasses import replace

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from starweir.operators.json_records import Field
from starweir.sources.tables import LOAD_TIME, Table

# Required fields of a post record. Other keys are ignored.
POST_FIELDS = (
    Field("id", "id", "integer"),
    Field("userId", "user_id", "integer"),
    Field("title", "title", "string"),
    Field("body", "body", "string"),
)

# Columns compared for change detection. A different author alone does not count as a change.
POST_CONTENT_COLUMNS = ("title", "body")

POST_KEY = ("id",)
POST_COLUMNS = {
    "id": LongType(),
    "user_id": LongType(),
    "title": StringType(),
    "body": StringType(),
}

# Polls are applied in this order. Poll ids are only roughly chronological, and many polls share a timestamp.
POLL_ORDER = ("polled_at", "poll_id")

API_POLLS = Table(
    "api_polls",
    {
        "poll_id": LongType(),
        "polled_at": TimestampType(),
        "url": StringType(),
        "http_status": IntegerType(),
        "payload": StringType(),
        "fetch_error": StringType(),
    },
    required=("poll_id", "polled_at", "url"),
)
"""One row per landed API response or fetch failure. A poll may land twice, as exact duplicate rows."""

LANDED_POLLS = Table(
    "landed_polls",
    {**API_POLLS.columns, "landed_at": TimestampType()},
    required=API_POLLS.required,
)
"""Polls with their arrival time, which not every landing folder records."""

POSTS = Table(
    "posts",
    {
        **POST_COLUMNS,
        "ingested_at": TimestampType(),
        "updated_at": TimestampType(),
        "is_deleted": BooleanType(),
    },
    key=POST_KEY,
    required=("user_id", "title", "body", "ingested_at", "is_deleted"),
    defaults={"ingested_at": LOAD_TIME, "updated_at": None, "is_deleted": False},
    updatable=True,
    lookups=("user_id", "ingested_at"),
)
"""Target table of the audited ingestion. `updated_at` is null until the first content change."""

POSTS_LAST_SEEN = Table(
    "last_sightings",
    {"id": LongType(), "polled_at": TimestampType(), "poll_id": LongType()},
    key=POST_KEY,
    required=POLL_ORDER,
    updatable=True,
)
"""The latest accepted poll that contained each post, changed or not. Records from older polls are stale."""

INGESTION_LOGS = Table(
    "ingestion_logs",
    {
        "id": LongType(),
        "run_at": TimestampType(),
        "records_fetched": LongType(),
        "records_inserted": LongType(),
        "records_updated": LongType(),
        "status": StringType(),
        "error_message": StringType(),
        "dag_id": StringType(),
        "task_id": StringType(),
    },
    key=("id",),
    required=(
        "run_at",
        "records_fetched",
        "records_inserted",
        "records_updated",
        "status",
    ),
    defaults={
        "run_at": LOAD_TIME,
        "records_fetched": 0,
        "records_inserted": 0,
        "records_updated": 0,
        "error_message": None,
        "dag_id": None,
        "task_id": None,
    },
    lookups=("status", "run_at"),
)
"""One row per poll that the audited ingestion has applied or rejected, with the poll's id and timestamp."""

DATABASE_LOGS = replace(
    INGESTION_LOGS,
    columns={
        "poll_id": LongType(),
        "attempt": IntegerType(),
        **{
            name: data_type
            for name, data_type in INGESTION_LOGS.columns.items()
            if name != "id"
        },
    },
    key=("poll_id", "attempt"),
)
"""Database variant of `ingestion_logs`. A poll whose write was rolled back gets an additional row per retry."""

PLAIN_POSTS = Table(
    "posts",
    {**POST_COLUMNS, "fetched_at": TimestampNTZType()},
    key=POST_KEY,
    required=("user_id", "title", "body"),
    defaults={"fetched_at": LOAD_TIME},
)
"""User-facing schema of the plain ingestion's posts. `fetched_at` is wall-clock time in UTC."""

FETCHED_POSTS = Table(
    "fetched_posts",
    {
        **PLAIN_POSTS.columns,
        "polled_at": TimestampType(),
        "poll_id": LongType(),
        "imported": BooleanType(),
    },
    key=POST_KEY,
    required=("user_id", "title", "body"),
    defaults={"polled_at": None, "poll_id": None, "imported": True},
    updatable=True,
)
"""Storage schema of the plain ingestion's posts.

The last three columns handle late-arriving polls: `polled_at` and `poll_id` identify the poll that the
content came from, and `imported` marks a row whose `fetched_at` predates all polls.
"""

LAST_FETCHES = replace(POSTS_LAST_SEEN, name="last_fetches")
"""The plain ingestion's equivalent of `POSTS_LAST_SEEN`. It avoids rewriting the text of unchanged posts."""

REJECTED_POLLS = Table(
    "rejected_polls",
    {
        "poll_id": LongType(),
        "polled_at": TimestampType(),
        "url": StringType(),
        "failed_stage": StringType(),
        "error_message": StringType(),
    },
    key=("poll_id",),
)
"""Polls rejected by the plain ingestion, with the failure reason."""
