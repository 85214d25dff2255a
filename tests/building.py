"""Builders for small test tables. Rows are dicts, and omitted columns are null. All data is synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starweir.ingest.tables import API_POLLS, POSTS
from starweir.sources.tables import Table
from starweir.sources.warehouse_tables import (
    FACTS,
    LARGE_DIMENSIONS,
    STACKED_DIMENSIONS,
    WAREHOUSE_TABLES,
)

MIDNIGHT = datetime(2025, 6, 15, tzinfo=UTC)
LAST_WEEK = MIDNIGHT - timedelta(days=7)


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    unknown_columns = {name for row in rows for name in row} - set(table.columns)
    assert not unknown_columns, f"{table.name} has no {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_warehouse(spark: SparkSession, **tables: list[dict]) -> dict[str, DataFrame]:
    return {
        name: make_df(spark, WAREHOUSE_TABLES[name], rows)
        for name, rows in tables.items()
    }


def write_rows(path: Path, table: Table, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def write_extract(folder: Path, **tables: list[dict]) -> str:
    """Write a complete extract, leaving unspecified tables empty."""
    for table in (*FACTS, *LARGE_DIMENSIONS, STACKED_DIMENSIONS, API_POLLS, POSTS):
        write_rows(folder / f"{table.name}.parquet", table, tables.get(table.name, []))
    return str(folder)


def at_minute(minutes: float) -> datetime:
    return MIDNIGHT + timedelta(minutes=minutes)


def record(post_id, title="title", body="body", author=1) -> dict:
    return {"id": post_id, "userId": author, "title": title, "body": body}


def make_post(post_id: int, title="title", body="body", author=1, **columns) -> dict:
    base_fields = {"id": post_id, "user_id": author, "title": title, "body": body}
    return {
        **base_fields,
        "ingested_at": LAST_WEEK,
        "updated_at": None,
        "is_deleted": False,
        **columns,
    }


def make_poll(
    poll_id: int,
    payload: list | str | None,
    at: float | None = None,
    url="feed",
    **columns,
) -> dict:
    """Build a successful poll timestamped `at` minutes after midnight. `at` defaults to `poll_id`."""
    return {
        "poll_id": poll_id,
        "polled_at": at_minute(poll_id if at is None else at),
        "url": url,
        "http_status": 200,
        "payload": json.dumps(payload) if isinstance(payload, list) else payload,
        "fetch_error": None,
        **columns,
    }


def make_polls_df(spark: SparkSession, *polls: dict) -> DataFrame:
    return make_df(spark, API_POLLS, list(polls))


def make_posts_df(spark: SparkSession, *posts: dict) -> DataFrame:
    return make_df(spark, POSTS, list(posts))


def df_from_tuples(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    schema = StructType.fromDDL(columns)
    table = Table("rows", {field.name: field.dataType for field in schema})
    return make_df(
        spark, table, [dict(zip(schema.names, row, strict=True)) for row in rows]
    )
