"""Find the invalid records that cause polls to be rejected, and quarantine them for the feed's owner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from starweir.ingest.payloads import (
    STAGE_RECORD,
    STAGE_DUPLICATE_ID,
    parse_records,
    validate_polls,
)
from starweir.ingest.tables import POST_FIELDS
from starweir.operators.json_records import check_required, check_types, project_records
from starweir.sources.store import TableStore
from starweir.sources.tables import Table

QUARANTINED_RECORDS = Table(
    "quarantined_records",
    {
        "poll_id": LongType(),
        "pos": IntegerType(),
        "url": StringType(),
        "element": StringType(),
        "problems": ArrayType(
            StructType().add("field", StringType()).add("problem", StringType())
        ),
    },
    key=("poll_id", "pos"),
    updatable=True,
)
"""One row per invalid array element, with its raw JSON and field-level validation errors."""


def offending_records(polls: DataFrame) -> DataFrame:
    """Return the array elements that have a missing, null or wrongly typed field, or a duplicate id.

    Polls are validated first, so that only the few with an invalid record are shuffled and checked in full.
    """
    failed_polls = validate_polls(polls).filter(
        col("failed_stage").isin(STAGE_RECORD, STAGE_DUPLICATE_ID)
    )
    checked = (
        parse_records(failed_polls)
        .transform(check_required, POST_FIELDS)
        .transform(check_types, POST_FIELDS)
        .transform(project_records, POST_FIELDS)
    )
    is_duplicate_id = count("id").over(Window.partitionBy("poll_id", "id")) > 1
    field_errors = concat(
        _label_field_errors(col("missing_fields"), "missing"),
        _label_field_errors(col("null_fields"), "null"),
        _label_field_errors(col("type_errors"), "wrong_type"),
        _label_field_errors(col("repeated_fields"), "repeated"),
    )
    return (
        checked.withColumn(
            "repeated_fields", array_repeat(lit("id"), is_duplicate_id.cast("int"))
        )
        .select("poll_id", "pos", "url", "element", field_errors.alias("problems"))
        .filter(array_size("problems") > 0)
    )


def quarantine_records(polls: DataFrame, store: TableStore) -> int:
    """Idempotently append invalid records to the quarantine table, and return how many the polls contain."""
    return store.append(QUARANTINED_RECORDS, offending_records(polls))


def read_quarantine_errors(store: TableStore) -> DataFrame:
    """Read the quarantine table, exploded to one row per record and invalid field."""
    return store.read(QUARANTINED_RECORDS).select("poll_id", "pos", inline("problems"))


def _label_field_errors(fields: Column, error_type: str) -> Column:
    return transform(
        fields,
        lambda field: struct(field.alias("field"), lit(error_type).alias("problem")),
    )
