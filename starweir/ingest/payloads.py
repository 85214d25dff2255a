"""Parse landed API responses into validated post records.

A poll is accepted or rejected as a whole and is stored in a single row, so validation runs directly on the
decoded array and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    from_json,
    inline,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from starweir.functions.numbers import zero_if_null
from starweir.ingest.tables import (
    API_POLLS,
    POLL_ORDER,
    POST_COLUMNS,
    POST_FIELDS,
    POST_KEY,
)
from starweir.operators.copies import deduplicate_by_key
from starweir.operators.json_records import decode_array, decode_records
from starweir.operators.layout import repartition_to_cores
from starweir.operators.merge import latest_per_key
from starweir.sources.http import MIN_ERROR_STATUS
from starweir.sources.tables import read_table

# The stages at which a poll can fail, in the order they are checked.
STAGE_FETCH = "fetch"
STAGE_PAYLOAD = "payload"
STAGE_RECORD = "record"
STAGE_DUPLICATE_ID = "repeated_id"


def read_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Read an extract's landed polls, repartitioned for parallel decoding."""
    return repartition_to_cores(read_table(spark, folder, API_POLLS))


def is_fetch_successful() -> Column:
    """Return whether a poll got a response with a non-error status, regardless of its body. Never null."""
    return expr(f"fetch_error IS NULL AND (http_status < {MIN_ERROR_STATUS}) IS TRUE")


def fetch_failure_reason() -> Column:
    """Return the reason a poll's fetch failed, or null if it succeeded."""
    status_message = concat(lit("HTTP status "), col("http_status").cast("string"))
    return when(
        ~is_fetch_successful(),
        coalesce("fetch_error", status_message, lit("no answer")),
    )


def classify_payloads(polls: DataFrame) -> DataFrame:
    """Return each poll's `shape` (fetch_failed, malformed, not_array, empty or ok) and element count."""
    n_records = array_size("elements").cast("long")
    shape = (
        when(~is_fetch_successful(), "fetch_failed")
        .when(~col("well_formed"), "malformed")
        .when(n_records.isNull(), "not_array")
        .when(n_records == 0, "empty")
        .otherwise("ok")
    )
    # The elements are only counted, so they are cast to the type that is cheapest to build.
    decoded = decode_array(
        polls, when(is_fetch_successful(), col("payload")), "boolean", keep_texts=False
    )
    classification_cols = _pushdown_barrier(
        shape.alias("shape"), n_records.alias("n_records")
    )
    return decoded.select("poll_id", "url", classification_cols).distinct()


def parse_records(polls: DataFrame) -> DataFrame:
    """Explode each successfully fetched JSON array into one row per element, without validating the elements.

    The columns are `poll_id`, `url`, the zero-based `pos`, the variant `record` and its JSON text, `element`.
    """
    raw_json = from_json("payload", "array<string>").alias("as_sent")
    elements = (
        decode_array(
            polls.filter(is_fetch_successful()).dropDuplicates(["poll_id"]),
            col("payload"),
        )
        .select(
            "poll_id",
            "url",
            posexplode(arrays_zip(col("elements").alias("record"), raw_json)),
        )
        .select("poll_id", "url", "pos", "col.*")
    )
    # A variant serializes 7.0 as 7, which would hide a type error, so take an object's text from the payload.
    serialized = to_json("record")
    element = coalesce(when(serialized.startswith("{"), col("as_sent")), serialized)
    return elements.withColumn("element", element).drop("as_sent")


def typed_records(polls: DataFrame) -> DataFrame:
    """Explode each successfully fetched JSON array into rows of `poll_id`, zero-based `pos` and the post columns.

    No type coercion is applied. A value that is missing or has the wrong JSON type becomes null.
    """
    successful_polls = deduplicate_by_key(
        polls.filter(is_fetch_successful()), "poll_id"
    )
    return (
        decode_records(
            successful_polls.select(_pushdown_barrier("poll_id", "payload")),
            col("payload"),
            POST_FIELDS,
        )
        .select("poll_id", posexplode_once("records").alias("pos", "record"))
        .select("poll_id", "pos", "record.*")
    )


def validate_polls(polls: DataFrame, *, unique_ids: bool = True) -> DataFrame:
    """Accept or reject each poll as a whole.

    A poll is accepted if it successfully fetched a JSON array, possibly empty, in which every element has
    all `POST_FIELDS` with the expected types and, with `unique_ids`, no id is duplicated. Adds `records_fetched`;
    `failed_stage` and `error_message`, null if accepted; and the typed `records`, null if rejected.
    """

    def get_record_error(record: Column, pos: Column) -> Column:
        invalid_key = coalesce(
            *(when(record[field.column].isNull(), field.key) for field in POST_FIELDS)
        )
        return when(
            invalid_key.isNotNull(),
            format_string("record %s has no usable %s", pos, invalid_key),
        )

    def build_failure(stage: str, message: Column | str) -> Column:
        return struct(lit(stage).alias("stage"), lit(message).alias("message"))

    records = col("records")
    record_errors = col("_complaints")
    has_duplicate_ids = array_size(array_distinct(records["id"])) < array_size(records)
    first_failure = (
        when(~is_fetch_successful(), build_failure(STAGE_FETCH, fetch_failure_reason()))
        .when(
            records.isNull(),
            build_failure(STAGE_PAYLOAD, "the payload is not a well-formed JSON array"),
        )
        .when(
            array_size(record_errors) > 0, build_failure(STAGE_RECORD, record_errors[0])
        )
        .when(
            lit(unique_ids) & has_duplicate_ids,
            build_failure(STAGE_DUPLICATE_ID, "an id occurs more than once"),
        )
    )
    validation_cols = _pushdown_barrier(
        zero_if_null(when(is_fetch_successful(), array_size(records)))
        .cast("long")
        .alias("records_fetched"),
        col("_failure.stage").alias("failed_stage"),
        col("_failure.message").alias("error_message"),
        when(col("_failure").isNull(), records).alias("records"),
    )
    return (
        decode_records(polls, col("payload"), POST_FIELDS)
        .withColumn("_complaints", array_compact(transform(records, get_record_error)))
        .withColumn("_failure", first_failure)
        .select(*polls.columns, validation_cols)
    )


def explode_accepted_records(validated: DataFrame, *poll_columns: str) -> DataFrame:
    """Explode accepted polls into one row per record, with the ordering columns `polled_at`, `poll_id` and `pos`.

    A poll that was landed twice produces duplicate records. These do not affect any merge, so there is no
    need to shuffle the payloads to deduplicate them.
    """
    exploded = validated.select(
        *POLL_ORDER, *poll_columns, posexplode("records").alias("pos", "record")
    )
    return exploded.select("record.*", *POLL_ORDER, "pos", *poll_columns)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the latest record for each id in the output of `explode_accepted_records`."""
    return latest_per_key(records, POST_KEY, [*POLL_ORDER, "pos"]).select(*POST_COLUMNS)


def get_latest_records(polls: DataFrame, *, unique_ids: bool = True) -> DataFrame:
    """Return the latest accepted record for each id."""
    return deduplicate_records(
        explode_accepted_records(validate_polls(polls, unique_ids=unique_ids))
    )


def get_nonempty_accepted_polls(polls: DataFrame) -> DataFrame:
    """Return `url`, ordering columns and `records` of non-empty accepted polls. Only these count as URL snapshots."""
    return (
        validate_polls(polls)
        .filter(array_size("records") > 0)
        .select("url", *POLL_ORDER, "records")
    )


def posexplode_once(array_col: str) -> Column:
    """Apply `posexplode` to an expensive array. Spark evaluates a bare column three times to skip empty arrays."""
    return posexplode(coalesce(array_col, array()))


def check_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each landed response can be ingested, before any record-level validation."""
    return classify_payloads(read_polls(spark, folder))


def extract_post_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the landed arrays into one typed row per element. Values of the wrong type become null."""
    return typed_records(read_polls(spark, folder))


def _pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap expensive columns in a generator expression to block predicate pushdown on them.

    A pushed-down filter would repeat the parsing for every reference to one of these columns.
    """
    return inline(array(struct(*columns)))
