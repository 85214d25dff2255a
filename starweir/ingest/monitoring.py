"""Feed monitoring: failed polls, outages, conflicts between URLs and schema drift."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from starweir.functions.json_values import json_type
from starweir.ingest.payloads import (
    posexplode_once,
    get_nonempty_accepted_polls,
    read_polls,
    validate_polls,
    is_fetch_successful,
)
from starweir.ingest.tables import (
    API_POLLS,
    POLL_ORDER,
    POST_CONTENT_COLUMNS,
    POST_FIELDS,
)
from starweir.operators.json_records import decode_array
from starweir.operators.merge import latest_per_key
from starweir.operators.timeline import Timeline, following, previous
from starweir.sources.tables import read_table

STALE_AFTER = timedelta(minutes=15)


def failures_with_recovery(polls: DataFrame) -> DataFrame:
    """Return each poll the audited ingestion rejects, with the failed `stage` and when its URL next succeeded."""
    outcomes = (
        validate_polls(polls).select("url", *POLL_ORDER, "failed_stage").distinct()
    )
    accepted_at = when(col("failed_stage").isNull(), col("polled_at"))
    return (
        Timeline.of(polls, ["url"], POLL_ORDER)
        .annotate(outcomes, recovered_at=following(accepted_at))
        .filter(col("failed_stage").isNotNull())
        .selectExpr(
            "poll_id AS id",
            "polled_at AS run_at",
            "url",
            "failed_stage AS stage",
            "recovered_at",
        )
    )


def outages(polls: DataFrame, stale_after: timedelta = STALE_AFTER) -> DataFrame:
    """Find gaps longer than `stale_after` between a URL's successful fetches, and count the failed polls in each.

    An outage still ongoing at the latest poll of any URL has a null `gap_end`. The time before a URL's
    first successful fetch does not count as an outage.
    """
    outcomes = polls.select(
        "url", *POLL_ORDER, is_fetch_successful().alias("answered")
    ).distinct()
    successful_poll = when(col("answered"), struct(*POLL_ORDER))
    annotated = Timeline.of(polls, ["url"], POLL_ORDER).annotate(
        outcomes,
        last_answer=previous(successful_poll),
        gap_end=following(successful_poll["polled_at"]),
    )
    last_success = coalesce(successful_poll, "last_answer")
    stale_until = coalesce("gap_end", polls.agg(F.max("polled_at")).scalar())
    gap_micros = unix_micros(stale_until) - unix_micros(last_success["polled_at"])
    return (
        annotated.filter(gap_micros > stale_after // timedelta(microseconds=1))
        .groupBy("url", last_success["polled_at"].alias("gap_start"), "gap_end")
        .agg(count_if(~col("answered")).alias("failed_polls"))
    )


def schema_drift(polls: DataFrame) -> DataFrame:
    """Profile each top-level key and JSON type in the records: counts, first and last seen, and whether expected."""
    successful_polls = polls.filter(is_fetch_successful())
    counts_per_poll = (
        decode_array(
            successful_polls, col("payload"), "map<string,variant>", keep_texts=False
        )
        .select(*POLL_ORDER, posexplode_once("elements").alias("pos", "record"))
        .select(*POLL_ORDER, explode("record").alias("field", "value"))
        .groupBy(*POLL_ORDER, "field", json_type(col("value")).alias("json_type"))
        .agg(count("*").alias("occurrences"))
    )
    # Dividing by the number of copies counts each poll once, without shuffling payloads to deduplicate them.
    duplicate_polls = (
        successful_polls.groupBy("poll_id")
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    expected_types = create_map(
        *(lit(text) for f in POST_FIELDS for text in (f.key, f.json_type))
    )
    return (
        counts_per_poll.join(duplicate_polls, "poll_id", "left")
        .groupBy("field", "json_type")
        .agg(
            F.sum(expr("occurrences div coalesce(copies, 1)")).alias("record_count"),
            count("*").alias("poll_count"),
            F.min("polled_at").alias("first_seen_at"),
            F.max("polled_at").alias("last_seen_at"),
        )
        .withColumn(
            "expected", expected_types[col("field")].eqNullSafe(col("json_type"))
        )
    )


def conflicts(polls: DataFrame) -> DataFrame:
    """Find posts whose content differs between the URLs' latest snapshots.

    While the pages differ, each poll of one overwrites the other's update, which fills the post's history
    with spurious changes.
    """
    return (
        latest_per_key(get_nonempty_accepted_polls(polls), ["url"], POLL_ORDER)
        .select("polled_at", inline("records"))
        .groupBy("id")
        .agg(
            count("*").alias("url_count"),
            count_distinct(*POST_CONTENT_COLUMNS).alias("text_count"),
            F.max("polled_at").alias("last_listed_at"),
        )
        .filter(col("text_count") > 1)
    )


def failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run `failures_with_recovery` on an extract's polls."""
    return failures_with_recovery(read_polls(spark, folder))


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Run `outages` on an extract's polls. No payloads are read."""
    return outages(read_table(spark, folder, API_POLLS))


def feed_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Run `conflicts` on an extract's polls."""
    return conflicts(read_polls(spark, folder))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Run `schema_drift` on an extract's polls."""
    return schema_drift(read_polls(spark, folder))
