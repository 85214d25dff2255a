"""Operators for merging a batch of rows into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count_if, max_by, struct, when

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
RETAINED = "retained"

MAX_BROADCAST_KEYS = 2_000_000


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by `order_by`, plus any `aggregates` computed over all rows of that key.

    Partial aggregation runs before the shuffle, so even a heavily skewed key shuffles only one row
    per task.
    """
    value_columns = [name for name in df.columns if name not in key]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*key)
        .agg(latest, *(expr.alias(name) for name, expr in aggregates.items()))
        .select(*key, "_latest.*", *aggregates)
    )


def narrow_to_batch(
    target: DataFrame, batch: DataFrame, key: Sequence[str], batch_rows: int
) -> DataFrame:
    """Filter the target to rows whose key appears in the batch.

    `batch_rows` is the batch's row count. Up to `MAX_BROADCAST_KEYS`, the keys are broadcast to avoid
    shuffling the target. Larger batches use a semi join without a broadcast hint.
    """
    batch_keys = batch.select(*key)
    lookup_keys = (
        broadcast(batch_keys)
        if batch_rows <= MAX_BROADCAST_KEYS
        else batch_keys.distinct()
    )
    return target.join(lookup_keys, list(key), "left_semi")


def upsert_overwrite(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert the batch into the target, inserting new keys and overwriting matched rows.

    With `order_by`, the batch is deduplicated to the latest row per key. Otherwise its keys must be unique.
    """
    latest = latest_per_key(batch, key, order_by) if order_by else batch
    unmatched = target.join(batch.select(*key), list(key), "left_anti")
    return latest.select(*target.columns).unionByName(unmatched)


def upsert_changed(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    compare: Sequence[str],
    *,
    with_retained: bool = True,
) -> DataFrame:
    """Upsert a batch with unique keys, updating a matched row only if a `compare` column differs.

    Returns one row per key on either side: the key, `action`, and the post-merge values of the target's
    other columns. `action` is "inserted", "updated", "unchanged" or, for a key absent from the batch,
    "retained". Columns missing from the batch keep their target value and are null in inserted rows.
    If `with_retained` is false, only the batch's keys are returned.
    """
    value_columns = [name for name in target.columns if name not in key]
    update_columns = [name for name in value_columns if name in batch.columns]
    existing = target.select(*key, struct(*value_columns).alias("old"))
    incoming = batch.select(*key, struct(*update_columns).alias("new"))

    def build_comparison_struct(side: str) -> Column:
        return struct(*(f"{side}.{name}" for name in compare))

    action = (
        when(col("old").isNull(), INSERTED)
        .when(col("new").isNull(), RETAINED)
        .when(
            build_comparison_struct("old").eqNullSafe(build_comparison_struct("new")),
            UNCHANGED,
        )
        .otherwise(UPDATED)
    )

    def merge_column(name: str) -> Column:
        old_value = col(f"old.{name}")
        if name not in update_columns:
            return old_value
        return when(
            col("action").isin(INSERTED, UPDATED), col(f"new.{name}")
        ).otherwise(old_value)

    return (
        existing.join(incoming, list(key), "full_outer" if with_retained else "right")
        .withColumn("action", action)
        .select(
            *key, "action", *(merge_column(name).alias(name) for name in value_columns)
        )
    )


def merge_counts(merged: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count a merge's fetched, inserted and updated rows. Unchanged rows count only as fetched."""
    action = col("action")
    return merged.groupBy(*group_by).agg(
        count_if(action != RETAINED).alias("records_fetched"),
        count_if(action == INSERTED).alias("records_inserted"),
        count_if(action == UPDATED).alias("records_updated"),
    )
