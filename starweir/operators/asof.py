"""As-of joins: match each row to the nearest preceding or following row of another table by date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, desc_nulls_first, last, lit, struct


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    date_col: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key on or before its `date_col`.

    With `forward`, use the earliest row on or after that date. The right columns are null if nothing matches.
    To avoid a range join, both sides are unioned and sorted, and the right values are forward-filled.

    Aggregate both sides to one row per key and date first. The number of dates then bounds the size of each
    window partition, however many fact rows a key has.
    """
    value_cols = [name for name in right.columns if name not in (*key, date_col)]
    lookup_df = right.dropna(subset=[*key, date_col]).select(
        *key, date_col, struct(*value_cols).alias("_match")
    )
    combined_df = left.withColumn("_is_left", lit(True)).unionByName(
        lookup_df, allowMissingColumns=True
    )
    # Sort nulls first so a left row with a null date matches nothing, and right rows precede left rows on the same date.
    ordering = (
        desc_nulls_first(date_col) if forward else asc_nulls_first(date_col),
        asc_nulls_first("_is_left"),
    )
    fill_window = (
        Window.partitionBy(*key)
        .orderBy(*ordering)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined_df.withColumn(
            "_match", last("_match", ignorenulls=True).over(fill_window)
        )
        .filter("_is_left")
        .select(*left.columns, "_match.*")
    )
