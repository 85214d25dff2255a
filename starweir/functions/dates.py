"""Date and timestamp helpers. Only the current date depends on the session time zone."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    current_date,
    datediff,
    expr,
    lit,
    month,
    timestamp_add,
    to_date,
    trunc,
    unix_micros,
    when,
    year,
)


def date_or_today(day: date | None) -> Column:
    """Return `day` as a literal, or the current date if it is None."""
    return current_date() if day is None else lit(day)


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar days between two dates or timestamps. From 23:59 to 00:01 counts as one day."""
    return datediff(to_date(end), to_date(start))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that differences and window ranges count calendar months."""
    return year(date_col) * 12 + month(date_col) - 1


def month_from_index(index: Column) -> Column:
    """Convert a `month_index` value to the first day of that month."""
    return add_months(lit(date(2000, 1, 1)), index - 2000 * 12)


def age_range(
    birth_date_col: str,
    as_of: date | None,
    labels_by_max_age: Mapping[int, str],
    default_label: str,
) -> Column:
    """Bucket people by the age they reach in the year of `as_of`.

    `labels_by_max_age` maps each bucket's inclusive upper bound to its label. Higher ages and
    null birth dates get `default_label`.
    """
    age = year(date_or_today(as_of)) - year(birth_date_col)
    buckets = [
        when(age <= max_age, label)
        for max_age, label in sorted(labels_by_max_age.items())
    ]
    return coalesce(*buckets, lit(default_label))


def to_utc_timestamp_ntz(timestamp_col: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp_col), epoch)


def in_period(
    timestamp_col: str, since: datetime | None, until: datetime | None
) -> Column:
    """Check whether a timestamp is between `since` (inclusive) and `until` (exclusive). None means unbounded."""
    condition = lit(True)
    if since is not None:
        condition &= col(timestamp_col) >= lit(since)
    if until is not None:
        condition &= col(timestamp_col) < lit(until)
    return condition
