"""Primary-key and not-null constraints, which Parquet does not enforce by itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

MAX_ERROR_EXAMPLES = 5


class ConstraintViolation(ValueError):
    """Raised when rows have a duplicate key or a null in a required column."""


def check_constraints(
    df: DataFrame, key: Sequence[str], not_null: Sequence[str] = ()
) -> DataFrame:
    """Find constraint violations in one pass, returning the key columns, `violation` and `row_count`.

    `violation` is "repeated key", or "null <column>" for a key or `not_null` column.
    """
    required_cols = list(dict.fromkeys([*key, *not_null]))
    violation_counts = {
        f"null {name}": count_if(col(name).isNull()) for name in required_cols
    }
    violation_counts["repeated key"] = when(
        lit(bool(key)) & (F.count("*") > 1), F.count("*")
    )
    return (
        df.groupBy(*key)
        .agg(*(count.alias(violation) for violation, count in violation_counts.items()))
        .unpivot(list(key), list(violation_counts), "violation", "row_count")
        .filter(col("row_count") > 0)
    )


def enforce_constraints(
    df: DataFrame, key: Sequence[str], not_null: Sequence[str], label: str
) -> None:
    """Raise `ConstraintViolation`, with a few examples, if `check_constraints` finds any violations."""
    _raise_on_violations(check_constraints(df, key, not_null), key, label)


def reject_existing_keys(
    conflicts_df: DataFrame, key: Sequence[str], label: str
) -> None:
    """Raise `ConstraintViolation` if `conflicts_df`, the existing rows that share a key with new rows, is not empty."""
    _raise_on_violations(
        conflicts_df.select(*key, lit("repeated key").alias("violation")), key, label
    )


def _raise_on_violations(
    violations_df: DataFrame, key: Sequence[str], label: str
) -> None:
    examples = violations_df.orderBy(*key, "violation").take(MAX_ERROR_EXAMPLES)
    if examples:
        messages = (
            f"{row.violation} at ({', '.join(f'{name}={row[name]}' for name in key)})"
            for row in examples
        )
        raise ConstraintViolation(f"{label}: {'; '.join(messages)}")
