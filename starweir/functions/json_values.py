"""Helpers for reading JSON values without type coercion: "7", 7.0 and true are not treated as integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring,
    substring_index,
    when,
)

# Maps each supported JSON field type to the SQL type used to store it.
SQL_TYPES = {"integer": "BIGINT", "string": "STRING", "boolean": "BOOLEAN"}

# Maps each base type from `schema_of_variant` to its JSON type. Only integer literals that fit in 64 bits
# are BIGINT.
_JSON_TYPES = {
    "BIGINT": "integer",
    "STRING": "string",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def json_type(variant: Column) -> Column:
    """Return the JSON type (integer, number, string, boolean, null, array or object), or SQL null if missing."""
    base_type = substring_index(
        substring_index(schema_of_variant(variant), "<", 1), "(", 1
    )
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    return type_map[base_type]


def has_json_type(variant: Column, expected_type: str) -> Column:
    """Check whether a value has `expected_type` ("integer", "string" or "boolean"). Return null if it is missing."""
    return schema_of_variant(variant) == SQL_TYPES[expected_type]


def strict_cast(variant: Column, expected_type: str) -> Column:
    """Cast a value to its SQL type if it has the expected JSON type; otherwise return null."""
    return when(
        has_json_type(variant, expected_type),
        variant.try_cast(SQL_TYPES[expected_type]),
    )


def may_be_coerced(text: Column) -> Column:
    """Check whether `from_json` could have coerced this string from a number, boolean, array or object."""
    starts_like_json = contains(lit('{["-0123456789'), substring(text, 1, 1))
    ends_like_json = contains(lit('}]"0123456789'), substring(text, -1, 1))
    return (starts_like_json & ends_like_json & (text != "")) | text.isin(
        "true", "false"
    )
