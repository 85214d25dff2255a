"""Decode JSON arrays of records and validate the records against a list of fields."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    is_variant_null,
    lit,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from starweir.functions.json_limits import (
    STRICT_JSON_OPTIONS,
    truncate_to_parser_limits,
)
from starweir.functions.json_values import (
    SQL_TYPES,
    has_json_type,
    may_be_coerced,
    strict_cast,
)
from starweir.session import ALLOW_DUPLICATE_JSON_KEYS


@dataclass(frozen=True)
class Field:
    """A top-level, case-sensitive JSON key, its target column, and its expected JSON type."""

    key: str
    column: str
    json_type: str


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Accept duplicate object keys and keep the last value, as common JSON decoders do.

    Spark rejects such objects by default, and the setting is session-wide. `build_session` already enables it.
    Any other session is modified here, because plans are evaluated lazily and would otherwise reject valid polls.
    """
    spark.conf.set(ALLOW_DUPLICATE_JSON_KEYS, "true")


def decode_array(
    df: DataFrame,
    text: Column,
    element_type: str = "variant",
    *,
    keep_texts: bool = True,
) -> DataFrame:
    """Add `well_formed` (whether `text` is exactly one JSON value) and `elements` (its items, if it is an array).

    An element that cannot be cast to `element_type` becomes null. Spark's parser stops after the first
    value and would accept `[1] oops`, so the text is parsed as `[<text>,<hash of text>]`. The hash is a
    sentinel: it is the second element only if the text was one complete value. If parsing fails, it is
    retried once with `truncate_to_parser_limits`.
    """
    allow_duplicate_keys(df.sparkSession)
    is_well_formed = try_variant_get("_sealed", "$[1]", "bigint").eqNullSafe(
        xxhash64("_text")
    )
    elements = when(
        is_well_formed, try_variant_get("_sealed", "$[0]", f"array<{element_type}>")
    )
    return (
        df.withColumn("_text", text)
        .withColumn("_sealed", _parse_with_sentinel("_text", keep_texts))
        .withColumns({"well_formed": is_well_formed, "elements": elements})
        .drop("_text", "_sealed")
    )


def decode_records(df: DataFrame, text: Column, fields: Sequence[Field]) -> DataFrame:
    """Add `records`: a typed struct for each element of a JSON array, or null if `text` is not a JSON array.

    A field that is missing or has the wrong JSON type is null. Most inputs take the `from_json` fast path.
    Only ambiguous ones fall back to checking each value, which costs about twice as much.
    """

    def cast_record(element: Column) -> Column:
        return struct(
            *(strict_cast(element[f.key], f.json_type).alias(f.column) for f in fields)
        )

    parsed_df = _with_strictly_parsed_records(df, text, fields)
    fallback_text = when(col("records").isNull(), text)
    return (
        decode_array(
            parsed_df,
            fallback_text,
            _struct_type({field.key: "variant" for field in fields}),
        )
        .withColumn("records", coalesce("records", transform("elements", cast_record)))
        .drop("well_formed", "elements")
    )


def check_required(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add `missing_fields` and `null_fields`: the keys missing from `record`, and those set to JSON null."""
    return records.withColumns(
        {
            "missing_fields": _keys_where(
                fields, lambda field: _extract_field(field).isNull()
            ),
            "null_fields": _keys_where(
                fields, lambda field: is_variant_null(_extract_field(field))
            ),
        }
    )


def check_types(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add `type_errors`: the keys of `record` whose non-null values have the wrong JSON type."""

    def has_type_mismatch(field: Field) -> Column:
        return ~has_json_type(
            _extract_field(field), field.json_type
        ) & ~is_variant_null(_extract_field(field))

    return records.withColumn("type_errors", _keys_where(fields, has_type_mismatch))


def project_records(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a typed column for each field of `record`. Missing or invalid values become null."""
    return records.withColumns(
        {
            field.column: strict_cast(_extract_field(field), field.json_type)
            for field in fields
        }
    )


@cache
def _parse_with_sentinel(column: str, keep_texts: bool) -> Column:
    """Parse `column` with a trailing hash sentinel. Cached because every micro-batch needs this large expression."""
    wrapped = concat(
        lit("["), column, lit(","), xxhash64(column).cast("string"), lit("]")
    )

    def try_parse(parsed: Column, is_retry: Column) -> Column:
        text = when(
            is_retry, truncate_to_parser_limits(wrapped, keep_texts=keep_texts)
        ).otherwise(wrapped)
        return coalesce(parsed, try_parse_json(text))

    return aggregate(lit([False, True]), lit(None).cast("variant"), try_parse)


def _with_strictly_parsed_records(
    df: DataFrame, text: Column, fields: Sequence[Field]
) -> DataFrame:
    """Add `records` where `from_json` parses the entire text without errors or type coercion.

    As in `decode_array`, hash sentinels around the text verify that it was exactly one value.
    """
    source_schema = _struct_type(
        {field.key: SQL_TYPES[field.json_type] for field in fields}
    )
    target_schema = _struct_type(
        {field.column: SQL_TYPES[field.json_type] for field in fields}
    )
    sentinel_key = next(
        (field.key for field in fields if field.json_type != "boolean"), fields[0].key
    )
    digest = xxhash64(text).cast("string")
    sentinel = concat(lit(f'[{{"{sentinel_key}":'), digest, lit("}]"))
    wrapped = concat(
        lit('{"parts":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    parsed = from_json(
        wrapped,
        f"parts array<array<{source_schema}>>, fault string",
        STRICT_JSON_OPTIONS,
    )

    def is_sentinel(part: Column) -> Column:
        return get(part, 0)[sentinel_key].cast("string") == digest

    def may_have_coerced_string(record: Column) -> Column:
        string_values = (
            record[field.key] for field in fields if field.json_type == "string"
        )
        return reduce(or_, map(may_be_coerced, string_values), lit(False))

    prefix, records, suffix = (get("_parsed.parts", position) for position in range(3))
    is_valid = col("_parsed.fault").isNull() & is_sentinel(prefix) & is_sentinel(suffix)
    validated = when(
        is_valid & ~exists(records, may_have_coerced_string),
        records.cast(f"array<{target_schema}>"),
    )
    return (
        df.withColumn("_parsed", parsed)
        .withColumn("records", validated)
        .drop("_parsed")
    )


def _struct_type(field_types: Mapping[str, str]) -> str:
    return f"struct<{','.join(f'`{name}`:{sql_type}' for name, sql_type in field_types.items())}>"


def _extract_field(field: Field) -> Column:
    return try_variant_get("record", f'$["{field.key}"]', "variant")


def _keys_where(
    fields: Sequence[Field], condition: Callable[[Field], Column]
) -> Column:
    return array_compact(
        array(*(when(condition(field), field.key) for field in fields))
    )
