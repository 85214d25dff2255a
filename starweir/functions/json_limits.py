"""Helpers for well-formed JSON that exceeds the limits of Spark's variant parser.

The parser rejects numbers over 1,000 digits, keys over 50,000 characters and nesting over 1,000 levels deep,
and is not configurable. No record field can hold such a value, so truncating them does not affect stored data.
It also rejects strings over 20 million characters, which only `from_json` can read in full.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    from_json,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    when,
)

from starweir.functions.binding import let

# Options that make `from_json` accept only standard JSON, with no size limits.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

_MIN_OVER_LIMIT_LENGTH = 1000
_KEPT_DIGITS = 50
_KEPT_CHARS = 10_000
_KEPT_DEPTH = 100
_CHARACTER = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_STRING = r'"(?:[^"\\]++|\\.)*+"?'
_LONG_STRING = rf'("{_CHARACTER}{{{_KEPT_CHARS}}}+){_CHARACTER}++(")'
_LONG_DIGITS = rf"(\d{{{_KEPT_DIGITS}}})\d++"
_BRACKET_OR_CONTENT = rf'(?s)[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING})++'


def truncate_to_parser_limits(text: Column, *, keep_texts: bool = True) -> Column:
    """Truncate long numbers and keys in a JSON string, and empty its deeply nested arrays and objects.

    JSON types are preserved. Malformed input yields null or malformed output, and input that is too short to
    exceed any limit yields null. If `keep_texts` is False, long string values are also truncated.
    """

    def truncate_nesting_if_valid(truncated: Column) -> Column:
        parsed = from_json(
            concat(lit('{"skipped":'), truncated, lit("}")),
            "fault string",
            STRICT_JSON_OPTIONS,
        )
        return let(
            parsed,
            lambda result: when(result["fault"].isNull(), _truncate_nesting(truncated)),
        )

    # The capture groups hold the text to keep. All other strings are matched too, so their contents stay unchanged.
    long_string_pattern = _LONG_STRING + (r"(?=\s*:)" if keep_texts else "")
    truncated = regexp_replace(
        text, f"(?s){long_string_pattern}|({_STRING})|{_LONG_DIGITS}", "$1$2$3$4"
    )
    return when(
        octet_length(text) > _MIN_OVER_LIMIT_LENGTH,
        let(truncated, truncate_nesting_if_valid),
    )


def _truncate_nesting(text: Column) -> Column:
    """Empty the arrays and objects at depth `_KEPT_DEPTH`. `resume` is the start of the next segment to keep."""

    def build_state(
        depth: Column, offset: Column, resume: Column, output: Column
    ) -> Column:
        return struct(
            depth.alias("depth"),
            offset.alias("place"),
            resume.alias("resume"),
            output.alias("kept"),
        )

    def consume_token(acc: Column, token: Column) -> Column:
        is_open = token.isin("[", "{")
        is_close = token.isin("]", "}")
        depth = acc["depth"] + is_open.cast("int") - is_close.cast("int")
        offset = acc["place"] + length(token)
        output = concat(
            acc["kept"], substring(text, acc["resume"], offset - acc["resume"] + 1)
        )
        resume = when(is_close & (depth == _KEPT_DEPTH - 1), offset).otherwise(
            acc["resume"]
        )
        return build_state(
            depth,
            offset,
            resume,
            when(is_open & (depth == _KEPT_DEPTH), output).otherwise(acc["kept"]),
        )

    tokens = regexp_extract_all(text, lit(_BRACKET_OR_CONTENT), 0)
    initial_state = build_state(*map(lit, (0, 0, 1, "")))
    return aggregate(
        tokens,
        initial_state,
        consume_token,
        lambda acc: concat(acc["kept"], substr(text, acc["resume"])),
    )
