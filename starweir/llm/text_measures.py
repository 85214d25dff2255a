"""Per-row text statistics as native Spark SQL expressions, with no shuffles or Python UDFs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starweir.functions.binding import let

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
_POSITION_BITS = 31


def text_counts(text: Column) -> Column:
    """Return a struct of counts for a non-null text column.

    `n_words` and `word_chars` count words and their code points. `n_symbols`, `n_capitals` and `n_non_letters`
    count characters inside words. `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an
    earlier line. `n_repeat_words` counts the words covered by any trigram that occurs more than once.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    words_expr = regexp_extract_all(text, lit(WORD), 0)
    lines_expr = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        words_expr,
        lambda words: let(lines_expr, lambda lines: build_counts(words, lines)),
    )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted by hash, which is cheap, and only those with duplicate hashes are compared as strings.
    """

    def pack_hash_and_position(position: Column) -> Column:
        ngram = (words[position + step] for step in range(REPEAT_WINDOW))
        return shiftleft(xxhash64(*ngram), _POSITION_BITS).bitwiseOR(position)

    def get_ngram_and_position(packed: Column) -> Column:
        position = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        ngram = concat_ws(
            " ", *(words[position + step] for step in range(REPEAT_WINDOW))
        )
        return struct(ngram.alias("words"), position.alias("place"))

    hashed = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW), pack_hash_and_position
    )
    candidates = _filter_duplicate_keys(
        hashed, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = _filter_duplicate_keys(
        transform(candidates, get_ngram_and_position), lambda ngram: ngram["words"]
    )
    word_positions = transform(
        duplicates["place"],
        lambda position: array(*(position + step for step in range(REPEAT_WINDOW))),
    )
    return size(array_distinct(flatten(word_positions)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key occurs more than once. Sorting the items must bring equal keys together."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_equal_neighbour(item: Column, index: Column) -> Column:
            return (key(item) == key(get(sorted_items, index - 1))) | (
                key(item) == key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_equal_neighbour)

    return let(sort_array(items), keep_duplicates)
