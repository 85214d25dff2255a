"""Chat formatting with prefix-target expansion: one training example per assistant reply.

An example contains all turns up to and including one reply, and only that reply's text is trainable. A turn is
formatted as ``<|role|>\\ntext</s>\\n``. Inside roles and texts, the first character of a control string is escaped
as an entity such as ``&lt;``. This prevents turn injection, and `unescape` restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    greatest,
    inline,
    lead,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
)

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
TRAINED_ROLE = "assistant"
_MIN_EXAMPLES_PER_SLICE = 32

# (character, entity, pattern to escape). The markers of the common [INST] template are covered too.
_ESCAPES = (
    ("&", "&amp;", r"&(?=(?:amp|lt|vert|lsqb);)"),
    ("<", "&lt;", r"<(?=/?s>|\||\z)"),
    ("|", "&vert;", r"\|(?=>)"),
    ("[", "&lsqb;", r"\[(?=/?INST\])"),
)


def escape(text: Column) -> Column:
    for _, entity, pattern in _ESCAPES:
        text = regexp_replace(text, pattern, entity)
    return text


def unescape(text: Column) -> Column:
    for character, entity, _ in reversed(_ESCAPES):
        text = replace(text, lit(entity), lit(character))
    return text


def expand_conversations(
    turns: DataFrame, *, keep_unanswered: bool = False
) -> DataFrame:
    """Expand rows of `conv_id`, `turn`, `role` and `text` into training examples.

    An example has `conv_id`, `n_turns`, the formatted `text`, and the loss mask as `loss_start` and `loss_end`:
    code point offsets into that text, end exclusive. `is_last` marks a conversation's longest example. Turns after
    the last reply are not trained on. With `keep_unanswered` they end an additional example with an empty mask, so
    that no turn is dropped.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are separate turns. Rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input returns no rows.

    Each conversation is aggregated once into a single string, which its last example needs anyway. Output size is
    quadratic in conversation length, so the examples of a long conversation are generated across many tasks.
    """
    conversations = (
        _format_turns_with_offsets(turns, keep_unanswered)
        .groupBy("conv_id")
        .agg(
            array_join(
                sort_array(collect_list(struct("end", "formatted")))["formatted"], ""
            ).alias("text"),
            sort_array(collect_list("example")).alias("examples"),
        )
        .filter(size("examples") > 0)
    )
    slice_size = greatest(
        sqrt(size("examples")).cast("int"), lit(_MIN_EXAMPLES_PER_SLICE)
    )
    slice_starts = explode(sequence(lit(1), size("examples"), slice_size))
    slice_examples = F.slice("examples", col("first"), slice_size)
    slices = conversations.withColumn("first", slice_starts).select(
        "conv_id",
        "first",
        left("text", element_at(slice_examples, -1)["end"]).alias("text"),
        slice_examples.alias("examples"),
        element_at("examples", -1)["n_turns"].alias("last_turn"),
    )
    return (
        slices.repartition("conv_id", "first")
        .select("conv_id", "text", "last_turn", inline("examples"))
        .withColumns(
            {"text": left("text", "end"), "is_last": col("n_turns") == col("last_turn")}
        )
        .select("conv_id", "n_turns", "text", "loss_start", "loss_end", "is_last")
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(ROLE_START) + 1)), rf"\Q{ROLE_END}\E", 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(
        F.filter(split(text, rf"\Q{TURN_END}\E"), lambda turn: turn != ""), parse_turn
    )


def _format_turns_with_offsets(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Return each formatted turn, its end offset in the conversation, and the example that ends with it, if any."""
    filled = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered = filled.select(
        "conv_id",
        row_number().over(turn_window).alias("n_turns"),
        lead("role").over(turn_window).isNull().alias("is_last"),
        (col("role") == TRAINED_ROLE).alias("is_reply"),
        concat(lit(ROLE_START), escape(col("role")), lit(ROLE_END)).alias("header"),
        escape(col("text")).alias("body"),
    )
    turn_length = length("header") + length("body") + len(TURN_END)
    end_offset = (
        F.sum(turn_length)
        .over(Window.partitionBy("conv_id").orderBy("n_turns"))
        .cast("int")
    )
    loss_end = col("end") - len(TURN_END)
    loss_start = loss_end - when(col("is_reply"), length("body")).otherwise(0)
    example = struct(
        "n_turns", "end", loss_start.alias("loss_start"), loss_end.alias("loss_end")
    )
    return numbered.withColumn("end", end_offset).select(
        "conv_id",
        "end",
        concat("header", "body", lit(TURN_END)).alias("formatted"),
        when(col("is_reply") | (col("is_last") & lit(keep_unanswered)), example).alias(
            "example"
        ),
    )
