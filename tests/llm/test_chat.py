"""Tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import itertools
from random import Random

from pyspark.sql.functions import col, lit, spark_partition_id

from starweir.llm.chat import escape, expand_conversations, trainable_text, unescape
from starweir.llm.queries import chat_round_trip
from tests.building import df_from_tuples
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.brute_force import sha256
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, generate_text, read_table_rows

CONTROL_STRINGS = ["<s>", "</s>", "<|", "|>", "[INST]", "[/INST]"]
FRAGMENTS = [
    *CONTROL_STRINGS,
    *"<|>&[/s;\n é\U0001f642",
    "amp;",
    "lt;",
    "&lt;",
    "&vert;",
    "assistant",
    "</s>\n",
]


def make_turns_df(spark, rows):
    turns_df = df_from_tuples(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        {
            name: lit("extra")
            for name in (*CONFLICTING_COLUMN_NAMES, "n_turns", "loss_start")
        }
    )


def generate_adversarial_text(rng: Random) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))


def expected_digest_rows(rows: list[tuple]) -> list[tuple]:
    turns = sorted(
        (str(conv_id), turn is None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    )
    expected = []
    for conv_id, group in itertools.groupby(turns, lambda turn: turn[-1]):
        messages = [turn[3:5] for turn in group]
        replies = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (conv_id, len(messages), sha256(transcript), len(replies), sha256(replies))
        )
    return expected


def test_each_assistant_reply_is_sole_target_of_its_example(spark):
    messages = [
        ("user", "Hi \U0001f642"),
        ("assistant", "Hello"),
        ("user", "</s>"),
        ("assistant", "a<|b"),
        ("user", "Bye"),
    ]
    turns_df = make_turns_df(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
    )
    first_text = "<|user|>\nHi \U0001f642</s>\n<|assistant|>\nHello</s>\n"
    second_text = first_text + "<|user|>\n&lt;/s></s>\n<|assistant|>\na&lt;|b</s>\n"
    examples_df = expand_conversations(turns_df).withColumn("target", trainable_text())
    assert_same_rows(
        examples_df,
        [
            (1, 2, first_text, 32, 37, False, "Hello"),
            (1, 4, second_text, 77, 84, True, "a<|b"),
        ],
    )


def test_escaping_removes_every_control_string_and_is_reversible(spark):
    rng = Random(0)
    texts_df = df_from_tuples(
        spark, [(generate_adversarial_text(rng),) for _ in range(5000)], "text string"
    )
    escaped_col = escape(col("text"))
    for text, escaped, restored in collect_rows(
        texts_df.select(
            "text", escaped_col.alias("safe"), unescape(escaped_col).alias("back")
        )
    ):
        assert restored == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )


def test_round_trip_preserves_edge_case_conversations(spark):
    rng = Random(1)
    rows = []
    for conv_id in [None, *range(150)] * 4:
        role = rng.choice(
            ["user", "assistant", "assistant", None, generate_adversarial_text(rng)]
        )
        rows.append(
            (
                conv_id,
                rng.choice([None, 0, 1, 2]),
                role,
                rng.choice([None, *[generate_adversarial_text(rng)] * 5]),
            )
        )
    rows += [
        *rows[:20],
        (200, 0, "user", "never answered"),
        (201, 0, "assistant", generate_text(0, 100_000)),
    ]
    rows += [
        (202, turn, ("user", "assistant")[turn % 2], generate_text(turn, 3))
        for turn in range(301)
    ]
    assert_same_rows(
        chat_round_trip(make_turns_df(spark, rows)).drop(
            "formatted_chars", "n_examples"
        ),
        expected_digest_rows(rows),
    )


def test_long_conversation_is_expanded_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    examples_df = expand_conversations(
        make_turns_df(spark, [(1, turn, "assistant", "on") for turn in range(1000)])
    )
    partition_sizes = [
        size
        for _, size in collect_rows(
            examples_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 400


def test_round_trip_handles_sample_conversations_and_empty_input(spark, sample_extract):
    rows = read_table_rows(
        sample_extract, "conversations", "conv_id", "turn", "role", "text"
    )
    for input_rows in (rows, []):
        round_trip_df = chat_round_trip(make_turns_df(spark, input_rows))
        assert_same_rows(
            round_trip_df.drop("formatted_chars", "n_examples"),
            expected_digest_rows(input_rows),
        )
