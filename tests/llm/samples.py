"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import df_from_tuples

SYLLABLES = "ka lo mi ne ru sa ti vo ché zü".split()
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "ids spans score size shard slot kept stratum text_hash found component copy row place task shift split "
    "changed_text anchor training features good n_words end first key"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "ONE",
    "a a a a a a a a a a a a",
    "Tabs\tand\r\nlines\n\nlines\nlines \n\x1c\x85\xa0 odd spaces\x00too ",
    "É é İ ſ K \U0001f642 é ́ 漢字、かな。 it's we'll 1234 #*$%&|<>",
    "<|endoftext|> and <|ENDOFTEXT|>",
    generate_text(1, 80),
    generate_text(1, 80),
    "x" * 5_000,
    generate_text(2, 30_000),
]
# Unordered and min/max IDs, followed by a duplicate row, a duplicate ID with different text, and null IDs.
EDGE_CASE_ROWS = [
    *zip([5, 3, -(2**63), 2**63 - 1, *range(10, 30)], EDGE_CASE_TEXTS),
    (40, generate_text(3, 60)),
    (40, generate_text(3, 60)),
    (40, generate_text(4, 70)),
    (None, generate_text(5, 60)),
    (None, None),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *, clashing: bool = False
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    data = [
        (key, text, *(lang or [None]), None, None if text is None else len(text))
        for key, text, *lang in rows
    ]
    df = df_from_tuples(
        spark,
        data,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return (
        df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
        if clashing
        else df
    )


def make_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return df_from_tuples(spark, rows, "doc_id long, quality int")


def read_table_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
