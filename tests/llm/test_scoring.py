from __future__ import annotations

import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starweir.llm import queries
from starweir.llm.scoring import score_documents
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.brute_force import context_tree_score, word_scores
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text

BASELINE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def expected_baseline_rows(
    rows: list[tuple], train_texts: list[str | None]
) -> list[tuple]:
    return [
        (doc_id, *metrics)
        for (doc_id, _), metrics in zip(
            rows, word_scores([text for _, text in rows], train_texts)
        )
    ]


@pytest.mark.parametrize(("depth", "max_broadcast_keys"), [(4, 40), (2, 0)])
def test_scores_match_brute_force_regardless_of_broadcast_limit(
    spark, depth, max_broadcast_keys
):
    train_texts = [generate_text(0, 40), " Kalo\tMINE \n kalo", None, "a" * 1100]
    rows = list(
        enumerate([*train_texts, generate_text(1, 5), "", "qq \U0001f642 aaaaaa"])
    )
    scores_df = score_documents(
        make_documents_df(spark, rows),
        col("doc_id") < len(train_texts),
        depth,
        max_broadcast_keys,
    )
    actual = collect_rows(
        scores_df.select(*BASELINE_COLUMNS, "score").filter("doc_id NOT IN (0, 3)")
    )
    expected = [
        (*row, context_tree_score(rows[row[0]][1], train_texts, depth))
        for row in expected_baseline_rows(rows, train_texts)
        if row[0] not in (0, 3)
    ]
    assert_same_rows(actual, expected)


def test_scores_every_edge_case_row(odd_documents):
    scores = score_documents(odd_documents, col("doc_id") > 0).toArrow()
    train_texts = [
        text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None and doc_id > 0
    ]
    assert_same_rows(
        collect_rows(scores.select(BASELINE_COLUMNS)),
        expected_baseline_rows(EDGE_CASE_ROWS, train_texts),
    )
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_documents(
        make_documents_df(spark, [(1, "Two  words"), (2, None)]), lit(False)
    )
    assert_same_rows(
        scores_df.select("doc_id", "n_bytes", "bits_per_byte"),
        [(1, 11, 8.0), (2, 1, 8.0)],
    )


def test_empty_input_returns_no_scores(no_documents):
    assert collect_rows(score_documents(no_documents, lit(True))) == []


def test_held_out_bits_per_byte_is_lower_than_zlib_on_sample_corpus(
    spark, sample_extract, sample_rows
):
    scores = queries.language_model_scores(spark, sample_extract).toArrow()
    held_out_ids = {
        doc_id for doc_id, _ in sample_rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_texts = [text for doc_id, text in sample_rows if doc_id not in held_out_ids]
    assert_same_rows(
        collect_rows(scores.select(BASELINE_COLUMNS)),
        expected_baseline_rows(sample_rows, train_texts),
    )
    held_out_scores = scores.filter(scores["held_out"])
    assert set(held_out_scores["doc_id"].to_pylist()) == held_out_ids
    held_out_bytes = (
        " ".join(text for doc_id, text in sample_rows if doc_id in held_out_ids)
        .lower()
        .encode()
    )
    assert np.median(held_out_scores["bits_per_byte"]) < 8 * len(
        zlib.compress(held_out_bytes, 9)
    ) / len(held_out_bytes)
