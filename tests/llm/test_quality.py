"""Tests for the calibrated quality rules and Bradley-Terry classifier. Low-quality texts are deliberately corrupted."""

from __future__ import annotations

import math
import zlib
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starweir.llm import corpus, queries
from starweir.llm.quality_ranking import (
    fit_bradley_terry,
    select_quantile_threshold,
    rank_documents,
)
from starweir.llm.quality_rules import (
    RiskPolicy,
    Rule,
    binomial_cdf,
    calibrate,
    drop_rejected,
    evaluate_documents,
    measure_documents,
)
from tests.building import df_from_tuples
from tests.comparing import assert_same_rows, physical_plan, collect_rows
from tests.llm.brute_force import text_counts
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    generate_text,
    read_table_rows,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "é\r\n", "\n", "# "], k=n))
        for n in range(120)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(repetitive_texts, start=100)]
    metrics_df = measure_documents(make_documents_df(spark, rows, clashing=True))
    assert_same_rows(
        metrics_df.select(*COUNT_COLUMNS),
        [(doc_id, *text_counts(text)) for doc_id, text in rows],
    )


def test_metrics_are_computed_once_without_python_udfs_or_shuffle(
    spark, sample_extract
):
    plan = physical_plan(
        measure_documents(spark.read.parquet(f"{sample_extract}/documents.parquet"))
    )
    assert (
        not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
        and plan.count("split(") == 1
    )


def test_rules_reject_low_quality_sample_texts_with_few_false_rejections(
    spark, sample_extract, sample_rows
):
    results = queries.quality_verdicts(spark, sample_extract).toArrow()
    assert_same_rows(
        collect_rows(results.select(COUNT_COLUMNS)),
        [(doc_id, *text_counts(text)) for doc_id, text in sample_rows],
    )
    label_by_id = dict(read_table_rows(sample_extract, "labels", "doc_id", "quality"))
    rows = collect_rows(results.select(["doc_id", "base_failed", "kept"]))
    assert not any(base_failed and is_kept for _, base_failed, is_kept in rows)
    rejected_labels = [
        label_by_id.get(doc_id)
        for doc_id, base_failed, is_kept in rows
        if not base_failed and not is_kept
    ]
    assert rejected_labels.count(0) > 10 and rejected_labels.count(1) <= 0.01 * sum(
        label_by_id.values()
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [
        (0, 0),
        (0, 1),
        (1, 1),
        (0, 100),
        (3, 100),
        (99, 100),
        (4097, 16_500),
        (4096, 17_000),
    ]
    actual_df = df_from_tuples(spark, cases, "k long, n long").withColumn(
        "p", binomial_cdf(col("k"), col("n"), 0.25)
    )
    for successes, trials, probability in collect_rows(actual_df):
        term, total = 3**trials, 0
        for count in range(successes + 1):
            total = total + term
            term = term * (trials - count) // (3 * (count + 1))
        assert probability == pytest.approx(
            float(Fraction(total, 4**trials)), rel=1e-8, abs=0
        )


def test_rules_are_calibrated_per_stratum(spark):
    transforms = {
        "plain": lambda text: text,
        "marked": lambda text: text.replace(" ", "## "),
        "shouted": str.upper,
    }
    # Symbols are normal in the "code" stratum, and "rare" has too few labels to statistically validate any rule.
    good_style = {None: "plain", "code": "marked", "rare": "plain"}
    good_count = {None: 150, "code": 150, "rare": 20}
    cases = [
        (lang, style)
        for lang in good_style
        for style in [*transforms, *[good_style[lang]] * good_count[lang]]
    ]
    rows = [
        (doc_id, transforms[style](generate_text(doc_id, 60)), lang)
        for doc_id, (lang, style) in enumerate(cases)
    ]
    labels = [
        (doc_id, int(style in ("plain", good_style[lang])))
        for doc_id, (lang, style) in enumerate(cases)
    ]
    evaluated_df = evaluate_documents(
        make_documents_df(spark, rows),
        make_labels_df(spark, [*labels, (0, None), (None, 1)]),
    )
    rejected = [
        (*cases[doc_id], violations[0])
        for doc_id, violations in collect_rows(
            evaluated_df.filter("NOT kept")["doc_id", "broken_rules"]
        )
    ]
    expected = [
        (None, "marked", "symbols"),
        (None, "shouted", "capitals"),
        ("code", "shouted", "capitals"),
    ]
    assert_same_rows(rejected, expected)


def test_false_rejection_limit_holds_in_all_strata_at_the_cost_of_recall(spark):
    # The metric is uniform on [0, 1] for good texts and on [0.5, 1] for the more numerous bad ones,
    # so a cutoff c has a false rejection rate of 1 - c.
    policy = RiskPolicy(
        max_false_rejection=0.2,
        error_chance=0.05,
        rules=[Rule("noise", "count", "per", 1.0, 0.5)],
    )
    labels_df = spark.range(0, 60_000, 1, 2).selectExpr(
        "id AS doc_id", "int(id % 3 = 0) AS quality", "rand(1) AS draw"
    )
    metrics_df = labels_df.selectExpr(
        *(
            "doc_id",
            "doc_id div 1000 AS stratum",
            "doc_id AS text_hash",
            "false AS base_failed",
        ),
        *("if(quality = 1, draw, 0.5 + draw / 2) AS count", "1 AS per"),
    )
    calibration_rows = collect_rows(
        calibrate(metrics_df, labels_df, policy).selectExpr(
            "1 - cutoffs['noise']", "p_value"
        )
    )
    assert len(calibration_rows) == 60
    assert all(
        0.05 < risk <= 0.2 and p_value <= 0.05 / 60
        for risk, p_value in calibration_rows
    )


def test_drop_rejected_filters_by_text_when_ids_are_duplicated(spark):
    rows = [*EDGE_CASE_ROWS, (40, "too short")]
    documents_df = make_documents_df(spark, rows, clashing=True)
    filtered_df = drop_rejected(documents_df, make_labels_df(spark, []))
    assert filtered_df.dtypes == documents_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row for row in rows if not text_counts(row[1])[-1]],
    )


def test_drop_rejected_avoids_shuffle_above_broadcast_limit(
    spark, sample_extract, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 10)
    documents_df, labels_df = (
        corpus.read_table(spark, sample_extract, name)
        for name in ("documents", "labels")
    )
    filtered_df = drop_rejected(documents_df, labels_df)
    plan = physical_plan(filtered_df)
    assert (
        not any(
            operator in plan for operator in ("hashpartitioning", "Python", "Arrow")
        )
        and plan.count("split(") == 1
    )
    assert_same_rows(
        filtered_df.select("doc_id"),
        collect_rows(
            evaluate_documents(documents_df, labels_df).filter("kept").select("doc_id")
        ),
    )


def test_bradley_terry_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences), ridge=1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


@pytest.mark.parametrize(
    ("drop_share", "dropped"), [(0, 0), (0.1, 1), (0.35, 1), (0.4, 4), (0.75, 7)]
)
def test_threshold_is_exact_quantile_and_retains_ties(spark, drop_share, dropped):
    values = [-3.0, 0.0, 0.0, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    strengths_df = df_from_tuples(
        spark, list(enumerate(values)), "doc_id long, strength double"
    )
    threshold = select_quantile_threshold(
        strengths_df, df_from_tuples(spark, [], "doc_id long, good boolean"), drop_share
    )
    assert sum(value < threshold for value in values) == dropped


def test_held_out_accuracy_on_sample_corpus(spark, sample_extract, sample_rows):
    label_by_id = dict(read_table_rows(sample_extract, "labels", "doc_id", "quality"))
    rows = collect_rows(queries.quality_scores(spark, sample_extract))
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id, _ in sample_rows],
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted, _ in rows
    )
    for label in (0, 1):
        predictions = [
            row[3] for row in rows if row[1] and label_by_id.get(row[0]) == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)


def test_classifier_learns_from_lexical_features(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} {'Harbour' if doc_id % 5 else 'Jackpot'}, it says",
        )
        for doc_id in range(400)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)]
    )
    ranked_df = rank_documents(make_documents_df(spark, rows), labels_df, max_pairs=200)
    assert_same_rows(
        ranked_df.filter("score < 0.5").select("doc_id"),
        [(doc_id,) for doc_id in range(0, 400, 5)],
    )


def test_edge_case_scores_depend_only_on_text(spark, odd_documents):
    labels_df = make_labels_df(
        spark,
        [(15, 1), (15, 1), (40, 1), (11, 0), (17, 0), (3, None), (None, 0), (404, 0)],
    )
    ranked_rows = collect_rows(rank_documents(odd_documents, labels_df))
    assert_same_rows(
        [row[:1] for row in ranked_rows], [row[:1] for row in EDGE_CASE_ROWS]
    )
    score_by_id = {doc_id: score for doc_id, _, score in ranked_rows}
    assert (
        score_by_id[5] == score_by_id[3]
        and score_by_id[15] == score_by_id[16] > 0.5 > score_by_id[11]
    )
    assert all(math.isfinite(row[2]) for row in ranked_rows)


def test_handles_single_class_labels_and_empty_input(
    spark, odd_documents, no_documents
):
    labels_df = make_labels_df(spark, [(15, 1)])
    assert collect_rows(
        rank_documents(odd_documents, labels_df).select("score").distinct()
    ) == [(0.5,)]
    assert (
        collect_rows(rank_documents(no_documents, labels_df))
        == collect_rows(evaluate_documents(no_documents, labels_df))
        == []
    )
