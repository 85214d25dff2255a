"""Tests for shingle overlap across a corpus and the shuffle volume needed to compute it. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from starweir.llm import corpus, jaccard_join, shingles
from starweir.llm.tasks import select_id_and_text
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.samples import make_documents_df, generate_text


def collect_plan_metric(df: DataFrame, metric_name: str) -> list[int]:
    """Execute the query and return the metric's value from every physical plan node that reports it."""

    def iter_metric_values(node) -> Iterator[int]:
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.metrics().contains(metric_name):
            yield node.metrics().apply(metric_name).value()
        for i in range(node.children().size()):
            yield from iter_metric_values(node.children().apply(i))

    df.collect()
    return list(
        iter_metric_values(df._jdf.queryExecution().executedPlan().executedPlan())
    )


@pytest.mark.parametrize("id_step", [1, 300, 70_000, 2**58])
def test_shared_shingles_are_counted_regardless_of_id_spacing(
    spark, monkeypatch, id_step
):
    monkeypatch.setattr(shingles, "BUCKET_TEXT_BYTES", 30)
    rows = [
        (
            (n - 30) * id_step,
            f"{generate_text(n % 23, n)} {generate_text(100 + n, n % 9)}",
        )
        for n in range(60)
    ]
    shingle_sets = {doc_id: brute_force.shingles(text) for doc_id, text in rows}
    doc_freq = Counter(
        shingle for shingle_set in shingle_sets.values() for shingle in shingle_set
    )
    expected = [
        (
            doc_id,
            1,
            len(shingle_set),
            sum(doc_freq[shingle] > 1 for shingle in shingle_set),
        )
        for doc_id, shingle_set in shingle_sets.items()
    ]
    profiles_df = shingles.compute_overlap_profiles(
        select_id_and_text(make_documents_df(spark, rows).repartition(3)), 5
    )
    assert_same_rows(
        profiles_df.select("doc_id", "rows", "largest", "shared"), expected
    )


def test_many_buckets_do_not_emit_a_row_per_shared_shingle(spark, monkeypatch):
    rows = [(doc_id, generate_text(doc_id // 2, 200)) for doc_id in range(2000)]
    texts_df = select_id_and_text(
        make_documents_df(spark, rows).repartition(4, "doc_id")
    )
    monkeypatch.setattr(
        shingles, "BUCKET_TEXT_BYTES", corpus.count_text_bytes(texts_df) // 200
    )
    profiles_df = shingles.compute_overlap_profiles(texts_df, 5)
    assert max(collect_plan_metric(profiles_df, "pythonNumRowsReceived")) < 4 * len(
        rows
    )
    assert (
        len(
            collect_rows(
                profiles_df.filter("shared = largest")
                .selectExpr("doc_id div 2", "anchor")
                .distinct()
            )
        )
        == 1000
    )


def test_non_candidate_texts_are_not_shuffled(spark, monkeypatch, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 10)
    shuffle_record_counts = []
    original_token_sets = jaccard_join._token_sets

    def token_sets_spy(texts, width):
        shuffle_record_counts.extend(
            collect_plan_metric(texts, "shuffleRecordsWritten")
        )
        return original_token_sets(texts, width)

    monkeypatch.setattr(jaccard_join, "_token_sets", token_sets_spy)
    join = jaccard_join.JaccardJoin(
        make_documents_df(
            spark, [(doc_id, generate_text(doc_id % 480, 30)) for doc_id in range(500)]
        )
    )
    assert_same_rows(
        join.membership(),
        [(doc_id, doc_id % 480) for doc_id in range(500) if doc_id % 480 < 20],
    )
    assert max(shuffle_record_counts) == 40
