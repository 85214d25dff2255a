"""Tests for the corpus pipeline. The benchmark item and credential are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from starweir.llm.byte_bpe import decode_ids
from starweir.llm.corpus import resolve_tokenizer_path
from starweir.llm.queries import BYTE_BPE_RANK_FILE
from tests.building import df_from_tuples
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    generate_text,
)

CLEAN_DOCUMENTS = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(100, 250)]
QUESTION = generate_text(999, 14)
BAD_DOCUMENTS = [
    (300, None),
    (301, "far too short"),
    (302, generate_text(302, 80).replace(" ", "### ")),
    (303, CLEAN_DOCUMENTS[0][1]),
    (304, CLEAN_DOCUMENTS[1][1] + " and a little more"),
    (305, f"{generate_text(305, 60)} {QUESTION}"),
    (306, f"{generate_text(306, 60)} token = 'abc123def456'"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_documents_df(spark, CLEAN_DOCUMENTS + BAD_DOCUMENTS),
        "labels": make_labels_df(
            spark, [(302, 0), *((doc_id, 1) for doc_id, _ in CLEAN_DOCUMENTS)]
        ),
        "benchmark": df_from_tuples(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_pipeline_applies_every_stage_and_resumes_after_failure(
    spark, folder, tmp_path, monkeypatch
):
    def fail_stage(*_):
        raise OSError("power cut")

    stages = corpus_pipeline.STAGES
    output_dir = str(tmp_path)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], fail_stage)]
    )
    with pytest.raises(OSError, match="power cut"):
        corpus_pipeline.run(spark, folder, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, fail_stage) for name, _ in stages[:3]), *stages[3:]],
    )
    result_df = corpus_pipeline.run(spark, folder, output_dir)

    stage_dfs = [spark.read.parquet(f"{output_dir}/{name}") for name, _ in stages[:4]]
    assert all(df.dtypes == make_documents_df(spark, []).dtypes for df in stage_dfs)
    remaining_bad_ids = [
        sorted(
            doc_id
            for (doc_id,) in collect_rows(df.filter("doc_id >= 300").select("doc_id"))
        )
        for df in stage_dfs
    ]
    assert remaining_bad_ids == [[303, 304, 305, 306], [305, 306], [306], [306]]
    decoded_df = decode_ids(
        result_df, resolve_tokenizer_path(BYTE_BPE_RANK_FILE)
    ).selectExpr("doc_id", "string(decoded)")
    assert_same_rows(
        decoded_df,
        [*CLEAN_DOCUMENTS, (306, f"{generate_text(306, 60)} token = '[REDACTED]'")],
    )


@pytest.mark.parametrize(
    ("name", "rows_kept"),
    [
        ("quality_rules", 7),
        ("near_duplicates", 14),
        ("decontamination", 18),
        ("secret_scan", 18),
        ("byte_bpe", 18),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(
    spark, folder, odd_documents, no_documents, name, rows_kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, odd_documents, folder)
    assert len(collect_rows(result_df)) == rows_kept <= len(EDGE_CASE_ROWS)
    assert name == "byte_bpe" or result_df.dtypes == odd_documents.dtypes
    assert collect_rows(stage(spark, no_documents, folder)) == []
