from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from starweir.llm import shingles
from starweir.llm.corpus import bounded_sample
from starweir.llm.tasks import (
    to_arrow_uri,
    select_id_and_text,
    apply_text_udf,
    text_slices,
)
from tests.comparing import collect_rows
from tests.llm import brute_force
from tests.llm.samples import generate_text


def test_text_slices_respect_size_limit_without_splitting_texts():
    batch = pa.record_batch({"text": ["aaa", "", "bbb", "c" * 50, "d", "e"]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in text_slices([batch, batch.slice(0, 0)], limit=6)
    ]
    assert slices == [["aaa", ""], ["bbb"], ["c" * 50], ["d", "e"]]


def test_large_slice_spans_arrow_batches_and_preserves_row_alignment(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    documents_df = spark.range(0, 100, 1, 1).selectExpr(
        "id", "rpad(string(id), 100000) AS text"
    )

    def get_id_and_slice_size(texts: pa.Array) -> pa.Array:
        return pa.array([[int(text), len(texts)] for text in texts.to_pylist()])

    rows = collect_rows(
        documents_df.select(
            "id",
            apply_text_udf(spark, get_id_and_slice_size, "array<long>", limit=4 << 20),
        )
    )
    assert rows == [
        (doc_id, [doc_id, 35 if doc_id < 70 else 30]) for doc_id in range(100)
    ]


def test_to_arrow_uri_rewrites_only_s3a_scheme():
    # These URIs are placeholders.
    assert to_arrow_uri("s3a://example/tokens") == "s3://example/tokens"
    assert all(
        to_arrow_uri(uri) == uri
        for uri in ("file:/data/s3a://x", "hdfs://example/x", "gs://example/x")
    )


def test_invalid_utf8_is_replaced_before_udf_runs(spark):
    # The text is deliberately corrupted: its second byte is not a valid UTF-8 start byte.
    documents_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(x'61ff62') AS text"
    )
    doubled_col = apply_text_udf(
        spark,
        lambda texts: pa.array([2 * text for text in texts.to_pylist()]),
        "string",
    )
    assert collect_rows(select_id_and_text(documents_df, doubled_col)) == [
        (0, "a\ufffdb", "a\ufffdba\ufffdb")
    ]


@pytest.mark.parametrize("rows", [0, 30, 100_000])
def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark, rows):
    input_dfs = (
        spark.range(0, rows, 1, num_partitions).selectExpr(
            "if(id % 3 = 0, 0, id) AS key"
        )
        for num_partitions in (1, 7)
    )
    first_sample, second_sample = (
        collect_rows(bounded_sample(df, 50, "key")) for df in input_dfs
    )
    assert first_sample == second_sample and len(first_sample) == len(
        set(first_sample)
    ) == {0: 0, 30: 21}.get(rows, 50)


@pytest.mark.parametrize("bytes_at_a_time", [1, 1 << 20])
def test_shared_shingles_are_counted_within_and_across_slices(
    monkeypatch, bytes_at_a_time
):
    monkeypatch.setattr(shingles, "_PARCEL_BYTES_AT_A_TIME", bytes_at_a_time)
    texts = [
        f"{generate_text(-1, 8 * (doc_id % 2))} {generate_text(doc_id % 37, 12)} {generate_text(100 + doc_id, doc_id % 9)}"
        for doc_id in range(60)
    ]
    slices = text_slices(
        [pa.record_batch({"doc_id": range(60), "text": texts})], limit=700
    )
    shuffle_blocks = pa.Table.from_batches(
        shingles._build_shuffle_blocks(batch_slice, width=5, buckets=3)
        for batch_slice in slices
    )
    shared_counts = Counter()
    for bucket in range(3):
        for counts_batch in shingles._count_shared_tokens(
            shuffle_blocks.filter(pc.field("bucket") == bucket).to_batches()
        ):
            for row in counts_batch.to_pylist():
                shared_counts[row["doc_id"]] += row["shared"]
    shingle_sets = list(map(brute_force.shingles, texts))
    doc_freq = Counter(
        shingle for shingle_set in shingle_sets for shingle in shingle_set
    )
    assert [shared_counts[doc_id] for doc_id in range(60)] == [
        sum(doc_freq[shingle] > 1 for shingle in shingle_set)
        for shingle_set in shingle_sets
    ]
