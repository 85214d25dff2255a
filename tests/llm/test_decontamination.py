from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starweir.llm import queries, queries_sql
from starweir.llm.decontamination import Decontaminator, BenchmarkWindows, match_shard
from starweir.llm.fm_index import FMIndex, build_suffix_array
from tests.building import df_from_tuples
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.brute_force import contamination
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text

SYMBOL_SEQUENCES = st.lists(st.integers(1, 3) | st.just(70_000), max_size=200)
SMALL_VOCABULARY_TEXTS = st.lists(st.sampled_from("aaabbc"), max_size=40).map(" ".join)
# These benchmark items are synthetic.
QUESTION = "Which of the nine lighthouses on Ölmoor was built first, and by whom?"
BENCHMARK = [
    (9, QUESTION),
    (10, QUESTION),
    (10, "ONE!"),
    (None, "a a a"),
    (1, None),
    (2, "?!"),
    (3, generate_text(2, 25)),
]


def make_decontaminator(spark, items=BENCHMARK, **options) -> Decontaminator:
    return Decontaminator(
        df_from_tuples(spark, items, "item_id long, text string"), **options
    )


def build_windows(items: list[tuple], window_words: int = 10) -> BenchmarkWindows:
    batch = pa.record_batch(
        {
            "item_id": [str(item_id) for item_id, _ in items],
            "text": [text for _, text in items],
        }
    )
    return BenchmarkWindows.of(batch, window_words)


@settings(deadline=None)
@given(SYMBOL_SEQUENCES, st.integers(1, 4))
def test_suffix_array_matches_naive_sort(symbols, repeats):
    text = [*symbols * repeats, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(
    SYMBOL_SEQUENCES,
    st.lists(st.sampled_from([1, 2, 3, -1]), min_size=1, max_size=3),
    st.integers(1, 9),
)
def test_fm_index_locates_every_occurrence(symbols, pattern, sample_interval):
    text = [*symbols, 3]
    index = FMIndex(np.array(text), sample_interval)
    (first_row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


def test_sample_corpus_matches_sql(spark, sample_extract):
    report_df = queries.benchmark_contamination(spark, sample_extract)
    assert_matches_sql(report_df, sample_extract, queries_sql.BENCHMARK_CONTAMINATION)


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 1}, {"shard_bytes": 300, "max_broadcast_bytes": 0}]
)
def test_report_handles_edge_cases_regardless_of_shard_size_or_broadcast(
    spark, options
):
    words = QUESTION.split()
    split_question_rows = [(51, " ".join(words[:9])), (52, " ".join(words[9:]))]
    rows = [
        *EDGE_CASE_ROWS,
        (50, f"\U0001f642 é: {QUESTION.replace(' ', ' -- ')} Café, one"),
        *split_question_rows,
    ]
    report_df = make_decontaminator(spark, **options).report(
        make_documents_df(spark, rows, clashing=True)
    )
    assert_same_rows(
        report_df, [(doc_id, *contamination(text, BENCHMARK)) for doc_id, text in rows]
    )


def test_overlapping_windows_match_brute_force_on_small_vocabulary(spark):
    rng = Random(0)
    rows, items = (
        [
            (row_id, " ".join(rng.choices("abc", k=rng.randrange(*length_range))))
            for row_id in range(count)
        ]
        for count, length_range in ((150, (0, 60)), (12, (4, 12)))
    )
    report_df = make_decontaminator(spark, items, window_words=6).report(
        make_documents_df(spark, rows)
    )
    assert_same_rows(
        report_df, [(doc_id, *contamination(text, items, 6)) for doc_id, text in rows]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(SMALL_VOCABULARY_TEXTS, min_size=1, max_size=4),
    st.lists(SMALL_VOCABULARY_TEXTS, min_size=1, max_size=3),
    st.integers(1, 10),
)
def test_grouped_windows_match_brute_force_for_any_window_size(
    texts, item_texts, window_words
):
    items = list(enumerate(item_texts))
    actual = match_shard(
        pa.array(texts), [build_windows(items, window_words)]
    ).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        contamination(text, items, window_words) for text in texts
    ]


@pytest.mark.parametrize("start", range(16))
def test_single_window_matches_at_any_offset_in_its_group(start):
    words = [f"w{i}" for i in range(25)]
    text = " ".join(["before", *words[start : start + 10], "after"])
    assert match_shard(pa.array([text]), [build_windows([(1, " ".join(words))])]).field(
        "n_hit"
    ).to_pylist() == [10]


def test_uncontaminated_shard_is_searched_once_per_window_group(monkeypatch):
    pattern_counts = []
    original_search = FMIndex.search

    def search_spy(index, symbols, starts, lengths):
        pattern_counts.append(len(starts))
        return original_search(index, symbols, starts, lengths)

    monkeypatch.setattr(FMIndex, "search", search_spy)
    match_shard(
        pa.array([generate_text(1, 500)]), [build_windows([(1, generate_text(2, 609))])]
    )
    assert sum(pattern_counts) == 100


def test_removes_contaminated_passages_or_documents(spark):
    rows = [
        (1, f"Über: {QUESTION} Nobody knows. {QUESTION}"),
        (2, "A clean text."),
        (None, None),
    ]
    documents_df = make_documents_df(spark, rows, clashing=True)
    decontaminator = make_decontaminator(spark)
    redacted_df = decontaminator.cut_passages(documents_df)
    filtered_df = decontaminator.drop_documents(documents_df)
    assert redacted_df.dtypes == filtered_df.dtypes == documents_df.dtypes
    expected = [
        (1, "Über: [removed]? Nobody knows. [removed]?", 41),
        (2, "A clean text.", 13),
        (None, None, None),
    ]
    assert_same_rows(redacted_df.select("doc_id", "text", "n_chars"), expected)
    assert_same_rows(filtered_df.select("doc_id", "text"), rows[1:])


def test_handles_empty_corpus_and_empty_benchmark(spark, odd_documents, no_documents):
    assert collect_rows(make_decontaminator(spark).report(no_documents)) == []
    assert make_decontaminator(spark, []).drop_documents(odd_documents).count() == len(
        EDGE_CASE_ROWS
    )
