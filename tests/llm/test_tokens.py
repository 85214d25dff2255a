"""Tests for Simple-8b token files and byte-level BPE, using the tokenizer libraries as the reference."""

from __future__ import annotations

import base64
import itertools
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from starweir.llm import queries, simple8b
from starweir.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairTokenizer,
    decode_ids,
    encode_texts,
    split_at_safe_boundaries,
)
from starweir.llm.corpus import resolve_tokenizer_path
from starweir.llm.token_files import read_token_files, write_token_files
from starweir.llm.token_ids import WordEncoder
from tests.building import df_from_tuples
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.brute_force import sha256
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text

EDGE_CASE_TEXTS = st.text(
    " \t\n\r\x0b\x1c\x85\xa0　aZé'stl12.,!<|>漢、́\U0001f642", max_size=60
)


@cache
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))


@cache
def forgetful_encoder() -> WordEncoder:
    return WordEncoder(word_tokenizer().to_str(), max_bytes=500)


def word_ids(text: str | None) -> list[int]:
    return word_tokenizer().encode(text or "", add_special_tokens=False).ids


@cache
def byte_coders() -> tuple[tiktoken.Encoding, BytePairTokenizer]:
    rank_file = Path(resolve_tokenizer_path(queries.BYTE_BPE_RANK_FILE)).read_bytes()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference_encoding, BytePairTokenizer(rank_file)


def encode_byte_ids(text: str | None) -> list[int]:
    return byte_coders()[0].encode_ordinary(text or "")


@pytest.mark.parametrize("bits", [0, 1, 2, 3, 5, 8, 10, 12, 15, 16, 21, 31, 32])
def test_simple8b_round_trips_any_range(bits):
    rng = np.random.default_rng(bits)
    for count in (0, 1, 1023, 1024, 5000):
        ids = rng.integers(0, 1 << bits, count, np.uint32) >> rng.integers(
            0, 3, count, np.uint32
        )
        packed = simple8b.pack(ids)
        for start, end in [
            (0, count),
            (count, count),
            sorted(rng.integers(0, count + 1, 2)),
        ]:
            assert np.array_equal(packed.unpack(start, end), ids[start:end])


def test_simple8b_words_match_published_layout():
    assert simple8b.pack(np.arange(15)).words.tolist() == [0x5FEDCBA987654321]
    assert simple8b.pack(np.zeros(60)).words.tolist() == [0x2FFFFFFFFFFFFFFF]


def test_outlier_ids_are_escaped_without_increasing_bit_width():
    small_ids = np.arange(100_000, dtype=np.uint32) % 13
    mixed_ids = small_ids.copy()
    mixed_ids[::500], mixed_ids[2048:2348] = 2**32 - 1, 70_000
    packed = simple8b.pack(mixed_ids)
    assert len(packed.escapes) == 500 and len(packed.words) <= len(
        simple8b.pack(small_ids).words
    )
    assert np.array_equal(packed.unpack(), mixed_ids) and np.array_equal(
        packed.unpack(2100, 9001), mixed_ids[2100:9001]
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_word_encoder_matches_full_text_encoding(texts):
    ids, offsets = forgetful_encoder().encode(pa.array(texts))
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == list(
        map(word_ids, texts)
    )


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(
            Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(
                encoding="utf-8"
            )
        )


@pytest.mark.parametrize("by_words", [False, True])
def test_token_files_round_trip_edge_case_rows_in_id_order(
    spark, odd_documents, tmp_path, configure, by_words
):
    configure(
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    output_dir = tmp_path / "with space"
    tokenizer_path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    write_token_files(
        odd_documents,
        str(output_dir),
        tokenizer_path,
        1,
        by_words=by_words,
        segment_text_bytes=500,
    )
    # Simulate a corrupt file left behind by a failed task attempt.
    (output_dir / "part-00000-failed.s8b").write_bytes(b"S8BIDS01 cut off")
    rows = collect_rows(read_token_files(spark, str(output_dir)).orderBy("start"))
    assert_same_rows(
        [(row[0], row[3]) for row in rows],
        [(doc_id, [*word_ids(text), 1]) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert [row[0] for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
    ]
    assert [row[1] for row in rows] == [
        0,
        *itertools.accumulate(len(row[3]) for row in rows[:-1]),
    ]


def test_empty_corpus_is_readable_and_cannot_be_overwritten(
    spark, no_documents, tmp_path
):
    tokenizer_path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    write_token_files(no_documents, str(tmp_path), tokenizer_path, 1)
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(no_documents, str(tmp_path), tokenizer_path, 1)


def test_packed_token_checksums_match_reference(spark, sample_extract, sample_rows):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows):
        ids = np.array([*word_ids(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_same_rows(queries.packed_token_ids(spark, sample_extract), expected)


@settings(deadline=None, max_examples=1000)
@given(EDGE_CASE_TEXTS, st.integers(1, 5))
def test_chunking_at_safe_boundaries_preserves_token_ids(text, chunk_chars):
    assert byte_coders()[1].encode(text, chunk_chars).tolist() == encode_byte_ids(text)


def test_long_texts_are_chunked_with_or_without_spaces():
    for text in (generate_text(0, 2000), "漢字かな。" * 2000):
        chunks = list(split_at_safe_boundaries(text, 100))
        assert "".join(chunks) == text and max(map(len, chunks)) < 120


def test_whitespace_run_exceeding_tiktoken_regex_limit_round_trips():
    tokenizer = byte_coders()[1]
    text = "a" + " " * 1_200_000 + "b"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_byte_bpe_round_trips_edge_case_rows(odd_documents, no_documents):
    ranks_path = resolve_tokenizer_path(queries.BYTE_BPE_RANK_FILE)
    expected = [
        (doc_id, encode_byte_ids(text), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        encode_texts(odd_documents, ranks_path, decode_again=True), expected
    )
    assert_same_rows(
        decode_ids(encode_texts(odd_documents, ranks_path, chunk_chars=50), ranks_path),
        expected,
    )
    assert collect_rows(encode_texts(no_documents, ranks_path)) == []


def test_decode_returns_raw_bytes_or_null(spark):
    partial_char_ids = encode_byte_ids("\U0001f9ff")[:1]
    ids_df = df_from_tuples(
        spark,
        list(enumerate([partial_char_ids, [], None, [None], [-1], [10**6]])),
        "n int, ids array<int>",
    )
    first, *others = (
        row[-1]
        for row in collect_rows(
            decode_ids(
                ids_df, resolve_tokenizer_path(queries.BYTE_BPE_RANK_FILE)
            ).orderBy("n")
        )
    )
    assert 0 < len(first) < 4 and "\U0001f9ff".encode().startswith(first)
    assert others == [b"", None, None, None, None]


def test_byte_bpe_digests_match_reference(spark, sample_extract, sample_rows):
    encoded_rows = [
        (doc_id, text, encode_byte_ids(text)) for doc_id, text in sample_rows
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded_rows
    ]
    assert_same_rows(queries.byte_bpe_round_trip(spark, sample_extract), expected)


def test_text_exceeding_slice_size_round_trips(spark):
    rows = [(1, "before"), (2, generate_text(0, 3000) * 130), (3, "after")]
    encoded_df = encode_texts(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(queries.BYTE_BPE_RANK_FILE),
        decode_again=True,
    )
    assert_same_rows(
        encoded_df.select("doc_id", "decoded"),
        [(doc_id, text.encode()) for doc_id, text in rows],
    )
