"""Byte-level BPE with the `tiktoken` library and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starweir.llm.arrays import list_array, lengths_to_offsets
from starweir.llm.tasks import select_id_and_text, map_slices, ship_package

# The pre-tokenization pattern that the rank files were trained with. BPE merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 16

# A SPLIT_PATTERN match always ends before whitespace that follows non-whitespace, and before punctuation that
# follows a letter or digit. The pattern has no lookbehind and uses lookahead only for whitespace, so splitting there
# does not change the tokens. Letters and punctuation are listed explicitly, so this holds in every Unicode version.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-んァ-ン一-龥])(?=[!-/:-@、。，！？])"
)


def split_at_safe_boundaries(
    text: str, chunk_chars: int = CHUNK_CHARS
) -> Iterator[str]:
    """Split a text at the first safe boundary after every `chunk_chars` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class BytePairTokenizer:
    """A tokenizer built from a rank file, where each line holds a Base64-encoded token and its rank."""

    def __init__(self, rank_file: bytes):
        lines = (line.rsplit(b" ", 1) for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._splitting = self._encoding(SPLIT_PATTERN)

    def encode(self, text: str, chunk_chars: int = CHUNK_CHARS) -> np.ndarray:
        parts = []
        for chunk in split_at_safe_boundaries(text, chunk_chars):
            if len(chunk) <= 2 * chunk_chars:
                parts.append(self._splitting.encode_to_numpy(chunk))
            else:
                # tiktoken's regex engine overflows its stack on a run of about a million characters.
                parts.extend(
                    map(
                        self._unsplit.encode_to_numpy,
                        regex.findall(SPLIT_PATTERN, chunk),
                    )
                )
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes, which may be invalid UTF-8 if the ids cover only part of a text."""
        starts = range(0, len(ids), CHUNK_CHARS)
        return b"".join(
            self._splitting.decode_bytes(ids[start : start + CHUNK_CHARS].tolist())
            for start in starts
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


@lru_cache(maxsize=1)
def _get_cached_tokenizer(rank_file: bytes) -> BytePairTokenizer:
    return BytePairTokenizer(rank_file)


def encode_texts(
    documents: DataFrame,
    rank_path: str,
    *,
    decode_again: bool = False,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Return `doc_id` and the token `ids` of the full text for each input row, without special tokens.

    `decode_again` adds `decoded`, the ids decoded back to bytes, without a second round trip to Python.
    A null or empty text has no ids. Long texts are encoded in chunks, which does not affect the ids. Duplicate
    rows and null ids pass through, other columns are ignored, and empty input returns no rows. No shuffle is needed.
    """
    rank_file = _broadcast_file(documents, rank_path)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer = _get_cached_tokenizer(rank_file.value)
        rows = [
            tokenizer.encode(text, chunk_chars) for text in batch["text"].to_pylist()
        ]
        ids = list_array(
            lengths_to_offsets([len(row) for row in rows]),
            np.concatenate(rows).astype(np.int32),
        )
        decoded = (
            {"decoded": pa.array(map(tokenizer.decode, rows), pa.binary())}
            if decode_again
            else {}
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if decode_again else ""
    )
    return map_slices(select_id_and_text(documents), encode_batch, schema)


def decode_ids(df: DataFrame, rank_path: str) -> DataFrame:
    """Add or replace `decoded`, the raw bytes of `ids`. It is null if `ids` is null or has a null or unknown id."""
    ship_package(df.sparkSession)
    rank_file = _broadcast_file(df, rank_path)

    def decode_row(ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid or ids.values.null_count:
            return None
        try:
            return _get_cached_tokenizer(rank_file.value).decode(ids.values.to_numpy())
        except (KeyError, OverflowError):
            return None

    decode_udf = arrow_udf(
        lambda ids: pa.array(map(decode_row, ids), pa.binary()), "binary"
    )
    return df.withColumn("decoded", decode_udf("ids"))


def _broadcast_file(df: DataFrame, path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(path).read_bytes())
