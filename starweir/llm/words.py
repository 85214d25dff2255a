"""Split a batch of texts into words using only vectorized operations."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from starweir.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    mix64,
)

NOT_SPACE = rb"[^\x20\x09-\x0D]"


@cache
def byte_class(pattern: bytes) -> np.ndarray:
    """Build a 256-entry lookup table marking the byte values that match a character class."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


def matches_char_class(data: np.ndarray, pattern: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that match a character class."""
    return np.frombuffer(data.tobytes().translate(byte_class(pattern).tobytes()), bool)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, flattened in text order.

    Word `i` is `vocabulary[codes[i]]`, stored at `data[starts[i]:ends[i]]`. In `data`, text `t` begins at
    `text_starts[t]` and is followed by a newline. Its word indices run from `offsets[t]` to `offsets[t + 1]`.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, char_class: bytes = NOT_SPACE) -> Words:
        """Split texts into maximal runs of bytes matching `char_class`. Codes are deterministic for a given input."""
        data, text_offsets = get_bytes_and_offsets(texts)
        data = np.insert(data, text_offsets[1:], ord("\n"))
        text_starts = text_offsets + np.arange(len(text_offsets))
        boundaries = np.flatnonzero(
            np.diff(matches_char_class(data, char_class), prepend=False)
        )
        words_and_gaps = binary_array(np.append(boundaries, len(data)), data)
        encoded = words_and_gaps.take(
            np.arange(0, len(boundaries), 2)
        ).dictionary_encode()
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        offsets = np.searchsorted(starts, text_starts)
        return cls(
            data,
            text_starts,
            starts,
            ends,
            offsets,
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_row_indices(self.offsets)

    def code_point_spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word span within its text, in code points."""
        if not len(first_words):
            return first_words, last_words
        continuation_positions = np.flatnonzero((self.data & 0xC0) == 0x80)
        offsets = np.stack(
            [
                self.text_starts[self.owners[first_words]],
                self.starts[first_words],
                self.ends[last_words],
            ]
        )
        text_start, start, end = offsets - np.searchsorted(
            continuation_positions, offsets
        )
        return start - text_start, end - text_start


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a machine-independent 64-bit hash of each string by summing the hashes of its (position, byte) pairs."""
    data, offsets = get_bytes_and_offsets(strings)
    positions = concat_ranges(np.ones(len(strings), np.int64), np.diff(offsets))
    return mix64(
        row_sums(mix64(((positions << 8) | data).view(np.uint64)), offsets, np.uint64)
    )
