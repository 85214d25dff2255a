"""Encode batches of texts as token ids, using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

from functools import lru_cache
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starweir.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    find_indices,
)
from starweir.llm.words import Words, matches_char_class

MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_TRAILING_PUNCTUATION = ".,;:!?"
_SPACING_PROBE = " One, two  three's:\n\t4 5. élan?! "


class TextEncoder:
    """Encodes each text in full. Works with any tokenizer."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        ids_per_text = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        ids = pa.array(ids_per_text, pa.list_(pa.uint32()))
        return ids.values.to_numpy(), ids.offsets.to_numpy()


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and caches its token ids.

    The ids match `TextEncoder` if the tokenizer splits on whitespace, discards it, and separates letters from
    punctuation. When the cache exceeds `max_bytes`, the newer half is evicted, since frequent words appear early.
    """

    def __init__(self, definition: str, max_bytes: int = MAX_CACHE_BYTES):
        super().__init__(definition)
        self.max_bytes = max_bytes
        self.folds_case = _can_lowercase_initials(self.tokenizer)
        self.words = pa.array([], pa.large_binary())
        self.word_ids = pa.array([], pa.list_(pa.uint32()))
        probe = pa.array([_SPACING_PROBE])
        if not np.array_equal(self.encode(probe)[0], super().encode(probe)[0]):
            raise ValueError(
                "This tokenizer joins words with white space or punctuation, so it cannot go by words."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        while self.words.nbytes + self.word_ids.nbytes > self.max_bytes and len(
            self.words
        ):
            self.words, self.word_ids = (
                entries[: len(entries) // 2] for entries in (self.words, self.word_ids)
            )
        words = Words.of(texts)
        vocabulary = (
            _lowercase_initials(words.vocabulary)
            if self.folds_case
            else words.vocabulary
        )
        pieces = _split_trailing_punctuation(vocabulary).dictionary_encode()
        cache_indices = find_indices(self.words, pieces.dictionary)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        self._remember(pieces.dictionary.take(cache_misses))
        piece_ids = self.word_ids.take(cache_indices).take(pieces.indices)
        ids = list_array(piece_ids.offsets.to_numpy()[::2], piece_ids.values).take(
            words.codes
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets]

    def _remember(self, words: pa.Array) -> None:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            strings[start : start + _WORDS_PER_CALL]
            for start in range(0, len(strings), _WORDS_PER_CALL)
        )
        self.word_ids = pa.concat_arrays(
            [self.word_ids, *map(self._encode_words, batches)]
        )
        self.words = pa.concat_arrays([self.words, words])

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoded = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return list_array(lengths_to_offsets(lengths), np.array(encoded.ids, np.uint32))


def _can_lowercase_initials(tokenizer: Tokenizer) -> bool:
    """Check if initials are safe to lowercase. Added tokens are case-sensitive, so none may start with a letter."""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_uncased = (
        tokenizer.normalizer
        and tokenizer.normalizer.normalize_str(ascii_uppercase)
        == ascii_uppercase.lower()
    )
    return bool(is_uncased) and not any(
        content[:1].isalpha() for content in added_tokens
    )


def _lowercase_initials(words: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(words)
    data, word_starts = data.copy(), offsets[:-1]
    data[word_starts[matches_char_class(data[word_starts], rb"[A-Z]")]] += ord(
        "a"
    ) - ord("A")
    return binary_array(offsets, data)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into a stem and a suffix: its trailing punctuation if that follows a letter, else empty."""
    data, offsets = get_bytes_and_offsets(words)
    stems = pc.ascii_rtrim(words.cast(pa.large_string()), _TRAILING_PUNCTUATION)
    stem_ends = offsets[:-1] + np.maximum(pc.binary_length(stems).to_numpy(), 1)
    piece_offsets = np.repeat(offsets, 2)[1:]
    piece_offsets[1::2] = np.where(
        matches_char_class(data[stem_ends - 1], rb"[A-Za-z]"), stem_ends, offsets[1:]
    )
    return binary_array(piece_offsets, data)


@lru_cache(maxsize=1)
def shared_encoder(definition: str, by_words: bool) -> TextEncoder:
    """Return one encoder per worker process, so that its cache is reused across tasks."""
    return WordEncoder(definition) if by_words else TextEncoder(definition)
