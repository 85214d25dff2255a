"""Language-agnostic numeric text features, computed one slice of texts at a time."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starweir.llm.arrays import row_sums, mix64, run_start_mask
from starweir.llm.key_sums import EncodedKeys
from starweir.llm.words import Words, matches_char_class, string_hashes

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = (
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.,;:]",
    rb"[!?]",
    rb"[#*$%&@^~]",
    rb"[|<>{}\[\]=_\\/]",
    rb"\n",
)
_NGRAM_SIZES = (1, 2, 3, 8)
# A row index and a value of this many bits are packed into one integer sort key.
_VALUE_BITS = 41


def text_features(texts: pa.Array, terms: Sequence[str] = ()) -> np.ndarray:
    """Return one feature row per text: length, word shape, byte class fractions, repetition and presence of `terms`."""
    words = Words.of(texts)
    lengths = words.ends - words.starts
    repeats_previous = ~run_start_mask(words.codes, words.owners)
    per_word = 1 / np.maximum(words.counts, 1)
    per_byte = 1 / np.diff(words.text_starts)
    columns = [
        np.log1p(words.counts),
        np.log1p(row_sums(lengths, words.offsets) * per_word),
        *(
            row_sums(mask, words.offsets) * per_word
            for mask in (lengths <= 3, lengths > 20, repeats_previous)
        ),
        *(
            row_sums(matches_char_class(words.data, pattern), words.text_starts)
            * per_byte
            for pattern in _BYTE_CLASSES
        ),
    ]
    ngram_hashes = word_hashes = string_hashes(words.vocabulary)[words.codes]
    for ngram_size in range(1, max(_NGRAM_SIZES) + 1):
        if ngram_size in _NGRAM_SIZES:
            columns.append(
                _count_repeated_ngrams(ngram_hashes, words, ngram_size) * per_word
            )
        ngram_hashes = mix64(ngram_hashes[:-1]) + word_hashes[ngram_size:]
    return np.column_stack([*columns, _term_presence(terms, words)])


def distinct_terms(texts: pa.Array) -> EncodedKeys:
    """Return each text's distinct terms. A term is an ASCII-lowercased word stripped of surrounding punctuation."""
    words = Words.of(texts)
    terms = _normalize_terms(words).dictionary_encode()
    keys = np.sort(
        (words.owners << _VALUE_BITS) | terms.indices.to_numpy()[words.codes]
    )
    row_indices, codes = np.divmod(keys[run_start_mask(keys)], 1 << _VALUE_BITS)
    return EncodedKeys(
        terms.dictionary, codes, np.searchsorted(row_indices, np.arange(len(texts) + 1))
    )


def _normalize_terms(words: Words) -> pa.Array:
    return pc.ascii_trim(
        pc.ascii_lower(words.vocabulary.cast(pa.string())), string.punctuation
    )


def _term_presence(terms: Sequence[str], words: Words) -> np.ndarray:
    term_indices = (
        pc.index_in(_normalize_terms(words), value_set=pa.array(terms, pa.string()))
        .fill_null(len(terms))
        .to_numpy()
    )
    present = np.zeros((len(words.counts), len(terms) + 1), bool)
    present[words.owners, term_indices[words.codes]] = True
    return present[:, :-1]


def _count_repeated_ngrams(
    ngram_hashes: np.ndarray, words: Words, ngram_size: int
) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier n-gram in the same text."""
    row_indices = words.owners[: len(ngram_hashes)]
    keys = (row_indices << _VALUE_BITS) | (ngram_hashes >> (64 - _VALUE_BITS)).view(
        np.int64
    )
    keys = np.sort(keys[row_indices == words.owners[ngram_size - 1 :]])
    return np.bincount(
        keys[~run_start_mask(keys)] >> _VALUE_BITS, minlength=len(words.counts)
    )
