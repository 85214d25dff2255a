"""A conditional random field (CRF) that detects secrets by BIO tagging (begin, inside, outside) of tokens.

A token is a run of letters, digits and ``+/_-``. Its features cover its shape, the surrounding punctuation, the
neighbouring words and the file type. No feature contains a token's text, so a model can be shared without leaking
secrets from its training data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starweir.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    row_sums,
    run_start_mask,
)
from starweir.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf
from starweir.llm.words import Words, byte_class

TOKEN_BYTES = rb"[A-Za-z0-9+/_\x80-\xff-]"

_TOKEN_CLASSES = (
    rb"[a-z]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[+/_-]",
    rb"[\x80-\xff]",
    rb"[G-Zg-z]",
)
_GAP_CLASSES = (rb"\s", rb"[:=]", rb"[\"'`]", rb"\.", rb"@")
_LENGTH_BUCKET_BOUNDS = (3, 6, 8, 12, 16, 20, 28, 36, 37)
# Context keywords: strong secret indicators, weak indicators, and names of common false positives.
_CUE_PATTERNS = (
    r"(?i)(passw(or)?d|passphrase|pwd|secret|token|api_?key|[_-]key|credentials?)$",
    r"(?i)^-*(bearer|basic|auth|authorization|key|pass|login)$",
    r"(?i)^(commit|sha\d*|md5|checksum|digest|etag|uuid|version|order|build|(\w+[_-])?id)$",
)

_MIXES = 1 << len(_TOKEN_CLASSES)
_GAPS = 1 << len(_GAP_CLASSES)
_LENGTHS = len(_LENGTH_BUCKET_BOUNDS) + 1
_CUE_KINDS = len(_CUE_PATTERNS) + 1
_JUMBLES = 4
# Each template maps the token properties it combines to their cardinalities.
_FEATURE_TEMPLATES = (
    {"mix": _MIXES},
    {"mix": _MIXES, "length": _LENGTHS},
    {"jumble": _JUMBLES, "length": _LENGTHS},
    {"gap_before": _GAPS, "gap_after": _GAPS},
    {"cue": _CUE_KINDS},
    {"cue_before": _CUE_KINDS, "gap_before": _GAPS},
    {"cue_before": _CUE_KINDS, "cue_two_before": _CUE_KINDS, "jumble": _JUMBLES},
    {"jumble_before": _JUMBLES, "gap_before": _GAPS},
    {"jumble_after": _JUMBLES, "gap_after": _GAPS},
    {"is_settings_file": 2, "is_numbers_file": 2, "jumble": _JUMBLES},
)
_FEATURE_OFFSETS = lengths_to_offsets(
    [math.prod(template.values()) for template in _FEATURE_TEMPLATES]
).tolist()
_FILE_TYPE_FRACTION = 0.25
_MAX_TRAINING_CHAIN = 64


class TrainingExample(NamedTuple):
    """A text labelled with the (start, end) code point offsets of its secrets."""

    text: str
    spans: Sequence[tuple[int, int]]


@dataclass(frozen=True)
class SecretTagger:
    """A fitted CRF secret tagger with about two thousand features."""

    model: LinearChainCRF

    @classmethod
    def fit(cls, examples: Sequence[TrainingExample]) -> SecretTagger:
        words = Words.of(
            pa.array([example.text for example in examples], pa.string()), TOKEN_BYTES
        )
        token_indices = np.arange(len(words.codes))
        starts, ends = words.code_point_spans(token_indices, token_indices)
        tags = np.full(len(token_indices), OUTSIDE)
        for example, first, last in zip(examples, words.offsets, words.offsets[1:]):
            for start, end in example.spans:
                span_indices = first + np.flatnonzero(
                    (starts[first:last] < end) & (ends[first:last] > start)
                )
                tags[span_indices], tags[span_indices[:1]] = INSIDE, BEGIN
        positions = token_indices - words.offsets[words.owners]
        chain_offsets = np.append(
            np.flatnonzero(positions % _MAX_TRAINING_CHAIN == 0), len(token_indices)
        )
        return cls(
            fit_crf(token_features(words), tags, chain_offsets, _FEATURE_OFFSETS[-1])
        )

    def spans(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """Return (text index, start, end) for each span in the most likely tagging. Offsets are in code points."""
        words = Words.of(texts, TOKEN_BYTES)
        tags = self.model.decode(token_features(words), words.offsets)
        tagged = np.flatnonzero(tags != OUTSIDE)
        is_start = run_start_mask(
            tagged - np.arange(len(tagged)), words.owners[tagged]
        ) | (tags[tagged] == BEGIN)
        first = tagged[is_start]
        last = tagged[np.roll(is_start, -1)]
        starts, ends = words.code_point_spans(first, last)
        return list(zip(words.owners[first].tolist(), starts.tolist(), ends.tolist()))


def token_features(words: Words) -> np.ndarray:
    """Return the active feature indices, with one row per template and one column per token."""
    features = np.zeros((len(_FEATURE_TEMPLATES), len(words.codes)), np.int16)
    if not len(words.codes):
        return features
    properties = _token_properties(words)
    for row, template, offset in zip(features, _FEATURE_TEMPLATES, _FEATURE_OFFSETS):
        for name, cardinality in template.items():
            row *= cardinality
            row += properties[name]
        row += offset
    return features


def _token_properties(words: Words) -> dict[str, np.ndarray]:
    shapes = {
        name: values.astype(np.uint8)[words.codes]
        for name, values in _token_shape_features(words.vocabulary).items()
    }
    has_tokens = words.counts > 0
    first_indices = words.offsets[:-1][has_tokens]
    last_indices = words.offsets[1:][has_tokens] - 1

    def shift_values(values: np.ndarray, step: int, fill_value: int = 0) -> np.ndarray:
        shifted = np.roll(values, -step)
        shifted[first_indices if step < 0 else last_indices] = fill_value
        return shifted

    def is_frequent_class(
        bitmasks: np.ndarray, classes: Sequence[bytes], target_class: bytes
    ) -> np.ndarray:
        has_class = (bitmasks >> classes.index(target_class)) & 1
        return np.repeat(
            row_sums(has_class, words.offsets) > _FILE_TYPE_FRACTION * words.counts,
            words.counts,
        )

    # Text boundaries count as whitespace, the first gap class.
    gap_after = np.bitwise_or.reduceat(
        _char_class_bitmask(words.data, _GAP_CLASSES), words.ends
    )
    gap_after[last_indices] = 1
    gap_before = shift_values(gap_after, -1, fill_value=1)
    cue_before = shift_values(shapes["cue"], -1)
    return {
        **shapes,
        "gap_before": gap_before,
        "gap_after": gap_after,
        "cue_before": cue_before,
        "cue_two_before": shift_values(cue_before, -1),
        "jumble_before": shift_values(shapes["jumble"], -1),
        "jumble_after": shift_values(shapes["jumble"], 1),
        "is_settings_file": is_frequent_class(gap_before, _GAP_CLASSES, rb"[:=]"),
        "is_numbers_file": is_frequent_class(shapes["mix"], _TOKEN_CLASSES, rb"[0-9]"),
    }


def _token_shape_features(tokens: pa.Array) -> dict[str, np.ndarray]:
    """Compute the shape features of each token.

    `mix` is a bitmask of character classes. `jumble` is the bucketed number of transitions between lowercase
    letters, uppercase letters and digits.
    """
    data, offsets = get_bytes_and_offsets(tokens)
    bitmasks = _char_class_bitmask(data, _TOKEN_CLASSES)
    alnum_bits = bitmasks & 0b111
    prev_bits = np.roll(alnum_bits, 1)
    prev_bits[offsets[:-1]] = 0
    transitions = row_sums(
        (alnum_bits != prev_bits) & (alnum_bits > 0) & (prev_bits > 0), offsets
    )
    is_cue = [
        pc.match_substring_regex(tokens, pattern).to_numpy(zero_copy_only=False)
        for pattern in _CUE_PATTERNS
    ]
    return {
        "mix": np.bitwise_or.reduceat(bitmasks, offsets[:-1]),
        "length": np.digitize(np.diff(offsets), _LENGTH_BUCKET_BOUNDS),
        "jumble": np.digitize(transitions, (2, 4, 9)),
        "cue": np.select(is_cue, range(1, _CUE_KINDS)),
    }


def _char_class_bitmask(data: np.ndarray, classes: Sequence[bytes]) -> np.ndarray:
    """Return a bitmask for each byte, with one bit set per matching character class."""
    lookup_table = sum(
        byte_class(pattern) << bit for bit, pattern in enumerate(classes)
    ).astype(np.uint8)
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), np.uint8)
