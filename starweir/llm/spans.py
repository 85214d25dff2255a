"""Replace spans of text. Spans use code point offsets with an exclusive end."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa


def replace_spans(text: str, spans: Iterable[Mapping], replacement: str) -> str:
    """Replace each span with `replacement`. Spans must be sorted by `start`; overlapping spans are merged."""
    parts, cursor = [], 0
    for span in spans:
        if span["start"] > cursor or not parts:
            parts.append(text[cursor : span["start"]])
        cursor = max(cursor, span["end"])
    return replacement.join([*parts, text[cursor:]])


def replace_spans_batch(
    texts: pa.Array, spans_by_text: Iterable[Sequence[Mapping]], replacement: str
) -> pa.Array:
    """Apply `replace_spans` to each text, returning null for texts without spans."""
    rows = zip(texts, spans_by_text)
    return pa.array(
        [
            replace_spans(text.as_py(), spans, replacement) if spans else None
            for text, spans in rows
        ],
        "string",
    )
