"""Secret detection and redaction using three regex patterns, plus a trained tagger for secrets they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, pmod, substring

from starweir.llm.corpus import bounded_sample, with_text
from starweir.llm.secret_examples import augment
from starweir.llm.secret_tagger import TrainingExample, SecretTagger
from starweir.llm.spans import replace_spans_batch
from starweir.llm.tasks import select_id_and_text, apply_text_udf

TAGGED_KIND = "crf"
PLACEHOLDER = "[REDACTED]"
MAX_EXAMPLES = 1500
_PASSAGE_CHARS = 100
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class SecretPattern(NamedTuple):
    """A regex whose capture `group` holds the secret. Secrets under `shortest` characters are ignored."""

    kind: str
    expression: str
    group: int = 0
    shortest: int = 0

    def spans(self, text: str, whole_matches: bool = False) -> Iterator[dict]:
        span_group = 0 if whole_matches else self.group
        for match in re.finditer(self.expression, text, re.ASCII):
            if len(match[self.group]) >= self.shortest:
                yield {
                    "kind": self.kind,
                    "start": match.start(span_group),
                    "end": match.end(span_group),
                }


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)


def find_secrets(
    documents: DataFrame, tagger: SecretTagger, whole_matches: bool = False
) -> DataFrame:
    """Return `doc_id` and the detected secret `spans` for each input row.

    Each span has a `kind`, a `start` and an exclusive `end`, in code points. Spans are sorted by start, then in
    `SECRET_PATTERNS` order. All pattern matches are reported; a tagger span is dropped if a single match covers it.
    Null or empty text has no spans, and long text is scanned in full. Duplicate rows and null ids pass through,
    other columns are ignored, and empty input returns no rows. No shuffle is required.

    An assignment's span covers only its value. With `whole_matches`, it starts at the key name, such as `password`.
    """
    spans = apply_text_udf(
        documents.sparkSession,
        lambda texts: pa.array(
            find_secret_spans(texts, tagger, whole_matches), _SPANS_TYPE
        ),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact_secrets(
    documents: DataFrame, tagger: SecretTagger, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each `find_secrets` span with `placeholder`, preserving all rows, columns, other text and nulls."""

    def redact(texts: pa.Array) -> pa.Array:
        return replace_spans_batch(texts, find_secret_spans(texts, tagger), placeholder)

    return with_text(
        documents, apply_text_udf(documents.sparkSession, redact, "string")
    )


def train_on_corpus(
    documents: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SecretTagger:
    """Fit a tagger without labels, on one short passage from each of at most `max_examples` documents.

    The regex patterns label the passages, and `augment` adds synthetic secrets and hard negatives.
    """
    start = pmod(F.hash("text"), greatest(length("text") - _PASSAGE_CHARS, lit(1))) + 1
    snippets = select_id_and_text(documents).select(
        substring("text", start, _PASSAGE_CHARS).alias("cut")
    )
    # Drop the first and last words: they may be truncated, and a partial secret would be labelled as ordinary text.
    texts = [
        " ".join(row.cut.split(" ")[1:-1])
        for row in bounded_sample(snippets, max_examples, "cut").collect()
    ]
    matches = find_pattern_spans(pa.array(texts, pa.string()))
    passages = [
        TrainingExample(text, list(map(itemgetter("start", "end"), spans)))
        for text, spans in zip(texts, matches)
    ]
    return SecretTagger.fit(
        augment([passage for passage in passages if passage.text], max_examples)
    )


def train_on_labels(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SecretTagger:
    """Fit a tagger on at most `max_examples` rows of `text` and `spans`, such as reviewed findings."""
    sample = bounded_sample(
        examples.select("text", "spans").dropna(), max_examples, "text"
    ).collect()
    return SecretTagger.fit(
        [
            TrainingExample(row.text, [(span.start, span.end) for span in row.spans])
            for row in sample
        ]
    )


def find_secret_spans(
    texts: pa.Array, tagger: SecretTagger, whole_matches: bool = False
) -> list[list[dict]]:
    """Return the combined regex and tagger spans for each text."""
    spans_by_text = find_pattern_spans(texts, whole_matches)
    for text_index, start, end in tagger.spans(texts):
        spans_by_text[text_index].append(
            {"kind": TAGGED_KIND, "start": start, "end": end}
        )
    return [list(_drop_covered_tagger_spans(spans)) for spans in spans_by_text]


def find_pattern_spans(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[dict]]:
    """Return each text's regex matches in pattern order, prefiltering the texts with Arrow's faster regex engine."""
    spans_by_text = [[] for _ in range(len(texts))]
    for pattern in SECRET_PATTERNS:
        for text_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.expression)
        ).to_pylist():
            spans_by_text[text_index].extend(
                pattern.spans(texts[text_index].as_py(), whole_matches)
            )
    return spans_by_text


def _drop_covered_tagger_spans(spans: list[dict]) -> Iterator[dict]:
    max_match_end = 0
    for span in sorted(spans, key=itemgetter("start")):
        if span["kind"] != TAGGED_KIND:
            max_match_end = max(max_match_end, span["end"])
            yield span
        elif span["end"] > max_match_end:
            yield span
