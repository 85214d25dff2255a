"""Language-model scoring of a corpus using context-tree weighting and a unigram baseline."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from starweir.llm.context_tree import DEPTH, fit_context_tree
from starweir.llm.corpus import save_with_metrics
from starweir.llm.key_sums import (
    MAX_BROADCAST_KEYS,
    EncodedKeys,
    KeyValueModel,
    count_keys,
    sum_values,
)
from starweir.llm.words import Words

# Words never contain a line feed, so this token cannot collide with a word.
_END_TOKEN = b"\n"


def score_documents(
    documents: DataFrame,
    is_training: Column,
    depth: int = DEPTH,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train on all rows where `is_training` is true, then score the full text of every row.

    `score` is the context tree's log10 probability of the normalized text (see `byte_grams`), `n_bytes` is that
    text's length, and `bits_per_byte` is its code length per byte. The model is not updated during scoring, so
    identical texts get identical scores. The baseline uses `n_tokens` tokens (the words plus an end token), of
    which `n_known` were seen in training. `base_score` is their log10 probability under a unigram model of the
    `train_tokens` training tokens, with additive smoothing of 0.5.

    Null or empty text consists of only the end token. Each row produces one result and counts once in training,
    even if its id is null or duplicated. With no training rows, each byte costs eight bits. Other columns are
    ignored, and empty input returns no rows.
    """
    baseline, train_tokens = _fit_word_frequencies(documents, is_training)
    scores = sum_values(
        documents,
        [baseline, fit_context_tree(documents, is_training, depth)],
        max_broadcast_keys,
    )
    return scores.select(
        "doc_id",
        *(col(name).cast("long") for name in ("n_tokens", "n_known", "n_bytes")),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-math.log2(10) * col("score") / col("n_bytes")).alias("bits_per_byte"),
    )


def _fit_word_frequencies(
    documents: DataFrame, is_training: Column
) -> tuple[KeyValueModel, int]:
    is_known = col("trained") > 0
    word_counts, totals = save_with_metrics(
        count_keys(documents, is_training, _tokenize, "binary"),
        "word-counts",
        tokens=coalesce(F.sum("trained"), lit(0)),
        distinct=count_if(is_known),
    )
    probability = (col("trained") + 0.5) / (
        totals["tokens"] + 0.5 * (totals["distinct"] + 1)
    )
    word_scores = word_counts.select(
        "key",
        "occurrences",
        lit(1).cast("byte").alias("n_tokens"),
        is_known.cast("byte").alias("n_known"),
        log10(probability).alias("base_score"),
    )
    return KeyValueModel(_tokenize, word_scores), totals["tokens"]


def _tokenize(texts: pa.Array) -> EncodedKeys:
    words = Words.of(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary.cast(pa.binary()), pa.array([_END_TOKEN])]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return EncodedKeys(vocabulary, codes, words.offsets + np.arange(len(words.offsets)))
