"""Document quality classifier trained on pairwise preferences with the Bradley-Terry model.

Each document has a *strength* that depends only on its text. The probability that one document is preferred to
another is the logistic function of their strength difference. Strength is linear in the features, so fitting is
logistic regression on pairwise feature differences. Strengths only define a ranking, so the classification
threshold is a quantile of their distribution.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, try_divide, when

from starweir.llm.arrays import list_array
from starweir.llm.corpus import (
    bounded_sample,
    broadcast_if_small,
    aggregate_quality_labels,
    save,
)
from starweir.llm.key_sums import count_keys
from starweir.llm.tasks import select_id_and_text, map_slices
from starweir.llm.text_features import distinct_terms, text_features

MAX_PAIRS = 10_000
RIDGE = 1.0
# A word is selected as a feature only if its chi-squared statistic for winners vs. losers reaches this minimum.
MAX_TELLING_WORDS, MIN_CHI_SQUARED = 48, 25.0
_KNOT_QUANTILES = (0.0, 0.1, 0.3, 0.5, 0.7, 0.9, 1.0)
# Strengths are quantized to 16,385 values, which bounds the size of their exact histogram.
_MAX_STRENGTH, _GRID = 64, 128


@dataclass(frozen=True)
class StrengthModel:
    """Strength model that is piecewise linear in each of the `text_features`, including the `telling_words`.

    Ramp `i` rises from 0 to 1 as the feature at index `feature[i]` goes from `low[i]` to `high[i]`, and has
    coefficient `weight[i]`. Outliers are therefore clipped to the range seen in training.
    """

    telling_words: tuple[str, ...]
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray

    def ramps(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features[:, self.feature] - self.low) / (self.high - self.low), 0, 1
        )

    def strengths(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `strength` for each input row."""

        def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            raw_strengths = (
                self.ramps(text_features(batch["text"], self.telling_words))
                * self.weight
            ).sum(axis=1)
            quantized = (
                np.round(raw_strengths.clip(-_MAX_STRENGTH, _MAX_STRENGTH) * _GRID)
                / _GRID
            )
            return pa.record_batch({"doc_id": batch["doc_id"], "strength": quantized})

        return map_slices(
            select_id_and_text(documents), score_batch, "doc_id long, strength double"
        )


def rank_documents(
    documents: DataFrame,
    labels: DataFrame,
    drop_fraction: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return `doc_id`, `strength` and `score` for each input row.

    `score` is the probability that the document is preferred to one at the threshold. The model is fitted on at
    most `max_pairs` pairs, each with one document of `quality` 1 and one of `quality` 0. The threshold is the exact
    `drop_fraction` quantile of all document strengths, and defaults to the quantile that misclassifies the fewest
    labelled documents. A score of at least 0.5 means keep, including ties at the threshold.

    Null text is scored as empty text. Each row is scored on its full text only, regardless of its id. Labels that
    are null or match no document are ignored. Unless both classes have labels, every score is 0.5. Other columns
    are ignored, and empty input returns no rows.
    """
    valid_labels = save(
        aggregate_quality_labels(labels).join(
            documents.select("doc_id").distinct(), "doc_id", "semi"
        ),
        "labels",
    )
    model = fit_strengths(
        documents, sample_preference_pairs(valid_labels, max_pairs), max_pairs
    )
    strengths = save(model.strengths(documents), "strengths")
    threshold = select_quantile_threshold(strengths, valid_labels, drop_fraction)
    return strengths.withColumn("score", 1 / (1 + exp(threshold - col("strength"))))


def sample_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Deterministically sample up to `max_pairs` pairs of a `winner` that is `good` and a `loser` that is not."""
    winners, losers = (
        bounded_sample(labels.filter(condition), max_pairs, "doc_id")
        .toArrow()["doc_id"]
        .to_numpy()
        for condition in (col("good"), ~col("good"))
    )
    n_pairs = min(max_pairs, len(winners) * len(losers))
    pairs = [
        np.resize(winners, n_pairs),
        np.random.default_rng(0).permutation(np.resize(losers, n_pairs)),
    ]
    return labels.sparkSession.createDataFrame(pa.table(pairs, ["winner", "loser"]))


def fit_strengths(
    documents: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> StrengthModel:
    """Fit a strength model on a deterministic sample of at most `max_pairs` (`winner`, `loser`) rows.

    Pairs can come from labels or from raters. Only the features of the sampled documents are collected to the
    driver. Pairs that reference a missing document are ignored.
    """
    sample = bounded_sample(
        pairs.select("winner", "loser").dropna(), max_pairs, "winner", "loser"
    )
    pair_ids = np.stack([column.to_numpy() for column in sample.toArrow().columns])
    texts = save(_get_pair_texts(documents, pair_ids), "compared-texts")
    discriminative_words = _select_discriminative_words(texts)

    def featurize(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = text_features(batch["text"], discriminative_words)
        vectors = list_array(
            np.arange(0, values.size + 1, values.shape[1]), values.ravel()
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "features": vectors})

    feature_table = (
        map_slices(texts, featurize, "doc_id long, features array<double>")
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids = feature_table["doc_id"].to_numpy()
    winners, losers = np.searchsorted(
        doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]
    )
    if not len(winners):
        return StrengthModel((), np.zeros(0, int), *np.zeros((3, 0)))
    features = np.stack(feature_table["features"].to_numpy())
    knots = np.quantile(
        features[np.concatenate([winners, losers])], _KNOT_QUANTILES, axis=0
    )
    bins, feature = np.nonzero(knots[1:] > knots[:-1])
    model = StrengthModel(
        discriminative_words,
        feature,
        knots[bins, feature],
        knots[bins + 1, feature],
        bins * 0.0,
    )
    # Pairs reuse documents, so the effective sample size is the distinct document count of the smaller side.
    ramps = model.ramps(features)
    n_effective = min(len(np.unique(winners)), len(np.unique(losers)))
    return replace(
        model,
        weight=fit_bradley_terry(ramps[winners] - ramps[losers], RIDGE / n_effective),
    )


def fit_bradley_terry(
    differences: np.ndarray, ridge: float, max_iter: int = 50
) -> np.ndarray:
    """Minimize the ridge-penalized mean logistic loss of winner-minus-loser rows using Newton's method."""
    weights = np.zeros(differences.shape[1])
    for _ in range(max_iter):
        residuals = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
        gradient = ridge * weights - residuals @ differences / len(residuals)
        hessian = (
            (differences.T * (residuals * (1 - residuals)))
            @ differences
            / len(residuals)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max(initial=0) < 1e-8:
            break
    return weights


def select_quantile_threshold(
    strengths: DataFrame, labels: DataFrame, drop_fraction: float | None = None
) -> float:
    """Return the strength threshold that drops as many documents as possible without exceeding `drop_fraction`.

    If `drop_fraction` is None, choose the quantile that misclassifies the fewest labelled documents, breaking ties
    by the widest gap between adjacent strengths.
    """
    gain = F.sum(when(col("good"), -1).when(~col("good"), 1).otherwise(0)).alias("gain")
    histogram = (
        strengths.join(labels, "doc_id", "left")
        .groupBy("strength")
        .agg(count("*").alias("rows"), gain)
    )
    values, counts, gains = (
        column.to_numpy() for column in histogram.toArrow().sort_by("strength").columns
    )
    if not len(values):
        return 0.0
    if drop_fraction is None:
        cumulative_gains = np.cumsum(gains) - gains
        best_indices = np.flatnonzero(cumulative_gains == cumulative_gains.max())
        split_index = best_indices[
            np.diff(values, prepend=values[0])[best_indices].argmax()
        ]
    else:
        split_index = (
            np.searchsorted(
                np.cumsum(counts) - counts, drop_fraction * counts.sum(), "right"
            )
            - 1
        )
    return float(values[max(split_index - 1, 0)] + values[split_index]) / 2


def _get_pair_texts(documents: DataFrame, pair_ids: np.ndarray) -> DataFrame:
    """Return one text per document id in the pairs, with `wins` set if it wins more often than it loses."""
    doc_ids, inverse = np.unique(pair_ids, return_inverse=True)
    wins, losses = (
        np.bincount(side, minlength=len(doc_ids))
        for side in inverse.reshape(pair_ids.shape)
    )
    outcomes = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": doc_ids, "wins": wins > losses})
    )
    joined = select_id_and_text(documents).join(
        broadcast_if_small(outcomes, len(doc_ids)), "doc_id"
    )
    return joined.groupBy("doc_id", "wins").agg(F.max("text").alias("text"))


def _select_discriminative_words(texts: DataFrame) -> tuple[str, ...]:
    n_docs, n_winners = texts.agg(count("*"), count_if("wins")).first()
    doc_freq = col("occurrences").cast("double")
    winner_doc_freq = col("trained")
    marginal_product = doc_freq * (n_docs - doc_freq) * n_winners * (n_docs - n_winners)
    chi_squared = try_divide(
        n_docs * (winner_doc_freq * n_docs - doc_freq * n_winners) ** 2,
        marginal_product,
    )
    terms = count_keys(texts, col("wins"), distinct_terms, "string").filter(
        chi_squared >= MIN_CHI_SQUARED
    )
    return tuple(
        row.key
        for row in terms.orderBy(chi_squared.desc(), "key").take(MAX_TELLING_WORDS)
    )
