"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for tagging token spans.

Every token has the same number of active features, given as feature indices. The score of a tag sequence is the sum
of each token's feature weights for its tag, plus the transition weights. Each sequence is implicitly preceded and
followed by the `OUTSIDE` tag. Sequences are processed in batches, one position at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starweir.llm.arrays import run_offsets

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF parameterized by `weights[feature, tag]` and `transitions[previous tag, tag]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores by token and tag. `features[k, i]` is the k-th active feature of token i."""
        scores = np.zeros((features.shape[1], len(TAGS)), self.weights.dtype)
        for feature_ids in features:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for each sequence.

        If a token's emission scores favour `OUTSIDE` by more than the maximum transition gain, it must have that tag
        on the best path. This holds for nearly every token, so Viterbi runs only on the remaining segments.
        """
        scores = self.emissions(features)
        two_step_scores = self.transitions[:, :, None] + self.transitions[None, :, :]
        max_gain = (two_step_scores - two_step_scores[:, [OUTSIDE], :]).max(axis=(0, 2))
        upper_bound = np.maximum(
            scores[:, BEGIN] + max_gain[BEGIN], scores[:, INSIDE] + max_gain[INSIDE]
        )
        ambiguous = np.flatnonzero(upper_bound >= scores[:, OUTSIDE])
        segments = run_offsets(
            ambiguous - np.arange(len(ambiguous)),
            np.searchsorted(offsets, ambiguous, "right"),
        )
        tags = np.full(len(scores), OUTSIDE, np.int8)
        tags[ambiguous] = viterbi(scores[ambiguous], self.transitions, segments)
        return tags


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the tags on the highest-scoring path through each sequence."""
    steps = _token_indices_by_position(offsets)
    best_scores = scores + transitions[OUTSIDE]
    backpointers = np.zeros(scores.shape, np.int8)
    for tokens in steps[1:]:
        path_scores = best_scores[tokens - 1, :, None] + transitions
        best_scores[tokens], backpointers[tokens] = scores[tokens] + path_scores.max(
            axis=1
        ), path_scores.argmax(axis=1)
    tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for tokens in reversed(steps[1:]):
        tags[tokens - 1] = backpointers[tokens, tags[tokens]]
    return tags


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    l2: float = 0.3,
    epochs: int = 60,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood of `tags` with Adam."""
    parameters = np.zeros((n_features + len(TAGS), len(TAGS)))
    model = LinearChainCRF(parameters[:n_features], parameters[n_features:])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for epoch in range(1, epochs + 1):
        gradient = (
            np.concatenate(likelihood_gradient(model, features, tags, offsets))
            - l2 * parameters
        )
        first_moment += 0.3 * (gradient - first_moment)
        second_moment += 0.3 * (gradient**2 - second_moment)
        learning_rate = 0.3 * (1 - epoch / (epochs + 1))
        bias_correction = 1 - 0.7**epoch
        parameters += (
            learning_rate
            * first_moment
            / bias_correction
            / (np.sqrt(second_moment / bias_correction) + 1e-8)
        )
    return LinearChainCRF(
        model.weights.astype(np.float32), model.transitions.astype(np.float32)
    )


def likelihood_gradient(
    model: LinearChainCRF, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return observed minus expected feature and transition counts, using the forward-backward algorithm."""
    steps = _token_indices_by_position(offsets)
    scores = model.emissions(features)
    odds = np.exp(scores - scores[:, [OUTSIDE]])
    exp_trans = np.exp(model.transitions)
    forward = odds * exp_trans[OUTSIDE]
    backward = np.tile(exp_trans[:, OUTSIDE], (len(tags), 1))
    for tokens in steps[1:]:
        forward[tokens] = _normalize_rows(
            forward[tokens - 1] @ exp_trans * odds[tokens]
        )
    for tokens in reversed(steps[1:]):
        backward[tokens - 1] = _normalize_rows(
            (backward[tokens] * odds[tokens]) @ exp_trans.T
        )
    observed = np.eye(len(TAGS))[tags]
    residuals = observed - _normalize_rows(forward * backward)
    tag_grads = [
        np.bincount(features.ravel(), np.tile(col, len(features)), len(model.weights))
        for col in residuals.T
    ]

    boundaries = np.unique(offsets)
    non_initial = np.delete(np.arange(len(tags)), boundaries[:-1])
    fwd = forward[non_initial - 1]
    bwd = (backward * odds)[non_initial]
    expected = (
        np.einsum(
            "ia,ib->ab",
            fwd / _sum_rows(np.einsum("ia,ab->ib", fwd, exp_trans) * bwd),
            bwd,
        )
        * exp_trans
    )
    transition_grad = (
        np.einsum("ia,ib->ab", observed[non_initial - 1], observed[non_initial])
        - expected
    )
    transition_grad[OUTSIDE] += residuals[boundaries[:-1]].sum(axis=0)
    transition_grad[:, OUTSIDE] += residuals[boundaries[1:] - 1].sum(axis=0)
    return np.column_stack(tag_grads), transition_grad


def _token_indices_by_position(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the token indices of all sequences, grouped by position within the sequence."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = offsets[:-1][longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    return [starts[:count] + position for position, count in enumerate(active_counts)]


def _sum_rows(matrix: np.ndarray) -> np.ndarray:
    return sum(matrix.T)[:, None]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _sum_rows(matrix)
