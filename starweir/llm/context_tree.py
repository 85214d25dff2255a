"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over the bits of each byte.

A byte is modelled as eight binary decisions. Each decision, given the byte's earlier bits, has a tree that branches
on the preceding bytes, most recent first. A node counts the zeros and ones seen in its context, and predicts with
the Krichevsky-Trofimov (KT) estimator. Its weighted probability is the mean of its KT probability and the product
of its children's weighted probabilities, which gives a mixture over all prunings of the tree. These probabilities
depend only on the counts, not on the order of observations, so a corpus can be counted in parallel.

Counts are stored per *gram*: an integer with a byte in its lowest eight bits and the context in the higher bits.
Grams that share the two most recent context bytes form a subtree, whose weights are computed by a single task.
Subtree size is bounded by the depth, not by the corpus size. Only the top two levels, at most 257 * 255 nodes, are
computed on the driver.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starweir.llm.arrays import get_bytes_and_offsets
from starweir.llm.corpus import save
from starweir.llm.key_sums import EncodedKeys, KeyValueModel, count_keys
from starweir.llm.words import NOT_SPACE, matches_char_class

DEPTH = 4
_SUBTREE_DEPTH = 2
_END, _SPACE = ord("\n"), ord(" ")
_LOG_GAMMA_OF_HALVES = np.array([0.0, *(math.lgamma(n / 2) for n in range(1, 2048))])


class _Subtree(NamedTuple):
    """A subtree's results for one bit position: root node statistics and each gram's mixture probability."""

    roots: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    probabilities: np.ndarray


def fit_context_tree(
    documents: DataFrame, is_training: Column, depth: int = DEPTH
) -> KeyValueModel:
    """Fit on the training documents, and compute `score`, a log10 probability, for every gram in any document."""
    if not _SUBTREE_DEPTH <= depth <= DEPTH:
        raise ValueError(f"The depth must be from {_SUBTREE_DEPTH} to {DEPTH} bytes.")
    extract_keys = partial(byte_grams, depth=depth)
    grams = save(
        count_keys(documents, is_training, extract_keys, "long"), "gram-counts"
    )
    # Grams are small but compute-heavy. An explicit partition count stops AQE from coalescing the partitions.
    n_tasks = documents.sparkSession.sparkContext.defaultParallelism
    subtrees = (
        grams.withColumn("root", col("key").bitwiseAND(0xFFFF00))
        .repartition(n_tasks, "root")
        .groupBy("root")
    )

    def compute_root_weights(group: pa.Table) -> pa.Table:
        root_stats = [
            _compute_subtree_weights(group, bit_index, depth)[:4]
            for bit_index in range(8)
        ]
        return pa.table(
            list(map(np.concatenate, zip(*root_stats))),
            ["node", "zeros", "ones", "log_weighted"],
        )

    roots = subtrees.applyInArrow(
        compute_root_weights,
        "node long, zeros double, ones double, log_weighted double",
    )
    parents = roots.groupBy(col("node").bitwiseAND(0xFFFF)).sum(
        "zeros", "ones", "log_weighted"
    )
    top_weights = documents.sparkSession.sparkContext.broadcast(
        _compute_top_level_weights(parents.toArrow())
    )

    def score_grams(group: pa.Table) -> pa.Table:
        top_contrib, subtree_weight = top_weights.value
        keys, score = group["key"].to_numpy(), 0.0
        for bit_index in range(8):
            nodes = _encode_nodes(keys, bit_index, 1)
            bits = _extract_bits(keys, bit_index)
            subtree_probs = _compute_subtree_weights(
                group, bit_index, depth
            ).probabilities
            score += np.log10(
                top_contrib[nodes, bits] + subtree_weight[nodes] * subtree_probs
            )
        return pa.table(
            {"key": keys, "occurrences": group["occurrences"], "score": score}
        )

    scored = subtrees.applyInArrow(
        score_grams, "key long, occurrences long, score double"
    )
    return KeyValueModel(
        extract_keys,
        save(scored, "gram-scores").withColumn("n_bytes", lit(1).cast("byte")),
    )


def byte_grams(texts: pa.Array, depth: int) -> EncodedKeys:
    """Extract grams from normalized texts: A-Z lowercased, one space after each word, and a terminating line feed.

    Contexts are padded with line feeds at the start of a text.
    """
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], _SPACE)
    offsets = offsets + np.arange(len(offsets))
    is_space = ~matches_char_class(data, NOT_SPACE)
    np.putmask(data, is_space, _SPACE)
    extra_spaces = np.flatnonzero(is_space & np.append(True, is_space[:-1]))
    data = np.delete(data, extra_spaces)
    offsets = offsets - np.searchsorted(extra_spaces, offsets)
    data = np.insert(data, offsets[1:], _END)
    offsets = offsets + np.arange(len(offsets))
    gram_bytes = np.zeros((len(data), 8), np.uint8)
    lagged = data
    for lag in range(depth + 1):
        gram_bytes[:, lag] = lagged
        lagged = np.roll(lagged, 1)
        lagged[offsets[:-1]] = _END
    encoded = pa.array(gram_bytes.view("<i8").ravel()).dictionary_encode()
    return EncodedKeys(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def _extract_bits(grams: np.ndarray, bit_index: int) -> np.ndarray:
    return (grams >> (7 - bit_index)) & 1


def _encode_nodes(grams: np.ndarray, bit_index: int, depth: int) -> np.ndarray:
    """Encode node ids: `depth` context bytes, then a low byte with a sentinel 1 and the bits before `bit_index`."""
    context = grams & ((256**depth - 1) << 8)
    return context | (((grams & 0xFF) | 0x100) >> (8 - bit_index))


def _compute_subtree_weights(
    gram_counts: pa.Table, bit_index: int, depth: int
) -> _Subtree:
    """Compute weights bottom-up, mixing each node's estimate into the prediction of every gram below it."""
    grams = gram_counts["key"].to_numpy()
    counts = gram_counts["trained"].to_numpy()
    bits = _extract_bits(grams, bit_index)
    nodes, node_indices = np.unique(
        _encode_nodes(grams, bit_index, depth), return_inverse=True
    )
    zeros, ones = np.bincount(node_indices, counts * (1 - bits)), np.bincount(
        node_indices, counts * bits
    )
    log_weighted = _log_kt_probability(zeros, ones)
    probabilities = _next_bit_estimates(zeros, ones)[node_indices, bits]
    for level in range(depth - 1, _SUBTREE_DEPTH - 1, -1):
        nodes, parents = np.unique(
            nodes & (256 ** (level + 1) - 1), return_inverse=True
        )
        zeros, ones, log_children = (
            np.bincount(parents, values) for values in (zeros, ones, log_weighted)
        )
        log_weighted, node_contrib, child_weight = _compute_node_weights(
            zeros, ones, log_children
        )
        node_indices = parents[node_indices]
        probabilities = (
            node_contrib[node_indices, bits]
            + child_weight[node_indices] * probabilities
        )
    return _Subtree(nodes, zeros, ones, log_weighted, probabilities)


def _compute_top_level_weights(parents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return, per depth-1 node, the top two levels' contribution to each bit's probability and the subtree weight."""
    nodes, *sums = (column.to_numpy() for column in parents.columns)
    dense = np.zeros((3, 256 * 256))
    dense[:, nodes] = sums
    zeros, ones, log_children = dense.reshape(3, 256, 256)
    log_weighted, node_contrib, child_weight = _compute_node_weights(
        zeros, ones, log_children
    )
    _, root_contrib, node_weight = _compute_node_weights(
        zeros.sum(axis=0), ones.sum(axis=0), log_weighted.sum(axis=0)
    )
    return (root_contrib + node_weight[:, None] * node_contrib).reshape(-1, 2), (
        node_weight * child_weight
    ).ravel()


def _compute_node_weights(
    zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's log weighted probability, its weighted next-bit estimates, and its children's weight."""
    log_kt = _log_kt_probability(zeros, ones)
    kt_weight = 0.5 + 0.5 * np.tanh((log_kt - log_children) / 2)
    node_contrib = kt_weight[..., None] * _next_bit_estimates(zeros, ones)
    return np.logaddexp(log_kt, log_children) - math.log(2), node_contrib, 1 - kt_weight


def _next_bit_estimates(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.stack([zeros + 0.5, ones + 0.5], axis=-1) / (zeros + ones + 1)[..., None]


def _log_kt_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of any sequence with these counts."""
    lgamma_zeros, lgamma_ones, lgamma_total = _log_gamma(
        np.stack([zeros + 0.5, ones + 0.5, zeros + ones + 1])
    )
    return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for multiples of one half.

    Small values use a lookup table. Larger ones use Stirling's series, which is exact up to rounding in that range.
    """
    indices = (2 * values).astype(np.int64)
    results = _LOG_GAMMA_OF_HALVES.take(indices, mode="clip")
    is_large = indices >= len(_LOG_GAMMA_OF_HALVES)
    large = values[is_large]
    results[is_large] = (
        (large - 0.5) * np.log(large)
        - large
        + 0.5 * math.log(2 * math.pi)
        + 1 / (12 * large)
    )
    return results
