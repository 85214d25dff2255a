"""Brute-force reference implementations of the corpus operators in pure Python."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict
from functools import cache

WORD = r"[^\x20\x09-\x0D]+"
BENCHMARK_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: list[str], width: int) -> list[tuple]:
    """Return all n-grams of `width` words. A shorter, non-empty input yields a single n-gram."""
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    return set(windows(re.findall(WORD, lower(text)), width))


def jaccard_pairs(
    rows: list[tuple], width: int = 5, threshold_percent: int = 75
) -> list[tuple]:
    """Return (smaller ID, larger ID, intersection size, union size) for pairs that meet the Jaccard threshold."""
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    pairs = []
    for (left_id, left_shingles), (right_id, right_shingles) in itertools.combinations(
        shingle_sets, 2
    ):
        intersection_size = len(left_shingles & right_shingles)
        union_size = len(left_shingles) + len(right_shingles) - intersection_size
        if (
            intersection_size
            and left_id != right_id
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            pairs.append(
                (
                    min(left_id, right_id),
                    max(left_id, right_id),
                    intersection_size,
                    union_size,
                )
            )
    return pairs


def components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while any(component_ids[src] != component_ids[dst] for src, dst, *_ in edges):
        for src, dst, *_ in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def text_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag fixed-rule failures."""
    words = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    fails_rules = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        fails_rules,
    )


def contamination(text: str | None, benchmark: list[tuple], width: int = 10) -> tuple:
    """Return the word count, contaminated word count, matched benchmark item IDs and contaminated spans."""
    matches = list(re.finditer(BENCHMARK_WORD, lower(text)))
    words = [match[0] for match in matches]
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in benchmark:
        for ngram in windows(re.findall(BENCHMARK_WORD, lower(item_text)), width):
            item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    hits, item_ids = set(), set()
    for start, length in itertools.product(range(len(words)), range(1, width + 1)):
        if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
            hits.update(range(start, start + len(ngram)))
            item_ids |= item_ids_by_ngram[ngram]
    starts = [matches[hit].start() for hit in sorted(hits) if hit - 1 not in hits]
    ends = [matches[hit].end() for hit in sorted(hits) if hit + 1 not in hits]
    return (
        len(words),
        len(hits),
        sorted(item_ids),
        [{"start": start, "end": end} for start, end in zip(starts, ends)],
    )


def secret_matches(text: str | None, assign_group: int = 2) -> list[tuple]:
    """Return (kind, start, end) for every match of the fixed secret patterns, sorted by start offset."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = [
        match
        for match in re.finditer(assignment_pattern, lower(text))
        if len(match[2]) >= 6
    ]
    candidates = [
        ("assign", 6, [match.span(assign_group) for match in assignments]),
        (
            "access",
            20,
            [match.span() for match in re.finditer("AKIA[A-Z0-9]+", text or "")],
        ),
        ("hex", 24, [match.span() for match in re.finditer("[0-9a-f]+", text or "")]),
    ]
    matches = [
        (kind, start, end)
        for kind, min_len, spans in candidates
        for start, end in spans
        if end - start >= min_len
    ]
    return sorted(matches, key=lambda span: span[1])


def word_scores(
    texts: list[str | None], training_texts: list[str | None]
) -> list[tuple]:
    """Return (token count, in-vocabulary count, training token count, unigram log10 probability) for each text."""

    def tokenize(text):
        return [*re.findall(WORD, lower(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    n_train = counts.total()
    total = counts.total() + 0.5 * (len(counts) + 1)
    rows = ([counts[token] for token in tokenize(text)] for text in texts)
    return [
        (
            len(row),
            sum(map(bool, row)),
            n_train,
            sum(math.log10((n + 0.5) / total) for n in row),
        )
        for row in rows
    ]


def context_tree_score(
    text: str | None, training_texts: list[str | None], depth: int
) -> float:
    """Return the context tree weighting log10 probability, scoring each bit as P(training + bit) / P(training)."""

    def iter_bits(text):
        data = (
            b"\n" * depth
            + "".join(word + " " for word in re.findall(WORD, lower(text))).encode()
            + b"\n"
        )
        for position in range(depth, len(data)):
            bits = f"{data[position]:08b}"
            yield from (
                (bits[:n], data[position - depth : position][::-1], bits[n])
                for n in range(8)
            )

    @cache
    def log_weighted(events: tuple, level: int) -> float:
        bit_counts, log_kt = Counter(), 0.0
        for _, bit in events:
            log_kt += math.log((bit_counts[bit] + 0.5) / (bit_counts.total() + 1))
            bit_counts[bit] += 1
        if level == depth:
            return log_kt
        children = itertools.groupby(sorted(events), lambda event: event[0][level])
        log_children = sum(
            log_weighted(tuple(child), level + 1) for _, child in children
        )
        return max(log_kt, log_children) + math.log(
            (1 + math.exp(-abs(log_kt - log_children))) / 2
        )

    trees = defaultdict(tuple)
    for prefix, *event in itertools.chain.from_iterable(map(iter_bits, training_texts)):
        trees[prefix] += (tuple(event),)
    steps = ((trees[prefix], tuple(event)) for prefix, *event in iter_bits(text))
    return sum(
        log_weighted((*tree, event), 0) - log_weighted(tree, 0) for tree, event in steps
    ) / math.log(10)
