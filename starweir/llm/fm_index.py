"""An FM-index (Ferragina and Manzini, 2000) over one shard of words. Operations are vectorized across phrases."""

from __future__ import annotations

import numpy as np

from starweir.llm.arrays import lengths_to_offsets, run_start_mask

SUFFIX_SAMPLE_INTERVAL = 8


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be the only zero.

    Uses prefix doubling: sort by the first few symbols, then repeatedly double the prefix length to break ties.
    """
    count = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = min(63 // symbol_bits, count)
    keys = np.zeros(count, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: count - offset] |= symbols[offset:]
    suffixes = np.arange(count)
    ranks = np.empty(count, np.int64)
    tied_rows = np.arange(count)
    starts = np.arange(count)
    while len(tied_rows):
        order = np.argsort(keys)
        starts = starts[order]
        is_group_start = run_start_mask(keys[order])
        group_rows = np.maximum.accumulate(tied_rows * is_group_start)
        suffixes[tied_rows], ranks[starts] = starts, group_rows
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied_rows = tied_rows[still_tied]
        starts = starts[still_tied]
        keys = group_rows[still_tied] * count + ranks[starts + prefix_length]
        prefix_length *= 2
    return suffixes


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self.words)
        self.ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            (self.words[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_bits_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Return the new positions after a stable partition that puts all zeros before all ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class FMIndex:
    """Stores the Burrows-Wheeler transform of positive symbols in a wavelet tree, with a sampled suffix array.

    The tree is stored level by level, least significant bit first. Descending all levels is therefore a stable sort
    by symbol (the LF mapping): row i with symbol c maps to the number of smaller symbols plus the rank of c before i.
    """

    def __init__(
        self, symbols: np.ndarray, sample_interval: int = SUFFIX_SAMPLE_INTERVAL
    ):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(symbols)
        is_sampled = suffixes % sample_interval == 0
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffixes[is_sampled]
        self.smaller_symbols = lengths_to_offsets(np.bincount(symbols))
        self.levels = []
        bwt = symbols[suffixes - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = (bwt & (1 << level)) != 0
            self.levels.append(RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for the phrases `symbols[start:start + length]`, which must be non-empty.

        Returns each phrase's first row in the suffix array and its occurrence count. -1 marks a symbol that is
        missing from the shard, and phrases that contain one are skipped.
        """
        missing_cumsum = lengths_to_offsets(symbols < 0)
        ends = starts + lengths
        active = np.flatnonzero(missing_cumsum[starts] == missing_cumsum[ends])
        n_matched = 1
        bounds = np.zeros((2, len(starts)), np.int64)
        bounds[:, active] = rows = self.smaller_symbols[
            symbols[ends[active] - 1] + [[0], [1]]
        ]
        while len(
            active := active[(rows[0] < rows[1]) & (lengths[active] > n_matched)]
        ):
            n_matched += 1
            query_symbols = symbols[ends[active] - n_matched]
            rows = bounds.take(active, axis=1)
            for level, bit_vector in enumerate(self.levels):
                rows = bit_vector.descend(rows, (query_symbols >> level) & 1)
            bounds[:, active] = rows
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by stepping back to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            for bit_vector in self.levels:
                rows = bit_vector.descend(rows, bit_vector.at(rows))
        return positions
