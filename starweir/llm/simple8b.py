"""Simple-8b encoding of unsigned 32-bit ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a 64-bit word select how its other 60 bits are divided into equal-width slots. A slot stores
its id plus one. Zero is an escape value: the id is read from a separate list, so that a rare large id does not
widen the neighbouring slots. Every block of ids starts on a word boundary, and the offsets of each block's first
word and first escape are stored. Any range of blocks can therefore be decoded independently, and encoding can be
vectorized across blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starweir.llm.arrays import lengths_to_offsets

# Slots per word and bits per slot, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_IDS = 1024
MAX_ESCAPED_FRACTION = 0.01
_SELECTOR_SHIFT = 60
_TOO_WIDE = 255


@dataclass(frozen=True)
class PackedIds:
    """`count` ids packed into Simple-8b words. Both offset arrays have one entry per block, plus an end offset."""

    count: int
    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    def unpack(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return the ids at positions `[start, end)`, decoding only the blocks that contain them."""
        end = self.count if end is None else end
        start_block = start // BLOCK_IDS
        end_block = -(-end // BLOCK_IDS)
        slots = _unpack_slots(
            self.words[self.word_offsets[start_block] : self.word_offsets[end_block]]
        )
        ids = slots - np.uint32(1)
        ids[slots == 0] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[end_block]
        ]
        return ids[start - start_block * BLOCK_IDS : end - start_block * BLOCK_IDS]


def pack(ids: np.ndarray) -> PackedIds:
    """Encode ids greedily, packing as many as fit into each word."""
    ids = np.asarray(ids, np.uint32)
    escaped_indices = np.flatnonzero(ids >= _escape_threshold(ids))
    slots = ids + np.uint32(1)
    slots[escaped_indices] = 0
    selectors = _choose_selectors(slots)
    starts = _word_starts(selectors)
    block_starts = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    return PackedIds(
        len(ids),
        _pack_slots(slots, starts, selectors[starts]),
        ids[escaped_indices],
        np.searchsorted(starts, block_starts),
        np.searchsorted(escaped_indices, block_starts),
    )


def _escape_threshold(ids: np.ndarray) -> int:
    """Return the escape threshold: the limit of the narrowest slot that at most `MAX_ESCAPED_FRACTION` of ids overflow."""
    limits = ((1 << int(width)) - 1 for width in WIDTHS[2:-1])
    valid_limits = (
        limit
        for limit in limits
        if np.count_nonzero(ids >= limit) <= MAX_ESCAPED_FRACTION * len(ids)
    )
    return next(valid_limits, np.iinfo(np.uint32).max)


def _choose_selectors(slots: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that a word starting there would use."""
    num_blocks = -(-len(slots) // BLOCK_IDS)
    bit_widths = np.full(num_blocks * BLOCK_IDS, _TOO_WIDE, np.uint8)
    bit_widths[: len(slots)] = np.frexp(slots)[1]
    # `max_widths[b, i]` is the maximum bit width of the `window_size` values starting at position i of block b.
    max_widths = bit_widths.reshape(num_blocks, BLOCK_IDS)
    window_size = 1
    selectors = np.full(max_widths.shape, len(SLOTS) - 1, np.uint8)
    for count, width in zip(SLOTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        max_widths = np.maximum(
            max_widths[:, : window_size - count], max_widths[:, count - window_size :]
        )
        window_size = count
        selectors[:, : max_widths.shape[1]] -= max_widths <= width
    return selectors.ravel()[: len(slots)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Find the start position of each word, advancing through all blocks at once."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS != 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def _pack_slots(
    slots: np.ndarray, starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for word_indices, count, width in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        payload = words[word_indices]
        for slot in range(count):
            payload |= slots[slot:][group_starts].astype(np.uint64) << (slot * width)
        words[word_indices] = payload
    return words


def _unpack_slots(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(SLOTS[selectors])
    slots = np.zeros(starts[-1], np.uint32)
    for word_indices, count, width in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        payload = words[word_indices]
        for slot in range(count):
            slots[slot:][group_starts] = (payload >> (slot * width)) & (
                (1 << width) - 1
            )
    return slots


def _group_by_selector(selectors: np.ndarray):
    """Yield (word indices, slot count, bit width) for each selector in use that has a nonzero width."""
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(SLOTS)) * WIDTHS
    ):
        yield np.flatnonzero(selectors == int(selector)), int(SLOTS[selector]), int(
            WIDTHS[selector]
        )
