"""A column of the token-group matrix: a group of similar token sets, dictionary-encoded against their union."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starweir.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)


@dataclass(frozen=True)
class TokenSets:
    """Non-empty token sets. Document `doc_ids[i]` has the sorted tokens `tokens[offsets[i]:offsets[i + 1]]`."""

    doc_ids: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, token_sets: pa.StructArray) -> TokenSets:
        data, offsets = get_bytes_and_offsets(token_sets.field("tokens"))
        return cls(
            token_sets.field("doc_id").to_numpy(), data.view("<i8"), offsets // 8
        )

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        return zip(self.doc_ids.tolist(), np.split(self.tokens, self.offsets[1:-1]))


@dataclass(frozen=True)
class TokenGroup:
    """A group of token sets. `union` holds its sorted distinct tokens and `places` each member's indices into it."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    places: np.ndarray

    SCHEMA = (
        "doc_ids array<long>, sizes array<long>, union array<long>, places array<int>"
    )

    @classmethod
    def of(cls, members: TokenSets) -> TokenGroup:
        union, token_indices = np.unique(members.tokens, return_inverse=True)
        return cls(
            members.doc_ids,
            np.diff(members.offsets),
            union,
            token_indices.astype(np.int32),
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> TokenGroup:
        return cls(
            *(
                row[name].values.to_numpy()
                for name in ("doc_ids", "sizes", "union", "places")
            )
        )

    def links(self, queries: TokenSets, threshold_pct: int) -> np.ndarray:
        """Return the query-member pairs with a Jaccard similarity of at least `threshold_pct` percent.

        Each row holds the query id, member id, intersection size and union size. A query's overlap with the
        group's union is an upper bound on its overlap with any member, so members are scanned only for queries
        whose bound reaches the threshold.
        """
        matches = [np.zeros((0, 4), np.int64)]
        starts = lengths_to_offsets(self.sizes)[:-1]
        min_size = int(self.sizes.min())
        for doc_id, tokens in queries:
            token_indices = np.minimum(
                np.searchsorted(self.union, tokens), len(self.union) - 1
            )
            token_indices = token_indices[self.union[token_indices] == tokens]
            if 100 * len(token_indices) < threshold_pct * (
                len(tokens) + max(min_size - len(token_indices), 0)
            ):
                continue
            in_query = np.zeros(len(self.union), np.int32)
            in_query[token_indices] = 1
            overlaps = np.add.reduceat(in_query[self.places], starts, dtype=np.int64)
            union_sizes = self.sizes + len(tokens) - overlaps
            pairs = np.column_stack(
                [np.full(len(overlaps), doc_id), self.doc_ids, overlaps, union_sizes]
            )
            matches.append(
                pairs[
                    (100 * overlaps >= threshold_pct * union_sizes)
                    & (self.doc_ids != doc_id)
                ]
            )
        return np.concatenate(matches)

    def rarest_tokens(
        self, tokens: np.ndarray, group_counts: np.ndarray, threshold_pct: int
    ) -> dict[str, np.ndarray]:
        """Return each member's prefix-filter tokens. A similar set in another group must share at least one.

        Tokens are ordered by frequency (the number of groups containing them), then by value. If a token is the
        first that a member shares with another set, their overlap is at most the member's suffix from that token.
        That meets the threshold only for sets of up to `largest_partner` tokens. Tokens unique to this group
        are excluded.
        """
        frequencies = np.ones(len(self.union), np.int64)
        frequencies[np.searchsorted(self.union, tokens)] = group_counts
        member_indices = offsets_to_row_indices(lengths_to_offsets(self.sizes))
        token_indices = self.places[
            np.lexsort((frequencies[self.places], member_indices))
        ]
        sizes = self.sizes[member_indices]
        suffix_sizes = sizes - concat_ranges(np.zeros_like(self.sizes), self.sizes)
        in_prefix = (100 * suffix_sizes >= threshold_pct * sizes) & (
            frequencies[token_indices] > 1
        )
        return {
            "doc_id": self.doc_ids[member_indices[in_prefix]],
            "token": self.union[token_indices[in_prefix]],
            "size": sizes[in_prefix],
            "largest_partner": (100 + threshold_pct)
            * suffix_sizes[in_prefix]
            // threshold_pct
            - sizes[in_prefix],
        }
