"""Vectorized byte-pair encoding (BPE) merges using an inverted index of pair positions.

All words are stored in one array-backed linked list, and the index maps each mergeable pair to its
positions. Each step applies the lowest-ranked pending merge at all of its positions and reindexes
only the adjacent pairs, so words are never rescanned.
"""

from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd

from swipelens.llm.arrays import run_offsets

TOMBSTONE = -1


@dataclass(frozen=True)
class Merges:
    """BPE merge rules as (left id, right id, merged id) rows in ascending rank order."""

    rules: np.ndarray
    pairs: pd.Index

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        table = np.array(rules, np.int32).reshape(-1, 3)
        return cls(table, pd.Index(_pair_keys(table[:, 0], table[:, 1])))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        return self.pairs.get_indexer(_pair_keys(left, right))


def apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> np.ndarray:
    """Apply merges per word. A token's first position holds its id; the rest hold ``TOMBSTONE``."""
    index = _PairIndex(symbols, offsets, merges)
    while index.active_ranks:
        index.apply(heappop(index.active_ranks))
    return index.symbols[:-1]


class _PairIndex:
    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: Merges):
        # Both ends of every word link to a shared sentinel position that is never merged.
        sentinel = len(symbols)
        self.merges = merges
        self.symbols = np.append(symbols, np.int32(TOMBSTONE))
        self.following = np.arange(1, sentinel + 2)
        self.following[offsets[1:] - 1] = self.following[sentinel] = sentinel
        self.preceding = np.arange(-1, sentinel)
        self.preceding[offsets] = sentinel
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._list_pairs(np.arange(sentinel))

    def apply(self, rank: int) -> None:
        left, right, merged = self.merges.rules[rank].tolist()
        positions = np.concatenate(self.occurrences.pop(rank))
        # Lazily drop entries invalidated by earlier merges, which avoids searching for them.
        positions = positions[
            (self.symbols[positions] == left)
            & (self.symbols[self.following[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self.following[positions]
        next_positions = self.following[right_positions]
        self.symbols[positions], self.symbols[right_positions] = merged, TOMBSTONE
        self.following[positions], self.preceding[next_positions] = (
            next_positions,
            positions,
        )
        self._list_pairs(np.concatenate((self.preceding[positions], positions)))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of a repeated symbol, starting with the leftmost."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.following[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _list_pairs(self, positions: np.ndarray) -> None:
        ranks = self.merges.ranks(
            self.symbols[positions], self.symbols[self.following[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks >= 0])
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        boundaries = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[boundaries[:-1]].tolist(), pairwise(boundaries.tolist())
        ):
            if rank not in self.occurrences:
                self.occurrences[rank] = []
                heappush(self.active_ranks, rank)
            self.occurrences[rank].append(positions[start:end])


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
