"""Vectorised BPE merging over a batch of words, using an index of pair positions."""

import heapq
from collections.abc import Sequence

import numpy as np

from postlens.llm import arrays

_BOUNDARY = -1
_TOMBSTONE = -2


class MergeTable:
    """A vocabulary's BPE merges as ``(left, right, merged)`` ids, ordered by rank.

    Each token must be produced by at most one merge, ranked before all merges that use it. This
    holds for conventionally trained vocabularies, and it makes applying one rank across all words
    equivalent to repeatedly merging each word's highest-priority pair.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.merges = np.array(merges, np.int32).reshape(-1, 3)
        left, right, merged = self.merges.T
        ranks = np.arange(len(merged))
        rank_by_token = np.full(self.merges.max(initial=0) + 1, -1)
        rank_by_token[merged] = ranks
        max_input_ranks = np.maximum(rank_by_token[left], rank_by_token[right])
        if np.any(rank_by_token[merged] != ranks) or np.any(max_input_ranks >= ranks):
            raise ValueError(
                "every token must be made by one merge, before any merge uses it"
            )
        keys = _pair_keys(left, right)
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        self._ranks = np.append(self._ranks, -1)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if the pair is not in the table."""
        return self._ranks[arrays.find_sorted(self._keys, _pair_keys(left, right))]


class PairIndex:
    """A doubly linked list of all words' symbols, with an index of mergeable pair positions."""

    def __init__(self, table: MergeTable, symbols: np.ndarray, offsets: np.ndarray):
        self._table = table
        self._symbols = np.insert(symbols.astype(np.int32), offsets, _BOUNDARY)
        self._next = np.arange(1, len(self._symbols) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._positions: dict[int, np.ndarray] = {}
        self._active_ranks: list[int] = []
        self._enter(self._next[:-1] - 1)

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges in ascending rank order and return the token ids and word offsets."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        remaining = self._symbols[self._symbols != _TOMBSTONE]
        boundaries = np.flatnonzero(remaining == _BOUNDARY)
        return remaining[remaining != _BOUNDARY], boundaries - np.arange(
            len(boundaries)
        )

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions`` by merge rank.

        All occurrences of a pair appear at once, when the later of its two tokens is created, so
        each rank is indexed only once.
        """
        ranks = self._table.rank_of(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            self._positions[rank] = positions[start:end]
            heapq.heappush(self._active_ranks, rank)

    def _apply(self, rank: int) -> None:
        left, right, merged = self._table.merges[rank].tolist()
        symbols = self._symbols
        pos = self._positions.pop(rank)
        # Lazy deletion: drop stale entries that earlier merges invalidated.
        pos = pos[(symbols[pos] == left) & (symbols[self._next[pos]] == right)]
        if not len(pos):
            return
        if left == right:
            pos = self._without_overlaps(np.sort(pos))
        right_pos = self._next[pos]
        next_pos = self._next[right_pos]
        symbols[pos], symbols[right_pos] = merged, _TOMBSTONE
        self._next[pos], self._previous[next_pos] = next_pos, pos
        prev_pos = self._previous[pos]
        self._enter(np.concatenate([pos, prev_pos[symbols[prev_pos] != merged]]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of a repeated symbol, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right
