"""Vectorised byte-pair encoding (BPE) merges using an inverted index of pair positions.

The symbols of all words are stored in one array-backed doubly linked list. The index maps each
merge rank to the positions of its pair. Ranks are applied in ascending order, at all positions in
one step, and the new pairs formed with neighbouring symbols are added to the index. The work is
therefore proportional to the number of merges applied; ranks that never occur cost nothing.
"""

import heapq
from itertools import pairwise

import numpy as np

from lodgewind.llm.arrays import segment_offsets, run_starts, segment_sums
from lodgewind.runtime import register_module_by_value

register_module_by_value(__name__)

_SENTINEL = -1
_ENTRIES_PER_BATCH = 1 << 17


class MergeTable:
    """BPE merge rules, built from rows of (left id, right id, merged id) in rank order."""

    def __init__(self, rows: np.ndarray):
        pairs = rows[:, 0].astype(np.int64) << 32 | rows[:, 1]
        self.products = rows[:, 2]
        if len(np.unique(self.products)) < len(rows):
            raise ValueError(
                "several merges form the same token, so ranks do not apply in order"
            )
        # Append a sentinel greater than any pair so that `searchsorted` stays in bounds.
        self._ranks = np.append(np.argsort(pairs), _SENTINEL).astype(np.int32)
        self._pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if it has no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _SENTINEL)


class _PairIndex:
    """An index of mergeable pair positions in a symbol array with -1 around every word."""

    def __init__(self, symbols: np.ndarray, merges: MergeTable):
        # Store each node's fields contiguously for cache locality, since merges use random access.
        nodes = np.full((len(symbols), 4), _SENTINEL, np.int32)
        # `_rank` is the rank of the pair starting at each position; entries that differ are stale.
        self.symbols, self._previous, self._next, self._rank = nodes.T
        self.symbols[:] = symbols
        self._previous[1:] = self._next[:-1] = np.arange(
            len(symbols) - 1, dtype=np.int32
        )
        self._next += 1
        self._merges = merges
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, len(symbols), _ENTRIES_PER_BATCH):
            self._enter(
                start
                + np.flatnonzero(
                    symbols[start : start + _ENTRIES_PER_BATCH] != _SENTINEL
                )
            )

    def merge_all(self) -> None:
        """Apply merges in ascending rank order until no mergeable pairs remain."""
        while self._active:
            rank = heapq.heappop(self._active)
            candidates = np.concatenate(self._positions.pop(rank), dtype=np.intp)
            left = np.sort(candidates[self._rank[candidates] == rank])
            if len(left):
                self._merge(self._leftmost(left), self._merges.products[rank])

    def _enter(self, left: np.ndarray) -> None:
        """Index the mergeable pairs that start at the given positions."""
        ranks = self._merges.ranks(self.symbols[left], self.symbols[self._next[left]])
        self._rank[left] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | left)[ranks != _SENTINEL])
        ranks = entries >> 32
        left = entries.astype(np.int32)
        starts = run_starts(ranks).nonzero()[0]
        spans = pairwise([*starts.tolist(), len(left)])
        for rank, (start, end) in zip(ranks[starts].tolist(), spans, strict=True):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(left[start:end])

    def _leftmost(self, left: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in "aaa", by keeping every other one from the left."""
        overlaps = self._next[left[:-1]] == left[1:]
        if not overlaps.any():
            return left
        indices = np.arange(len(left))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return left[(indices - run_start) % 2 == 0]

    def _merge(self, left: np.ndarray, merged_id: int) -> None:
        right = self._next[left].astype(np.intp)
        successors = self._next[right]
        self.symbols[left] = merged_id
        self.symbols[right] = self._rank[right] = _SENTINEL
        self._next[left], self._previous[successors] = successors, left
        predecessors = self._previous[left].astype(np.intp)
        # Skip predecessors merged in this step, since they are already in `left`.
        self._enter(
            np.concatenate(
                [left, predecessors[self.symbols[predecessors] != merged_id]]
            )
        )


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, merges: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to concatenated words; return the flat token ids and new word lengths."""
    index = _PairIndex(
        np.insert(symbols.astype(np.int32), segment_offsets(lengths), _SENTINEL), merges
    )
    index.merge_all()
    is_token = index.symbols != _SENTINEL
    return index.symbols[is_token], segment_sums(is_token[1:], lengths + 1)
