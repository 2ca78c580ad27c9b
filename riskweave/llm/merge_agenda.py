"""BPE-style merging of adjacent symbols in score order.

Each segment has an agenda of candidate merges for its adjacent pairs. The highest-scoring merge is applied, leftmost
first on ties, and the two new adjacent pairs are added as candidates. This repeats until no candidates remain.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from riskweave.llm.ragged import sizes_to_offsets

# For segments of up to this many symbols, a linear scan for the best merge is faster than maintaining a heap.
MAX_TABLE_WIDTH = 96

_SYMBOL_BITS = 31
_NO_MERGE = -1


class MergeRules:
    """BPE merge rules: ``merges`` maps symbol pairs to merged symbols, and ``scores`` is indexed by merged symbol."""

    def __init__(self, merges: Mapping[tuple[int, int], int], scores: Sequence[float]):
        self.merges = {
            left << _SYMBOL_BITS | right: merged
            for (left, right), merged in sorted(merges.items())
        }
        self.pairs = np.array([*self.merges, np.iinfo(np.int64).max])
        self.merged = np.array([*self.merges.values(), _NO_MERGE], np.int32)
        self.scores = np.array([*scores, -np.inf], np.float32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to each segment of ``symbols`` and return the resulting symbols and offsets."""
        finished = list(self._merge_in_tables(symbols, offsets))
        for segment in np.flatnonzero(np.diff(offsets) > MAX_TABLE_WIDTH):
            merged_symbols = self._merge_by_heap(
                symbols[offsets[segment] : offsets[segment + 1]].tolist()
            )
            finished.append((np.array([segment]), np.array([merged_symbols])))
        sizes = np.zeros(len(offsets) - 1, np.int64)
        for segments, table in finished:
            sizes[segments] = table.shape[1]
        new_offsets = sizes_to_offsets(sizes)
        result = np.empty(new_offsets[-1], np.int32)
        for segments, table in finished:
            result[new_offsets[segments, None] + np.arange(table.shape[1])] = table
        return result, new_offsets

    def _merge_in_tables(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge short segments in vectorised batches, yielding their indices and symbol rows as they finish.

        Each step applies one merge to all segments of the same width, which then join the next narrower batch.
        ``candidates`` holds the result of merging each symbol with its right neighbour.
        """
        sizes = np.diff(offsets)
        segments = np.empty(0, np.int64)
        table = np.empty(0, np.int32)
        candidates = np.empty(0, np.int32)
        for width in range(sizes.max(initial=0, where=sizes <= MAX_TABLE_WIDTH), 0, -1):
            new_segments = np.flatnonzero(sizes == width)
            new_rows = symbols[offsets[new_segments, None] + np.arange(width)]
            new_candidates = np.full(new_rows.shape, _NO_MERGE, np.int32)
            new_candidates[:, :-1] = self._look_up(new_rows[:, :-1], new_rows[:, 1:])
            segments = np.concatenate([segments, new_segments])
            table = np.concatenate([table.reshape(-1, width), new_rows])
            candidates = np.concatenate([candidates.reshape(-1, width), new_candidates])

            best_cols = self.scores[candidates].argmax(axis=1)
            has_merge = candidates[np.arange(len(best_cols)), best_cols] != _NO_MERGE
            yield segments[~has_merge], table[~has_merge]

            rows = np.flatnonzero(has_merge)
            cols = best_cols[has_merge]
            table[rows, cols] = merged = candidates[rows, cols]
            prev_symbols = table[rows, cols - 1]
            next_symbols = table[rows, (cols + 2) % width]
            candidates[rows, cols - 1] = np.where(
                cols > 0, self._look_up(prev_symbols, merged), _NO_MERGE
            )
            candidates[rows, cols] = np.where(
                cols + 2 < width, self._look_up(merged, next_symbols), _NO_MERGE
            )
            keep_mask = has_merge[:, None] & (
                np.arange(width) != best_cols[:, None] + 1
            )
            segments = segments[has_merge]
            table = table[keep_mask]
            candidates = candidates[keep_mask]

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long segment using a linked list and a heap. A heap entry is stale once either symbol changes."""
        n_symbols = len(symbols)
        prev_idx = list(range(-1, n_symbols))
        next_idx = list(range(1, n_symbols + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < n_symbols:
                merged = self.merges.get(symbols[left] << _SYMBOL_BITS | symbols[right])
                if merged is not None:
                    entry = (
                        -self.scores.item(merged),
                        left,
                        right,
                        symbols[left],
                        symbols[right],
                        merged,
                    )
                    heapq.heappush(heap, entry)

        for left in range(n_symbols - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, left_symbol, right_symbol, merged = heapq.heappop(heap)
            if symbols[left] == left_symbol and symbols[right] == right_symbol:
                symbols[left], symbols[right] = merged, None
                next_idx[left] = next_idx[right]
                prev_idx[next_idx[left]] = left
                push_candidate(prev_idx[left], left)
                push_candidate(left, next_idx[left])
        return [symbol for symbol in symbols if symbol is not None]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << _SYMBOL_BITS | right
        idx = self.pairs.searchsorted(pair_keys)
        return np.where(self.pairs[idx] == pair_keys, self.merged[idx], _NO_MERGE)
