"""A hierarchical index for Hamming search over 64-bit codes in Gray order, based on Tang et al. (2015).

Neighbours in Gray order share most of their bits. Each node stores only the bits that are common to all its
descendants and not already stored by an ancestor. The Hamming distance to a query therefore accumulates along a
path, and a subtree is pruned as soon as the distance exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

_FAN_OUT = 8
_PATHS_PER_BATCH = 2**15


@dataclass(frozen=True)
class TreeLevel:
    """One tree level: each node's bitmasks of known 1s and known 0s, and its minimum and maximum Gray rank."""

    ones: np.ndarray
    zeros: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


class GrayIndex:
    """A tree over leaves sorted by ascending Gray rank. Each leaf is a single code or a summary of a code range."""

    def __init__(self, leaves: TreeLevel):
        self.levels = [leaves]
        while len((children := self.levels[0]).ones) > 1:
            group_starts = np.arange(0, len(children.ones), _FAN_OUT)
            ones, zeros = (
                np.bitwise_and.reduceat(bits, group_starts)
                for bits in (children.ones, children.zeros)
            )
            parents = TreeLevel(
                ones,
                zeros,
                children.lowest[group_starts],
                np.maximum.reduceat(children.highest, group_starts),
            )
            residual_mask = ~np.repeat(ones | zeros, _FAN_OUT)[: len(children.ones)]
            self.levels[:1] = [
                parents,
                replace(
                    children,
                    ones=children.ones & residual_mask,
                    zeros=children.zeros & residual_mask,
                ),
            ]

    def search(
        self, codes: np.ndarray, ranks: np.ndarray, max_distance: int, prefix_bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, leaf) indices where the leaf may hold a code within ``max_distance`` of the query.

        Searches only for codes that follow the query in Gray order and share its first ``prefix_bits`` bits (at least
        one). A code's prefix determines its rank's prefix, so these codes form a contiguous range of ranks.
        """
        max_ranks = ranks | np.int64(2 ** (64 - prefix_bits) - 1)
        stack = [
            (
                0,
                np.arange(len(codes)),
                np.zeros(len(codes), np.int64),
                np.zeros(len(codes), np.uint8),
            )
        ]
        while stack:
            depth, query, node, distance = stack.pop()
            level = self.levels[depth]
            differing_bits = (level.ones[node] & ~codes[query]) | (
                level.zeros[node] & codes[query]
            )
            distance = distance + np.bitwise_count(differing_bits.view(np.uint64))
            in_rank_range = (level.highest[node] > ranks[query]) & (
                level.lowest[node] <= max_ranks[query]
            )
            active_paths = np.flatnonzero(in_rank_range & (distance <= max_distance))
            if depth == len(self.levels) - 1:
                yield query[active_paths], node[active_paths]
                continue
            for start in range(0, len(active_paths), _PATHS_PER_BATCH):
                paths = active_paths[start : start + _PATHS_PER_BATCH]
                children = (node[paths, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
                in_bounds = children < len(self.levels[depth + 1].ones)
                paths = np.repeat(paths, _FAN_OUT)[in_bounds]
                stack.append(
                    (depth + 1, query[paths], children[in_bounds], distance[paths])
                )
