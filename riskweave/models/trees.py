"""Decision trees stored as node tables, and two batch scorers for tree ensembles.

The root is node 1. From internal node n, a row goes to 2n if its feature is at most the threshold,
otherwise to 2n + 1. Scoring and explanation both treat a tree as a set of leaves, each a box in
feature space. A batch is an (n_features, n_rows) matrix, and results do not depend on how rows are batched.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskweave.functions.formulas import require_columns

Node = Mapping[str, Any]

# Maximum nodes per model, since the model is held in memory and sent to every executor.
MAX_NODES = 500_000

# Lookup table size is quadratic in the number of leaves, so trees are processed in groups.
_LEAVES_PER_GROUP = 4096
_ROWS_PER_BATCH = 512

# Leaf lookups per batch, sized so that the indices and values fit in the CPU cache.
_LOOKUPS_PER_BATCH = 50_000

# A task clears its step function cache when it exceeds this many entries (about 64 MB).
_MAX_KEPT_STEPS = 4_000_000

_UNBOUNDED_INTERVAL = (-math.inf, math.inf)


class Leaf(NamedTuple):
    """A tree leaf. A row reaches it if ``lower < row[feature] <= upper`` for each entry of ``box``."""

    value: float
    box: dict[int, tuple[float, float]]


def leaves_by_tree(
    nodes: Iterable[Node],
    features: Sequence[str],
    leaf_value_fn: Callable[[Node], float],
) -> list[list[Leaf]]:
    """Convert node rows, in any order, to a list of reachable leaves per tree."""
    trees = defaultdict(dict)
    for node in nodes:
        trees[node["tree_no"]][node["node_no"]] = node
    split_features = {
        node["feature"]
        for tree in trees.values()
        for node in tree.values()
        if not node["is_leaf"]
    }
    require_columns(features, sorted(split_features), "the model's inputs")

    def iter_leaves(
        tree: Mapping[int, Node], node_no: int, box: dict
    ) -> Iterator[Leaf]:
        node = tree[node_no]
        if node["is_leaf"]:
            yield Leaf(leaf_value_fn(node), box)
            return
        feature = features.index(node["feature"])
        threshold = node["threshold"]
        lower, upper = box.get(feature, _UNBOUNDED_INTERVAL)
        if lower < threshold:
            yield from iter_leaves(
                tree, 2 * node_no, {**box, feature: (lower, min(upper, threshold))}
            )
        if threshold < upper:
            yield from iter_leaves(
                tree, 2 * node_no + 1, {**box, feature: (max(lower, threshold), upper)}
            )

    return [list(iter_leaves(trees[tree_no], 1, {})) for tree_no in sorted(trees)]


class TreeEnsembleScorer:
    """Sums the values of the leaves that each row reaches. Cost grows with the number of trees."""

    def __init__(self, trees: Sequence[Sequence[Leaf]]):
        group_size = max(_LEAVES_PER_GROUP // max(map(len, trees)), 1)
        self._groups = [
            _LeafMasks(trees[start : start + group_size])
            for start in range(0, len(trees), group_size)
        ]

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return sum(group.total(inputs) for group in self._groups)


class _LeafMasks:
    """Finds leaves using bitmasks instead of tree traversal, based on QuickScorer (Lucchese et al., 2015).

    Each leaf is one bit. For each feature, a lookup table maps every interval between adjacent
    thresholds to a mask of the matching leaves. ANDing a row's masks yields exactly one set bit per tree.
    """

    def __init__(self, trees: Sequence[Sequence[Leaf]]):
        n_bits = np.iinfo(np.uint16).bits
        words = [
            leaves[start : start + n_bits]
            for leaves in trees
            for start in range(0, len(leaves), n_bits)
        ]
        word_idx, bit_idx, leaves = zip(
            *(
                (w, b, leaf)
                for w, word in enumerate(words)
                for b, leaf in enumerate(word)
            )
        )
        leaf_bits = 1 << np.array(bit_idx, np.uint16)

        # A word with no bits set selects the trailing sentinel value, which is 0.
        self._values = np.zeros((len(words), n_bits + 1))
        self._values[word_idx, bit_idx] = [leaf.value for leaf in leaves]
        self._word_starts = np.arange(len(words)) * (n_bits + 1)
        self._tables = []
        for feature, bounds in _bounds_by_feature(leaves).items():
            edges = np.unique(np.append(bounds, _UNBOUNDED_INTERVAL))
            toggles = np.zeros((len(edges), len(words)), np.uint16)
            for edge_idx in edges.searchsorted(bounds):
                np.bitwise_xor.at(toggles, (edge_idx, word_idx), leaf_bits)
            self._tables.append(
                (feature, edges[1:-1], np.bitwise_xor.accumulate(toggles))
            )

    def total(self, inputs: np.ndarray) -> np.ndarray:
        lookups = [
            (masks, edges.searchsorted(inputs[feature]))
            for feature, edges, masks in self._tables
        ]
        totals = np.empty(inputs.shape[1])
        batch_size = max(_LOOKUPS_PER_BATCH // len(self._values), 1)
        for start in range(0, len(totals), batch_size):
            batch = slice(start, start + batch_size)
            leaf_mask = ~np.zeros((len(totals[batch]), len(self._values)), np.uint16)
            for masks, bin_idx in lookups:
                leaf_mask &= masks.take(bin_idx[batch], axis=0)
            totals[batch] = self._values.take(
                np.bitwise_count(leaf_mask - 1) + self._word_starts
            ).sum(axis=1)
        return totals


class StepFunctionScorer:
    """Sums leaf values when only the first feature has high cardinality, at a cost independent of the tree count.

    Rows with equal values for all other features share a profile. Within a profile, the sum is a step
    function of the first feature, which each task computes on first use and caches.
    Leaf values are stored as fixed-point integers, so results do not depend on the order profiles are seen in.
    """

    def __init__(self, trees: Sequence[Sequence[Leaf]]):
        leaves = [leaf for tree in trees for leaf in tree]
        self._bounds = _bounds_by_feature(leaves)
        self._unit = 2.0 ** (
            math.frexp(sum(max(abs(leaf.value) for leaf in tree) for tree in trees))[1]
            - 60
        )
        quantized_values = np.rint([leaf.value / self._unit for leaf in leaves]).astype(
            np.int64
        )

        # Sweeping along the first feature, each leaf's value is added at its lower edge and removed at its upper edge.
        self._edges, edge_idx = np.unique(
            self._bounds.pop(0).ravel(), return_inverse=True
        )
        order = edge_idx.argsort()
        self._edge_of = edge_idx[order]
        self._leaf_of = order % len(leaves)
        self._change = np.append(quantized_values, -quantized_values)[order]
        self._profiles = None

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        values = np.ascontiguousarray(inputs[1:].T)
        profiles = pa.Array.from_buffers(
            pa.binary(8 * values.shape[1]), len(values), [None, pa.py_buffer(values)]
        )
        if self._profiles is None or len(self._steps) > _MAX_KEPT_STEPS:
            self._profiles, self._steps, self._sums = (
                profiles[:0],
                np.array([-1]),
                np.array([0]),
            )
        profile_idx = pc.index_in(profiles, self._profiles)
        if profile_idx.null_count:
            self._learn(profiles.filter(profile_idx.is_null()).unique())
            profile_idx = pc.index_in(profiles, self._profiles)
        step_keys = profile_idx.to_numpy().astype(np.int64) * len(
            self._edges
        ) + self._edges.searchsorted(inputs[0])
        return self._sums[self._steps.searchsorted(step_keys) - 1] * self._unit

    def _learn(self, profiles: pa.Array) -> None:
        """Compute and cache the step functions of new profiles. Each step is keyed by its profile and edge index."""
        values = np.array(
            [np.frombuffer(profile) for profile in profiles.to_pylist()]
        ).T
        steps, sums = [self._steps], [self._sums]
        for start in range(0, len(profiles), _ROWS_PER_BATCH):
            profile_idx, change_idx = self._changes_met(
                values[:, start : start + _ROWS_PER_BATCH]
            )
            step_keys = (len(self._profiles) + start + profile_idx) * len(
                self._edges
            ) + self._edge_of[change_idx]
            run_ends = np.flatnonzero(np.diff(step_keys, append=-1))
            steps.append(step_keys[run_ends])
            sums.append(self._change[change_idx].cumsum()[run_ends])
        self._profiles = pa.concat_arrays([self._profiles, profiles])
        self._steps, self._sums = np.concatenate(steps), np.concatenate(sums)

    def _changes_met(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (profile, change) indices where the profile is within the bounds of the change's leaf."""
        in_bounds = np.ones((profiles.shape[1], len(self._change)), bool)
        for feature, bounds in self._bounds.items():
            lower, upper = bounds[:, self._leaf_of]
            values, value_idx = np.unique(profiles[feature - 1], return_inverse=True)
            in_bounds &= ((lower < values[:, None]) & (values[:, None] <= upper))[
                value_idx
            ]
        return np.divmod(np.flatnonzero(in_bounds), len(self._change))


def _bounds_by_feature(leaves: Sequence[Leaf]) -> dict[int, np.ndarray]:
    """Return a (2, n_leaves) array of lower and upper bounds for the first feature and each split feature."""
    return {
        feature: np.array(
            list(zip(*(leaf.box.get(feature, _UNBOUNDED_INTERVAL) for leaf in leaves)))
        )
        for feature in sorted({0}.union(*(leaf.box for leaf in leaves)))
    }
