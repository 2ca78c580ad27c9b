"""Sorted list intersection by galloping search (Bentley and Yao, 1976): exponential search, then binary search."""

import numpy as np

from riskweave.llm.ragged import span_indices

# Each search resumes where the previous one ended. The list is split into lanes of this length, searched in lockstep.
LANE_SIZE = 32


def split_shorter_longer(
    offsets: np.ndarray, other_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element indices of the shorter and the longer list in each pair, given the lists' offsets."""
    stacked_offsets = np.stack([offsets, other_offsets])
    order = np.diff(stacked_offsets).argsort(axis=0, kind="stable")
    starts, sizes = (
        np.take_along_axis(values, order, axis=0)
        for values in (stacked_offsets[:, :-1], np.diff(stacked_offsets))
    )
    return span_indices(starts[0], sizes[0]), span_indices(starts[1], sizes[1])


def find_lower_bounds(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Return the lower-bound index in ``longer`` of each value in ``shorter``. Both must end in the same value."""
    lanes = (
        np.append(shorter, shorter[-1:].repeat(-len(shorter) % LANE_SIZE))
        .reshape(-1, LANE_SIZE)
        .T.copy()
    )
    lower_bounds = np.empty(lanes.shape, np.int64)
    cursors = np.zeros(lanes.shape[1], np.int64)
    for step, targets in enumerate(lanes):
        lower_bounds[step] = cursors = galloping_search(longer, targets, cursors)
    return lower_bounds.T.ravel()[: len(shorter)]


def galloping_search(
    values: np.ndarray, targets: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """For each target, return the first index at or after its start where ``values[index] >= target``."""
    low, high = starts.copy(), starts.copy()
    advancing = np.flatnonzero(values[starts] < targets)
    stride = 1
    while len(advancing):
        prev_high = high[advancing]
        low[advancing] = prev_high + 1
        high[advancing] = next_high = np.minimum(prev_high + stride, len(values) - 1)
        advancing = advancing[values[next_high] < targets[advancing]]
        stride = 2 * stride
    unresolved = np.flatnonzero(low < high)
    while len(unresolved):
        middle = (low[unresolved] + high[unresolved]) // 2
        is_below_target = values[middle] < targets[unresolved]
        low[unresolved[is_below_target]] = middle[is_below_target] + 1
        high[unresolved[~is_below_target]] = middle[~is_below_target]
        unresolved = unresolved[low[unresolved] < high[unresolved]]
    return low
