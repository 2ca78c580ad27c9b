import math

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from riskweave.llm import rice
from riskweave.llm.ragged import to_list_array, to_values_and_offsets

UINT64_LISTS = st.lists(st.integers(0, 3) | st.integers(0, 2**64 - 1))


def pack_lists(lists, ascending=False):
    return rice.pack(
        *to_values_and_offsets(pa.array(lists, pa.list_(pa.uint64()))), ascending
    )


@settings(deadline=None)
@given(st.lists(UINT64_LISTS), st.lists(UINT64_LISTS))
@example([], [[]])
@example([[0, 0]], [])
@example([[2**64 - 1] * 3], [[2**63, 0]])
def test_unsorted_and_sorted_lists_round_trip_across_batches(first_batch, second_batch):
    for ascending, order_fn in ((False, list), (True, sorted)):
        batches = [list(map(order_fn, batch)) for batch in (first_batch, second_batch)]
        reversed_packed = pa.concat_arrays(
            [pack_lists(batch, ascending) for batch in batches]
        )[::-1]
        assert (
            to_list_array(*rice.unpack(reversed_packed, ascending)).to_pylist()
            == (batches[0] + batches[1])[::-1]
        )


def test_bits_per_value_are_bounded_by_log_mean_despite_outlier():
    counts = np.append(np.ones(10_000, np.uint64), np.uint64(10**9))
    assert (
        8 * len(pack_lists([counts])[0].as_py()) / len(counts)
        < math.log2(counts.mean()) + 3
    )


def test_ascending_encoding_exploits_sort_order_and_trailing_zero_bits():
    keys = (
        np.sort(np.random.default_rng(5).integers(2**36, size=2**16, dtype=np.uint64))
        << 28
    )
    assert (
        8 * len(pack_lists([keys], ascending=True)[0].as_py()) / len(keys) < 36 - 16 + 2
    )
