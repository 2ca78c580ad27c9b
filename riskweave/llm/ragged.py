"""Ragged array helpers for use within a task. Sequences are stored as a flat value array plus start offsets."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sequence sizes to start offsets, followed by the end offset of the last sequence."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def span_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the spans defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each integer sequence. Empty sequences sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from flat bytes and offsets without copying the bytes."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_values_and_offsets(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list or binary array."""
    if sequences.type.num_fields:
        sizes = sequences.value_lengths().fill_null(0).to_numpy()
        return sequences.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(
            sizes
        )
    sequences = sequences.cast(pa.binary())
    _, offset_buffer, data_buffer = sequences.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(sequences) + 1, 4 * sequences.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_block_slices(sequences: pa.Array, block_size: int) -> Iterator[slice]:
    """Yield slices of whole sequences, each covering at most ``block_size`` values plus one sequence."""
    ends = to_values_and_offsets(sequences)[1][1:] + np.arange(len(sequences))
    bounds = [
        0,
        *(np.flatnonzero(np.diff(ends // block_size)) + 1).tolist(),
        len(sequences),
    ]
    return (slice(start, stop) for start, stop in pairwise(bounds) if start < stop)


def apply_arrow_iter_udf(
    convert: Callable[[pa.Array], Iterator[pa.Array]], column: Column, return_type: str
) -> Column:
    """Apply ``convert`` to each Arrow batch of ``column``. It yields results in chunks to limit memory use."""

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from convert(batch)

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for each reference.
    return F.arrow_udf(convert_batches, return_type).asNondeterministic()(column)
