"""Rice coding to compress arrays of small integers and sorted hashes before a shuffle.

Each value is split into low bits, stored verbatim, and high bits, stored in unary. The split is derived from the
array's mean, so values average at most log2(mean) + 3 bits, regardless of outliers. An array is encoded as chunks
that can be decoded independently. Encoding is vectorised across all chunks, so run time depends on the values and
very little on the number of chunks.
"""

import numpy as np
import pyarrow as pa

from riskweave.llm import ragged

# Each non-empty chunk starts with a header: the value count, the number of trailing zero bits shared by all values,
# and the low-bit width. Ascending keys are delta-encoded, so their header also stores the first key.
_HEADER_DTYPE = np.dtype([("size", "<u4"), ("zeros", "u1"), ("width", "u1")])
_ASCENDING_HEADER_DTYPE = np.dtype([*_HEADER_DTYPE.descr, ("first", "<u8")])


def pack(
    numbers: np.ndarray, offsets: np.ndarray, ascending: bool = False
) -> pa.BinaryArray:
    """Rice-encode non-negative integers of up to 64 bits, in chunks delimited by ``offsets``."""
    non_empty = np.diff(offsets) > 0
    numbers = numbers.astype("<u8")
    starts = offsets[:-1][non_empty]
    sizes = np.diff(offsets)[non_empty]
    headers = np.zeros(
        len(sizes), _ASCENDING_HEADER_DTYPE if ascending else _HEADER_DTYPE
    )
    if ascending:
        headers["first"] = numbers[starts]
        numbers[1:] = np.diff(numbers)
        numbers[starts] = 0
    used_bits = int(np.bitwise_or.reduce(numbers)) or 1
    trailing_zeros = (used_bits & -used_bits).bit_length() - 1
    numbers >>= trailing_zeros
    width = min((int(numbers.mean()) // 2).bit_length(), 63) if len(numbers) else 0
    headers["size"], headers["zeros"], headers["width"] = sizes, trailing_zeros, width

    low_bits = np.unpackbits(
        numbers.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )
    unary_offsets = ragged.sizes_to_offsets((numbers >> width).astype(np.int64) + 1)
    unary_bits = np.zeros(unary_offsets[-1], np.uint8)
    unary_bits[unary_offsets[1:] - 1] = 1
    section_lengths = [
        8 * headers.itemsize,
        sizes * width,
        np.diff(unary_offsets[offsets])[non_empty],
    ]
    padding = -sum(section_lengths) % 8
    section_ids = _bit_section_ids(*section_lengths, padding)
    bits = np.zeros(len(section_ids), np.uint8)
    for section_id, section_bits in enumerate(
        (np.unpackbits(headers.view(np.uint8)), low_bits.ravel(), unary_bits)
    ):
        bits[section_ids == section_id] = section_bits
    byte_offsets = ragged.sizes_to_offsets((sum(section_lengths) + padding) // 8)
    return ragged.to_binary_array(
        np.packbits(bits), byte_offsets[ragged.sizes_to_offsets(non_empty)]
    )


def unpack(chunks: pa.Array, ascending: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Decode chunks into uint64 values and chunk offsets. The chunks may come from different ``pack`` calls."""
    header_dtype = _ASCENDING_HEADER_DTYPE if ascending else _HEADER_DTYPE
    data, byte_offsets = ragged.to_values_and_offsets(chunks)
    non_empty = np.diff(byte_offsets) > 0
    headers = (
        data[byte_offsets[:-1][non_empty, None] + np.arange(header_dtype.itemsize)]
        .view(header_dtype)
        .ravel()
    )
    sizes = headers["size"].astype(np.int64)
    offsets = ragged.sizes_to_offsets(sizes)
    low_lengths = sizes * headers["width"]
    starts = offsets[:-1]
    unary_lengths = (
        8 * (np.diff(byte_offsets)[non_empty] - header_dtype.itemsize) - low_lengths
    )
    bits = np.unpackbits(data)
    section_ids = _bit_section_ids(
        8 * header_dtype.itemsize, low_lengths, unary_lengths
    )

    widths = np.repeat(headers["width"], sizes)
    low_mask = np.arange(widths.max(initial=0), dtype=np.uint8) < widths[:, None]
    low_bits = np.zeros(low_mask.shape, np.uint8)
    low_bytes = np.zeros((len(widths), 8), np.uint8)
    low_bits[low_mask] = bits[section_ids == 1]
    low_bytes[:, : (low_bits.shape[1] + 7) // 8] = np.packbits(
        low_bits, axis=1, bitorder="little"
    )
    stop_positions = np.flatnonzero(bits[section_ids == 2].view(bool))
    quotients = np.diff(stop_positions, prepend=0) - 1
    quotients[starts] = (
        stop_positions[starts] - ragged.sizes_to_offsets(unary_lengths)[:-1]
    )
    numbers = (
        quotients.astype(np.uint64) << widths | low_bytes.view("<u8").ravel()
    ) << np.repeat(headers["zeros"], sizes)
    if ascending:
        numbers = numbers.cumsum()
        numbers += np.repeat(headers["first"] - numbers[starts], sizes)
    return numbers, offsets[ragged.sizes_to_offsets(non_empty)]


def _bit_section_ids(*section_lengths: np.ndarray | int) -> np.ndarray:
    """Return the section index of every bit across all chunks, given each section's length per chunk."""
    run_lengths = np.column_stack(np.broadcast_arrays(*section_lengths))
    return np.repeat(
        np.tile(np.arange(len(section_lengths), dtype=np.uint8), len(run_lengths)),
        run_lengths.ravel(),
    )
