"""Executor-side text utilities: bounded blocks of UTF-8 bytes, word splitting, and 64-bit hashing.

``bytes.split`` and ``bytes.lower`` are ASCII-only, which matches this package's definition of words and case.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches the seed of Spark's xxhash64, so hashes computed in Python equal those computed in SQL.
HASH_SEED = 42

# The two multipliers of SplitMix64, and 2**64 divided by the golden ratio.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Small enough for a block's working arrays to fit in the CPU cache.
_BLOCK_BYTES = 2**17


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def block_bounds(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int]]:
    """Return index ranges that split ``texts`` into blocks of at most ``block_bytes`` plus one text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    return pairwise(
        [0, *(np.flatnonzero(np.diff(ends // block_bytes)) + 1).tolist(), len(texts)]
    )


def map_text_blocks(
    func: Callable[[list[bytes]], Mapping[str, np.ndarray]],
    text_col: Column,
    fields: str,
) -> Column:
    """Apply ``func`` to blocks of the non-null binary ``text_col`` and return a struct column of ``fields``."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = (
            func(texts[start:end].to_pylist())
            for start, end in block_bounds(texts, _BLOCK_BYTES)
        )
        return pa.concat_arrays(
            [pa.record_batch(dict(result)).to_struct_array() for result in results]
        )

    # The UDF is deterministic. Marking it nondeterministic stops Spark from re-evaluating it to filter on its result.
    return F.arrow_udf(process_batch, f"struct<{fields}>").asNondeterministic()(
        text_col
    )


def hash_all(items: Iterable[bytes]) -> np.ndarray:
    """Return the XXH64 hash of each item."""
    return np.fromiter(map(xxh64_intdigest, items, repeat(HASH_SEED)), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on the argument order."""
    return mix64(left * GOLDEN_RATIO_64 + right)


def flatten(hashes_by_row: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-row hashes into parallel arrays of row indices and hashes."""
    row_indices = np.repeat(
        np.arange(len(hashes_by_row)), [len(hashes) for hashes in hashes_by_row]
    )
    return row_indices, np.concatenate([np.empty(0, np.uint64), *hashes_by_row])
