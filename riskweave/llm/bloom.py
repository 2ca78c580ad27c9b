"""The log-frequency Bloom filter of Talbot and Osborne (2007).

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level up to that one.
A lookup probes successive levels until the first miss. The error is one-sided: a level may be overestimated,
with exponentially decreasing probability, but is never underestimated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from riskweave.llm.texts import combine_hashes

_MAX_COUNT = 2**62


@dataclass(frozen=True)
class LogFrequencyCoding:
    """Count codec with levels a factor of ``base`` apart. Ten bits and five hashes give a 0.9% false positive rate."""

    base: float = 2.0
    bits_per_insertion: int = 10
    hashes: int = 5

    def encode(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Build a Bloom filter sized to fit the input. Keys must be distinct and counts positive."""
        levels = self._lowest_counts().searchsorted(counts, side="right")
        bits = np.zeros(
            64 * (int(levels.sum()) * self.bits_per_insertion // 64 + 1), bool
        )
        level = 1
        while len(keys):
            for positions in self._positions(keys, level, len(bits)):
                bits[positions] = True
            keys = keys[levels > level]
            levels = levels[levels > level]
            level += 1
        return np.packbits(bits, bitorder="little").tobytes()

    def probe(self, encoded: bytes, keys: np.ndarray) -> np.ndarray:
        """Return each key's level: the number of successful membership probes before the first miss."""
        filter_bytes = np.frombuffer(encoded, np.uint8)
        levels = np.zeros(len(keys), np.intp)
        active_indices = np.arange(len(keys))
        for level in range(1, len(self._lowest_counts())):
            found = np.ones(len(active_indices), np.uint8)
            for positions in self._positions(
                keys[active_indices], level, 8 * len(filter_bytes)
            ):
                found &= filter_bytes.take(positions >> 3) >> (
                    positions.astype(np.uint8) & 7
                )
            active_indices = active_indices.compress(found)
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels

    def counts_at(self, levels: np.ndarray) -> np.ndarray:
        """Estimate the count for each level as the geometric mean of its bounds, or 0 for level 0."""
        lower_bounds = self._lowest_counts()
        return np.append(0, np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1)))[levels]

    def _lowest_counts(self) -> np.ndarray:
        return np.unique(
            np.ceil(self.base ** np.arange(math.log(_MAX_COUNT, self.base)))
        )

    def _positions(
        self, keys: np.ndarray, level: int, n_bits: int
    ) -> Iterator[np.ndarray]:
        """Yield the keys' bit positions at a level, using double hashing (Kirsch and Mitzenmacher, 2006)."""
        hashes = combine_hashes(keys, np.uint64(level))
        stride = hashes << np.uint64(32)
        for _ in range(self.hashes):
            yield ((hashes >> np.uint64(32)) * np.uint64(n_bits) >> np.uint64(32)).view(
                np.int64
            )
            hashes += stride
