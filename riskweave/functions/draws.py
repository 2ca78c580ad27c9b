"""Deterministic pseudorandom values derived from a row's key.

``rand()`` depends on a row's position in its partition, so it can change with the file layout or on
task retry. Hash-based draws are reproducible across runs and clusters. Draws with different
salts are independent of each other.
"""

import zlib

from riskweave.functions.formulas import literal

_MANTISSA_BITS = 53


def seeded_hash(key: str, seed: int, salt: str) -> str:
    """Compute a seeded 64-bit hash of ``key``. It is one-to-one for integer keys, so distinct keys never collide."""
    return f"xxhash64({zlib.crc32(f'{seed}:{salt}'.encode())}L, bigint({key}))"


def uniform(key: str, seed: int, salt: str) -> str:
    """Draw a deterministic uniform value in [0, 1) for ``key``."""
    return f"(shiftrightunsigned({seeded_hash(key, seed, salt)}, {64 - _MANTISSA_BITS}) / {literal(2.0**_MANTISSA_BITS)})"
