"""Hash the n-grams of a block of texts into keys, assign the keys to shards and count them incrementally.

A single token is keyed by its 64-bit hash. A phrase (any longer n-gram) is only ever looked up in a Bloom filter, so
its key is truncated to the shard bits plus 32 more. In a shard of two million phrases, this adds 0.05% to the filter's
false positive rate.
"""

import numpy as np
import pyarrow as pa

from riskweave.llm.texts import combine_hashes, flatten, hash_all

# Words never contain a space, so this token cannot collide with one. It also serves as the start-of-text token.
_END_TOKEN = b" "

_PHRASE_BITS_IN_SHARD = 32


class NGrams:
    """Per-token arrays for a block of texts: row index, token key and, by length, the key of the phrase ending there."""

    def __init__(self, texts: pa.Array, order: int, n_shards: int):
        self.rows, self.words = flatten(
            [
                hash_all([*text.lower().split(), _END_TOKEN])
                for text in texts.to_pylist()
            ]
        )
        self.firsts = np.flatnonzero(np.diff(self.rows, prepend=-1))
        self.phrases = np.empty((order - 1, len(self.words)), np.uint64)
        unused_bits = 64 - _PHRASE_BITS_IN_SHARD - (n_shards - 1).bit_length()
        hashes = self.words
        for length in range(2, order + 1):
            hashes = combine_hashes(
                self.shifted(hashes, at_start=self.words[-1]) + np.uint64(length),
                self.words,
            )
            self.phrases[length - 2] = hashes >> unused_bits << unused_bits

    def shifted(self, values: np.ndarray, at_start: np.generic) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``at_start`` for the first token."""
        lagged = np.roll(values, 1)
        lagged[self.firsts] = at_start
        return lagged


class ShardOffsets:
    """The non-empty ``shards`` for sorted arrays of word and phrase keys, and each shard's offsets into both arrays."""

    def __init__(self, words: np.ndarray, phrases: np.ndarray, n_shards: int):
        word_shards, phrase_shards = (
            ((keys >> 32) * n_shards >> 32).astype(np.int32)
            for keys in (words, phrases)
        )
        self.shards = np.union1d(word_shards, phrase_shards)
        self.words = word_shards.searchsorted(np.append(self.shards, n_shards))
        self.phrases = phrase_shards.searchsorted(np.append(self.shards, n_shards))


class KeyCounter:
    """Accumulates counts by key. To bound memory, buffered entries are merged once they outnumber the aggregated keys."""

    def __init__(self):
        self.keys = [np.empty(0, np.uint64)]
        self.counts = [np.empty(0, np.uint64)]
        self.waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add a batch of keys and their counts."""
        self.keys.append(keys)
        self.counts.append(counts)
        self.waiting += len(keys)
        if self.waiting > len(self.keys[0]):
            self.sums()

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge any buffered entries and return the distinct keys in ascending order with their total counts."""
        if self.waiting:
            keys = np.concatenate(self.keys)
            counts = np.concatenate(self.counts)
            order = np.argsort(keys)
            keys = keys[order]
            group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            self.keys, self.counts, self.waiting = (
                [keys[group_starts]],
                [np.add.reduceat(counts[order], group_starts)],
                0,
            )
        return self.keys[0], self.counts[0]
