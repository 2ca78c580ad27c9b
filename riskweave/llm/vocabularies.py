"""The tokenizer interface used by the corpus operators, and helpers for encoding blocks of texts.

A vocabulary has boundaries that no token can cross, such as the end of a word. Texts are split at these boundaries and
each distinct segment is encoded once per block. For prose, this deduplication avoids most of the work.
"""

import os
import re
from collections.abc import Callable
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa

from riskweave.llm.ragged import to_binary_array, to_list_array, to_values_and_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Larger blocks deduplicate more segments, but a block uses about twenty times its size in memory.
BLOCK_BYTES = 2**22

# Maps valid UTF-8 texts to one list of token ids per text.
Encoder = Callable[[pa.Array], pa.ListArray]

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class Vocabulary(Protocol):
    """A tokenizer that is serialized with the job, so executors do not need the tokenizer file."""

    # The byte sequence for each token id.
    spellings: pa.BinaryArray

    # Whether the tokenizer itself prepends a space to every text.
    adds_space: bool

    def encoder(self) -> Encoder:
        """Create an encoder that adds no special tokens. Call this inside a task."""


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / filename


def readable(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))


def decode_ids(ids: pa.ListArray, token_bytes: pa.BinaryArray) -> pa.BinaryArray:
    """Decode each list of token ids by concatenating the bytes of its tokens."""
    flat_ids, offsets = to_values_and_offsets(ids)
    data, byte_offsets = to_values_and_offsets(token_bytes.take(flat_ids))
    return to_binary_array(data, byte_offsets[offsets])


def encode_by_segments(
    texts: pa.Array, can_split: np.ndarray, encode_segments: Encoder
) -> pa.ListArray:
    """Encode texts, tokenizing each distinct segment once. ``can_split[x, y]`` allows a split between bytes x and y."""
    data, offsets = to_values_and_offsets(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = can_split[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = to_binary_array(data, boundaries).dictionary_encode()
    ids, token_offsets = to_values_and_offsets(
        encode_segments(segments.dictionary).take(segments.indices)
    )
    return to_list_array(ids, token_offsets[boundaries.searchsorted(offsets)])
