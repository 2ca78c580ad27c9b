"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

import json
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskweave.llm.ragged import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    to_values_and_offsets,
)
from riskweave.llm.vocabularies import Encoder, encode_by_segments

# The tokenizer is fastest on chunks of about this many words.
_WORDS_PER_CALL = 256

# The ideographic space is the highest whitespace code point.
_MAX_WHITESPACE_CODE_POINT = 0x3000


class ByteLevelVocabulary:
    """A byte-level BPE vocabulary that uses the standard pre-tokenizer regex and no normalizer."""

    adds_space = False

    def __init__(self, path: Path | str):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        has_custom_tokens = not all(
            token["special"] for token in config["added_tokens"]
        )
        if (
            not uses_byte_level_regex
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or has_custom_tokens
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
        self.spellings = _decode_vocab_entries(config["model"]["vocab"])

        # The pre-tokenizer regex always starts a new match at a space that is not preceded by whitespace.
        whitespace_end_bytes = [
            chr(cp).encode()[-1]
            for cp in range(_MAX_WHITESPACE_CODE_POINT + 1)
            if chr(cp).isspace()
        ]
        self.separable = np.zeros((256, 256), bool)
        self.separable[np.setdiff1d(np.arange(256), whitespace_end_bytes), ord(" ")] = (
            True
        )

    def encoder(self) -> Encoder:
        """Return an encoder that treats special token strings as ordinary text."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: encode_by_segments(
            texts, self.separable, partial(self._encode_words, tokenizer)
        )

    def _encode_words(
        self, tokenizer: Tokenizer, words: pa.BinaryArray
    ) -> pa.ListArray:
        """Encode words in chunks, then map tokens back to words by byte offset.

        Adjacent words are concatenated only where the pre-tokenizer will split them again.
        """
        data, offsets = to_values_and_offsets(words)
        is_boundary = np.arange(len(offsets)) % _WORDS_PER_CALL == 0
        is_boundary[1:-1] |= ~self.separable[
            data[offsets[1:-1] - 1], data[offsets[1:-1]]
        ]
        is_boundary[-1] = True
        chunks = (
            to_binary_array(data, offsets[is_boundary]).cast(pa.string()).to_pylist()
        )
        encoded = (
            tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_lengths = np.diff(to_values_and_offsets(self.spellings)[1])
        return to_list_array(
            ids, sizes_to_offsets(token_lengths[ids]).searchsorted(offsets)
        )


def _decode_vocab_entries(vocab: dict[str, int]) -> pa.BinaryArray:
    """Decode vocabulary entries to raw bytes, indexed by token id.

    Visible Latin-1 characters map to their own byte values; code points from U+0100 map to the remaining bytes.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 0x100))
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in vocab.items()
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )
