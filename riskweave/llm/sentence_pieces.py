"""SentencePiece encoding and decoding for BPE models with byte fallback.

Token ids are produced by merging adjacent pairs in score order. The distinct segments in each Arrow batch are
verified against the sentencepiece library, and any mismatch fails the job. No shuffle is required.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskweave.llm.frames import with_struct_fields
from riskweave.llm.merge_agenda import MergeRules
from riskweave.llm.ragged import (
    to_list_array,
    iter_block_slices,
    sizes_to_offsets,
    apply_arrow_iter_udf,
    to_values_and_offsets,
)
from riskweave.llm.texts import text_bytes
from riskweave.llm.vocabularies import (
    BLOCK_BYTES,
    Encoder,
    encode_by_segments,
    readable,
    decode_ids,
)

SPACE_MARK = "▁"

# This text does not round-trip through a model that normalises case, character width or whitespace.
_PROBE_TEXT = "  Ｗide  ﬁ É\t\n e\u0301 "

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = np.array([0x80, 0x800, 0x10000])

# No piece can contain this character, so it safely delimits segments when the library encodes several at once.
_SEPARATOR = b"\0"
_SEGMENTS_PER_CHECK = 8

# Neither byte is valid in UTF-8. When decoding, 0xFF marks a control id and 0xFE replaces any literal 0xFF.
_CONTROL, _ILLEGAL = b"\xff", b"\xfe"

_IDS_PER_DECODE_BLOCK = 2**18


class TokenizerMismatchError(ValueError):
    """Raised when the encoding differs from the sentencepiece library's, for example with a non-BPE model."""


class PieceVocabulary:
    """Vocabulary of a SentencePiece model with byte fallback and no normalisation other than a prefix space.

    If ``verify`` is set, every distinct encoded segment is checked against the sentencepiece library.
    """

    def __init__(self, path: Path | str, verify: bool = True):
        self.model = Path(path).read_bytes()
        self.verify = verify
        processor = SentencePieceProcessor(model_proto=self.model)
        ids = range(processor.get_piece_size())
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if (
            processor.unk_id() in self.byte_ids
            or processor.decode(processor.encode(_PROBE_TEXT)) != _PROBE_TEXT
        ):
            raise ValueError(f"{path} normalises texts or has no byte fallback.")
        self.adds_space = len(processor.encode(_SEPARATOR)) > 1
        self.unknown_id = processor.unk_id()
        self.is_control = np.array([processor.is_control(piece_id) for piece_id in ids])

        reserved = {self.unknown_id: processor.decode([self.unknown_id]).encode()}
        reserved |= dict.fromkeys(np.flatnonzero(self.is_control).tolist(), b"")
        reserved |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        piece_to_id = {
            processor.id_to_piece(i).replace(SPACE_MARK, " "): i
            for i in ids
            if i not in reserved
        }
        id_to_bytes = reserved | {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        self.spellings = pa.array(
            [id_to_bytes[piece_id] for piece_id in ids], pa.binary()
        )
        self.opens_word = np.isin(
            ids,
            [
                piece_id
                for piece, piece_id in piece_to_id.items()
                if piece.startswith(" ")
            ],
        )

        splits = (
            (piece[:pos], piece[pos:])
            for piece in piece_to_id
            for pos in range(1, len(piece))
        )
        merges = {
            (piece_to_id[a], piece_to_id[b]): piece_to_id[a + b]
            for a, b in splits
            if a in piece_to_id and b in piece_to_id
        }
        self.rules = MergeRules(
            merges, [processor.get_score(piece_id) for piece_id in ids]
        )
        self.characters = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }

        # Two characters cannot merge into one token unless their boundary bytes are adjacent in some piece.
        piece_bytes = np.frombuffer(
            _CONTROL.join(map(str.encode, piece_to_id)), np.uint8
        )
        self.separable = np.ones((256, 256), bool)
        self.separable[piece_bytes[:-1], piece_bytes[1:]] = self.separable[
            :, 0x80:0xC0
        ] = False

    def encoder(self) -> Encoder:
        """Return a function that encodes texts without BOS or EOS ids. Empty texts produce no ids."""
        processor = (
            SentencePieceProcessor(model_proto=self.model) if self.verify else None
        )
        prefix = b" " * self.adds_space
        space_mark = SPACE_MARK.encode()

        # Out-of-vocabulary characters map to symbols above the id range, so they never merge.
        symbols = np.arange(0x110000, dtype=np.int32) + len(self.spellings)
        symbols[list(self.characters)] = list(self.characters.values())

        def encode(texts: pa.Array) -> pa.ListArray:
            normalised = pa.array(
                [
                    text and prefix + text.replace(space_mark, b" ")
                    for text in texts.to_pylist()
                ],
                pa.binary(),
            )
            return encode_by_segments(
                normalised,
                self.separable,
                partial(self._encode_segments, symbols, processor),
            )

        return encode

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text, stripping the prefix space added during encoding."""
        flat_ids, offsets = to_values_and_offsets(ids)
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.spellings)),
            flat_ids,
            self.unknown_id,
        ).astype(np.int32)
        is_control = self.is_control[flat_ids]
        non_control_ids = np.append(flat_ids[~is_control], self.unknown_id)
        has_prefix = (
            self.opens_word[
                non_control_ids[sizes_to_offsets(~is_control)[offsets[:-1]]]
            ]
            & self.adds_space
        )

        # A control id decodes to nothing, but the bytes on either side of it must not combine into a character.
        control_id, illegal_id = self.byte_ids[[ord(_CONTROL), ord(_ILLEGAL)]]
        marked_ids = np.where(
            is_control,
            control_id,
            np.where(flat_ids == control_id, illegal_id, flat_ids),
        )
        decoded_bytes = decode_ids(
            to_list_array(marked_ids, offsets), self.spellings
        ).to_pylist()
        texts = ("".join(map(readable, data.split(_CONTROL))) for data in decoded_bytes)
        return pa.array(
            [
                text[start:]
                for text, start in zip(texts, has_prefix.tolist(), strict=True)
            ],
            pa.string(),
        )

    def character_ends(self, ids: pa.ListArray) -> pa.ListArray:
        """Return the end offset, counted in complete characters, of each token produced by ``encoder``."""
        flat_ids, offsets = to_values_and_offsets(ids)
        data, byte_offsets = to_values_and_offsets(self.spellings.take(flat_ids))
        char_offsets = sizes_to_offsets(np.roll(data, -1) & 0xC0 != 0x80)[byte_offsets]
        text_starts = np.repeat(
            char_offsets[offsets[:-1]] + self.adds_space, np.diff(offsets)
        )
        return to_list_array((char_offsets[1:] - text_starts).astype(np.int32), offsets)

    def _encode_segments(
        self,
        symbols: np.ndarray,
        processor: SentencePieceProcessor | None,
        segments: pa.BinaryArray,
    ) -> pa.ListArray:
        data, byte_offsets = to_values_and_offsets(segments)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        merged, offsets = self.rules.apply(
            symbols[code_points], sizes_to_offsets(data & 0xC0 != 0x80)[byte_offsets]
        )

        oov_code_points = merged - len(self.spellings)
        sizes = 1 + _UTF8_LENGTH_THRESHOLDS.searchsorted(oov_code_points, "right")
        ids = np.repeat(merged, sizes)
        fallback_bytes = (
            oov_code_points[oov_code_points >= 0]
            .astype("<i4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids[ids >= len(self.spellings)] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        if processor is not None:
            self._check(processor, segments, ids)
        return to_list_array(ids, sizes_to_offsets(sizes)[offsets])

    def _check(
        self,
        processor: SentencePieceProcessor,
        segments: pa.BinaryArray,
        ids: np.ndarray,
    ) -> None:
        inputs = [
            _SEPARATOR + _SEPARATOR.join(batch)
            for batch in batched(segments.to_pylist(), _SEGMENTS_PER_CHECK)
        ]
        encodings = processor.encode(inputs, num_threads=1) if inputs else []
        expected = np.fromiter(
            chain.from_iterable(encoding[self.adds_space :] for encoding in encodings),
            np.int32,
        )
        separator_id = self.byte_ids[ord(_SEPARATOR)]
        if not np.array_equal(
            expected[expected != separator_id], ids[ids != separator_id]
        ):
            raise TokenizerMismatchError(
                "The sentencepiece library encodes differently. Is this a plain BPE model?"
            )


def with_piece_ids(documents: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text`` without BOS or EOS ids.

    Null or empty texts produce no ids. Merges with equal scores are applied leftmost first. Control token strings
    are treated as ordinary text, U+2581 as a space, and invalid UTF-8 bytes as U+FFFD. Rows are encoded
    independently, so duplicate rows are preserved and get the same ids.
    """
    return documents.withColumn(
        "ids",
        apply_arrow_iter_udf(
            partial(_encode_blocks, vocabulary), text_bytes(), "array<int>"
        ),
    )


def with_piece_spans(documents: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add ``ids`` as in ``with_piece_ids``, and ``ends``, the character offset at which each token ends.

    Each token starts where the previous one ends, so labelled text spans can be mapped to tokens. A character
    encoded with byte fallback is assigned to its last byte token. Its other byte tokens have empty spans, as does
    the prefix space added by the model. Null or empty texts produce no offsets.
    """

    def encode_batch(texts: pa.Array) -> Iterator[pa.Array]:
        for ids in _encode_blocks(vocabulary, texts):
            yield pa.StructArray.from_arrays(
                [ids, vocabulary.character_ends(ids)], ["ids", "ends"]
            )

    return with_struct_fields(
        documents,
        apply_arrow_iter_udf(
            encode_batch, text_bytes(), "struct<ids: array<int>, ends: array<int>>"
        ),
    )


def with_decoded_text(df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``. A null or empty list decodes to an empty string.

    Control ids produce no output. Null and out-of-range ids decode as the unknown token, and each invalid UTF-8
    byte decodes as U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> Iterator[pa.Array]:
        return (
            vocabulary.decode(ids[block])
            for block in iter_block_slices(ids, _IDS_PER_DECODE_BLOCK)
        )

    return df.withColumn(
        "decoded", apply_arrow_iter_udf(decode_batch, F.col("ids"), "string")
    )


def _encode_blocks(
    vocabulary: PieceVocabulary, texts: pa.Array
) -> Iterator[pa.ListArray]:
    encode = vocabulary.encoder()
    for block in iter_block_slices(texts, BLOCK_BYTES):
        yield encode(pa.array(map(readable, texts[block].to_pylist()), pa.binary()))
