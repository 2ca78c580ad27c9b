"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Tokens are the words of a text, with A-Z lowercased, plus an end-of-text marker. All training n-grams are counted by
hash, without pruning. The filter is sharded by hash range. The shards are broadcast if their total size is small
enough; otherwise, each block of texts shuffles its distinct n-grams to the shards. Both strategies give the same
scores. Keys, counts and lookup responses are Rice-coded whenever they are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskweave.cluster import materialize
from riskweave.llm import rice
from riskweave.llm.bloom import LogFrequencyCoding
from riskweave.llm.ngrams import NGrams, ShardOffsets, KeyCounter
from riskweave.llm.ragged import iter_block_slices
from riskweave.llm.texts import block_bounds, text_bytes


class _Shard(NamedTuple):
    """A shard's Bloom filter, sorted unigram keys and exact unigram counts. Empty by default."""

    filter: bytes = bytes(8)
    words: bytes = b""
    word_counts: bytes = b""


class _LookupResponse(NamedTuple):
    """The result of a shard lookup: filter levels for all requested keys, and exact counts for unigrams."""

    word_levels: np.ndarray
    word_counts: np.ndarray
    phrase_levels: np.ndarray


_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        **dict.fromkeys(_Shard._fields, pa.binary()),
        "tokens": pa.int64(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "shard": pa.int32(),
        **dict.fromkeys(_LookupResponse._fields, pa.binary()),
    }
)
_COUNTS_SCHEMA = (
    "shard int, words binary, word_counts binary, phrases binary, phrase_counts binary"
)
_REQUEST_SCHEMA = "block bigint, shard int, asked_words binary, asked_phrases binary"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)

_TEXT_COMPRESSION_LEVEL = 6

# Each shard decodes its incoming rows in chunks of this many bytes of keys.
_DECODED_BYTES = 2**18


@dataclass(frozen=True)
class ModelSettings:
    """Settings for n-gram order, smoothing and partitioning.

    Unigram probabilities use additive smoothing with ``pseudocount``. A context seen c times is interpolated with the
    next shorter one, which is weighted as ``backoff_weight`` * sqrt(c) observations. This is Witten-Bell smoothing with
    the number of distinct continuations estimated by Heaps' law, so the filter only needs to store counts.
    """

    order: int = 2
    pseudocount: float = 0.1
    backoff_weight: float = 100.0
    coding: LogFrequencyCoding = LogFrequencyCoding()
    block_bytes: int = 4 * 2**20
    text_bytes_per_shard: int = 16 * 2**20
    max_broadcast_bytes: int = 192 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: materialized shards, each with its part of the filter and exact unigram counts, plus totals."""

    settings: ModelSettings
    shards: DataFrame
    n_shards: int
    n_bytes: int
    train_tokens: int
    vocabulary: int


def fit_language_model(
    documents: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Fit the model by counting all n-grams. A null text counts as one end marker, and rows are not deduplicated.

    Counts are pre-aggregated within each block of texts before the shuffle, so even the most frequent word is sent to
    its shard only once per block. Empty input produces an empty model, which assigns every text probability 1.
    """
    texts = documents.select(text_bytes().alias("text"))
    n_shards = math.ceil(
        (texts.agg(F.sum(F.length("text"))).first()[0] or 1)
        / settings.text_bytes_per_shard
    )
    block_counts = texts.mapInArrow(
        partial(_count_block_ngrams, settings, n_shards), _COUNTS_SCHEMA
    )
    shards = materialize(
        block_counts.repartitionById(n_shards, "shard").mapInArrow(
            partial(_build_shard, settings.coding), from_arrow_schema(_SHARD_SCHEMA)
        )
    )
    shard_bytes = F.length("filter") + F.length("words") + F.length("word_counts")
    n_bytes, n_tokens, word_bytes = shards.agg(
        F.sum(shard_bytes), F.sum("tokens"), F.sum(F.length("words"))
    ).first()
    return LanguageModel(
        settings, shards, n_shards, n_bytes or 0, n_tokens or 0, (word_bytes or 0) // 8
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row of scores per row of ``documents``, even if ids are null or duplicated.

    - ``doc_id``, ``n_tokens``, and ``n_known``, the number of tokens that occur in the training texts
    - ``score``: the log10 probability of the text under the smoothed n-gram model
    - ``unigram_score``: the log10 probability from exact unigram counts, as a baseline for comparison

    A null or empty text has one token, the end marker.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    settings = model.settings
    scorer = _Scorer(
        settings,
        model.n_shards,
        model.train_tokens + settings.pseudocount * (model.vocabulary + 1),
    )
    score_fn = (
        _score_with_broadcast_shards
        if model.n_bytes <= settings.max_broadcast_bytes
        else _score_with_partitioned_shards
    )
    return score_fn(texts, model.shards, scorer)


@dataclass(frozen=True)
class _Scorer:
    """The model parameters that a scoring task needs in addition to the shards."""

    settings: ModelSettings
    n_shards: int
    smoothed_total: float

    def look_up(
        self, shard: _Shard, words: np.ndarray, phrases: np.ndarray
    ) -> _LookupResponse:
        """Look up word and phrase keys in the shard they belong to."""
        known_words = np.frombuffer(shard.words, np.uint64)
        exact_counts = np.zeros(len(words), np.uint64)
        if len(known_words):
            positions = known_words.searchsorted(words).clip(max=len(known_words) - 1)
            counts = np.frombuffer(
                shard.word_counts, f"<u{len(shard.word_counts) // len(known_words)}"
            )
            exact_counts = np.where(
                known_words[positions] == words, counts[positions], exact_counts
            )
        levels = self.settings.coding.probe(
            shard.filter, np.concatenate([words, phrases])
        )
        return _LookupResponse(levels[: len(words)], exact_counts, levels[len(words) :])

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probabilities for the given token counts."""
        return (counts + self.settings.pseudocount) / self.smoothed_total


class _Block:
    """A block of rows to score, with its n-grams deduplicated so that each is looked up once."""

    def __init__(self, rows: pa.RecordBatch, scorer: _Scorer):
        self.ids, self.scorer = rows["doc_id"], scorer
        self.grams = NGrams(rows["text"], scorer.settings.order, scorer.n_shards)
        self.words, self.word_of = np.unique(self.grams.words, return_inverse=True)
        self.phrases, self.phrase_of = np.unique(
            self.grams.phrases, return_inverse=True
        )

    def questions(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Return (shard id, word keys, phrase keys) for each shard to query, in ascending shard order."""
        offsets = ShardOffsets(self.words, self.phrases, self.scorer.n_shards)
        words = np.split(self.words, offsets.words[1:-1])
        phrases = np.split(self.phrases, offsets.phrases[1:-1])
        return zip(offsets.shards.tolist(), words, phrases, strict=True)

    def scores(self, responses: Iterable[_LookupResponse]) -> pa.RecordBatch:
        """Score the rows from the lookup responses, which must be in the same order as ``questions``."""
        settings = self.scorer.settings
        row_indices = self.grams.rows
        merged = _LookupResponse(*map(np.concatenate, zip(*responses, strict=True)))
        exact_counts = merged.word_counts[self.word_of]
        counts = settings.coding.counts_at(merged.word_levels)[self.word_of]
        n_train_texts = counts[-1]
        probability = self.scorer.alone(counts)
        for ngram_counts in settings.coding.counts_at(merged.phrase_levels)[
            self.phrase_of
        ]:
            context_counts = self.grams.shifted(counts, at_start=n_train_texts)
            # An n-gram cannot be more frequent than its parts. This cap removes many of the filter's false positives.
            counts = np.minimum(ngram_counts, np.minimum(context_counts, counts))
            backoff = settings.backoff_weight * np.sqrt(context_counts.clip(min=1))
            probability = (counts + backoff * probability) / (context_counts + backoff)
        return pa.record_batch(
            {
                "doc_id": self.ids,
                "n_tokens": np.bincount(row_indices),
                "n_known": np.bincount(
                    row_indices[exact_counts > 0], minlength=len(self.ids)
                ),
                "unigram_score": np.bincount(
                    row_indices, np.log10(self.scorer.alone(exact_counts))
                ),
                "score": np.bincount(row_indices, np.log10(probability.clip(max=1))),
            }
        )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for start, end in block_bounds(batch["text"], block_bytes):
            yield batch[start:end]


def _count_block_ngrams(
    settings: ModelSettings, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _iter_blocks(batches, settings.block_bytes):
        ngrams = NGrams(rows["text"], settings.order, n_shards)
        words, word_counts = np.unique(ngrams.words, return_counts=True)
        phrases, phrase_counts = np.unique(ngrams.phrases, return_counts=True)
        offsets = ShardOffsets(words, phrases, n_shards)
        yield pa.record_batch(
            {
                "shard": offsets.shards,
                "words": rice.pack(words, offsets.words, ascending=True),
                "word_counts": rice.pack(word_counts, offsets.words),
                "phrases": rice.pack(phrases, offsets.phrases, ascending=True),
                "phrase_counts": rice.pack(phrase_counts, offsets.phrases),
            }
        )


def _build_shard(
    coding: LogFrequencyCoding, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_id = None
    word_counter = KeyCounter()
    phrase_counter = KeyCounter()
    for partial_counts in (
        chunk
        for batch in batches
        for chunk in _iter_decode_batches(batch, "words", "phrases")
    ):
        shard_id = partial_counts["shard"][0].as_py()
        word_counter.add(
            rice.unpack(partial_counts["words"], ascending=True)[0],
            rice.unpack(partial_counts["word_counts"])[0],
        )
        phrase_counter.add(
            rice.unpack(partial_counts["phrases"], ascending=True)[0],
            rice.unpack(partial_counts["phrase_counts"])[0],
        )
    if shard_id is not None:
        (words, word_counts), (phrases, phrase_counts) = (
            word_counter.sums(),
            phrase_counter.sums(),
        )
        shard = {
            "shard": shard_id,
            "filter": coding.encode(
                np.concatenate([words, phrases]),
                np.concatenate([word_counts, phrase_counts]),
            ),
            "words": words.tobytes(),
            "word_counts": word_counts.astype(
                np.min_scalar_type(word_counts.max(initial=0))
            ).tobytes(),
            "tokens": int(word_counts.sum()),
        }
        yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)


def _score_with_broadcast_shards(
    texts: DataFrame, shards: DataFrame, scorer: _Scorer
) -> DataFrame:
    """Score texts against shards that are broadcast one at a time, so the driver never holds the whole filter."""
    sc = texts.sparkSession.sparkContext
    shard_data = shards.select("shard", *_Shard._fields)
    broadcast_shards = {
        row.shard: sc.broadcast(row[1:])
        for row in shard_data.toLocalIterator(prefetchPartitions=True)
    }

    def get_shard(shard_id: int) -> _Shard:
        return (
            _Shard(*broadcast_shards[shard_id].value)
            if shard_id in broadcast_shards
            else _Shard()
        )

    def score_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_blocks(batches, scorer.settings.block_bytes):
            block = _Block(rows, scorer)
            yield block.scores(
                scorer.look_up(get_shard(shard_id), *keys)
                for shard_id, *keys in block.questions()
            )

    return texts.mapInArrow(score_blocks, _SCORES_SCHEMA)


def _score_with_partitioned_shards(
    texts: DataFrame, shards: DataFrame, scorer: _Scorer
) -> DataFrame:
    """Score texts by shuffling lookup requests to the shards.

    Each block is materialized with an id, requests each distinct n-gram once, and is cogrouped with its responses by id.
    """
    compressed_blocks = texts.mapInArrow(
        partial(_compress_blocks, scorer.settings.block_bytes), "rows binary"
    )
    blocks = materialize(
        compressed_blocks.withColumn("block", F.monotonically_increasing_id())
    )
    responses = (
        blocks.mapInArrow(partial(_build_lookup_requests, scorer), _REQUEST_SCHEMA)
        .unionByName(shards, allowMissingColumns=True)
        .repartitionById(scorer.n_shards, "shard")
        .sortWithinPartitions(F.asc_nulls_first("block"))
        .mapInArrow(
            partial(_serve_lookup_requests, scorer), from_arrow_schema(_RESPONSE_SCHEMA)
        )
    )

    def score_block(block_table: pa.Table, block_responses: pa.Table) -> pa.Table:
        sorted_responses = block_responses.sort_by("shard")
        response = _LookupResponse(
            *(
                rice.unpack(sorted_responses[name].combine_chunks())[0]
                for name in _LookupResponse._fields
            )
        )
        return pa.table(
            _decompress_block(block_table["rows"][0], scorer).scores([response])
        )

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def _compress_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", _TEXT_COMPRESSION_LEVEL), use_threads=False
    )
    for rows in _iter_blocks(batches, block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows)
        yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _decompress_block(compressed: pa.BinaryScalar, scorer: _Scorer) -> _Block:
    return _Block(pa.ipc.open_stream(compressed.as_buffer()).read_next_batch(), scorer)


def _build_lookup_requests(
    scorer: _Scorer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, compressed in zip(
            batch["block"].to_pylist(), batch["rows"], strict=True
        ):
            block = _decompress_block(compressed, scorer)
            offsets = ShardOffsets(block.words, block.phrases, scorer.n_shards)
            yield pa.record_batch(
                {
                    "block": np.full(len(offsets.shards), block_id),
                    "shard": offsets.shards,
                    "asked_words": rice.pack(
                        block.words, offsets.words, ascending=True
                    ),
                    "asked_phrases": rice.pack(
                        block.phrases, offsets.phrases, ascending=True
                    ),
                }
            )


def _serve_lookup_requests(
    scorer: _Scorer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load the shard from the partition's first row (null ``block``), then stream responses to the lookup requests."""
    shard = _Shard()
    for batch in batches:
        if not batch["block"][0].is_valid:
            shard, batch = (
                _Shard(*(batch[name][0].as_py() for name in _Shard._fields)),
                batch[1:],
            )
        for requests in _iter_decode_batches(batch, "asked_words", "asked_phrases"):
            words, word_offsets = rice.unpack(requests["asked_words"], ascending=True)
            phrases, phrase_offsets = rice.unpack(
                requests["asked_phrases"], ascending=True
            )
            packed = map(
                rice.pack,
                scorer.look_up(shard, words, phrases),
                (word_offsets, word_offsets, phrase_offsets),
            )
            yield pa.record_batch(
                [requests["block"], requests["shard"], *packed], schema=_RESPONSE_SCHEMA
            )


def _iter_decode_batches(
    batch: pa.RecordBatch, words_col: str, phrases_col: str
) -> Iterator[pa.RecordBatch]:
    keys = pc.binary_join_element_wise(
        *(batch[name].cast(pa.binary()) for name in (words_col, phrases_col)), b""
    )
    return (batch[row_slice] for row_slice in iter_block_slices(keys, _DECODED_BYTES))
