"""Token alignment between two tokenizers, A and B, for cross-vocabulary distillation.

Each tokenization gives a sorted list of token end offsets in bytes. For each text, the shorter list is looked up in the
longer one by galloping search. Shared offsets split the tokens into groups, and the ranks of consecutive end offsets
bound the tokens that overlap. Each pair of overlapping tokens is an alignment link.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.cluster import collect_bounded, materialize
from riskweave.llm.frames import (
    unused_column_prefix,
    with_struct_fields,
    materialize_to_parquet,
)
from riskweave.llm.galloping import split_shorter_longer, find_lower_bounds
from riskweave.llm.ragged import (
    to_list_array,
    iter_block_slices,
    span_indices,
    apply_arrow_iter_udf,
    segment_sums,
    to_values_and_offsets,
)
from riskweave.llm.texts import text_bytes
from riskweave.llm.vocabularies import BLOCK_BYTES, Vocabulary, readable, decode_ids

ALIGNMENT_FIELDS = {
    "ids_a": "array<int>",
    "ids_b": "array<int>",
    "group_ends_a": "array<int>",
    "group_ends_b": "array<int>",
    "links_a": "array<int>",
    "links_b": "array<int>",
    "groups": "string",
    "pairs": "array<bigint>",
    "pair_links": "array<int>",
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "n_links": "bigint",
}

# A pair of token ids is packed into one integer: (id_a << ID_BITS) | id_b.
ID_BITS = 20

# The counts of this many pairs take 34 MB.
MAX_BROADCAST_PAIRS = 2_000_000

# Small enough for a block's working arrays to fit in the CPU cache.
_BLOCK_TOKENS = 2**17

# Delimiters in ``groups``: between same-side tokens, after a group's A tokens, after its B tokens, and at end of text.
_MARKS = (",", "|", ";", "")
_WITHIN, _END_OF_A, _END_OF_B, _END_OF_TEXT = range(len(_MARKS))


def with_alignment(
    documents: DataFrame,
    vocab_a: Vocabulary,
    vocab_b: Vocabulary,
    fields: Sequence[str] = tuple(ALIGNMENT_FIELDS),
) -> DataFrame:
    """Tokenize the full ``text``, prefixed with a space, with both vocabularies and add the requested ``fields``.

    - ``ids_a``, ``ids_b``: the token ids.
    - ``group_ends_a``, ``group_ends_b``: the exclusive end token index of each group.
    - ``links_a``, ``links_b``: the zero-based positions of each link's two tokens.
    - ``groups``: the token ids of the groups as a string, such as ``a1,a2|b1;a3|b2,b3``.
    - ``pairs``, ``pair_links``: the distinct pairs of linked ids in ascending order, and the link count of each.
    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: the token, group and link counts.

    A text gets no tokens if it is null, empty, or does not round-trip byte for byte through both tokenizers.
    Requires no shuffle and preserves duplicate rows.
    """
    if max(len(vocab_a.spellings), len(vocab_b.spellings)) > 2**ID_BITS:
        raise ValueError(f"A vocabulary may have {2**ID_BITS:,} ids at most.")

    def align_batch(texts: pa.Array) -> Iterator[pa.Array]:
        encoders = [vocab.encoder() for vocab in (vocab_a, vocab_b)]
        notation = _build_notation_table(
            max(len(vocab_a.spellings), len(vocab_b.spellings))
        )
        for block in iter_block_slices(texts, BLOCK_BYTES):
            raw_texts = texts[block].to_pylist()
            prefixed_texts = [text and b" " + text for text in raw_texts]
            expected, is_lossless, token_ids = (
                pa.array(prefixed_texts, pa.binary()),
                pa.scalar(True),
                [],
            )
            for vocab, encode in zip((vocab_a, vocab_b), encoders, strict=True):
                ids = encode(
                    pa.array(
                        map(
                            readable, raw_texts if vocab.adds_space else prefixed_texts
                        ),
                        pa.binary(),
                    )
                )
                is_lossless = pc.and_(
                    is_lossless, pc.equal(decode_ids(ids, vocab.spellings), expected)
                )
                token_ids.append(ids)
            valid_indices = pc.if_else(is_lossless, np.arange(len(raw_texts)), None)
            ids_a, ids_b = (ids.take(valid_indices) for ids in token_ids)
            for chunk in iter_block_slices(ids_a, _BLOCK_TOKENS):
                yield _compute_alignment_fields(
                    *_align_tokens(
                        _TokenizedBatch(ids_a[chunk], vocab_a),
                        _TokenizedBatch(ids_b[chunk], vocab_b),
                    ),
                    fields,
                    notation,
                )

    result_type = (
        f"struct<{', '.join(f'{name}: {ALIGNMENT_FIELDS[name]}' for name in fields)}>"
    )
    return with_struct_fields(
        documents, apply_arrow_iter_udf(align_batch, text_bytes(), result_type)
    )


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Build the vocabulary mapping by counting the ``documents`` with each linked ``pair`` of ``id_a`` and ``id_b``.

    ``is_best`` flags the most frequent pair for each ``id_a``, including ties. Duplicate rows are counted separately.
    """
    counts_df = (
        aligned_df.select(F.explode_outer("pairs").alias("pair"))
        .dropna()
        .groupBy("pair")
        .count()
    )
    id_a = F.shiftright("pair", ID_BITS).cast("int")
    return counts_df.select(
        "pair",
        id_a.alias("id_a"),
        (F.col("pair") % 2**ID_BITS).cast("int").alias("id_b"),
        F.col("count").alias("documents"),
        (F.col("count") == F.max("count").over(Window.partitionBy(id_a))).alias(
            "is_best"
        ),
    )


def with_link_support(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Score each row's ``pairs`` and ``pair_links`` against the corpus-wide counts from ``count_token_pairs``.

    ``n_best`` counts the links whose pair ``is_best``, and ``count_sum`` sums ``documents`` over all links. Both are 0
    for rows without tokens. The input is materialized, so drop wide columns first. The most frequent pairs are
    broadcast and the rest are joined. That join has no hot keys, since many other pairs are about as frequent or more.
    """
    row_id_col = unused_column_prefix(aligned_df)
    materialized_df = materialize_to_parquet(
        aligned_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    counts_df = materialize(count_token_pairs(materialized_df))
    min_common_count = _common_pair_threshold(counts_df, max_broadcast_pairs)
    common_df = counts_df.filter(F.col("documents") >= min_common_count).select(
        "pair", "documents", "is_best"
    )
    lookup = collect_bounded(
        common_df, max_broadcast_pairs, "common token pairs"
    ).sort_by("pair")
    broadcast_lookup = aligned_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in lookup.columns]
    )

    def compute_batch_support(rows: pa.StructArray) -> Iterator[pa.Array]:
        for block in iter_block_slices(rows.field("pairs"), _BLOCK_TOKENS):
            yield _compute_link_support(rows[block], *broadcast_lookup.value)

    support = apply_arrow_iter_udf(
        compute_batch_support,
        F.struct("pairs", "pair_links"),
        "struct<n_best: bigint, count_sum: bigint>",
    )
    result_df = with_struct_fields(materialized_df, support)
    if min_common_count > 1:
        rare_col = unused_column_prefix(materialized_df)
        rare_df = _compute_rare_pair_support(
            materialized_df.select(
                F.col(row_id_col).alias("row_no"), "pairs", "pair_links"
            ),
            counts_df,
            common_df,
        )
        totals = {
            name: F.col(name) + F.coalesce(F.col(rare_col)[name], F.lit(0))
            for name in ("n_best", "count_sum")
        }
        result_df = (
            result_df.join(rare_df.toDF(row_id_col, rare_col), row_id_col, "left")
            .withColumns(totals)
            .drop(rare_col)
        )
    return result_df.drop(row_id_col)


class _TokenizedBatch:
    """One tokenizer's output for a batch of texts, concatenated so that each text boundary is also a group boundary."""

    group_ends: np.ndarray
    links: np.ndarray

    def __init__(self, ids: pa.ListArray, vocab: Vocabulary):
        self.ids, self.offsets = to_values_and_offsets(ids)
        self.ends = np.cumsum(
            np.diff(to_values_and_offsets(vocab.spellings)[1])[self.ids]
        )

    def within_texts(self, positions: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Convert batch-wide token positions to one list per text, relative to that text's first token."""
        return to_list_array(
            (positions - np.repeat(self.offsets[:-1], np.diff(offsets))).astype(
                np.int32
            ),
            offsets,
        )


def _align_tokens(
    a: _TokenizedBatch, b: _TokenizedBatch
) -> tuple[_TokenizedBatch, _TokenizedBatch]:
    """Set ``group_ends`` and ``links`` on both batches. Tokens share one index space, with A's indices below B's."""

    def split_by_side(
        left_idx: np.ndarray, right_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.minimum(left_idx, right_idx), np.maximum(left_idx, right_idx) - len(
            a.ends
        )

    ends = np.concatenate([a.ends, b.ends])
    shorter, longer = split_shorter_longer(a.offsets, b.offsets + len(a.ends))
    shorter_ends = ends[shorter]
    longer_ends = ends[longer]
    last_overlap = find_lower_bounds(longer_ends, shorter_ends)
    is_shared_end = longer_ends[last_overlap] == shorter_ends
    a.group_ends, b.group_ends = split_by_side(
        shorter[is_shared_end] + 1, longer[last_overlap[is_shared_end]] + 1
    )

    # A token's first overlap is the previous token's last overlap, unless those two end at the same offset.
    first_overlap = np.append(0, last_overlap + is_shared_end)[:-1]
    n_overlaps = last_overlap - first_overlap + 1
    a.links, b.links = split_by_side(
        np.repeat(shorter, n_overlaps), span_indices(longer[first_overlap], n_overlaps)
    )
    return a, b


def _compute_alignment_fields(
    a: _TokenizedBatch,
    b: _TokenizedBatch,
    fields: Sequence[str],
    notation: pa.BinaryArray,
) -> pa.StructArray:
    """Compute only the requested ``fields`` for each text."""
    group_offsets = a.group_ends.searchsorted(a.offsets, "right")
    link_offsets = a.links.searchsorted(a.offsets)
    pairs = (
        _distinct_pairs(a, b, link_offsets)
        if {"pairs", "pair_links"} & set(fields)
        else ()
    )
    builders = {
        "ids_a": lambda: to_list_array(a.ids, a.offsets),
        "ids_b": lambda: to_list_array(b.ids, b.offsets),
        "group_ends_a": lambda: a.within_texts(a.group_ends, group_offsets),
        "group_ends_b": lambda: b.within_texts(b.group_ends, group_offsets),
        "links_a": lambda: a.within_texts(a.links, link_offsets),
        "links_b": lambda: b.within_texts(b.links, link_offsets),
        "groups": lambda: _format_groups(a, b, notation),
        "pairs": lambda: pairs[0],
        "pair_links": lambda: pairs[1],
        "n_a": lambda: np.diff(a.offsets),
        "n_b": lambda: np.diff(b.offsets),
        "n_groups": lambda: np.diff(group_offsets),
        "n_links": lambda: np.diff(link_offsets),
    }
    return pa.record_batch(
        {name: builders[name]() for name in fields}
    ).to_struct_array()


def _distinct_pairs(
    a: _TokenizedBatch, b: _TokenizedBatch, link_offsets: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    text_keys = np.arange(len(link_offsets)) << 2 * ID_BITS
    keys = (
        np.repeat(text_keys[:-1], np.diff(link_offsets))
        | a.ids[a.links].astype(np.int64) << ID_BITS
    )
    unique_keys, link_counts = np.unique(keys | b.ids[b.links], return_counts=True)
    offsets = unique_keys.searchsorted(text_keys)
    return to_list_array(unique_keys & (4**ID_BITS - 1), offsets), to_list_array(
        link_counts.astype(np.int32), offsets
    )


def _build_notation_table(n_ids: int) -> pa.BinaryArray:
    """Build a lookup table of every decimal token id followed by each possible delimiter."""
    return pa.array(
        [f"{token_id}{delimiter}" for token_id in range(n_ids) for delimiter in _MARKS],
        pa.binary(),
    )


def _format_groups(
    a: _TokenizedBatch, b: _TokenizedBatch, notation: pa.BinaryArray
) -> pa.StringArray:
    """Serialize each text's groups in order, writing each group's A tokens followed by its B tokens."""
    entries = np.empty(len(a.ids) + len(b.ids), np.int32)
    for side, shifts, delimiter in (
        (a, np.append(0, b.group_ends)[:-1], _END_OF_A),
        (b, a.group_ends, _END_OF_B),
    ):
        codes = side.ids * len(_MARKS) + _WITHIN
        codes[side.group_ends - 1] += delimiter - _WITHIN
        entries[
            np.arange(len(codes))
            + np.repeat(shifts, np.diff(side.group_ends, prepend=0))
        ] = codes
    offsets = a.offsets + b.offsets
    entries[np.unique(offsets)[1:] - 1] += _END_OF_TEXT - _END_OF_B
    return decode_ids(to_list_array(entries, offsets), notation).view(pa.string())


def _common_pair_threshold(counts_df: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most ``max_pairs`` pairs have a count at or above it."""
    histogram = counts_df.groupBy(F.length(F.bin("documents"))).count().collect()
    valid_powers = (
        power
        for power in range(63)
        if sum(n for n_bits, n in histogram if n_bits > power) <= max_pairs
    )
    return 2 ** next(valid_powers)


def _compute_link_support(
    rows: pa.StructArray,
    common_pairs: np.ndarray,
    doc_counts: np.ndarray,
    is_best: np.ndarray,
) -> pa.StructArray:
    """Compute each row's ``n_best`` and ``count_sum`` over the pairs found in ``common_pairs``."""
    (pairs, offsets), (link_counts, _) = to_values_and_offsets(
        rows.field("pairs")
    ), to_values_and_offsets(rows.field("pair_links"))
    lookup_idx = common_pairs[:-1].searchsorted(pairs)
    matches = (
        np.flatnonzero(common_pairs[lookup_idx] == pairs)
        if len(common_pairs)
        else lookup_idx[:0]
    )
    lookup_idx, link_counts, offsets = (
        lookup_idx[matches],
        link_counts[matches],
        matches.searchsorted(offsets),
    )
    metrics = {
        "n_best": link_counts * is_best[lookup_idx],
        "count_sum": link_counts * doc_counts[lookup_idx],
    }
    return pa.record_batch(
        {name: segment_sums(values, offsets) for name, values in metrics.items()}
    ).to_struct_array()


def _compute_rare_pair_support(
    df: DataFrame, counts_df: DataFrame, common_df: DataFrame
) -> DataFrame:
    """Aggregate a struct of ``n_best`` and ``count_sum`` per ``row_no`` over the pairs not in ``common_df``."""
    exploded_df = df.select(
        "row_no", F.inline(F.arrays_zip("pairs", "pair_links")).alias("pair", "links")
    )
    rare_df = exploded_df.join(
        F.broadcast(common_df.select("pair")), "pair", "left_anti"
    ).join(counts_df, "pair")
    n_best = F.sum(F.col("links") * F.col("is_best").cast("int")).alias("n_best")
    count_sum = F.sum(F.col("links") * F.col("documents")).alias("count_sum")
    return rare_df.groupBy("row_no").agg(F.struct(n_best, count_sum))
