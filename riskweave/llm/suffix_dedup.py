"""Exact substring deduplication using a distributed merge sort of suffixes.

Each task sorts the suffixes of its texts into runs and range-partitions them at sampled splitters. The sub-runs are
front-coded for the shuffle, and one task per range merges them with a loser tree. Repeats are detected from the
longest common prefix (LCP) lengths that the merge produces. Matching compares actual bytes; hashes only select the
anchors. If the number of ranges exceeds the fan-out, runs are first shuffled to groups of ranges, then merged and
repartitioned level by level.

To avoid skew, occurrences of a frequent passage are never all sent to one task. Identical fragments are deduplicated
within each run, and only the earliest is shuffled. When many distinct fragments share an anchor, they are split
across ranges and sorted again with a longer anchor. The final pass uses the whole window, which is never split.
"""

import math
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.cluster import collect_bounded, materialize
from riskweave.llm.frames import (
    left_join_null_safe,
    unused_column_prefix,
    broadcast_if_small,
    doc_id_sort_key,
    with_struct_fields,
)
from riskweave.llm.sorted_runs import (
    Entry,
    common_prefix_lengths,
    decode_run,
    encode_run,
    merge_runs,
)
from riskweave.llm.suffixes import (
    DOC,
    END,
    LEAD,
    START,
    TIE,
    Anchoring,
    Piece,
    extract_fragment,
    merge_spans,
)
from riskweave.llm.texts import text_bytes

# Caps the number of broadcast splitters, each shorter than two windows. Beyond this limit, ranges grow larger instead.
_MAX_RANGES = 2**20

_SAMPLES_PER_RANGE = 256

# Anchor length for each sort pass, in fifths of a window. Short anchors produce fewer suffixes; long ones avoid skew.
_ANCHOR_FIFTHS = (1, 3, 5)

# Rows with null content are repeated spans. Rows with content are fragments deferred to the next sort pass.
_FINDINGS_SCHEMA = "doc bigint, tie bigint, start bigint, end bigint, content binary"

_RUNS_SCHEMA = "range int, run binary, settled binary"

_NO_SPANS = np.empty((0, 4), np.int64)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class RepeatSettings:
    """Minimum length of a repeated passage in bytes, and partitioning options for the sort.

    A task sorts about ``run_suffixes`` or merges about ``range_suffixes`` suffixes at a time, and splits a run into
    at most ``fan_out`` sub-runs. These three options do not affect the result.
    """

    min_bytes: int = 100
    run_suffixes: int = 200_000
    range_suffixes: int = 200_000
    fan_out: int = 8192


def remove_repeated_passages(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Add ``kept``, the UTF-8 bytes left after deduplication, and ``removed``, the maximal removed (start, end) spans.

    A byte is removed if it lies in a window of ``min_bytes`` bytes that also occurs earlier: in a document with a
    smaller id, or at a lower offset in the same text. Occurrences may overlap but never cross documents, and are all
    matched against the original input. A span boundary may fall inside a multi-byte character. Null text is treated
    as empty. Rows with the same id and text count as one document and get the same result. Different texts with the
    same id are ordered by hash, and null ids sort last.
    """
    doc_col, tiebreaker_col, spans_col = (
        f"{unused_column_prefix(documents)}_{name}" for name in ("doc", "tie", "spans")
    )
    keyed_df, pieces = _assign_sort_keys(documents, doc_col, tiebreaker_col)
    span_dfs = []
    for anchor_length in sorted(
        {math.ceil(settings.min_bytes * fifths / 5) for fifths in _ANCHOR_FIFTHS}
    ):
        findings = materialize(
            _find_repeated_spans(
                pieces, Anchoring(settings.min_bytes, anchor_length), settings
            )
        )
        span_dfs.append(findings.filter("content IS NULL"))
        pieces = findings.filter("content IS NOT NULL").drop("end")
        if not pieces.count():
            break
    repeated_spans = reduce(DataFrame.union, span_dfs)
    spans_by_document = repeated_spans.groupBy("doc", "tie").agg(
        F.collect_list(F.struct("start", "end")).alias(spans_col)
    )
    joined_df = left_join_null_safe(
        keyed_df,
        spans_by_document,
        {"doc": F.col(doc_col), "tie": F.col(tiebreaker_col)},
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans,
        "struct<kept binary, removed array<struct<start bigint, end bigint>>>",
    )
    return with_struct_fields(
        joined_df, remove_spans_udf(text_bytes(), F.col(spans_col))
    ).drop(doc_col, tiebreaker_col, spans_col)


def _assign_sort_keys(
    documents: DataFrame, doc_col: str, tiebreaker_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with sort key and tiebreaker columns added, and one piece per distinct document.

    The tiebreaker is 0 unless the id is duplicated, so it compresses away in the encoded runs.
    """
    keyed_df = documents.withColumn(doc_col, doc_id_sort_key())
    duplicate_ids = broadcast_if_small(
        keyed_df.groupBy(doc_col)
        .count()
        .filter("count > 1")
        .select(doc_col, F.lit(True).alias(tiebreaker_col))
    )
    piece_columns = [
        F.col(doc_col).alias("doc"),
        F.col(tiebreaker_col).alias("tie"),
        F.lit(0).cast("bigint").alias("start"),
        text_bytes().alias("content"),
    ]
    if not duplicate_ids.count():
        keyed_df = keyed_df.withColumn(tiebreaker_col, F.lit(0).cast("bigint"))
        return keyed_df, keyed_df.select(piece_columns)
    nonzero_hash = F.xxhash64("text").bitwiseOR(1)
    keyed_df = left_join_null_safe(
        keyed_df, duplicate_ids, {doc_col: F.col(doc_col)}
    ).withColumn(
        tiebreaker_col, F.when(F.col(tiebreaker_col), nonzero_hash).otherwise(0)
    )
    pieces = keyed_df.select(piece_columns)
    return keyed_df, pieces.filter("tie = 0").union(
        pieces.filter("tie != 0").distinct()
    )


def _find_repeated_spans(
    pieces: DataFrame, anchoring: Anchoring, settings: RepeatSettings
) -> DataFrame:
    splitters = _choose_splitters(pieces, anchoring, settings)
    sc = pieces.sparkSession.sparkContext
    anchor_length = anchoring.anchor
    n_ranges = len(splitters) + 1
    hot_anchors = sc.broadcast(
        {
            splitter[:anchor_length]
            for splitter in splitters
            if len(splitter) > anchor_length
        }
    )
    n_levels = max(math.ceil(math.log(n_ranges, settings.fan_out)), 1)
    branching_factor = math.ceil(n_ranges ** (1 / n_levels))
    # Sort deterministically so that a retried task emits exactly the same runs as the lost attempt.
    stage_df = pieces.sortWithinPartitions("doc", "tie", "start")
    make_runs = partial(_sort_runs, anchoring, settings.run_suffixes)
    for group_size in (branching_factor**level for level in reversed(range(n_levels))):
        partitioner = _RunPartitioner(
            sc.broadcast(splitters[group_size - 1 :: group_size]), group_size
        )
        n_partitions = math.ceil(n_ranges / group_size) * group_size
        stage_df = stage_df.mapInArrow(
            partial(make_runs, partitioner), _RUNS_SCHEMA
        ).repartitionById(n_partitions, "range")
        make_runs = _merge_and_partition
    return stage_df.mapInArrow(
        lambda batches: _merge_range(anchoring, hot_anchors.value, batches),
        _FINDINGS_SCHEMA,
    )


def _choose_splitters(
    pieces: DataFrame, anchoring: Anchoring, settings: RepeatSettings
) -> list[bytes]:
    """Choose range boundaries from the quantiles of suffixes anchored in evenly spaced sample windows.

    Each splitter is truncated to its anchor so that suffixes with the same anchor stay in one range, unless that
    anchor fills a whole range.
    """
    window_length = anchoring.length
    stride = window_length * max(settings.range_suffixes // _SAMPLES_PER_RANGE, 1)
    first_offset = F.pmod(F.xxhash64("doc", "tie", "start"), stride) - window_length
    content_length = F.length("content")
    sample_offsets = F.explode(F.sequence(first_offset, content_length, F.lit(stride)))
    sample_windows = pieces.filter(
        (content_length >= window_length) & (first_offset < content_length)
    ).withColumn("at", sample_offsets)
    context_start = F.greatest(F.col("at") - window_length, F.lit(0))
    context_bytes = F.substring(
        "content", (context_start + 1).cast("int"), 3 * window_length
    )
    sample_pieces = sample_windows.select(
        "doc",
        "tie",
        (context_start - F.col("at")).alias("start"),
        context_bytes.alias("content"),
    )
    sample = materialize(
        sample_pieces.mapInArrow(
            partial(_sample_suffixes, anchoring), "suffix binary"
        ).distinct()
    )
    n_ranges = math.ceil(
        sample.count() * stride / window_length / settings.range_suffixes
    )
    n_ranges = min(
        max(n_ranges, pieces.sparkSession.sparkContext.defaultParallelism), _MAX_RANGES
    )
    partitioned_df = sample.repartitionByRange(n_ranges, "suffix")
    lower_bounds = partitioned_df.groupBy(F.spark_partition_id()).agg(
        F.min("suffix").alias("suffix")
    )
    quantiles = collect_bounded(
        lower_bounds.select("suffix"), _MAX_RANGES, "splitters"
    )["suffix"].to_pylist()
    anchor_counts = Counter(quantile[: anchoring.anchor] for quantile in quantiles)
    return sorted(
        {
            *anchor_counts,
            *(
                quantile
                for quantile in quantiles
                if anchor_counts[quantile[: anchoring.anchor]] > 1
            ),
        }
    )[1:]


def _iter_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    for batch in batches:
        contents = (content.as_py() for content in batch["content"])
        yield from zip(
            *(batch[name].to_pylist() for name in ("doc", "tie", "start")),
            contents,
            strict=True,
        )


def _sample_suffixes(
    anchoring: Anchoring, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes anchored in ``[0, anchoring.length)``. The surrounding bytes only provide context."""
    for suffixes, locations in anchoring.suffixes(_iter_pieces(batches)):
        anchor_offsets = locations[:, START] + locations[:, LEAD]
        yield pa.record_batch(
            {
                "suffix": pa.array(suffixes, pa.binary()).filter(
                    (anchor_offsets >= 0) & (anchor_offsets < anchoring.length)
                )
            }
        )


@dataclass(frozen=True)
class _RunPartitioner:
    """Splits runs at range group boundaries and assigns each sub-run to one of its group's ``group_size`` partitions."""

    splitters: Broadcast
    group_size: int

    def cut(
        self,
        suffixes: list[bytes],
        lcps: np.ndarray,
        locations: np.ndarray,
        resolved_spans: np.ndarray,
    ) -> pa.RecordBatch:
        """Split a sorted run into one row per non-empty range group, spreading resolved spans evenly across the rows."""
        suffixes, lcps, locations, duplicate_spans = _deduplicate_run(
            suffixes, lcps, locations
        )
        splitters = self.splitters.value
        groups = []
        bounds = [0]
        while bounds[-1] < len(suffixes):
            groups.append(bisect_right(splitters, suffixes[bounds[-1]]))
            is_last = groups[-1] == len(splitters)
            bounds.append(
                len(suffixes)
                if is_last
                else bisect_left(suffixes, splitters[groups[-1]], bounds[-1])
            )
        compressor = zstandard.ZstdCompressor(level=6)
        runs = [
            encode_run(suffixes[a:b], lcps[a:b], locations[a:b], compressor)
            for a, b in pairwise(bounds)
        ]
        partition_ids = np.multiply(groups, self.group_size) + np.mod(
            list(map(zlib.crc32, runs)), self.group_size
        )
        span_chunks = np.array_split(
            merge_spans(np.concatenate([resolved_spans, duplicate_spans])), len(runs)
        )
        return pa.record_batch(
            {
                "range": partition_ids.astype(np.int32),
                "run": runs,
                "settled": [chunk.tobytes() for chunk in span_chunks],
            }
        )


def _deduplicate_run(
    suffixes: list[bytes], lcps: np.ndarray, locations: np.ndarray
) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted run with only the earliest occurrence of each fragment, plus the spans of the duplicates."""
    lengths = np.fromiter(map(len, suffixes), np.int64)
    suffix_ranks = np.cumsum(lcps < lengths)
    locations = locations[
        np.lexsort(
            (
                locations[:, START],
                locations[:, TIE],
                locations[:, DOC],
                locations[:, LEAD],
                suffix_ranks,
            )
        )
    ]
    is_duplicate = (lcps == lengths) & (
        locations[:, LEAD] == np.roll(locations[:, LEAD], 1)
    )
    duplicate_spans = np.column_stack(
        [
            locations[is_duplicate, :LEAD],
            locations[is_duplicate, START] + lengths[is_duplicate],
        ]
    )
    unique_indices = np.flatnonzero(~is_duplicate)
    return (
        [suffixes[row] for row in unique_indices.tolist()],
        lcps[unique_indices],
        locations[unique_indices],
        duplicate_spans,
    )


def _sort_runs(
    anchoring: Anchoring,
    run_suffixes: int,
    cutter: _RunPartitioner,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def sort_and_partition(
        suffixes: list[bytes], locations: list[np.ndarray]
    ) -> pa.RecordBatch:
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        sorted_suffixes = [suffixes[row] for row in order]
        return cutter.cut(
            sorted_suffixes,
            common_prefix_lengths(sorted_suffixes),
            np.concatenate(locations)[order],
            _NO_SPANS,
        )

    suffixes, locations = [], []
    for batch_suffixes, batch_locations in anchoring.suffixes(_iter_pieces(batches)):
        suffixes += batch_suffixes
        locations.append(batch_locations)
        if len(suffixes) >= run_suffixes:
            yield sort_and_partition(suffixes, locations)
            suffixes, locations = [], []
    if suffixes:
        yield sort_and_partition(suffixes, locations)


def _merge_run_batches(
    batches: Iterable[pa.RecordBatch],
) -> tuple[Iterable[Entry], np.ndarray, np.ndarray]:
    """Merge a partition's runs and return the entries, the locations they index into, and the resolved spans."""
    decompressor = zstandard.ZstdDecompressor()
    runs = [iter(())]
    location_arrays = [_NO_SPANS]
    span_chunks = []
    n_suffixes = 0
    for batch in batches:
        span_chunks += batch["settled"].to_pylist()
        for encoded in batch["run"]:
            entries, locations = decode_run(encoded.as_py(), n_suffixes, decompressor)
            runs.append(entries)
            location_arrays.append(locations)
            n_suffixes += len(locations)
    return (
        merge_runs(runs),
        np.concatenate(location_arrays),
        np.frombuffer(b"".join(span_chunks), np.int64).reshape(-1, 4),
    )


def _merge_and_partition(
    cutter: _RunPartitioner, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries, locations, resolved_spans = _merge_run_batches(batches)
    if len(locations):
        suffixes, lcps, row_indices = map(list, zip(*entries, strict=True))
        yield cutter.cut(
            suffixes, np.array(lcps), locations[row_indices], resolved_spans
        )


def _merge_range(
    anchoring: Anchoring, hot_anchors: set[bytes], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge one range's runs and yield its repeated spans and deferred fragments.

    Only suffixes that share an anchor with a neighbour are checked for repeats. ``hot_anchors`` span multiple ranges,
    so their fragments are deferred to the next pass.
    """
    entries, locations, resolved_spans = _merge_run_batches(batches)
    yield _build_findings_batch(resolved_spans)
    anchor_length = anchoring.anchor
    candidates = []
    deferred = []
    unmatched_entry = None
    for entry in entries:
        if hot_anchors and entry[0][:anchor_length] in hot_anchors:
            deferred.append(entry)
        elif entry[1] < anchor_length:
            unmatched_entry = entry
        else:
            candidates += (unmatched_entry, entry) if unmatched_entry else (entry,)
            unmatched_entry = None
    if candidates:
        suffixes, lcps, row_indices = map(list, zip(*candidates, strict=True))
        yield _build_findings_batch(
            anchoring.repeated_spans(suffixes, np.array(lcps), locations[row_indices])
        )
    if deferred:
        locations = locations[[row for _, _, row in deferred]]
        yield _build_findings_batch(
            locations,
            [
                extract_fragment(entry[0], lead)
                for entry, lead in zip(
                    deferred, locations[:, LEAD].tolist(), strict=True
                )
            ],
        )


def _build_findings_batch(
    table: np.ndarray, contents: list[bytes] | None = None
) -> pa.RecordBatch:
    content = (
        pa.array(contents, pa.binary())
        if contents
        else pa.nulls(len(table), pa.binary())
    )
    return pa.record_batch(
        [*map(pa.array, table.T), content],
        names=["doc", "tie", "start", "end", "content"],
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove possibly overlapping spans from each text, and return the remaining bytes and the merged spans."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    row_indices = spans.value_parent_indices().to_numpy()
    merged_spans = merge_spans(
        np.column_stack([row_indices, np.zeros_like(row_indices), starts, ends])
    )
    list_offsets = merged_spans[:, DOC].searchsorted(np.arange(len(texts) + 1))

    def iter_deduplicated_texts() -> Iterator[bytes]:
        for text, (first, last) in zip(
            texts, pairwise(list_offsets.tolist()), strict=True
        ):
            slice_bounds, content = [
                0,
                *merged_spans[first:last, START:].ravel().tolist(),
                None,
            ], text.as_py()
            yield b"".join(
                content[start:end]
                for start, end in zip(
                    slice_bounds[::2], slice_bounds[1::2], strict=True
                )
            )

    removed_spans = pa.StructArray.from_arrays(
        [pa.array(merged_spans[:, START]), pa.array(merged_spans[:, END])],
        fields=list(_SPAN_TYPE),
    )
    spans_by_text = pa.ListArray.from_arrays(
        pa.array(list_offsets, pa.int32()), removed_spans
    )
    return pa.StructArray.from_arrays(
        [pa.array(iter_deduplicated_texts(), pa.binary()), spans_by_text],
        ["kept", "removed"],
    )
