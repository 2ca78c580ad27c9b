"""Exact BM25 ranking of all documents for a table of queries, using integer arithmetic.

The index is partitioned by document into segments of bounded size, so posting lists do not grow with the corpus and
common terms do not become hot keys. Queries are sent to the segments in blocks. Segments are searched in waves of
geometrically increasing size, each using the results so far as its score threshold. Later waves therefore skip most
postings and emit few rows regardless of their size.
"""

import json
import string
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F

from riskweave.cluster import materialize
from riskweave.llm.frames import (
    NULL_ID_SENTINEL,
    broadcast_if_small,
    doc_id_sort_key,
    materialize_to_parquet,
)
from riskweave.llm.max_score import PairPostings, Postings, Segment, intersect_postings
from riskweave.llm.ragged import (
    to_list_array,
    iter_block_slices,
    sizes_to_offsets,
    to_values_and_offsets,
)
from riskweave.llm.texts import text_bytes
from riskweave.sources.paths import SharedPath

# Terms are delimited by non-alphanumeric ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

SEGMENT_BYTES = 2**23

# A query block is flushed once its terms use this much memory.
QUERY_BLOCK_BYTES = 2**24
_TERM_OVERHEAD_BYTES = 64

# Each wave covers 2**_WAVE_BITS times as many index files as the previous one.
_WAVE_BITS = 4

# A segment's header row has an empty term, the document lengths in ``counts`` and the document ids in ``doc_ids``.
_POSTINGS_SCHEMA = "segment bigint, wave int, term binary, n_docs int, places array<int>, counts array<int>, doc_ids array<bigint>"
_PAIR_POSTINGS_SCHEMA = "segment bigint, wave int, term binary, partner binary, places array<int>, joint_highest bigint"
_HITS_SCHEMA = "query_no bigint, doc_id bigint, score bigint"
_HEADER_NO = -1
_TOTALS_FILE = "totals.json"


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: ``saturation`` is k1 in tenths, and ``length_effect`` is b in percent."""

    saturation: int = 20
    length_effect: int = 50


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index over ``n_documents`` documents with at least one term and ``n_terms`` term occurrences."""

    postings: DataFrame
    pair_lists: DataFrame
    waves: tuple[int, ...]
    n_documents: int
    n_terms: int
    scoring: BM25Params


def build_index(
    documents: DataFrame,
    params: BM25Params = BM25Params(),
    segment_bytes: int = SEGMENT_BYTES,
) -> SearchIndex:
    """Build a full-text inverted index without a shuffle, lowercasing ASCII letters.

    Every row counts as a document, including duplicates. Null texts and texts without terms are ignored.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        segment_ids = count(partition_id << 32)
        for batch in batches:
            for block in iter_block_slices(batch["text"], segment_bytes):
                yield _index_segment(
                    batch[block], next(segment_ids), _wave_for_partition(partition_id)
                )

    texts = documents.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    postings = materialize_to_parquet(
        texts.mapInArrow(index_partition, _POSTINGS_SCHEMA)
    )
    total_length = F.aggregate(
        "counts", F.lit(0).cast("bigint"), lambda acc, length: acc + length
    )
    headers = postings.filter(F.col("term") == b"")
    waves, n_documents, n_terms = headers.agg(
        F.collect_set("wave"), F.sum("n_docs"), F.sum(total_length)
    ).first()
    empty_pairs = documents.sparkSession.createDataFrame(
        [], _PAIR_POSTINGS_SCHEMA
    ).limit(0)
    return SearchIndex(
        postings,
        empty_pairs,
        tuple(sorted(waves)),
        n_documents or 0,
        n_terms or 0,
        params,
    )


def extend_index(
    index: SearchIndex, documents: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> SearchIndex:
    """Append documents to the index as new segments. Rankings match those of a full rebuild.

    Existing postings are unchanged. Pair postings are dropped because their maxima depend on the old corpus statistics;
    rebuild them with ``with_pair_postings``. An already indexed document counts twice, like any duplicate row.
    """
    new_index = build_index(documents, index.scoring, segment_bytes)
    segment_offset = index.postings.agg(F.max("segment") + 1).first()[0] or 0
    return replace(
        new_index,
        postings=index.postings.union(
            new_index.postings.withColumn("segment", F.col("segment") + segment_offset)
        ),
        waves=tuple(sorted({*index.waves, *new_index.waves})),
        n_documents=index.n_documents + new_index.n_documents,
        n_terms=index.n_terms + new_index.n_terms,
    )


def with_pair_postings(
    index: SearchIndex, query_log: DataFrame, block_bytes: int = QUERY_BLOCK_BYTES
) -> SearchIndex:
    """Precompute posting lists for term pairs that are adjacent by weight in any ``text`` of the query log.

    Pair postings speed up later queries that contain such a pair, without changing their results.
    """

    def materialize_pairs(block: _QueryBlock) -> DataFrame:
        return materialize_to_parquet(
            block.by_segment(index).applyInArrow(
                lambda table: block.pair_lists(table), _PAIR_POSTINGS_SCHEMA
            )
        )

    pair_dfs = map(
        materialize_pairs,
        _iter_query_blocks(
            index, _assign_query_ids(query_log.select("text")), block_bytes
        ),
    )
    return replace(
        index, pair_lists=reduce(DataFrame.union, pair_dfs, index.pair_lists)
    )


def save_index(index: SearchIndex, path: SharedPath) -> None:
    """Write the index to a new directory. The totals file is written last, so a partial write cannot be loaded."""
    index.postings.write.parquet(str(path / "postings"), compression="zstd")
    index.pair_lists.write.parquet(str(path / "pair_lists"), compression="zstd")
    totals = {
        "waves": index.waves,
        "n_documents": index.n_documents,
        "n_terms": index.n_terms,
    }
    (path / _TOTALS_FILE).write_bytes(
        json.dumps({**totals, "scoring": asdict(index.scoring)}).encode()
    )


def load_index(path: SharedPath) -> SearchIndex:
    """Load an index written by ``save_index``."""
    totals = json.loads((path / _TOTALS_FILE).read_bytes())
    return SearchIndex(
        path.spark.read.schema(_POSTINGS_SCHEMA).parquet(str(path / "postings")),
        path.spark.read.schema(_PAIR_POSTINGS_SCHEMA).parquet(str(path / "pair_lists")),
        tuple(totals["waves"]),
        totals["n_documents"],
        totals["n_terms"],
        BM25Params(**totals["scoring"]),
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    top: int,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the ``top`` documents for each query (``item_id``, ``text``).

    For N documents with L terms in total, a term with document frequency df has weight
    w = floor(1000 ln((2N + 2) / (2 df + 1))). A document of n terms has length norm m = 100 - b + (b n N div L). Each
    distinct query term with term frequency tf adds w (10^9 tf div (1000 tf + k1 m)) to the document's score.

    Only positive scores are returned, so a null or empty query produces no rows. Ties are broken by ascending id, nulls
    last. Queries are deduplicated on id and text; those that differ in either are evaluated separately.
    """
    if top < 1:
        raise ValueError("A search must ask for at least one document.")
    queries_with_ids = _assign_query_ids(queries.select("item_id", "text"))
    empty_hits = _rank_top_hits(
        queries.sparkSession.createDataFrame([], _HITS_SCHEMA).limit(0), top
    )
    results = [
        _search_block(index, block, top, empty_hits)
        for block in _iter_query_blocks(index, queries_with_ids, block_bytes)
    ]
    ranked = reduce(DataFrame.union, results, empty_hits).join(
        queries_with_ids.select("query_no", "item_id"), "query_no"
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


class _QueryBlock:
    """A batch of queries small enough to send to every task. Terms are numbered by ascending weight."""

    def __init__(self, queries: list[Row], index: SearchIndex):
        sorted_terms = sorted({entry for query in queries for entry in query.terms})
        vocabulary = {entry.term: term_no for term_no, entry in enumerate(sorted_terms)}
        self.terms = pa.array(list(vocabulary), pa.binary())
        self.weights = np.array([entry.weight for entry in sorted_terms])
        self.queries = {
            query.query_no: sorted(vocabulary[entry.term] for entry in query.terms)
            for query in queries
        }
        self.n_documents = index.n_documents
        self.n_terms = index.n_terms
        self.scoring = index.scoring

    def by_segment(self, index: SearchIndex, wave: int | None = None) -> GroupedData:
        """Return the headers and the postings for this block's terms and term pairs, grouped by segment."""
        vocabulary = {
            "term": [b"", *self.terms.to_pylist()],
            "term_no": np.arange(_HEADER_NO, len(self.terms)),
        }
        terms = F.broadcast(
            index.postings.sparkSession.createDataFrame(pa.table(vocabulary))
        )
        pair_postings = index.pair_lists.join(
            terms.toDF("partner", "partner_no"), "partner"
        )
        postings = index.postings.unionByName(pair_postings, allowMissingColumns=True)
        filtered = postings if wave is None else postings.filter(F.col("wave") == wave)
        return (
            filtered.join(terms, "term")
            .drop("term", "partner", "n_docs")
            .groupBy("segment")
        )

    def pair_lists(self, table: pa.Table) -> pa.Table:
        """Intersect the posting lists of adjacent query terms within one segment."""
        segment, _ = self._read(table)
        query_pairs = {
            pair for query in self.queries.values() for pair in pairwise(query)
        }
        pairs = sorted(
            pair for pair in query_pairs if all(term in segment.lists for term in pair)
        )
        pair_postings = [
            intersect_postings(segment.lists[term], segment.lists[partner])
            for term, partner in pairs
        ]
        terms, partners = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table(
            {
                "segment": pa.repeat(table["segment"][0], len(pairs)),
                "wave": pa.repeat(table["wave"][0], len(pairs)),
                "term": self.terms.take(terms),
                "partner": self.terms.take(partners),
                "places": pa.array(
                    [pair.places for pair in pair_postings], pa.list_(pa.int32())
                ),
                "joint_highest": pa.array(
                    [pair.joint_highest for pair in pair_postings], pa.int64()
                ),
            }
        )

    def hits(
        self, table: pa.Table, top: int, thresholds: Mapping[int, tuple[int, int]]
    ) -> pa.Table:
        """Return up to ``top`` documents per query from one segment that beat the query's (score, id) threshold."""
        segment, doc_ids = self._read(table)
        id_keys = doc_ids.fill_null(NULL_ID_SENTINEL).to_numpy()
        results = [np.empty((3, 0), np.int64)]
        for query_no, query in self.queries.items():
            min_score, cutoff_id = thresholds.get(query_no, (1, NULL_ID_SENTINEL))
            doc_indices, scores = segment.search(query, top, min_score)
            if len(doc_indices):
                top_idx = np.lexsort((id_keys[doc_indices], -scores))[:top]
                top_idx = top_idx[
                    (scores[top_idx] > min_score)
                    | (id_keys[doc_indices[top_idx]] < cutoff_id)
                    | (query_no not in thresholds)
                ]
                results.append(
                    np.stack(
                        [
                            np.full(len(top_idx), query_no),
                            doc_indices[top_idx],
                            scores[top_idx],
                        ]
                    )
                )
        query_nos, doc_indices, scores = np.hstack(results)
        return pa.table(
            {
                "query_no": query_nos,
                "doc_id": doc_ids.take(doc_indices),
                "score": scores,
            }
        )

    def _read(self, table: pa.Table) -> tuple[Segment, pa.Array]:
        """Decode a segment and compute its impacts. Return it with the id for each segment-local document index."""
        is_header = pc.field("term_no") == _HEADER_NO
        is_pair = pc.field("partner_no").is_valid()
        header = table.filter(is_header)
        term_rows = table.filter(~is_header & ~is_pair)
        pair_rows = table.filter(is_pair)
        b = self.scoring.length_effect
        doc_lengths = header["counts"][0].as_py()
        norms = np.array(
            [
                100 - b + b * length * self.n_documents // self.n_terms
                for length in doc_lengths
            ]
        )

        term_nos = term_rows["term_no"].to_numpy()
        doc_indices, offsets = to_values_and_offsets(
            term_rows["places"].combine_chunks()
        )
        term_freqs = to_values_and_offsets(term_rows["counts"].combine_chunks())[
            0
        ].astype(np.int64)
        saturated_tf = (
            10**9
            * term_freqs
            // (1000 * term_freqs + self.scoring.saturation * norms[doc_indices])
        )
        impacts = np.repeat(self.weights[term_nos], np.diff(offsets)) * saturated_tf
        max_impacts = np.maximum.reduceat(impacts, offsets[:-1]).tolist()
        postings = {
            term_no: Postings(doc_indices[start:end], impacts[start:end], max_impact)
            for term_no, (start, end), max_impact in zip(
                term_nos.tolist(), pairwise(offsets.tolist()), max_impacts, strict=True
            )
        }

        pair_doc_indices, offsets = to_values_and_offsets(
            pair_rows["places"].combine_chunks()
        )
        pair_stats = zip(
            *(
                pair_rows[name].to_pylist()
                for name in ("term_no", "partner_no", "joint_highest")
            ),
            strict=True
        )
        pair_postings = {
            (term_no, partner_no): PairPostings(pair_doc_indices[start:end], max_impact)
            for (term_no, partner_no, max_impact), (start, end) in zip(
                pair_stats, pairwise(offsets.tolist()), strict=True
            )
        }
        return (
            Segment(len(doc_lengths), postings, pair_postings),
            header["doc_ids"][0].values,
        )


def _wave_for_partition(partition_id: int) -> int:
    """Return a partition's search wave. Partition 0 is first, and ids with more trailing zero bits come earlier."""
    trailing_zeros = (partition_id & -partition_id or 2**32).bit_length() - 1
    return -(trailing_zeros // _WAVE_BITS)


def _index_segment(
    documents: pa.RecordBatch, segment_id: int, wave: int
) -> pa.RecordBatch:
    """Build one segment: a header row followed by a posting list for each term."""
    normalized = pa.array(
        [
            text.translate(_TERM_TRANSLATION_TABLE)
            for text in documents["text"].to_pylist()
        ],
        pa.binary(),
    )
    tokens = pc.split_pattern(normalized, " ")
    is_term = pc.not_equal(tokens.values, b"")
    encoded = tokens.values.filter(is_term).dictionary_encode()
    doc_indices = tokens.value_parent_indices().filter(is_term).to_numpy()
    doc_lengths = np.bincount(doc_indices, minlength=len(documents))
    keys, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) << 32 | doc_indices,
        return_counts=True,
    )
    doc_freqs = np.bincount(keys >> 32)
    n_rows = len(doc_freqs) + 1
    counts = np.append(doc_lengths, counts)
    return pa.record_batch(
        {
            "segment": np.full(n_rows, segment_id),
            "wave": np.full(n_rows, wave, np.int32),
            "term": pa.concat_arrays([pa.array([b""]), encoded.dictionary]),
            "n_docs": np.append(np.count_nonzero(doc_lengths), doc_freqs).astype(
                np.int32
            ),
            "places": to_list_array(
                keys.astype(np.int32), sizes_to_offsets(np.append(0, doc_freqs))
            ),
            "counts": to_list_array(
                counts.astype(np.int32),
                sizes_to_offsets(np.append(len(doc_lengths), doc_freqs)),
            ),
            "doc_ids": to_list_array(
                documents["doc_id"], np.append(0, np.full(n_rows, len(documents)))
            ),
        }
    )


def _assign_query_ids(queries: DataFrame) -> DataFrame:
    return materialize(
        queries.distinct().withColumn("query_no", F.monotonically_increasing_id())
    )


def _iter_query_blocks(
    index: SearchIndex, queries_with_ids: DataFrame, block_bytes: int
) -> Iterator[_QueryBlock]:
    """Yield blocks of tokenized queries, keeping only indexed terms with a positive weight."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    distinct_terms = F.array_distinct(
        F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)
    ).cast("array<binary>")
    terms = queries_with_ids.select("query_no", F.explode(distinct_terms).alias("term"))
    idf = F.floor(1000 * F.log((2 * index.n_documents + 2) / (2 * F.sum("n_docs") + 1)))
    postings = index.postings.join(
        broadcast_if_small(terms.select("term").distinct(), F.length("term")),
        "term",
        "left_semi",
    )
    weights = broadcast_if_small(
        postings.groupBy("term").agg(idf.alias("weight")).filter("weight > 0"),
        F.length("term"),
    )
    weighted_terms = F.collect_list(F.struct("weight", "term")).alias("terms")

    queries, size_bytes = [], 0
    for query in (
        terms.join(weights, "term")
        .groupBy("query_no")
        .agg(weighted_terms)
        .toLocalIterator()
    ):
        queries.append(query)
        size_bytes += sum(
            len(entry.term) + _TERM_OVERHEAD_BYTES for entry in query.terms
        )
        if size_bytes >= block_bytes:
            yield _QueryBlock(queries, index)
            queries, size_bytes = [], 0
    if queries:
        yield _QueryBlock(queries, index)


def _search_block(
    index: SearchIndex, block: _QueryBlock, top: int, top_hits: DataFrame
) -> DataFrame:
    for wave in index.waves:
        top_hits = materialize(
            _rank_top_hits(
                top_hits.drop("rank").union(
                    _search_wave(index, block, top, wave, top_hits)
                ),
                top,
            )
        )
    return top_hits


def _search_wave(
    index: SearchIndex, block: _QueryBlock, top: int, wave: int, top_hits: DataFrame
) -> DataFrame:
    """Search one wave, using each query's current hit at rank ``top``, if any, as the threshold to beat."""
    cutoff_hits = top_hits.filter(F.col("rank") == top).select(
        "query_no", "score", doc_id_sort_key()
    )
    thresholds = {
        query_no: (score, doc_id) for query_no, score, doc_id in cutoff_hits.collect()
    }
    return block.by_segment(index, wave).applyInArrow(
        lambda table: block.hits(table, top, thresholds), _HITS_SCHEMA
    )


def _rank_top_hits(hits: DataFrame, top: int) -> DataFrame:
    rank_window = Window.partitionBy("query_no").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top
    )
