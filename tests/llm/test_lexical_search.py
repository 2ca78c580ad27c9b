"""Compare BM25 rankings with SQL and a brute-force Python reference implementation."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from riskweave.llm.lexical_search import (
    TERM_PATTERN,
    BM25Params,
    build_index,
    extend_index,
    load_index,
    save_index,
    search,
    with_pair_postings,
)
from riskweave.llm.max_score import Postings, Segment, intersect_postings
from riskweave.llm.queries import benchmark_search
from tests.llm.support import documents, make_df, prose, run_sql


def reference_bm25_ranking(docs, items, top_k, k1=20, b=50):
    def count_terms(text):
        return Counter(re.findall(TERM_PATTERN, (text or "").encode().lower().decode()))

    doc_term_counts = [
        (doc_id, counts) for doc_id, text in docs if (counts := count_terms(text))
    ]
    n_documents = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)

    def score(counts, query):
        length_norm = 100 - b + b * counts.total() * n_documents // n_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query
        }
        return sum(
            idf[t] * (10**9 * counts[t] // (1000 * counts[t] + k1 * length_norm))
            for t in query
            if t in counts
        )

    rows = []
    for item_id, text in set(items):
        scored = [
            (score(counts, count_terms(text)), doc_id)
            for doc_id, counts in doc_term_counts
        ]
        scored.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0))
        rows += [
            (item_id, rank, doc_id, value)
            for rank, (value, doc_id) in enumerate(scored[:top_k], 1)
            if value
        ]
    return Counter(rows)


def queries(spark, items):
    return make_df(spark, items, item_id="int64", text="string")


def postings(doc_indices, impacts):
    return Postings(np.array(doc_indices), np.array(impacts), max(impacts))


def make_random_segment(seed, size=3000, n_terms=16):
    """Build a segment in which rarer terms have higher impacts, with pair postings for all adjacent terms."""
    rng = np.random.default_rng(seed)
    term_postings = {}
    for term in range(n_terms):
        doc_indices = np.union1d(
            np.flatnonzero(rng.random(size) < 0.4 * 0.75**term), [term]
        )
        term_postings[term] = postings(
            doc_indices, ((term + 3) * rng.geometric(0.5, len(doc_indices))).tolist()
        )
    return Segment(
        size,
        term_postings,
        {
            pair: intersect_postings(*map(term_postings.get, pair))
            for pair in pairwise(term_postings)
        },
    )


def test_score_bounds_match_hand_computed_values():
    term_postings = {
        0: postings([0, 1], [5, 2]),
        1: postings([1, 2], [4, 7]),
        2: postings([3], [9]),
        3: postings([3], [1]),
    }
    pairs = {
        pair: intersect_postings(*map(term_postings.get, pair))
        for pair in [(0, 1), (1, 2), (1, 3)]
    }
    assert (
        pairs[0, 1].places.tolist(),
        pairs[0, 1].joint_highest,
        pairs[1, 2].joint_highest,
    ) == ([1], 6, 0)
    assert Segment(4, term_postings, {}).bounds([0, 1, 2, 3]) == [0, 5, 12, 21, 22]
    assert Segment(4, term_postings, pairs).bounds([0, 1, 2, 3]) == [0, 5, 7, 14, 15]
    assert Segment(4, term_postings, pairs).bounds([1, 3]) == [0, 7, 7]


def test_pair_bounds_improve_pruning_and_preserve_top_k():
    scored_with_pairs = scored_without_pairs = 0
    for seed in range(30):
        segment = make_random_segment(seed)
        baseline = Segment(segment.size, segment.lists, {})
        totals = np.zeros(segment.size, np.int64)
        for (doc_indices, impacts, _), bound in zip(
            segment.lists.values(), segment.bounds(range(16))[1:], strict=True
        ):
            totals[doc_indices] += impacts
            assert totals.max() <= bound
        kth_score = np.sort(totals)[-10]
        for variant in (segment, baseline):
            for min_score in (1, kth_score):
                doc_indices, scores = variant.search(range(17), 10, min_score)
                assert (
                    set(np.flatnonzero(totals >= kth_score)) <= set(doc_indices)
                    and (totals[doc_indices] == scores).all()
                )
        scored_with_pairs = scored_with_pairs + segment.n_scored
        scored_without_pairs = scored_without_pairs + baseline.n_scored
    assert scored_with_pairs < 0.9 * scored_without_pairs


def test_edge_case_rows_across_segments_waves_and_blocks(spark):
    rng = random.Random(1)
    docs = [
        (doc_id, f"everywhere {prose(doc_id, rng.randint(1, 120))}")
        for doc_id in range(200)
    ]
    docs += [
        (doc_id, f"everywhere {prose('copied')}")
        for doc_id in [*range(900, 800, -1), None, -5, -5]
    ]
    docs += [
        (300, None),
        (301, ""),
        (302, "?!"),
        (None, "lonely everywhere"),
        (None, "LONELY everywhere"),
    ]
    docs += [
        (7, "Ünï_Code x2 everywhere"),
        (303, f"{prose(1, 100_000)} everywhere needle"),
    ]
    rng.shuffle(docs)
    items = [(item_id, prose(1000 + item_id, 25)) for item_id in range(8)]
    items += [
        (1, prose("copied", 20)),
        (None, "lonely ÜNÏ code X2 needle"),
        (20, None),
        (21, ""),
        (22, "unheard"),
    ]
    items += [(23, "everywhere"), (24, "ba ba BA"), (24, "ba ba BA")]

    index = build_index(
        documents(spark, docs, clashing=True).repartition(18), segment_bytes=3000
    )
    index = with_pair_postings(index, queries(spark, items[3:]))
    result = search(index, queries(spark, items), top=7, block_bytes=8000)
    assert len(index.waves) == 3 and index.pair_lists.count() > 0
    assert Counter(map(tuple, result.collect())) == reference_bm25_ranking(
        docs, items, 7
    )


def test_custom_bm25_params_without_pair_postings(spark):
    docs = [(doc_id, prose(doc_id, 5 * doc_id)) for doc_id in range(40)]
    items = [(1, prose(77, 30))]
    result = search(
        build_index(documents(spark, docs), BM25Params(12, 75)),
        queries(spark, items),
        top=100,
    )
    assert Counter(map(tuple, result.collect())) == reference_bm25_ranking(
        docs, items, 100, k1=12, b=75
    )


def test_saved_index_handles_queries_not_in_query_log(spark, folder):
    docs = [(doc_id, prose(doc_id)) for doc_id in range(40)]
    items = [(1, prose(77, 40))]
    index = with_pair_postings(
        build_index(documents(spark, docs), BM25Params(9, 40)),
        queries(spark, [(1, prose(77, 30))]),
    )
    save_index(index, folder)
    result = search(load_index(folder), queries(spark, items), top=3)
    assert Counter(map(tuple, result.collect())) == reference_bm25_ranking(
        docs, items, 3, k1=9, b=40
    )


def test_incremental_index_matches_full_corpus_ranking(spark):
    first_batch = [(doc_id, prose(doc_id, 20)) for doc_id in range(60)]
    second_batch = [(doc_id, prose(doc_id, 300)) for doc_id in range(60, 90)] + [
        first_batch[0],
        (None, "novel"),
        (91, None),
    ]
    items = [(1, first_batch[0][1]), (2, f"novel {prose(77, 30)}")]
    queries_df = queries(spark, items)
    index = build_index(documents(spark, []), BM25Params(12, 75))
    for docs in (first_batch, second_batch):
        extended = extend_index(
            index, documents(spark, docs, clashing=True), segment_bytes=3000
        )
        index = with_pair_postings(extended, queries_df)
        assert extended.pair_lists.isEmpty() and not index.pair_lists.isEmpty()
    expected = reference_bm25_ranking(first_batch + second_batch, items, 5, k1=12, b=75)
    for variant in (index, extend_index(index, documents(spark, []))):
        assert (
            Counter(map(tuple, search(variant, queries_df, top=5).collect()))
            == expected
        )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_empty_tables(spark, docs, items):
    queries_df = queries(spark, items)
    result = search(
        with_pair_postings(build_index(documents(spark, docs)), queries_df),
        queries_df,
        top=5,
    )
    assert result.collect() == [] and result.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]


def test_benchmark_search_matches_sql(spark, data_dir):
    expected = run_sql(data_dir, "top_documents", ["documents", "benchmark"])
    result = benchmark_search(spark, data_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(map(tuple, result.collect())) == sorted(
        expected.itertuples(index=False, name=None)
    )
