from collections import Counter
from dataclasses import replace

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskweave.llm.mixing import (
    Mixture,
    mix_sources,
    compute_source_targets,
    with_copy_counts,
)
from riskweave.llm.queries import source_mix
from tests.llm.support import (
    to_pandas_by_doc_id,
    run_sql_by_doc_id,
    documents,
    make_df,
    preserves_input_columns,
    prose,
)


def test_targets_match_hand_computed_values():
    sizes = {None: 1000, "a": 1000, "Z": 100, "é": 400}
    assert compute_source_targets(sizes, Mixture((3, 1, 2), total_share=1.5)) == {
        "Z": 200,
        "a": 750,
        "é": 800,
        None: 2000,
    }
    assert compute_source_targets(sizes, Mixture({"Z": 1, "é": 5, "absent": 9})) == {
        "Z": 200,
        "a": 0,
        "é": 800,
        None: 0,
    }


@given(st.lists(st.integers(0, 1000), min_size=1, max_size=9))
def test_targets_match_iterative_capping_and_redistribution(sizes):
    weights, capped = [(3, 1, 2)[i % 3] for i in range(len(sizes))], {}
    while True:
        uncapped = [i for i in range(len(sizes)) if i not in capped]
        remaining_budget = 1.5 * sum(sizes) - sum(capped.values())
        shares = {
            i: remaining_budget * weights[i] / sum(weights[j] for j in uncapped)
            for i in uncapped
        }
        if not (
            newly_capped := {
                i: 2 * sizes[i] for i in uncapped if shares[i] > 2 * sizes[i]
            }
        ):
            break
        capped |= newly_capped
    targets = compute_source_targets(
        {str(i): size for i, size in enumerate(sizes)},
        Mixture((3, 1, 2), total_share=1.5),
    )
    assert targets == pytest.approx(
        {str(i): target for i, target in (shares | capped).items()}
    )


def test_rounding_matches_sequential_pivotal_sampling(spark):
    docs = documents(
        spark, [(doc_id, "w " * (1 + doc_id % 7), "web") for doc_id in range(200)]
    )
    hash_expr = "xxhash64(42, doc_id, xxhash64(text), source)"
    random_df = docs.selectExpr(
        "doc_id",
        f"shiftrightunsigned(xxhash64({hash_expr}, 0), 11) / pow(2, 53)",
        f"{hash_expr} AS lot",
    )
    allocation = {doc_id: (1 + doc_id % 7) / 4 for doc_id in range(200)}
    pivot = None
    for candidate, random_value, _ in random_df.orderBy("lot").collect():
        pair = [candidate] if pivot is None else [pivot, candidate]
        if pivot is not None:
            pair_total = allocation[pivot] + allocation[candidate]
            upper = min(pair_total, 1 + pivot % 7)
            lower = pair_total - min(pair_total, 1 + candidate % 7)
            allocation[pivot] = (
                upper
                if random_value < (allocation[pivot] - lower) / (upper - lower)
                else lower
            )
            allocation[candidate] = pair_total - allocation[pivot]
        pivot = next(
            (doc_id for doc_id in pair if 0 < allocation[doc_id] < 1 + doc_id % 7), None
        )
    expected = [
        1 + int(allocation[doc_id] / (1 + doc_id % 7) + 0.5) for doc_id in range(200)
    ]
    assert (
        to_pandas_by_doc_id(
            with_copy_counts(docs, Mixture([1], total_share=1.25))
        ).copies.tolist()
        == expected
    )


def test_each_source_is_within_half_a_document_of_its_target(spark, data_dir):
    mixed = to_pandas_by_doc_id(source_mix(spark, data_dir))
    expected = run_sql_by_doc_id(data_dir, "source_sizes")
    pd.testing.assert_frame_equal(mixed[expected.columns], expected)
    source_stats = mixed.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert (
        (source_stats.taken - source_stats.target).abs()
        <= source_stats["size"] / 2 + 1e-6
    ).all()
    assert source_stats.target.sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert (mixed.taken <= 2 * mixed["size"]).all()


def test_deep_sampling_tree_meets_target_without_length_bias_or_partition_dependence(
    spark,
):
    docs = documents(
        spark,
        [(doc_id, "w " * (1 + 19 * (doc_id % 2)), "web") for doc_id in range(3000)],
    )
    mixture = Mixture([1], total_share=1.3, fan_in=24)
    mixed = to_pandas_by_doc_id(with_copy_counts(docs, mixture))
    assert abs((mixed.copies * mixed["size"]).sum() - 1.3 * 31_500) <= 10
    assert mixed.groupby("size").copies.mean().tolist() == pytest.approx(
        [1.3, 1.3], abs=0.04
    )
    assert to_pandas_by_doc_id(
        with_copy_counts(docs.repartition(5), mixture)
    ).copies.equals(mixed.copies)
    assert not to_pandas_by_doc_id(
        with_copy_counts(docs, replace(mixture, seed=7))
    ).copies.equals(mixed.copies)


def test_source_with_duplicate_rows_meets_target(spark):
    docs = documents(
        spark, [(None, "x y z", "web")] * 10_000, clashing=True
    ).repartition(3)
    mixture = Mixture([1], total_share=1.3)
    assert dict(
        with_copy_counts(docs, mixture).groupBy("copies").count().collect()
    ) == {1: 7000, 2: 3000}
    mixed = mix_sources(docs, mixture)
    sampled_rows = mixed.collect()
    assert (
        len(sampled_rows) == 13_000
        and mixed.columns == docs.columns
        and preserves_input_columns(sampled_rows)
    )


def test_copy_counts_for_duplicates_are_independent_of_partitioning(spark):
    rows = [(max(page, 40), "x y", "web", page) for page in range(47)]
    docs = make_df(
        spark, rows, doc_id="int64", text="string", source="string", page="int64"
    )
    original_counts, repartitioned_counts = (
        {
            row.page: row.copies
            for row in with_copy_counts(df, Mixture([1], total_share=0.4)).collect()
        }
        for df in (docs, docs.repartition(5))
    )
    assert original_counts == repartitioned_counts and Counter(
        original_counts.values()
    ) == {0: 28, 1: 19}


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (None, "x y", "a"),
        (4, prose(1, 100_000), None),
        (5, "z", "a"),
        (5, "z", "a"),
    ]
    docs = documents(spark, [*rows, (6, "left out", "c")], clashing=True)
    mixed = mix_sources(docs, Mixture({"a": 1, "b": 1, None: 1}, total_share=3))
    sampled_rows = mixed.collect()
    assert Counter(row.doc_id for row in sampled_rows) == {None: 2, 4: 2, 5: 4}
    assert mixed.columns == docs.columns and preserves_input_columns(sampled_rows)


def test_empty_table(spark):
    assert mix_sources(documents(spark, []), Mixture([1])).count() == 0
