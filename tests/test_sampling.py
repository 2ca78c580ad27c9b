"""Tests that splits, folds and samples have exact sizes and do not depend on row order."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from riskweave.operators import sampling
from riskweave.plans import training
from riskweave.sql_statements import load_statement
from tests.support import collect_column, collect_rows, make_df, query


def make_labels_df(spark, num_repaid, num_defaulted):
    labels = [0] * num_repaid + [1] * num_defaulted + [None, 2]
    return make_df(
        spark, "borrowers", [{"is_default": label} for label in labels]
    ).select("client_id", "is_default")


@pytest.mark.parametrize(
    ("repaid", "defaulted"), [(0, 0), (0, 1), (3, 3), (12, 3), (40_003, 9_998)]
)
def test_splits_and_folds_have_exact_sizes(spark, repaid, defaulted):
    rows = collect_rows(
        sampling.with_stratified_folds(
            sampling.with_train_test_split(make_labels_df(spark, repaid, defaulted))
        )
    )
    subset_counts = Counter((row["is_default"], row["subset"]) for row in rows)
    test_size = -(-(repaid + defaulted) // 5)
    assert subset_counts[0, "test"] + subset_counts[1, "test"] == test_size
    assert (
        abs(
            subset_counts[1, "test"]
            - test_size * defaulted / max(repaid + defaulted, 1)
        )
        <= 0.5
    )
    assert subset_counts[None, "unlabelled"] == subset_counts[2, "unlabelled"] == 1

    fold_counts = Counter((row["is_default"], row["fold_no"]) for row in rows)
    sizes = np.array(
        [[fold_counts[label, fold] for fold in range(5)] for label in (0, 1)]
    )
    assert sizes.sum(axis=1).tolist() == [repaid, defaulted]
    assert np.ptp(sizes, axis=1).max() <= 1 and np.ptp(sizes.sum(axis=0)) <= 1


def test_split_depends_on_seed_not_row_or_id_order(spark):
    borrowers = make_labels_df(spark, 4000, 1000)

    def get_test_ids(df, seed):
        return collect_column(
            sampling.with_train_test_split(df, seed=seed).where("subset = 'test'"),
            "client_id",
        )

    baseline_ids = get_test_ids(borrowers, 42)
    assert (
        get_test_ids(borrowers.repartition(5).sortWithinPartitions("is_default"), 42)
        == baseline_ids
        != get_test_ids(borrowers, 7)
    )
    assert np.mean(baseline_ids) == pytest.approx(2500, abs=150)


def test_walk_forward_folds_expand_and_leave_a_gap(spark):
    days = [
        None if i < 10 else date(2024, 1, 1) - timedelta(i // 300) for i in range(1000)
    ]
    folds_df = sampling.with_walk_forward_folds(
        make_df(spark, "borrowers", [{"origination_date": day} for day in days])
    )
    pdf = folds_df.toPandas().sort_values("row_no")
    assert pdf.row_no.tolist() == list(range(1000)) and pdf.client_id.tolist()[
        -10:
    ] == list(range(1, 11))
    assert [(pdf.test_fold == fold).sum() for fold in range(5)] == [166] * 5
    assert [(pdf.first_train_fold <= fold).sum() for fold in range(5)] == [
        140,
        306,
        472,
        638,
        804,
    ]


def test_population_size_hint_does_not_change_sample(spark):
    df = spark.range(100_000)
    sample = collect_rows(sampling.uniform_sample(df, "id", 500, 1, "test"), "draw_no")
    assert (
        collect_rows(
            sampling.uniform_sample(df, "id", 500, 1, "test", population=100_000),
            "draw_no",
        )
        == sample
    )
    assert [row["draw_no"] for row in sample] == list(range(1, 501))
    assert np.mean([row["id"] for row in sample]) == pytest.approx(50_000, abs=5000)


def test_background_sample_has_distinct_borrowers_matching_feature_matrix(spark, small):
    features_by_client = {
        row["client_id"]: row
        for row in query(small, load_statement("feature_matrix")).to_pylist()
    }
    sample = collect_rows(training.background_sample(spark, small), "draw_no")
    assert [(row.pop("draw_no"), row.pop("in_background")) for row in sample] == [
        (n, n <= 100) for n in range(1, 201)
    ]
    assert all(
        row == pytest.approx(features_by_client.pop(row["client_id"])) for row in sample
    )
