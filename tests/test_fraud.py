"""Tests for fraud rules and categories, isolation forest training, and approximate transaction aggregates."""

from datetime import timedelta

import numpy as np
import pytest

from riskweave.errors import ModelNotFoundError, InsufficientDataError
from riskweave.models.isolation import ForestSettings, fit_fraud_detector
from riskweave.operators import fraud, fraud_monitoring
from riskweave.plans import fraud as jobs
from riskweave.plans.training import get_model_store, train_fraud_detector
from riskweave.sources.inputs import read_table
from riskweave.sql_statements import load_statement
from tests.support import (
    NOON,
    assert_same_rows,
    collect_column,
    collect_rows,
    make_df,
    collect_single_row,
    query,
    reference_roc_auc,
)


def make_transactions_df(spark, rows):
    return make_df(spark, "card_transactions", rows)


def test_rule_thresholds_are_exclusive_and_nulls_trigger_no_rules(spark):
    rows = [
        {
            "amount": 2_000_001,
            "is_foreign": 1,
            "hour_of_day": 3,
            "merchant_category": "luxury",
        },
        {
            "amount": 2_000_000,
            "is_foreign": 0,
            "hour_of_day": 4,
            "merchant_category": "luxury",
        },
        {"amount": 500_001, "is_foreign": 7, "merchant_category": "Luxury"},
        {"amount": -3_000_000, "is_foreign": 1, "hour_of_day": 0},
        dict.fromkeys(fraud.RULE_INPUTS),
    ]
    scores = collect_column(
        fraud.with_rules(make_transactions_df(spark, rows)),
        "rule_score",
        "transaction_id",
    )
    assert scores == pytest.approx([0.95, 0, 0.25, 0, 0])


def test_night_flag_is_set_before_hour_6_and_after_hour_22(spark, tables):
    data_dir = tables.add(
        card_transactions=[{"hour_of_day": hour} for hour in (5, 6, 22, 23, 24, None)]
    )
    rows = collect_rows(jobs.transaction_features(spark, data_dir), "transaction_id")
    assert [row["night_flag"] for row in rows] == [1, 0, 0, 1, 1, 0]
    assert [
        (row["hour_sin"], row["hour_cos"]) for row in (rows[1], rows[4], rows[5])
    ] == [(1, 0), (0, 1), (0, 0)]


def test_flag_uses_unrounded_score_and_category_uses_rounded_score(spark):
    blended_scores = [0.30004, 0.3001, 0.54999, 0.55004, 0.5501, 0.7501, 1.5]
    rows = [(score, -score / 0.65, 0.0) for score in blended_scores]
    scores_df = spark.createDataFrame(rows, ["blend", "raw_score", "rule_score"])
    predictions = collect_rows(fraud.classify(scores_df, fraud.ScoreRange()), "blend")
    assert [row["fraud_flag"] for row in predictions] == [0, 0, 0, 1, 1, 1, 1]
    assert [fraud.CATEGORIES.index(row["fraud_category"]) for row in predictions] == [
        0,
        1,
        1,
        1,
        2,
        3,
        3,
    ]
    assert predictions[-1]["fraud_score"] == 1


def test_single_transaction_is_deduplicated_and_gets_max_anomaly_score(spark, tables):
    prediction = collect_single_row(
        jobs.score_transactions(
            spark, tables.complete(card_transactions=[{"transaction_id": 9}] * 50)
        )
    )
    assert [prediction[name] for name in fraud.RESULT_COLUMNS] == [0.65, 1, "high_risk"]


def test_scoring_raises_on_missing_trees(spark, tables):
    with pytest.raises(ModelNotFoundError):
        jobs.score_transactions(spark, tables.complete(fraud_trees=[]))


def test_trained_forest_detects_fraud_and_reloads_unchanged(spark, medium, out, folder):
    predictions = train_fraud_detector(spark, medium, out).toArrow()
    labels = query(
        medium,
        "SELECT DISTINCT transaction_id, fraud FROM card_transactions WHERE fraud IN (0, 1)",
    )
    labelled_predictions = predictions.join(labels, "transaction_id", join_type="inner")
    assert (
        reference_roc_auc(
            labelled_predictions["fraud"], labelled_predictions["anomaly_score"]
        )
        >= 0.75
    )

    store = get_model_store(folder)
    detector = store.load_fraud()
    metadata = store.record("fraud")
    assert [node["sample_rows"] for node in detector.nodes if node["node_no"] == 1] == [
        256
    ] * 200
    assert max(node["node_no"] for node in detector.nodes) < 2**9
    assert min(node["sample_rows"] for node in detector.nodes) == 1
    assert (metadata["trained_on"], metadata["contamination"]) == (
        predictions.num_rows,
        0.05,
    )
    assert metadata["detected_fraud_rate"] == pytest.approx(
        np.mean(predictions["fraud_flag"]), abs=5e-5
    )

    transactions_df = read_table(spark, medium, "card_transactions")
    rescored_df = detector.score_once(
        transactions_df, detector.score_range(transactions_df)
    )
    assert_same_rows(
        rescored_df.select(*predictions.column_names).toArrow(), predictions
    )


def test_forest_ignores_duplicates_labels_and_row_order_and_isolates_outlier(spark):
    inliers = [{"transaction_id": i, "amount": 10_000 + 37 * i} for i in range(1, 400)]
    outlier = {
        "transaction_id": 0,
        "amount": 9_000_000,
        "hour_of_day": 3,
        "is_foreign": 1,
        "channel": "web",
    }
    settings = ForestSettings(trees=20)
    clean_df = make_transactions_df(spark, [*inliers, outlier])
    duplicated_df = make_transactions_df(
        spark, [{**outlier, "fraud": 1}] * 200 + inliers[::-1]
    ).repartition(3)
    detector = fit_fraud_detector(clean_df, settings)
    assert fit_fraud_detector(duplicated_df, settings) == detector
    assert (
        collect_column(
            detector.score(clean_df, fraud.ScoreRange()), "transaction_id", "raw_score"
        )[0]
        == 0
    )


def test_forest_fits_single_transaction_and_rejects_empty_input(spark):
    single_row_df = make_transactions_df(spark, [{}])
    assert (
        collect_single_row(
            fit_fraud_detector(single_row_df, ForestSettings(trees=3)).score(
                single_row_df, fraud.ScoreRange()
            )
        )["raw_score"]
        == -0.5
    )
    with pytest.raises(InsufficientDataError):
        fit_fraud_detector(make_transactions_df(spark, []))


def test_approx_amount_quantiles_are_within_rank_error_bound(spark, medium):
    amounts_by_category = {}
    for row in query(
        medium,
        f"FROM ({load_statement('unique_transactions')}) WHERE amount IS NOT NULL",
    ).to_pylist():
        amounts_by_category.setdefault(row["merchant_category"], []).append(
            row["amount"]
        )
    estimates = collect_rows(jobs.approx_amount_quantiles(spark, medium))
    assert len(estimates) == 4 * len(amounts_by_category)
    for row in estimates:
        amounts = np.array(amounts_by_category[row["merchant_category"]])
        quantile = row["pct"] / 100
        assert row["total_transactions"] == len(amounts) and row["amount"] in amounts
        assert (amounts < row["amount"]).mean() <= quantile + 0.001 and (
            amounts <= row["amount"]
        ).mean() >= quantile - 0.001


def test_active_account_estimates_are_close_to_exact_distinct_counts(spark):
    rng = np.random.default_rng(5)
    days = rng.choice([0, 1, 29, 30, 90], 30_000)
    accounts = rng.integers(20_000, size=30_000)
    is_large = (rng.random(30_000) < 0.01) & (days < 90)
    rows = [
        {
            "occurred_at": NOON + timedelta(day),
            "client_id": account,
            "amount": 3_000_000 if large else 5,
        }
        for day, account, large in zip(days.tolist(), accounts.tolist(), is_large)
    ]
    invalid_rows = [
        {"occurred_at": None},
        {"occurred_at": NOON + timedelta(50), "client_id": None},
    ]
    estimates = collect_rows(
        fraud_monitoring.active_accounts(
            make_transactions_df(spark, rows + invalid_rows)
        ),
        "activity_date",
    )
    for day, row in zip([0, 1, 29, 30, 90], estimates, strict=True):
        assert row.pop("activity_date") == NOON.date() + timedelta(day)
        on_day, in_window = days == day, (days <= day) & (days > day - 30)
        exact_counts = [
            len(set(accounts[mask]))
            for mask in (on_day, on_day & is_large, in_window, in_window & is_large)
        ]
        assert list(row.values()) == pytest.approx(exact_counts, rel=0.03)
