"""Tests for borrower features, scoring with a saved model, and credit decisions."""

import math

import numpy as np
import pytest

from riskweave.errors import MissingColumnsError, ModelNotFoundError
from riskweave.models.credit import (
    BoostedLearner,
    CalibratedLearner,
    CreditModel,
    FoldLearners,
    LinearLearner,
)
from riskweave.operators import decisions, display, features, portfolio
from riskweave.operators.features import MacroFactors
from riskweave.plans import credit
from riskweave.schemas import CREDIT_FEATURES, INTERACTION_FEATURES
from tests.support import collect_column, collect_rows, make_df, collect_single_row


def make_features_df(spark, *rows, factors=MacroFactors()):
    return features.with_credit_features(make_df(spark, "borrowers", rows), factors)


def make_decisions_df(spark, probabilities, **policy_kwargs):
    rows = [(client_id, pd, pd, pd) for client_id, pd in enumerate(probabilities)]
    return decisions.apply_risk_policy(
        spark.createDataFrame(
            rows, "client_id long, pd_lr double, pd_gbm double, pd double"
        ),
        decisions.RiskPolicy(**policy_kwargs),
    )


def test_computes_features_for_typical_borrower(spark):
    factors = MacroFactors(
        11.0,
        6.0,
        stress_factor=0.5,
        market_factor=0.66,
        dollar_rise=0.2,
        copper_fall=0.3,
    )
    row = collect_single_row(
        make_features_df(spark, {"region": "Maule"}, factors=factors)
    )
    base_features = [
        40,
        math.log(1_000_001),
        0.25,
        0,
        math.log(60),
        1,
        2,
        2,
        0.2,
        0.5,
        10 / 12,
        0.12,
        0,
    ]
    interaction_features = [
        0.11,
        0.275,
        0.15,
        0.12,
        1.0,
        0.2 / math.log(1_000_001),
        0.036,
        0.33,
    ]
    assert [row[name] for name in CREDIT_FEATURES] == pytest.approx(
        base_features + interaction_features
    )


def test_unknown_categories_and_zero_income_use_defaults(spark):
    row = collect_single_row(
        make_features_df(
            spark,
            {
                "employment_status": "Employed",
                "region": " RM",
                "income": 0,
                "debt_ratio": 0.7,
            },
        )
    )
    names = (
        "employment_code",
        "region_risk",
        "loan_to_income",
        "financial_burden",
        "rule_flag",
    )
    assert [row[name] for name in names] == [1, 0.1, 20, 14, 0]


def test_each_policy_rule_sets_rule_flag(spark):
    rows = [
        {"debt_ratio": 0.7001},
        {"missed_payments": 3},
        {"employment_status": "unemployed"},
    ]
    assert collect_column(
        make_features_df(spark, *rows, {"debt_ratio": math.nan}),
        "rule_flag",
        "client_id",
    ) == [1, 1, 1, 0]


def test_nulls_are_zero_filled_only_in_feature_matrix(spark):
    null_profile_df = make_features_df(spark, dict.fromkeys(features.PROFILE_COLUMNS))
    assert [
        collect_single_row(null_profile_df)[name] for name in INTERACTION_FEATURES
    ] == [0.425, None, None, None, None, None, 0, None]
    nonzero_values = {
        name: value
        for name, value in collect_single_row(
            features.feature_matrix(null_profile_df)
        ).items()
        if value != 0
    }
    assert nonzero_values == {
        "client_id": 1,
        "employment_code": 1,
        "region_risk": 0.1,
        "unemp_x_employment": 0.425,
    }


def test_decisions_use_rounded_probability(spark):
    rows = collect_rows(
        make_decisions_df(
            spark, [0.0, 0.005, 0.015, 0.30004, 0.3001, 0.6, 0.6001, 0.8]
        ),
        "client_id",
    )
    assert [row["risk_level"] for row in rows] == ["low"] * 4 + ["medium"] * 2 + [
        "high"
    ] * 2
    assert [row["decision"] for row in rows] == ["APROBAR"] * 4 + ["REVISAR"] * 2 + [
        "RECHAZAR"
    ] * 2
    assert [row["credit_score"] for row in rows] == [
        850,
        846,
        840,
        640,
        640,
        430,
        430,
        300,
    ]


def test_stricter_policy_lowers_risk_thresholds(spark):
    decisions_df = make_decisions_df(
        spark, [0.1, 0.2, 0.3], low_up_to=0.1, medium_up_to=0.2
    )
    assert collect_column(decisions_df, "risk_level", "client_id") == [
        "low",
        "medium",
        "high",
    ]


def test_histogram_bins_include_lower_bound(spark):
    bins = collect_rows(
        portfolio.pd_histogram(make_decisions_df(spark, [0.0, 0.3, 0.31, 0.575, 1.0])),
        "bin_no",
        "risk_level",
    )
    assert [(row["risk_level"], row["bin_no"]) for row in bins] == [
        ("low", 1),
        ("low", 13),
        ("medium", 13),
        ("medium", 24),
        ("high", 40),
    ]


def test_empty_categories_are_shown_and_unknown_labels_pass_through(spark):
    distribution_df = display.category_distribution(
        make_decisions_df(spark, [0.1, 0.1, 0.1, 0.9]),
        "risk_level",
        display.RISK_LABELS,
    )
    assert {
        row["display_label"]: row["share"] for row in collect_rows(distribution_df)
    } == {"Bajo": 0.75, "Medio": 0, "Alto": 0.25}
    transactions_df = make_df(
        spark,
        "card_transactions",
        [{"merchant_category": name} for name in ("luxury", "pets", None)],
    )
    labelled_df = display.with_display_label(
        transactions_df, "merchant_category", display.MERCHANT_LABELS
    )
    assert collect_column(labelled_df, "display_label", "transaction_id") == [
        "Joyas y bienes suntuarios",
        "pets",
        None,
    ]


def test_model_interpolates_calibration_knots_and_blends_learners(spark):
    knots = [{"margin": -1.0, "probability": 0.1}, {"margin": 1.0, "probability": 0.9}]
    linear = LinearLearner(
        0.0, [{"feature": "age", "center": 40.0, "spread": 10.0, "weight": 0.5}]
    )
    stump = [
        {
            "tree_no": 0,
            "node_no": 1,
            "is_leaf": False,
            "feature": "age",
            "threshold": 50.0,
        },
        {"tree_no": 0, "node_no": 2, "is_leaf": True, "leaf_value": -1.0},
        {"tree_no": 0, "node_no": 3, "is_leaf": True, "leaf_value": 5.0},
    ]
    model = CreditModel(
        [
            FoldLearners(
                CalibratedLearner(linear, knots),
                CalibratedLearner(BoostedLearner(0.5, stump), knots),
            )
        ]
    )
    scored = collect_rows(
        model.score(make_features_df(spark, {"age": 0}, {"age": 50}, {"age": 51})),
        "client_id",
    )
    expected = [[0.1, 0.3, 0.22], [0.7, 0.3, 0.46], [0.72, 0.9, 0.828]]
    assert np.allclose(
        [[row["pd_lr"], row["pd_gbm"], row["pd"]] for row in scored], expected
    )


def test_scoring_raises_on_missing_model(spark, tables):
    with pytest.raises(ModelNotFoundError, match="credit_folds"):
        credit.score_borrowers(spark, tables.complete(without=["credit_folds"]))


def test_scoring_raises_on_missing_column(spark, tables):
    data_dir = tables.complete(
        borrowers=tables.sample_of("borrowers").drop_columns("debt_ratio")
    )
    with pytest.raises(MissingColumnsError, match="debt_ratio"):
        credit.score_borrowers(spark, data_dir)


def test_model_rejects_unknown_feature():
    with pytest.raises(MissingColumnsError, match="shoe_size"):
        LinearLearner(
            0.0, [{"feature": "shoe_size", "center": 0.0, "spread": 1.0, "weight": 1.0}]
        )


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tables, out):
    regions = [
        " padded ",
        "null",
        'a "b", c',
        "back\\slash\\",
        "#1",
        '""',
        "Biobi\u0301o",
    ]
    regions += ["x\ny", "x\r\ny", "x\r", "\t"]
    rows = [
        {"client_id": 2**62 + i, "region": region}
        for i, region in enumerate([*regions, "", None])
    ]
    data_dir = tables.complete(borrowers=rows)
    credit.scored_csv_export(spark, data_dir, out)
    exported = collect_rows(credit.scored_csv_export(spark, data_dir, out), "client_id")
    assert [row["region"] for row in exported] == [*regions, None, None]
    assert [row["client_id"] for row in exported] == [row["client_id"] for row in rows]
