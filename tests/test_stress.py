"""Tests for borrower shock distributions and the features derived under stress scenarios."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskweave.cluster import materialize
from riskweave.operators.conditions import Conditions, build_stressed_features
from riskweave.operators.stress import Scenario, ShockSettings
from riskweave.schemas import CREDIT_FEATURES
from riskweave.sources.fixed_inputs import read_credit_model
from tests.support import (
    assert_same_rows,
    collect_rows,
    make_df,
    collect_single_row,
    query,
)

SEVERE_SCENARIO = Scenario(
    "harsh",
    income_drop=0.04,
    debt_ratio_increase=0.1,
    layoff_prob=0.2,
    payment_stress=0.3,
    savings_drain=0.25,
)
KEY_COLUMNS = ["scenario", "client_id"]


def apply_scenarios(borrowers, *scenarios, **settings):
    return build_stressed_features(
        borrowers,
        [Conditions(scenario, {}, {}) for scenario in scenarios],
        ShockSettings(**settings),
    )


@pytest.fixture(scope="module")
def alike(spark):
    """Return borrowers that differ only by ID, materialized so the optimizer does not evaluate the rows itself."""
    return materialize(make_df(spark, "borrowers", [{}] * 20_000))


def test_draws_follow_expected_distributions_and_are_independent(alike):
    pdf = apply_scenarios(alike, SEVERE_SCENARIO).toPandas()
    draws = pd.DataFrame(
        {
            "income": (1 - pdf.income_log / math.log(1_000_001)) / 0.04 - 0.5,
            "debt": (pdf.debt_ratio - 0.25) / 0.1 - 0.5,
            "laid_off": pdf.employment_code == 3,
            "newly_missed": pdf.missed_payments - 2,
            "id": pdf.client_id,
        }
    )
    for uniform_draws in (draws.income, draws.debt):
        assert (
            np.abs(np.sort(uniform_draws) - np.linspace(0, 1, len(draws))).max() < 0.015
        )
    assert draws.laid_off.mean() == pytest.approx(0.2, abs=0.01)
    assert np.bincount(draws.newly_missed) / len(draws) == pytest.approx(
        [0.343, 0.441, 0.189, 0.027], abs=0.012
    )
    assert np.abs(draws.corr().to_numpy() - np.eye(5)).max() < 0.03


def test_derived_features_are_recomputed_after_shocks(alike):
    pdf = apply_scenarios(alike, SEVERE_SCENARIO).toPandas()
    assert np.allclose(pdf.loan_to_income, 2_000_000 / np.expm1(pdf.income_log))
    assert np.allclose(pdf.financial_burden, pdf.debt_ratio * pdf.loan_to_income)
    assert np.allclose(pdf.payment_history_score, 1 - pdf.missed_payments / 12)
    assert np.allclose(pdf.savings_ratio, 0.15)
    assert (
        pdf.rule_flag == ((pdf.missed_payments >= 3) | (pdf.employment_code == 3))
    ).all()
    assert np.allclose(pdf.rate_x_debt, 0.5 * 0.25)


def test_draws_do_not_depend_on_partitioning_or_scenario(alike):
    renamed_scenario = Scenario(**{**vars(SEVERE_SCENARIO), "scenario": "twin"})
    actual_df = apply_scenarios(
        alike.repartition(7), Scenario("calm"), renamed_scenario
    ).where("scenario = 'twin'")
    columns = ["client_id", *CREDIT_FEATURES]
    assert_same_rows(
        actual_df.select(*columns).toArrow(),
        apply_scenarios(alike, SEVERE_SCENARIO).select(*columns).toArrow(),
    )


def test_only_positive_shocks_modify_or_clip_values(spark):
    outlier_df = make_df(
        spark,
        "borrowers",
        [{"debt_ratio": 1.3, "missed_payments": 2**31 - 1, "savings_ratio": 2.0}],
    )
    severe_row, income_drop_row = collect_rows(
        apply_scenarios(
            outlier_df, SEVERE_SCENARIO, Scenario("poorer", income_drop=0.1)
        ),
        "scenario",
    )
    columns = ("debt_ratio", "missed_payments", "savings_ratio")
    assert [severe_row[name] for name in columns] == [0.98, 12, 1.0]
    assert [income_drop_row[name] for name in columns] == [1.3, 2**31 - 1, 2.0]
    assert (
        income_drop_row["loan_to_income"] > 2
        and income_drop_row["financial_burden"] == 2.6
    )


def test_missing_values_stay_missing_and_only_employees_are_laid_off(spark):
    missing_values = {
        "income": None,
        "debt_ratio": math.nan,
        "missed_payments": None,
        "savings_ratio": math.inf,
    }
    borrowers = make_df(
        spark, "borrowers", [{**missing_values, "employment_status": "retired"}]
    )
    row = collect_single_row(
        apply_scenarios(
            borrowers, Scenario(**{**vars(SEVERE_SCENARIO), "layoff_prob": 1.0})
        )
    )
    assert {
        row[name]
        for name in ("income_log", "loan_to_income", "debt_ratio", "missed_payments")
    } == {None}
    assert (row["savings_ratio"], row["employment_code"], row["rule_flag"]) == (
        None,
        2,
        0,
    )


def test_settings_apply_income_drop_in_pesos_and_recompute_interactions(alike):
    pdf = apply_scenarios(
        alike, SEVERE_SCENARIO, drop_in_pesos=True, refresh_interactions=True
    ).toPandas()
    assert np.expm1(pdf.income_log).mean() == pytest.approx(960_000, rel=1e-3)
    assert np.allclose(pdf.rate_x_debt, 0.5 * pdf.debt_ratio)
