"""Tests for report and prompt text and the narrative fallback. Endpoints, keys and responses are fake."""

import io
import json
import math

import pyarrow as pa
import pytest
from riskweave.functions.formulas import with_constants
from riskweave.operators import reports
from riskweave.operators.conditions import Conditions
from riskweave.operators.stress import Scenario
from riskweave.plans import credit
from tests.support import collect_column, collect_rows, make_df, collect_single_row

MACRO = {
    "unemployment_forecast": 10.97,
    "rate_forecast": 6.5,
    "inflation_forecast": 3.5,
    "macro_stress": "high",
    "uf": 39_267.07,
}
CRISIS = Conditions(
    Scenario("crisis", "The bank's {worst} case"), MACRO, {"market_risk": "medium"}
)
UNKNOWN_CONDITIONS = Conditions(Scenario("normal", "Steady"), {}, {})


def make_scored_df(spark, *rows, decision="REVISAR"):
    results = {
        "pd": 0.4565,
        "risk_level": "medium",
        "decision": decision,
        "credit_score": 530,
    }
    alerts = {"flagged_transactions": 3, "portfolio_fraud_rate": 0.021}
    return with_constants(make_df(spark, "borrowers", rows), **results, **alerts)


def assert_in_order(text, *substrings):
    for substring in substrings:
        assert substring in text
        text = text.partition(substring)[2]


def test_report_has_four_sections_in_order(spark):
    report = collect_single_row(
        reports.with_borrower_report(
            make_scored_df(spark, {"debt_ratio": 0.51, "missed_payments": 3}), CRISIS
        )
    )
    assert_in_order(
        report["report"],
        "The bank's {worst} case",
        *("Summary", "medium", "45.6%", "530/850", "REVISAR"),
        *("Risk factors", "51% (elevated)", "3 (warning)", "employed", "59"),
        *("Macro context", "10.97%", "6.50%", "high"),
        *("Terms", "70%", "2-3%", "collateral"),
    )


def test_boundary_and_missing_values_are_not_flagged(spark):
    scored_df = make_scored_df(
        spark,
        {"debt_ratio": 0.5},
        {"debt_ratio": math.nan, "missed_payments": None},
        decision="RECHAZAR",
    )
    boundary_report, missing_data_report = collect_column(
        reports.with_borrower_report(scored_df, UNKNOWN_CONDITIONS),
        "report",
        "client_id",
    )
    assert "(" not in boundary_report + missing_data_report
    assert_in_order(
        missing_data_report,
        "Debt ratio: unavailable",
        "payments: unavailable",
        "stress: unavailable",
        "six months",
    )


def test_prompt_includes_borrower_macro_context_and_instructions(spark):
    explained_df = with_constants(
        make_scored_df(spark, {"client_id": 77}), reasons="Raising risk: age +0.100"
    )
    assert_in_order(
        collect_single_row(reports.with_borrower_prompt(explained_df, CRISIS))[
            "prompt"
        ],
        *(
            "Borrower 77",
            "40",
            "employed",
            "$1,000,000",
            "$2,000,000",
            "25%",
            "59",
            "45.6%",
            "530",
            "age +0.100",
        ),
        *(
            "10.97%",
            "6.50%",
            "3.50%",
            "high",
            "medium",
            "$39,267.07",
            "USD/CLP: unavailable",
            ": 3;",
            "2.1%",
        ),
        "at most 250 words",
    )


def test_portfolio_grades_change_at_thresholds(spark):
    thresholds = (0.15, 0.2, 0.25, 0.35, 0.5)
    metrics_df = spark.createDataFrame(
        list(zip(thresholds, thresholds)), ["avg_pd", "high_share"]
    )
    counts = dict.fromkeys(
        [
            "total_clients",
            "high_clients",
            "review_clients",
            "rejected_clients",
            "fraud_alerts",
        ],
        1,
    )
    shares = dict.fromkeys(
        ["low_share", "medium_share", "portfolio_fraud_rate", "avg_credit_score"], 0.1
    )
    graded = collect_rows(
        reports.with_portfolio_texts(
            with_constants(metrics_df, **counts, **shares), CRISIS
        ),
        "avg_pd",
    )
    assert [row["pd_grade"] for row in graded] == [
        "controlled",
        "moderate",
        "moderate",
        "high",
        "critical",
    ]
    assert [row["concentration"] for row in graded] == [
        "normal",
        "elevated",
        "elevated",
        "critical",
        "critical",
    ]
    assert [row["report_grade"] for row in graded] == [
        "controlled",
        "moderate",
        "moderate",
        "elevated",
        "elevated",
    ]
    assert_in_order(
        graded[0]["report"],
        "Summary",
        "Risk factors",
        "Macro context",
        "Recommendations",
        "tighten",
    )


def test_custom_narrative_overrides_template_unless_blank(spark):
    templates_df = spark.createDataFrame(
        [(client_id, "template") for client_id in (1, 2, 3)], ["client_id", "report"]
    )
    narratives_df = spark.createDataFrame(
        [(1, "own"), (1, "own"), (2, " \n"), (9, "other")], ["client_id", "narrative"]
    )
    merged_df = reports.override_reports_with_narratives(templates_df, narratives_df)
    assert collect_column(merged_df, "report", "client_id") == [
        "own",
        "template",
        "template",
    ]
