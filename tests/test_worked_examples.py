"""End-to-end job tests on small synthetic inputs and toy models, with hand-computed expected values."""

import json
import math
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskweave.plans import (
    credit,
    explanations,
    fraud,
    ingestion,
    macro,
    market,
    validation,
)
from riskweave.schemas import CREDIT_FEATURES
from tests.support import InputTables, collect_column, collect_rows


def make_tree(*nodes, **common_fields):
    """Build node table rows from (node_no, feature, threshold) splits and (node_no, value) leaves."""
    split_defaults = {
        "tree_no": 0,
        "is_leaf": False,
        "leaf_value": 0.0,
        "gain": 1.0,
        "sample_rows": 256,
        **common_fields,
    }
    leaf_defaults = {
        **split_defaults,
        "is_leaf": True,
        "feature": "",
        "threshold": 0.0,
        "gain": 0.0,
        "sample_rows": 1,
    }
    specs_by_length = {
        3: (split_defaults, ("node_no", "feature", "threshold")),
        2: (leaf_defaults, ("node_no", "leaf_value")),
    }
    return [
        specs_by_length[len(node)][0] | dict(zip(specs_by_length[len(node)][1], node))
        for node in nodes
    ]


# The linear model always predicts 0.5. The tree predicts 0 up to age 30, 0.5 up to 50 and 1 above, so PD is 0.2, 0.5 or 0.8.
TOY_FOLD = {
    "fold_no": 0,
    "lr_intercept": 0.0,
    "lr_terms": [
        {"feature": name, "center": 0.0, "spread": 1.0, "weight": 0.0}
        for name in CREDIT_FEATURES
    ],
    "lr_knots": [{"margin": 0.0, "probability": 0.5}],
    "gbm_intercept": 0.0,
    "gbm_knots": [
        {"margin": -1.0, "probability": 0.0},
        {"margin": 1.0, "probability": 1.0},
    ],
    "background": [dict.fromkeys(CREDIT_FEATURES, 40.0)],
}
TOY_TREE = make_tree(
    (1, "age", 30.0), (2, -1.0), (3, "age", 50.0), (6, 0.0), (7, 1.0), fold_no=0
)

# Weekend payments are isolated at the first split and get anomaly score 1; all others get 0. The fraud score is
# therefore 0.65 on weekends and 0 on weekdays, or 0.755 and 0.105 when the large-amount rule fires.
TOY_FOREST = make_tree(
    (1, "is_weekend", 0.5), (2, "is_foreign", 0.5), (3, 0.0), (4, 0.0), (5, 0.0)
)

BORROWERS = [
    dict(zip(("age", "region", "is_default", "origination_date", "loan_amount"), row))
    for row in [
        (20, "RM", 0, date(2022, 1, 1), 100),
        (60, "RM", 1, date(2022, 3, 31), None),
        (40, None, 1, date(2022, 2, 1), -30),
        (40, "", 0, date(2022, 2, 2), 50),
        (60, "rm", 1, None, 7),
        (20, "Maule", None, date(2022, 4, 1), 1),
    ]
]
TRANSACTIONS = [
    dict(
        zip(
            (
                "transaction_id",
                "client_id",
                "is_weekend",
                "amount",
                "merchant_category",
                "hour_of_day",
                "channel",
                "fraud",
            ),
            row,
        )
    )
    for row in [
        (1, 1, 1, 3_000_000, "gas", 12, "pos", 1),
        (1, 1, 1, 3_000_000, "gas", 12, "pos", 1),
        (2, 1, 1, -1_000_000, None, 24, "pos", 0),
        (3, 3, 0, 3_000_000, "gas", 12, "pos", 1),
        (4, None, 1, None, "", None, None, 0),
        (5, 99, 0, 10, "Gas", -1, "web", 1),
        (6, 4, 0, 10, "gas", 12, "pos", None),
        (7, 5, 0, 10, "gas", 12, "pos", 0),
    ]
]


def collect_approx_rows(df, *order_by):
    return [pytest.approx(tuple(row.values())) for row in collect_rows(df, *order_by)]


@pytest.fixture(scope="module")
def toy(tmp_path_factory, small):
    return InputTables(tmp_path_factory.mktemp("toy"), Path(small)).add(
        borrowers=BORROWERS,
        card_transactions=TRANSACTIONS,
        report_requests=[{"client_id": client_id} for client_id in (1, 1, 2, 99, None)],
        credit_folds=[TOY_FOLD],
        credit_trees=TOY_TREE,
        fraud_trees=TOY_FOREST,
    )


def test_standardized_features(spark, toy):
    result = credit.standardize_features(spark, toy).select(
        "client_id", "age", "debt_ratio"
    )
    z_score = math.sqrt(1.5)
    assert collect_approx_rows(result, "client_id") == [
        (1, -z_score, 0),
        (2, z_score, 0),
        (3, 0, 0),
        (4, 0, 0),
        (5, z_score, 0),
        (6, -z_score, 0),
    ]


def test_region_ranking_breaks_ties_by_code_point_with_nulls_last(spark, toy):
    assert collect_approx_rows(credit.risk_by_region(spark, toy), "place") == [
        ("rm", 1, 0.8, 1, 1.0, 1),
        ("", 1, 0.5, 0, 0.0, 2),
        ("RM", 2, 0.5, 1, 0.5, 3),
        (None, 1, 0.5, 0, 0.0, 4),
        ("Maule", 1, 0.2, 0, 0.0, 5),
    ]


def test_vintage_backtest_counts_auc_ties_as_half_and_keeps_null_dates(spark, toy):
    assert collect_approx_rows(validation.vintage_backtest(spark, toy), "labelled") == [
        (None, 1, 1, 1.0, 0.8, None),
        (date(2022, 1, 1), 4, 2, 0.5, 0.5, 3.5 / 4),
    ]


def test_factors_by_risk_level(spark, toy):
    ranked = explanations.factor_ranking_by_risk(spark, toy).filter(
        "place <= 2 OR main_factor_clients > 0"
    )
    assert collect_approx_rows(ranked, "risk_level", "place") == [
        ("high", "age", 1, 1, 2, 1),
        ("high", "copper_x_region", 0, 0, 0, 2),
        ("low", "age", -1, 1, 0, 1),
        ("low", "copper_x_region", 0, 0, 0, 2),
        ("low", "income_log", 0, 0, 2, 7),
        ("medium", "age", 0, 0, 2, 1),
        ("medium", "copper_x_region", 0, 0, 0, 2),
    ]


def test_fraud_kpis_with_and_without_transactions(spark, toy, tables):
    assert collect_approx_rows(fraud.fraud_kpis(spark, toy)) == [
        (7, 3, 1, 0.4286, 1_000_000)
    ]
    no_transactions_dir = tables.add(card_transactions=[], fraud_trees=TOY_FOREST)
    assert collect_approx_rows(fraud.fraud_kpis(spark, no_transactions_dir)) == [
        (0, 0, 0, 0, 0)
    ]


def test_fraud_by_merchant_does_not_normalize_categories(spark, toy):
    assert collect_approx_rows(fraud.fraud_by_merchant(spark, toy), "place") == [
        ("", 1, 1, 1.0, 1),
        (None, 1, 1, 1.0, 2),
        ("gas", 4, 1, 0.25, 3),
        ("Gas", 1, 0, 0.0, 4),
    ]


def test_fraud_by_hour_keeps_out_of_range_hours_and_drops_nulls(spark, toy):
    assert collect_approx_rows(fraud.fraud_by_hour(spark, toy), "hour_of_day") == [
        (-1, 1, 0, 0),
        (12, 4, 1, 0.25),
        (24, 1, 1, 1),
    ]


def test_backtest_compares_flags_with_fraud_labels(spark, toy):
    assert collect_approx_rows(fraud.fraud_label_backtest(spark, toy), "channel") == [
        ("pos", 4, 2, 2, 1, 0.5, 0.5, 0.75),
        ("web", 1, 1, 0, 0, None, 0.0, None),
        (None, 1, 0, 1, 0, 0.0, None, None),
    ]


def test_loan_totals_by_decision_and_highest_alert_severity(spark, toy):
    assert collect_approx_rows(
        fraud.decisions_with_fraud_alerts(spark, toy), "decision", "worst_category"
    ) == [
        ("APROBAR", "critical", 1, 100, 2),
        ("APROBAR", "none", 1, 1, 0),
        ("RECHAZAR", "none", 1, 0, 0),
        ("RECHAZAR", "normal", 1, 7, 0),
        ("REVISAR", "normal", 2, 20, 0),
    ]


def test_inflation_sums_twelve_rounded_observations(spark, tables):
    months = [date(2024 + i // 12, i % 12 + 1, 1) for i in range(14)]

    def make_payload(economy, values):
        entries = [
            {"fecha": f"{month}T12:00:00.000Z", "valor": value}
            for month, value in zip(months, values)
        ]
        return {
            "economy": economy,
            "indicator_code": "ipc",
            "payload": json.dumps({"serie": entries}),
        }

    data_dir = tables.add(
        indicator_payloads=[
            make_payload("long", [5] + [1] * 13),
            make_payload("short", [0.125, None, 0.135]),
        ]
    )
    assert collect_approx_rows(
        macro.rolling_inflation(spark, data_dir), "economy", "obs_date"
    ) == [
        *(
            ("long", months[num_obs - 1], 4 + num_obs, num_obs, False)
            for num_obs in range(3, 13)
        ),
        ("long", months[12], 12, 12, False),
        ("long", months[13], 12, 12, True),
        ("short", months[0], 0.12, 1, False),
        ("short", months[2], 0.26, 2, True),
    ]


def test_linear_forecast_needs_three_values_for_trend_and_rounds_half_to_even(
    spark, tables
):
    observations = [(1, 9.0, None), (2, 5.0, None), (5, 7.0, 8.0), (6, 5.5, 8.505)]
    rows = [
        {"obs_date": date(2025, month, 1), "tpm": rate, "unemployment": unemployment}
        for month, rate, unemployment in observations
    ]
    result = macro.linear_forecast(spark, tables.add(bank_series=rows))
    assert (
        collect_column(result, "forecast", "series", "step")
        == [5.52, 5.55, 5.58, 5.6, 5.62, 5.65] + [8.5] * 6
    )


def test_delivery_audit_accounts_for_every_line(spark, tables):
    valid_line = "1,7,500,atm,3,0,0,atm,0"
    header = "transaction_id,client_id,amount,merchant_category,hour_of_day,is_foreign,is_weekend,channel,fraud"
    raw_lines = [
        header,
        valid_line,
        valid_line,
        valid_line.replace("1,", "2,", 1),
        "",
        f"{valid_line},more",
        valid_line.replace("atm", '"atm', 1),
    ]
    raw_lines += [header, valid_line.replace("500", "much"), valid_line[1:]]
    lines = [
        {"file_name": "t/a.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(raw_lines, 1)
    ]
    lines.append({"file_name": "t/b.csv", "line_no": 1, "line_text": header})
    data_dir = tables.add(
        landed_lines=[{**line, "feed": "transactions"} for line in lines]
    )
    assert collect_approx_rows(
        ingestion.delivery_audit(spark, data_dir), "file_name"
    ) == [
        ("t/a.csv", "transactions", 9, 3, 3, 3, 2),
        ("t/b.csv", "transactions", 0, 0, 0, 0, 0),
    ]


def test_rejected_lines_include_reason_for_every_feed(spark, tables):
    lines_by_feed = {
        "transactions": [
            "header",
            "1,7,500,atm,3,0,0,atm,0",
            "1,7,much,atm,3,0,0,atm,0",
        ],
        "borrowers": ["header", "1,2"],
        "prices": ["Date,Close,Volume", "2025-06-02,1,1", "2025-06-03,,1"],
    }
    lines = [
        {
            "feed": feed,
            "file_name": f"{feed}/a.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for feed, raw_lines in lines_by_feed.items()
        for line_no, text in enumerate(raw_lines, 1)
    ]
    rejected = ingestion.rejected_lines(spark, tables.add(landed_lines=lines))
    assert collect_approx_rows(
        rejected.select("feed", "line_no", "fault", "reason"), "feed"
    ) == [
        ("borrowers", 2, "bad_shape", "expected 13 fields but found 2"),
        ("prices", 3, "bad_value", "close_price is missing"),
        ("transactions", 3, "bad_value", "amount is not a valid bigint"),
    ]


def make_june_payload(economy, indicator_code, values_by_day):
    entries = [
        {"fecha": f"2025-06-{day:02d}T12:00:00.000Z", "valor": value}
        for day, value in values_by_day.items()
    ]
    return {
        "economy": economy,
        "indicator_code": indicator_code,
        "payload": json.dumps({"serie": entries}),
    }


def test_aligned_series_are_not_forward_filled(spark, tables):
    payloads = [
        make_june_payload("home", "uf", {1: 10.125, 3: 11}),
        make_june_payload("home", "ipc", {1: 0.5, 2: None}),
    ]
    data_dir = tables.add(
        indicator_payloads=[*payloads, make_june_payload("other", "dolar", {3: 900})]
    )
    assert collect_approx_rows(
        ingestion.align_indicator_series(spark, data_dir), "economy", "obs_date"
    ) == [
        ("home", date(2025, 6, 1), 10.125, 0.5, None, None),
        ("home", date(2025, 6, 3), 11, None, None, None),
        ("other", date(2025, 6, 3), None, None, None, 900),
    ]


def test_latest_values_use_single_provider_per_economy(spark, tables):
    rates = [
        {"obs_date": date(2025, month, 1), "tpm": rate}
        for month, rate in ((5, 6.0), (6, 5.125), (7, 9.0))
    ]
    payloads = [
        make_june_payload(economy, "uf", {1: 10, 3: 11.375})
        for economy in ("home", "other")
    ]
    latest = macro.latest_macro_values(
        spark, tables.add(bank_series=rates, indicator_payloads=payloads)
    )
    assert collect_approx_rows(latest, "economy") == [
        ("home", "tpm", "bank", date(2025, 6, 1), 5.12, 2),
        ("other", "uf", "public", date(2025, 6, 3), 11.38, 2),
    ]


def test_drawdown_uses_revised_peak_and_skips_invalid_close_prices(spark, tables):
    closes = [
        (2, 100.0, 2),
        (3, 500.0, 3),
        (3, 200.0, 9),
        (4, 150.0, 4),
        (5, -1.0, 5),
        (6, 250.0, 6),
    ]
    rows = [
        {
            "price_date": date(2025, 6, day),
            "close_price": close,
            "fetched_at": datetime(2025, 6, fetch_day),
        }
        for day, close, fetch_day in closes
    ]
    result = collect_rows(
        market.price_drawdown(spark, tables.add(market_prices=rows)), "price_date"
    )
    assert [(row["peak_price"], row["drawdown"]) for row in result] == [
        (100, 0),
        (200, 0),
        (200, -0.25),
        (250, 0),
    ]


def test_every_borrower_has_alert_counts_and_overall_alert_rate(spark, toy):
    expected_counts = [(1, 2, 2), (2, 0, 0), (3, 1, 0), (4, 1, 0), (5, 1, 0), (6, 0, 0)]
    assert collect_approx_rows(
        fraud.borrower_fraud_alerts(spark, toy), "client_id"
    ) == [(*row, 3 / 7) for row in expected_counts]


def test_contribution_matrix_is_nonzero_only_for_age(spark, toy):
    rows = collect_rows(explanations.contribution_matrix(spark, toy), "client_id")
    assert [row["age"] for row in rows] == pytest.approx([-1, 1, 0, 0, 1, -1])
    assert {row[name] for row in rows for name in CREDIT_FEATURES if name != "age"} == {
        0
    }
