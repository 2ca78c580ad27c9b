"""Tests for macro feed parsing, history selection and forecasting."""

import json
import math
from datetime import date, timedelta
from itertools import batched

import numpy as np
import pytest

from riskweave.defaults import AS_OF
from riskweave.operators import forecast, macro
from riskweave.operators.stress import Scenario
from riskweave.plans import ingestion
from riskweave.plans import macro as jobs
from riskweave.sources import macro_feeds
from tests.support import (
    NOON,
    collect_column,
    collect_rows,
    make_df,
    collect_single_row,
    session_settings,
)


def make_payload(*entries):
    return json.dumps({"codigo": "x", "serie": entries})


def make_entry(day, value):
    return {"fecha": f"2025-05-{day:02d}T04:00:00.000Z", "valor": value}


def parse_readings(spark, *payloads):
    payloads_df = make_df(
        spark, "indicator_payloads", [{"payload": payload} for payload in payloads]
    )
    readings_df = macro_feeds.extract_indicator_readings(
        macro_feeds.parse_payloads(payloads_df), AS_OF
    )
    return [
        (row["obs_date"].day, row["obs_value"])
        for row in collect_rows(readings_df, "obs_date", "obs_value")
    ]


def month_start(offset):
    """Return the first day of the month ``offset`` months after June 2024."""
    return date(2024 + (5 + offset) // 12, (5 + offset) % 12 + 1, 1)


def fit_forecasts(spark, histories):
    histories_df = spark.createDataFrame(
        list(enumerate(histories)), "place int, history array<double>"
    )
    steps = collect_rows(
        forecast.forecast_by_step(forecast.fit_arima(histories_df)), "place", "step"
    )
    return [
        {**path[0], "path": [step["forecast"] for step in path]}
        for path in batched(steps, forecast.HORIZON)
    ]


def test_invalid_entries_are_skipped_without_dropping_valid_entries(spark):
    invalid_values = [
        make_entry(9, value) for value in ("4.25", "NaN", None, True, [1], {"n": 1})
    ]
    invalid_timestamps = [
        "2025-05-09",
        "2025-05-09T04:00:00",
        "2025-02-30T04:00:00Z",
        "2025-05-09T25:00:00Z",
        None,
        20250509,
    ]
    malformed_entries = [5, "text", None, [make_entry(9, 1)], {}]
    invalid_date_entries = [
        {"fecha": timestamp, "valor": 1} for timestamp in invalid_timestamps
    ]
    payload = make_payload(
        make_entry(1, 4.25),
        *invalid_values,
        *invalid_date_entries,
        *malformed_entries,
        make_entry(2, -3),
    )
    assert parse_readings(spark, payload, make_payload(make_entry(3, 1e-7))) == [
        (1, 4.25),
        (2, -3.0),
        (3, 1e-7),
    ]


def test_malformed_json_payloads_are_quarantined(spark, tables, out, folder):
    valid = make_payload(make_entry(1, 1.0), make_entry(2, 2.0))
    # Synthetic responses, deliberately malformed for this test.
    malformed = [
        None,
        "",
        "<html>busy</html>",
        valid[:-1],
        valid[:-30],
        valid + "x",
        f"[{valid}]",
        '{"serie": 5}',
        "{}",
    ]
    malformed.append(valid.replace('"', "'"))
    responses = [*malformed, make_payload(), make_payload(make_entry(7, 7))]
    data_dir = tables.add(
        indicator_payloads=[{"payload": payload} for payload in responses]
    )
    assert collect_column(
        ingestion.ingest_indicator_payloads(spark, data_dir, out), "obs_value"
    ) == [7.0]
    assert (
        collect_column(
            ingestion.unreadable_payloads(folder).read(), "payload", "payload_id"
        )
        == malformed
    )


def test_observation_dates_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        "2025-05-01T22:00:00-04:00",
        "2025-05-04T01:00+02:00",
        "2025-05-05T00:00:00Z",
    ]
    timestamps.append("2025-06-30T23:00:00-04:00")
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Santiago"}):
        readings = parse_readings(
            spark,
            make_payload(
                *({"fecha": timestamp, "valor": 1} for timestamp in timestamps)
            ),
        )
    assert [day for day, _ in readings] == [2, 3, 5]


def test_revision_with_missing_value_keeps_previous_value(spark):
    rows = [
        {"obs_date": AS_OF, "tpm": 5.0, "uf": 39_000.0},
        {
            "obs_date": AS_OF,
            "tpm": math.nan,
            "uf": 38_000.0,
            "fetched_at": NOON + timedelta(1),
        },
        {"obs_date": AS_OF + timedelta(1), "tpm": 9.0},
        {"obs_date": AS_OF - timedelta(401), "tpm": 9.0},
        {"obs_date": None, "tpm": 9.0},
    ]
    observations_df = macro.resolve_revisions(
        macro_feeds.extract_bank_readings(make_df(spark, "bank_series", rows), AS_OF)
    )
    assert collect_column(observations_df, "obs_value", "series") == [5.0, 38_000.0]


def test_quarterly_interpolation_requires_four_observations(spark, tables):
    rates = [8.0, 8.6, 8.3, 8.9]
    rows = [
        {"economy": economy, "obs_date": month_start(3 * quarter), "unemployment": rate}
        for economy, num_quarters in (("four", 4), ("three", 3))
        for quarter, rate in enumerate(rates[:num_quarters])
    ]
    monthly_df = jobs.monthly_unemployment(spark, tables.add(bank_series=rows))
    interpolated = [8.0, 8.2, 8.4, 8.6, 8.5, 8.4, 8.3, 8.5, 8.7, 8.9]
    assert (
        collect_column(monthly_df, "unemployment", "economy", "month_start")
        == interpolated + rates[:3]
    )


def test_each_economy_uses_one_provider_and_short_histories_fall_back_to_baseline(
    spark, tables
):
    six_rates = make_payload(*(make_entry(day, 3.0) for day in range(1, 7)))
    data_dir = tables.complete(
        bank_series=[
            *(
                {"economy": "a_long", "obs_date": month_start(offset), "tpm": 5.0}
                for offset in range(6)
            ),
            *(
                {"economy": "b_short", "obs_date": month_start(offset), "tpm": 5.0}
                for offset in range(5)
            ),
            {"economy": "c_quotes_only", "obs_date": AS_OF, "uf": 39_000.0},
            {"economy": "d_bank_is_silent", "obs_date": AS_OF, "uf": math.nan},
        ],
        indicator_payloads=[
            *(
                {"economy": name, "payload": six_rates}
                for name in ("b_short", "c_quotes_only", "d_bank_is_silent")
            ),
            {"economy": "e_nothing", "indicator_code": "euro", "payload": six_rates},
        ],
    )
    first_rates_df = jobs.forecast_histories(spark, data_dir).filter(
        "macro_variable = 'rate' AND seq_no = 1"
    )
    assert collect_column(first_rates_df, "origin", "economy") == [
        "bank",
        "baseline",
        "baseline",
        "public",
        "baseline",
    ]

    def get_provider(economy):
        (conditions,) = jobs.read_economy_conditions(
            spark, data_dir, [Scenario("normal")], economy=economy
        )
        return conditions.macro.get("provider")

    assert [
        get_provider(name) for name in ("d_bank_is_silent", "e_nothing", "unknown")
    ] == ["public", "baseline", None]


def test_arima_maximizes_exact_likelihood(spark):
    rng = np.random.default_rng(7)
    histories = [
        rng.normal(0, 1, rng.integers(6, 25)).cumsum().round(2).tolist()
        for _ in range(60)
    ]
    histories += [
        [5.0] * 7 + [9.0],
        [1.0, 2.0, 3.0, 4.0, 5.0, 6.01],
        [1.0, 9.0, 1.0, 9.0, 1.0, 9.01],
    ]
    phi_grid = np.linspace(-1, 1, 200_001)[1:-1]
    for history, fit in zip(histories, fit_forecasts(spark, histories), strict=True):
        diffs = np.diff(history)
        sse = (1 - phi_grid**2) * diffs[0] ** 2
        sse += ((diffs[1:] - phi_grid[:, None] * diffs[:-1]) ** 2).sum(axis=1)
        phi = phi_grid[np.argmax(np.log(1 - phi_grid**2) - len(diffs) * np.log(sse))]
        assert fit["phi"] == pytest.approx(phi, abs=1e-5)
        assert fit["path"] == pytest.approx(
            history[-1] + diffs[-1] * (phi ** np.arange(1, 7)).cumsum(), abs=0.0052
        )


def test_histories_without_likelihood_maximum_fall_back_to_linear_forecast(spark):
    constant = [5.0] * 6
    linear = [1.1, 1.2, 1.3, 1.4, 1.5, 1.6]
    alternating = [1.0, 1.3] * 3
    fits = fit_forecasts(spark, [constant, linear, alternating])
    assert {(fit["method"], fit["phi"]) for fit in fits} == {("linear", None)}
    assert [fit["path"] for fit in fits] == [
        constant,
        [1.61, 1.62, 1.63, 1.64, 1.65, 1.66],
        [1.3] * 6,
    ]


def test_scenarios_shift_forecast_and_stress_level(spark, tables):
    rows = [
        {
            "obs_date": month_start(offset),
            "unemployment": 8.5,
            "tpm": 5.0,
            "ipc_yoy": 8.0,
        }
        for offset in range(8)
    ]
    scenarios = [
        Scenario("calm"),
        Scenario("on_the_bounds", unemployment_delta=1.5, rate_delta=0.25),
        Scenario("harsh", unemployment_delta=1.51, rate_delta=1.01),
    ]
    conditions = jobs.read_economy_conditions(
        spark, tables.complete(bank_series=rows), scenarios
    )
    fields = ("rate_direction", "stress_points", "macro_stress")
    outlooks = [
        [scenario_conditions.macro[field] for field in fields]
        for scenario_conditions in conditions
    ]
    assert outlooks == [
        ["stable", 0, "low"],
        ["stable", 1, "medium"],
        ["rising", 3, "high"],
    ]
    assert (
        conditions[2].factors.unemployment_factor,
        conditions[2].factors.stress_factor,
    ) == (10.01, 1.0)


def test_transactions_use_latest_rate_as_of_transaction_date(spark, tables):
    day = NOON.date()
    data_dir = tables.add(
        bank_series=[
            {"obs_date": day, "uf": 10.0, "usdclp": 0.001},
            {"obs_date": day + timedelta(5), "uf": 20.0},
        ],
        card_transactions=[
            {"occurred_at": offset and NOON + timedelta(offset)}
            for offset in (-1, 4, 5, 900, None)
        ],
    )
    indexed_df = jobs.indexed_transaction_amounts(spark, data_dir)
    assert collect_column(indexed_df, "amount_uf", "transaction_id") == [
        None,
        2000.0,
        1000.0,
        1000.0,
        None,
    ]
    assert collect_single_row(
        indexed_df.filter("transaction_id = 2").select("usdclp", "amount_usd")
    ) == {"usdclp": 0, "amount_usd": None}
