"""Tests for market metrics using worked examples."""

import math
import statistics
from datetime import date, timedelta
from itertools import accumulate
from operator import mul

import pytest

from riskweave.defaults import AS_OF
from riskweave.operators import market
from tests.support import NOON, collect_column, make_df, collect_single_row


def make_quotes(symbol, closes):
    """Build daily closing price records ending on the as-of date."""
    start_date = AS_OF - timedelta(len(closes) - 1)
    return [
        {
            "symbol": symbol,
            "price_date": start_date + timedelta(day),
            "close_price": float(close),
        }
        for day, close in enumerate(closes)
    ]


def compound_returns(returns):
    return list(
        accumulate((1 + daily_return for daily_return in returns), mul, initial=100.0)
    )


def make_closes_df(spark, **closes_by_symbol):
    rows = [
        row
        for symbol, closes in closes_by_symbol.items()
        for row in make_quotes(symbol, closes)
    ]
    return market.get_latest_valid_closes(make_df(spark, "market_prices", rows))


def test_short_series_has_drawdown_but_no_volatility_or_trend(spark):
    closes_df = make_closes_df(spark, ipsa=[100, 120, 90, 108])
    assert collect_column(
        market.daily_returns(closes_df), "daily_return", "price_date"
    ) == pytest.approx([0.2, -0.25, 0.2])
    assert collect_single_row(market.summarize_symbols(closes_df)) == {
        "symbol": "ipsa",
        "last_price": 108.0,
        "period_return": 0.08,
        "volatility": None,
        "drawdown": -0.1,
        "trend": "neutral",
        "alert": "NORMAL",
    }


def test_deduplication_keeps_latest_valid_close_and_breaks_ties_by_highest_price(spark):
    downloads = [
        (0, 500.0),
        (1, 101.0),
        (1, 102.0),
        (1, 102.0),
        (2, None),
        (2, math.nan),
        (2, math.inf),
        (2, 0.0),
    ]
    rows = [
        {"price_date": AS_OF, "fetched_at": NOON + timedelta(day), "close_price": close}
        for day, close in downloads
    ]
    null_date_row = {"price_date": None, "close_price": 7.0}
    assert (
        collect_single_row(
            market.get_latest_valid_closes(
                make_df(spark, "market_prices", [*rows, null_date_row])
            )
        )["close_price"]
        == 102.0
    )


def test_rolling_volatility_requires_21_returns(spark):
    returns = [0.03 * math.sin(day) for day in range(22)]
    volatility_df = market.rolling_volatility(
        make_closes_df(spark, flat=[5] * 23, moving=compound_returns(returns))
    )
    expected = [
        round(statistics.stdev(returns[start : start + 21]) * math.sqrt(252), 4)
        for start in (0, 1)
    ]
    assert (
        collect_column(volatility_df, "volatility", "symbol", "price_date")
        == [None] * 21 + [0, 0] + [None] * 21 + expected
    )


def test_trend_requires_60_returns_and_classifies_steady_decline_as_up(spark):
    closes_df = make_closes_df(
        spark,
        a_short=compound_returns([0.0] * 39 + [0.01] * 20),
        b_rising=compound_returns([0.0] * 40 + [0.01] * 20),
        c_falling=compound_returns([0.0] * 40 + [-0.01] * 20),
        d_steady_rise=compound_returns([0.01] * 60),
        e_steady_fall=compound_returns([-0.01] * 60),
    )
    expected = ["neutral", "up", "down", "neutral", "up"]
    assert (
        collect_column(market.summarize_symbols(closes_df), "trend", "symbol")
        == expected
    )
    assert (
        collect_column(
            market.filter_to_lookback(market.trend_signals(closes_df), AS_OF, 0),
            "trend",
            "symbol",
        )
        == expected
    )


def test_alert_thresholds_are_inclusive_with_per_symbol_direction(spark):
    closes_df = make_closes_df(
        spark,
        copper=[100, 90, 85, 75],
        other=[100, 150, 90, 80],
        usdclp=[100, 50, 110, 120],
    )
    alerts = collect_column(
        market.alert_history(closes_df), "alert", "symbol", "price_date"
    )
    assert alerts == ["NORMAL", "NORMAL", "ALTO", "EXTREMO"] * 3


def test_return_base_date_is_within_one_year_lookback(spark):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in (0, 365, 366, 1000)]
    closes_df = make_df(
        spark,
        "market_prices",
        [{"price_date": day, "close_price": 1.0} for day in days],
    )
    assert collect_column(
        market.alert_history(closes_df), "base_date", "price_date"
    ) == [days[0], days[0], days[1], days[3]]


def test_market_risk_sums_points_for_watchlist_symbols_only(spark):
    closes_df = make_closes_df(
        spark, usdclp=[100, 125], ipsa=[100, 85], unwatched=[100, 10], Copper=[100, 10]
    )
    risk = collect_single_row(market.market_risk(market.summarize_symbols(closes_df)))
    assert (risk["symbols"], risk["points"], risk["market_risk"]) == (2, 5, "high")
    assert risk["summary"] == (
        "Market risk: high | ipsa: last price 85.0, return -15.0%, trend neutral, alert ALTO"
        " | usdclp: last price 125.0, return 25.0%, trend neutral, alert EXTREMO"
    )
