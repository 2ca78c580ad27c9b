"""Returns, volatility, drawdown, trend and alerts for traded symbols.

All calculations start from ``get_latest_valid_closes``, which deduplicates to one row per symbol and
date. Window partition size is therefore bounded by calendar days, regardless of the number of downloads.
"""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from riskweave.functions.formulas import (
    with_columns,
    label_by_thresholds,
    literal,
    format_literals,
    project,
    aggregate_by,
)
from riskweave.functions.numeric import is_finite, round_half_even
from riskweave.functions.text import fill_template, format_percent
from riskweave.operators.merging import get_latest_per_key

WATCH_LIST = ("ipsa", "sp500", "usdclp", "copper")
PRICE_KEY = ("symbol", "price_date")
CLOSE_PRECEDENCE = ("fetched_at", "close_price")

LOOKBACK_DAYS = 365
TRADING_DAYS_PER_YEAR = 252
VOLATILITY_RETURNS = 21
HIGH_VOLATILITY_THRESHOLD = 0.30

# The trend compares the short moving average of returns with a band around the long moving average.
SHORT_TREND_RETURNS = 20
LONG_TREND_RETURNS = 3 * SHORT_TREND_RETURNS
TREND_UP_FACTOR = 1.001
TREND_DOWN_FACTOR = 0.999

# Alert thresholds on the one-year return. The dollar alerts on a rise; all other symbols on a fall.
DOLLAR_ALERTS = {"EXTREMO": 0.20, "ALTO": 0.10}
COPPER_ALERTS = {"EXTREMO": -0.25, "ALTO": -0.15}
OTHER_ALERTS = {"EXTREMO": -0.20, "ALTO": -0.10}

# Minimum points for each market risk level; anything lower is rated low.
RISK_LEVEL_POINTS = {"extreme": 8, "high": 5, "medium": 2}

_IS_VALID_CLOSE = f"close_price > 0 AND {is_finite('close_price')}"
_BY_DATE = "PARTITION BY symbol ORDER BY price_date"


def filter_valid_downloads(prices: DataFrame) -> DataFrame:
    """Keep the downloads that have a date and a finite, positive close."""
    return prices.filter(f"price_date IS NOT NULL AND {_IS_VALID_CLOSE}")


def get_latest_valid_closes(prices: DataFrame) -> DataFrame:
    """Return the latest valid download per symbol and date, breaking ties by the highest close."""
    downloads = filter_valid_downloads(prices).selectExpr(*PRICE_KEY, *CLOSE_PRECEDENCE)
    return get_latest_per_key(downloads, PRICE_KEY, CLOSE_PRECEDENCE)


def coalesce_price_sources(downloaded: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the valid close and its ``origin`` per symbol and date in either table, preferring delivered prices.

    The close is null if the only record for that date is a delivery that is not finite and positive.
    """
    sources = [
        project(
            closes,
            *PRICE_KEY,
            close_price=f"if({_IS_VALID_CLOSE}, close_price, NULL)",
            origin=literal(origin),
        )
        for origin, closes in (("download", downloaded), ("delivery", delivered))
    ]
    candidates = with_columns(
        sources[0].union(sources[1]),
        is_usable="close_price IS NOT NULL",
        is_delivered="origin = 'delivery'",
    )
    return get_latest_per_key(
        candidates, PRICE_KEY, ["is_usable", "is_delivered"]
    ).drop("is_usable", "is_delivered")


def filter_to_lookback(
    prices: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep the prices from ``days`` before the as-of date through that date, inclusive."""
    return prices.filter(
        f"price_date BETWEEN {literal(as_of - timedelta(days))} AND {literal(as_of)}"
    )


def daily_returns(closes: DataFrame) -> DataFrame:
    """Compute the simple return since each symbol's previous close, regardless of gaps between dates."""
    returns = _with_returns(closes).filter("previous_date IS NOT NULL")
    return returns.selectExpr(
        *PRICE_KEY, "previous_date", "close_price", "daily_return"
    )


def rolling_volatility(closes: DataFrame) -> DataFrame:
    """Compute annualised volatility over a rolling window of 21 returns; null until the window is full."""
    stddev_expr = (
        f"stddev_samp(daily_return) OVER ({_trailing_window(VOLATILITY_RETURNS)})"
    )
    volatility = project(
        _with_returns(closes),
        *PRICE_KEY,
        volatility=_volatility_expr(stddev_expr, "returns"),
    )
    return with_columns(
        volatility,
        is_volatile=f"coalesce(volatility > {literal(HIGH_VOLATILITY_THRESHOLD)}, false)",
    )


def drawdowns(closes: DataFrame) -> DataFrame:
    """Compute the drawdown of each close from the symbol's running peak."""
    peak_expr = f"max(close_price) OVER ({_BY_DATE} ROWS UNBOUNDED PRECEDING)"
    peaks = project(closes, *PRICE_KEY, "close_price", peak_price=peak_expr)
    return with_columns(peaks, drawdown="(close_price - peak_price) / peak_price")


def trend_signals(closes: DataFrame) -> DataFrame:
    """Compute the daily trend and flag changes from the previous day.

    Spark re-aggregates a sliding frame for every row, so the long mean is derived from lagged short means.
    """
    short_means = with_columns(
        _with_returns(closes),
        short_mean=f"avg(daily_return) OVER ({_trailing_window(SHORT_TREND_RETURNS)})",
    )
    offsets = range(0, LONG_TREND_RETURNS, SHORT_TREND_RETURNS)
    lag_exprs = [f"lag(short_mean, {offset}) OVER ({_BY_DATE})" for offset in offsets]
    means = with_columns(
        short_means, long_mean=f"({' + '.join(lag_exprs)}) / {len(lag_exprs)}"
    )
    trends = project(
        means, *PRICE_KEY, trend=_trend_expr("short_mean", "long_mean", "returns")
    )
    return with_columns(
        trends, turned=f"coalesce(trend != lag(trend) OVER ({_BY_DATE}), false)"
    )


def alert_history(closes: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Compute the lookback return and its alert level as of each date.

    A range window would scan a year of rows for each date. Instead, each close is duplicated at the
    last date on which it can be the base price, then backfilled in a single reverse-chronological pass.
    """
    timeline = project(
        closes,
        "symbol",
        quote="struct(price_date, close_price)",
        is_base="explode(array(true, false))",
    )
    backfill_window = f"PARTITION BY symbol ORDER BY unix_date(quote.price_date) + if(is_base, {days}, 0) DESC, is_base DESC"
    backfilled = with_columns(
        timeline,
        base=f"last(if(is_base, quote, NULL), true) OVER ({backfill_window} ROWS UNBOUNDED PRECEDING)",
    )
    returns = project(
        backfilled.filter("NOT is_base"),
        "symbol",
        "quote.price_date",
        base_date="base.price_date",
        period_return="quote.close_price / base.close_price - 1",
    )
    return with_columns(returns, alert=_alert_expr(round_half_even("period_return", 9)))


def summarize_symbols(closes: DataFrame) -> DataFrame:
    """Return one row per symbol with its return, volatility, drawdown, trend and alert as of its last close."""
    return summarize_symbols_with_date(closes).drop("last_date")


def summarize_symbols_with_date(closes: DataFrame) -> DataFrame:
    """Return the ``summarize_symbols`` output plus ``last_date``, the date of each symbol's last close."""
    newest_first = f"{_BY_DATE} DESC"
    ranked = with_columns(
        closes,
        age=f"row_number() OVER ({newest_first})",
        daily_return=f"close_price / lead(close_price) OVER ({newest_first}) - 1",
    )
    symbol_stats = aggregate_by(
        ranked,
        "symbol",
        last_date="max(price_date)",
        first_close="min_by(close_price, price_date)",
        last_close="max_by(close_price, price_date)",
        peak="max(close_price)",
        returns="count(daily_return)",
        deviation=f"stddev_samp(daily_return) FILTER (WHERE age <= {VOLATILITY_RETURNS})",
        short_mean=f"avg(daily_return) FILTER (WHERE age <= {SHORT_TREND_RETURNS})",
        long_mean=f"avg(daily_return) FILTER (WHERE age <= {LONG_TREND_RETURNS})",
    )
    period_return = "last_close / first_close - 1"
    return project(
        symbol_stats,
        "symbol",
        "last_date",
        last_price=round_half_even("last_close", 4),
        period_return=round_half_even(period_return, 4),
        volatility=_volatility_expr("deviation", "returns"),
        drawdown=round_half_even("last_close / peak - 1", 4),
        trend=_trend_expr("short_mean", "long_mean", "returns"),
        alert=_alert_expr(period_return),
    )


def with_alert_changes(summaries: DataFrame, previous: DataFrame) -> DataFrame:
    """Add ``previous_alert`` from the ``previous`` symbol summaries, and ``alert_changed`` (false for new symbols)."""
    joined = summaries.join(
        project(previous, "symbol", previous_alert="alert"), "symbol", "left"
    )
    return with_columns(
        joined, alert_changed="coalesce(previous_alert != alert, false)"
    )


def market_risk(
    summaries: DataFrame, watch_list: Sequence[str] = WATCH_LIST
) -> DataFrame:
    """Aggregate the watch-list rows of ``summarize_symbols`` into one risk level with a summary line.

    The dollar and copper returns are included because they are inputs to the borrower features.
    """
    symbol_points = f"""
        CASE alert WHEN 'EXTREMO' THEN 3 WHEN 'ALTO' THEN 2 ELSE 0 END
        + if(volatility > {literal(HIGH_VOLATILITY_THRESHOLD)}, 1, 0)
        + if(symbol IN ('ipsa', 'copper') AND trend = 'down', 1, 0)
        + if(symbol = 'usdclp' AND trend = 'up', 1, 0)"""
    line = fill_template(
        "{symbol}: last price {last_price}, return {change}, trend {trend}, alert {alert}",
        change=format_percent("period_return"),
    )
    totals = aggregate_by(
        summaries.filter(f"symbol IN ({format_literals(watch_list)})"),
        symbols="int(count(*))",
        points=f"int(coalesce(sum({symbol_points}), 0))",
        lines=f"sort_array(collect_list(struct(symbol, {line} AS line))).line",
        dollar_return="max(period_return) FILTER (WHERE symbol = 'usdclp')",
        copper_return="max(period_return) FILTER (WHERE symbol = 'copper')",
    )
    level = label_by_thresholds("points", ">=", RISK_LEVEL_POINTS, "low")
    summary_expr = f"concat_ws(' | ', concat('Market risk: ', {level}), lines)"
    return with_columns(totals, market_risk=level, summary=summary_expr).drop("lines")


def _with_returns(closes: DataFrame) -> DataFrame:
    return with_columns(
        closes,
        previous_date=f"lag(price_date) OVER ({_BY_DATE})",
        daily_return=f"close_price / lag(close_price) OVER ({_BY_DATE}) - 1",
        returns=f"row_number() OVER ({_BY_DATE}) - 1",
    )


def _trailing_window(num_rows: int) -> str:
    return f"{_BY_DATE} ROWS {num_rows - 1} PRECEDING"


def _volatility_expr(stddev: str, num_returns: str) -> str:
    annualised = round_half_even(
        f"{stddev} * {literal(math.sqrt(TRADING_DAYS_PER_YEAR))}", 4
    )
    return f"if({num_returns} >= {VOLATILITY_RETURNS}, nanvl({annualised}, NULL), NULL)"


def _trend_expr(short_mean: str, long_mean: str, num_returns: str) -> str:
    """Build the trend expression. A negative long mean makes the bands overlap; ``up`` then takes precedence."""
    return f"""CASE
        WHEN {num_returns} < {LONG_TREND_RETURNS} THEN 'neutral'
        WHEN {short_mean} > {literal(TREND_UP_FACTOR)} * {long_mean} THEN 'up'
        WHEN {short_mean} < {literal(TREND_DOWN_FACTOR)} * {long_mean} THEN 'down'
        ELSE 'neutral'
    END"""


def _alert_expr(period_return: str) -> str:
    return f"""CASE symbol
        WHEN 'usdclp' THEN {label_by_thresholds(period_return, ">=", DOLLAR_ALERTS, "NORMAL")}
        WHEN 'copper' THEN {label_by_thresholds(period_return, "<=", COPPER_ALERTS, "NORMAL")}
        ELSE {label_by_thresholds(period_return, "<=", OTHER_ALERTS, "NORMAL")}
    END"""
