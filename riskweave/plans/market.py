"""Market monitoring jobs based on the downloaded prices of all symbols."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskweave.defaults import AS_OF
from riskweave.operators import market
from riskweave.sources.inputs import read_table


def market_monitor(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = market.LOOKBACK_DAYS,
) -> DataFrame:
    """Compute each symbol's one-year return, volatility, drawdown, trend and alert at the as-of date."""
    prices_df = market.filter_to_lookback(
        read_table(spark, data_dir, "market_prices"), as_of, lookback_days
    )
    return market.summarize_symbols(market.get_latest_valid_closes(prices_df))


def market_risk(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Aggregate the watchlist symbols into an overall market risk level and a one-line summary."""
    risk_df = market.market_risk(market_monitor(spark, data_dir, as_of))
    return risk_df.selectExpr("symbols", "points", "market_risk", "summary")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily simple returns over each symbol's price history."""
    return market.daily_returns(_read_close_prices(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised rolling volatility and a high-volatility flag per symbol and day."""
    return market.rolling_volatility(_read_close_prices(spark, data_dir))


def price_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drawdown from the running peak per symbol and day."""
    return market.drawdowns(_read_close_prices(spark, data_dir))


def trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend per symbol and day, and flag trend changes."""
    return market.trend_signals(_read_close_prices(spark, data_dir))


def return_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the one-year return alert per symbol and day to show how often it would have fired."""
    return market.alert_history(_read_close_prices(spark, data_dir))


def _read_close_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.get_latest_valid_closes(read_table(spark, data_dir, "market_prices"))
