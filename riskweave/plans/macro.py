"""Build macro series and forecasts for every economy from the raw feeds."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from riskweave.cluster import run_concurrently
from riskweave.defaults import AS_OF, HOME_ECONOMY
from riskweave.functions.formulas import literal, format_literals, project
from riskweave.functions.numeric import round_half_even
from riskweave.operators import forecast, macro, market
from riskweave.operators.conditions import Conditions
from riskweave.operators.forecast import HORIZON
from riskweave.operators.fraud import deduplicate_transactions
from riskweave.operators.stress import Scenario
from riskweave.plans.market import market_monitor
from riskweave.sources import macro_feeds
from riskweave.sources.fixed_inputs import read_baseline, read_scenarios
from riskweave.sources.inputs import read_table


def read_parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the public API responses and parse their entries."""
    return macro_feeds.parse_payloads(read_table(spark, data_dir, "indicator_payloads"))


def read_bank_observations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Read central bank observations within the lookback window and resolve revisions."""
    return macro.resolve_revisions(_load_bank_readings(spark, data_dir, as_of))


def read_public_observations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Read public API observations up to the as-of date and resolve revisions."""
    return macro.resolve_revisions(_load_public_readings(spark, data_dir, as_of))


def latest_macro_values(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the latest value of each series, using a single provider per economy."""
    bank_df = _load_bank_readings(spark, data_dir, as_of)
    public_df = _load_public_readings(spark, data_dir, as_of)
    return macro.get_latest_values(bank=bank_df, public=public_df)


def rolling_inflation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, min_terms: int = 1
) -> DataFrame:
    """Compute trailing twelve-month inflation from the public API's monthly price changes.

    Partial windows at the start of a series make inflation appear to rise. Increase ``min_terms`` to exclude them.
    """
    return macro.rolling_inflation(
        read_public_observations(spark, data_dir, as_of)
    ).filter(f"terms >= {literal(min_terms)}")


def monthly_unemployment(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Resample quarterly or incomplete unemployment series to the monthly frequency the forecast requires."""
    return macro.monthly_unemployment(_load_bank_readings(spark, data_dir, as_of))


def forecast_histories(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each economy's historical forecast inputs and their source (bank, public or baseline)."""
    observations_df = _read_histories(spark, data_dir, as_of).selectExpr(
        "*", "posexplode_outer(history) AS (position, obs_value)"
    )
    return observations_df.selectExpr(
        "economy", "macro_variable", "position + 1 AS seq_no", "obs_value", "origin"
    )


def arima_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each series with ARIMA(1,1,0), without scenario adjustments."""
    forecast_df = forecast.forecast_by_step(
        forecast.fit_arima(_read_histories(spark, data_dir, as_of)), horizon
    )
    return forecast_df.selectExpr(
        "economy",
        "macro_variable",
        "step",
        "method",
        f"{round_half_even('phi', 4)} AS phi",
        "forecast",
    )


def linear_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each central bank series with a damped linear trend, which requires no model fitting."""
    forecast_df = forecast.forecast_by_step(
        forecast.linear(read_bank_observations(spark, data_dir, as_of)), horizon
    )
    return forecast_df.selectExpr(
        "economy", "series", "step", "last_observed", "forecast"
    )


def macro_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, horizon: int = HORIZON
) -> DataFrame:
    """Forecast monthly unemployment, policy rate and inflation for every economy and scenario."""
    fitted_df = forecast.fit_arima(_read_histories(spark, data_dir, as_of))
    forecast_df = forecast.forecast_by_scenario_step(
        fitted_df, read_scenarios(spark, data_dir), horizon
    )
    return forecast_df.selectExpr(
        "economy",
        "scenario",
        "macro_variable",
        "step",
        "forecast",
        "last_observed",
        "direction",
    )


def macro_context(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, horizon: int = HORIZON
) -> DataFrame:
    """Return one row per economy and scenario with end-of-horizon forecasts, implied stress and current quotes."""
    fitted_df = forecast.fit_arima(
        _read_histories(spark, data_dir, as_of, with_quotes=True)
    )
    return forecast.build_macro_context(
        fitted_df, read_scenarios(spark, data_dir), horizon
    )


def indexed_transaction_amounts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, economy: str = HOME_ECONOMY
) -> DataFrame:
    """Convert amounts to inflation-indexed units (UF) and US dollars at the rates in effect on each transaction date."""
    transactions_df = read_table(
        spark,
        data_dir,
        "card_transactions",
        ["transaction_id", "amount", "occurred_at"],
    )
    rates_df = read_bank_observations(spark, data_dir, as_of).filter(
        f"economy = {literal(economy)}"
    )
    start_date = as_of - timedelta(macro_feeds.BANK_LOOKBACK_DAYS)
    enriched_df = macro.with_rates_as_of(
        deduplicate_transactions(transactions_df),
        rates_df,
        macro.DAILY_SERIES,
        start_date,
        as_of,
    )
    amount_exprs = {
        "amount_uf": "try_divide(amount, uf)",
        "amount_usd": "try_divide(amount, usdclp)",
    }
    return project(enriched_df, "transaction_id", *macro.DAILY_SERIES, **amount_exprs)


def read_conditions(
    spark: SparkSession,
    data_dir: str,
    scenarios: Sequence[str] | None = None,
    as_of: date = AS_OF,
) -> list[Conditions]:
    """Return the home economy's conditions for the named scenarios (all scenarios by default)."""
    return read_economy_conditions(
        spark, data_dir, read_scenarios(spark, data_dir, scenarios), as_of
    )


def read_economy_conditions(
    spark: SparkSession,
    data_dir: str,
    scenarios: Sequence[Scenario],
    as_of: date = AS_OF,
    economy: str = HOME_ECONOMY,
    horizon: int = HORIZON,
) -> list[Conditions]:
    """Return one economy's conditions for each scenario.

    The economy and watchlist filters are pushed down to the scans, and one row per scenario
    is collected. Public API payloads are read only if there is no central bank data.
    """

    def collect_outlooks(**provider_dfs: DataFrame) -> dict[str, dict]:
        economy_dfs = {
            provider: df.filter(f"economy = {literal(economy)}")
            for provider, df in provider_dfs.items()
        }
        fitted_df = forecast.fit_arima(
            macro.build_histories(read_baseline(spark, data_dir), **economy_dfs)
        )
        return {
            row.scenario: row.asDict()
            for row in forecast.build_macro_context(
                fitted_df, scenarios, horizon
            ).collect()
        }

    def collect_outlooks_with_fallback() -> dict[str, dict]:
        return collect_outlooks(
            bank=_load_bank_readings(spark, data_dir, as_of)
        ) or collect_outlooks(
            public=_load_public_readings(spark, data_dir, as_of),
            baseline=_read_economies(spark, data_dir),
        )

    def collect_market_state() -> dict:
        return (
            market.market_risk(market_monitor(spark, data_dir, as_of)).first().asDict()
        )

    outlooks_by_scenario, market_state = run_concurrently(
        spark, collect_outlooks_with_fallback, collect_market_state
    )
    return [
        Conditions(
            scenario, outlooks_by_scenario.get(scenario.scenario, {}), market_state
        )
        for scenario in scenarios
    ]


def _load_bank_readings(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return macro_feeds.extract_bank_readings(
        read_table(spark, data_dir, "bank_series"), as_of
    )


def _load_public_readings(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return macro_feeds.extract_indicator_readings(
        read_parsed_payloads(spark, data_dir), as_of
    )


def _read_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    bank_df, public_df = (
        read_table(spark, data_dir, name, ["economy"])
        for name in ("bank_series", "indicator_payloads")
    )
    return bank_df.union(public_df).distinct()


def _read_histories(
    spark: SparkSession, data_dir: str, as_of: date, with_quotes: bool = False
) -> DataFrame:
    """Read the historical series for all economies. Daily payloads are parsed only if ``with_quotes`` is set."""
    public_df = _load_public_readings(spark, data_dir, as_of)
    return macro.build_histories(
        read_baseline(spark, data_dir),
        bank=_load_bank_readings(spark, data_dir, as_of),
        public=(
            public_df
            if with_quotes
            else public_df.filter(
                f"series IN ({format_literals(macro.SERIES_VARIABLES)})"
            )
        ),
        baseline=_read_economies(spark, data_dir),
    )
