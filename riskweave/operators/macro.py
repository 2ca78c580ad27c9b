"""Macro series by economy: latest values, provider selection and forecast input histories.

An observation is the deduplicated reading for an economy, series and date. Readings are deduplicated
before any shuffle by economy, so each economy has at most one row per provider, series and date.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.formulas import (
    array,
    with_columns,
    literal,
    format_literals,
    lookup,
    project,
    struct,
    aggregate_by,
)
from riskweave.functions.numeric import round_to_hundredths
from riskweave.operators.merging import get_latest_per_key

# In order of preference.
PROVIDERS = ("bank", "public", "baseline")

# The macro variable for each monthly series, and the number of recent values kept in its history.
# The bank's inflation is already year-on-year; the public service's monthly changes are summed first.
SERIES_VARIABLES = {
    "unemployment": "unemployment",
    "tpm": "rate",
    "ipc_yoy": "inflation",
    "ipc_monthly": "inflation",
}
HISTORY_POINTS = {"unemployment": 24, "rate": 24, "inflation": 12}
MIN_HISTORY_POINTS = 6
MIN_MONTHS_TO_INTERPOLATE = 4
INFLATION_TERMS = 12

# Daily series are not forecast. Their latest values are reported along with the latest policy rate.
DAILY_SERIES = ("uf", "usdclp")
QUOTED_SERIES = (*DAILY_SERIES, "tpm")

# Deduplication grain for histories: one observation per month for unemployment, one in total per daily series.
HISTORY_PERIOD = f"""CASE
    WHEN series = 'unemployment' THEN trunc(obs_date, 'month')
    WHEN series NOT IN ({format_literals(DAILY_SERIES)}) THEN obs_date
END"""

_PRECEDENCE = ("obs_date", "fetched_at", "obs_value")
_BY_DATE = "PARTITION BY economy, series ORDER BY obs_date"
_RECENCY_RANK = f"row_number() OVER ({_BY_DATE} DESC)"
_TRAILING_YEAR = f"OVER ({_BY_DATE} ROWS {INFLATION_TERMS - 1} PRECEDING)"
_TRAILING_SUM = f"sum({round_to_hundredths('obs_value')}) {_TRAILING_YEAR}"


def resolve_revisions(readings: DataFrame, period_expr: str = "obs_date") -> DataFrame:
    """Keep the latest-dated reading per series and period, breaking ties by latest fetch, then highest value."""
    key_cols = [name for name in readings.columns if name not in _PRECEDENCE]
    return get_latest_per_key(
        with_columns(readings, period=period_expr), [*key_cols, "period"], _PRECEDENCE
    ).drop("fetched_at", "period")


def get_latest_values(**readings_by_provider: DataFrame) -> DataFrame:
    """Return each series' latest value, its date and the observation count, from the economy's preferred provider."""
    latest = aggregate_by(
        resolve_revisions(_union_providers(readings_by_provider)),
        "economy",
        "series",
        "provider",
        obs_date="max(obs_date)",
        latest_value=round_to_hundredths("max_by(obs_value, obs_date)"),
        observations="count(*)",
    )
    return _select_best_provider(latest)


def pivot_series_by_date(observations: DataFrame, series: Sequence[str]) -> DataFrame:
    """Pivot to one column per series and one row per economy and date, without forward filling."""
    series_aggs = {
        name: f"max(obs_value) FILTER (WHERE series = {literal(name)})"
        for name in series
    }
    return aggregate_by(observations, "economy", "obs_date", **series_aggs)


def monthly_unemployment(readings: DataFrame) -> DataFrame:
    """Resample unemployment to monthly frequency, keeping each month's last reading and interpolating gaps linearly."""
    monthly = _interpolate_gaps(
        resolve_revisions(readings.filter("series = 'unemployment'"), HISTORY_PERIOD)
    )
    return project(
        monthly,
        "economy",
        month_start="obs_date",
        unemployment="obs_value",
        interpolated="interpolated",
    )


def rolling_inflation(observations: DataFrame) -> DataFrame:
    """Compute the rolling sum of up to twelve monthly price changes for each of the last twelve observations."""
    rolling_sums = project(
        observations.filter("series = 'ipc_monthly'"),
        "economy",
        "obs_date",
        inflation=round_to_hundredths(_TRAILING_SUM),
        terms=f"int(count(*) {_TRAILING_YEAR})",
        age=_RECENCY_RANK,
    )
    return with_columns(
        rolling_sums.filter(f"age <= {HISTORY_POINTS['inflation']}"),
        is_current="age = 1",
    ).drop("age")


def build_histories(
    fallbacks: Mapping[str, Sequence[float]], **readings_by_provider: DataFrame
) -> DataFrame:
    """Build one row per economy and macro variable with the ``history`` to forecast from, oldest value first.

    The ``baseline`` entry of ``readings_by_provider`` holds only economy names, so that economies with
    no readings are still forecast. A history that is too short is replaced entirely by the variable's
    fallback; ``origin`` records which was used. The economy's provider and latest quotes are passed
    through for the macro context.
    """
    observations = _select_best_provider(
        resolve_revisions(_union_providers(readings_by_provider), HISTORY_PERIOD)
    )
    interpolated = _interpolate_gaps(
        observations, level=f"if(series = 'ipc_monthly', {_TRAILING_SUM}, obs_value)"
    )
    ranked = with_columns(
        interpolated, age=_RECENCY_RANK, variable=lookup("series", SERIES_VARIABLES)
    )
    history_aggs = {
        name: f"collect_list(struct(obs_date, obs_value)) FILTER (WHERE variable = '{name}' AND age <= {max_points})"
        for name, max_points in HISTORY_POINTS.items()
    }
    quote_aggs = {
        name: f"max(obs_value) FILTER (WHERE series = '{name}' AND age = 1)"
        for name in QUOTED_SERIES
    }
    variable_structs = array(
        struct(
            macro_variable=literal(name),
            own=f"sort_array({name}).obs_value",
            fallback=f"array({format_literals(round(value, 2) for value in fallbacks[name])})",
        )
        for name in history_aggs
    )
    economies = aggregate_by(
        ranked, "economy", "provider", **history_aggs, **quote_aggs
    )
    has_min_history = f"size(own) >= {MIN_HISTORY_POINTS}"
    return project(
        economies.selectExpr("*", f"inline({variable_structs})"),
        "economy",
        "provider",
        "macro_variable",
        *quote_aggs,
        history=f"if({has_min_history}, own, fallback)",
        origin=f"if({has_min_history}, provider, 'baseline')",
    )


def with_rates_as_of(
    transactions: DataFrame,
    observations: DataFrame,
    series: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Add one economy's ``series`` values as of each transaction's ``occurred_at`` date.

    A sort-based as-of join would shuffle every transaction. Instead, values are forward filled into
    a daily calendar. It has at most one row per day from ``start_date`` to ``end_date``, so it is
    small enough to broadcast. Later transactions use the values as of ``end_date``.
    """
    in_date_range = f"obs_date BETWEEN {literal(start_date)} AND {literal(end_date)}"
    rates = observations.filter(
        f"series IN ({format_literals(series)}) AND {in_date_range}"
    )
    valid_to_expr = f"coalesce(lead(obs_date) OVER (PARTITION BY series ORDER BY obs_date) - 1, {literal(end_date)})"
    intervals = with_columns(
        rates, last_day=valid_to_expr, obs_value=round_to_hundredths("obs_value")
    )
    daily_rates = project(
        intervals,
        "economy",
        "series",
        "obs_value",
        obs_date="explode(sequence(obs_date, last_day))",
    )
    calendar = project(
        pivot_series_by_date(daily_rates, series), *series, rate_day="obs_date"
    )
    rate_day_expr = f"if(date(occurred_at) > {literal(end_date)}, {literal(end_date)}, date(occurred_at))"
    return (
        with_columns(transactions, rate_day=rate_day_expr)
        .join(F.broadcast(calendar), "rate_day", "left")
        .drop("rate_day")
    )


def _union_providers(readings_by_provider: Mapping[str, DataFrame]) -> DataFrame:
    provider_dfs = (
        project(df, "*", provider=literal(name))
        for name, df in readings_by_provider.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), provider_dfs
    )


def _select_best_provider(df: DataFrame) -> DataFrame:
    """Keep only the rows from each economy's highest-priority provider, so providers are never mixed."""
    priority_expr = lookup(
        "provider", {name: rank for rank, name in enumerate(PROVIDERS)}
    )
    is_best = f"{priority_expr} = min({priority_expr}) OVER (PARTITION BY economy)"
    return with_columns(df, chosen=is_best).filter("chosen").drop("chosen")


def _interpolate_gaps(observations: DataFrame, level: str = "obs_value") -> DataFrame:
    """Set ``obs_value`` to the rounded ``level`` expression and align unemployment dates to month starts.

    Expects at most one unemployment observation per month. With enough observed months, gaps are filled
    linearly and marked ``interpolated``.
    """
    months_observed = f"count(*) OVER ({_BY_DATE} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    should_interpolate = (
        f"series = 'unemployment' AND {months_observed} >= {MIN_MONTHS_TO_INTERPOLATE}"
    )
    months_to_next = f"months_between(trunc(lead(obs_date) OVER ({_BY_DATE}), 'month'), trunc(obs_date, 'month'))"
    intervals = with_columns(
        observations,
        level=level,
        rise=f"lead(obs_value) OVER ({_BY_DATE}) - obs_value",
        months=f"coalesce(if({should_interpolate}, int({months_to_next}), NULL), 1)",
    )
    return with_columns(
        intervals.selectExpr("*", "explode(sequence(0, months - 1)) AS offset"),
        obs_date="if(series = 'unemployment', add_months(trunc(obs_date, 'month'), offset), obs_date)",
        obs_value=round_to_hundredths(
            "if(offset > 0, level + rise * offset / months, level)"
        ),
        interpolated="offset > 0",
    )
