"""Forecast macro series, apply scenario shifts and classify the resulting stress level.

A fit is a row with ``last_observed``, ``last_change``, ``slope`` and ``phi``. The forecast for any step
is computed from these in closed form, using ARIMA(1,1,0) or a damped linear trend when ``phi`` is null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskweave.functions.formulas import (
    with_columns,
    label_by_thresholds,
    literal,
    project,
    aggregate_by,
    explode_records,
)
from riskweave.functions.numeric import round_to_hundredths
from riskweave.operators.macro import QUOTED_SERIES
from riskweave.operators.stress import Scenario

HORIZON = 6

# Fraction of the recent slope that the linear fallback applies per step.
LINEAR_DAMPING = 0.1

# A forecast is rising or falling when its final value is beyond these percentages of the last observation.
RISING_ABOVE_PERCENT = 105
FALLING_BELOW_PERCENT = 95

# Stress points per variable as {points: threshold the final value must exceed}, then the minimum points per level.
STRESS_POINTS = {
    "unemployment": {2: 10.0, 1: 8.5},
    "rate": {2: 9.0, 1: 6.0},
    "inflation": {1: 8.0},
}
STRESS_LEVEL_POINTS = {"high": 3, "medium": 1}

_SHIFTS = ("unemployment_delta", "rate_delta")


def fit_arima(histories: DataFrame) -> DataFrame:
    """Fit ARIMA(1,1,0) to each ``history`` of four or more values, and record the ``method`` used.

    The model is an AR(1) on the n first differences. Its exact likelihood is maximized at the middle root
    of a cubic built from three sums (Beach and MacKinnon, 1978), so no solver is needed. If the differences
    are all equal or strictly alternate, there is no maximum and the fit falls back to a damped linear trend.
    Differences are computed in whole hundredths so that this check is exact.
    """
    diffs = with_columns(
        histories,
        n="size(history) - 1",
        d="transform(sequence(1, size(history) - 1), t -> rint(history[t] * 100) - rint(history[t - 1] * 100))",
    )
    sums = with_columns(
        diffs,
        end_squares="d[0] * d[0] + d[n - 1] * d[n - 1]",
        inner_squares="aggregate(slice(d, 2, n - 2), 0D, (total, change) -> total + change * change)",
        products="aggregate(sequence(1, n - 1), 0D, (total, t) -> total + d[t] * d[t - 1])",
    )
    # The cubic is p^3 + a p^2 + b p + c. It reduces to p = 0 when all interior differences are zero.
    coefficients = with_columns(
        sums,
        a="try_divide((2 - n) * products, (n - 1) * inner_squares)",
        b="try_divide(-end_squares - (n + 1) * inner_squares, (n - 1) * inner_squares)",
        c="try_divide(n * products, (n - 1) * inner_squares)",
        has_peak="2 * abs(products) < end_squares + 2 * inner_squares",
    )
    sine_expr = "greatest(least((c - a * b / 3 + 2 * a * a * a / 27) / (2 * power(radius, 3)), 1D), -1D)"
    return project(
        with_columns(coefficients, radius="sqrt(a * a / 9 - b / 3)"),
        *histories.columns,
        method="if(has_peak, 'arima', 'linear')",
        phi=f"if(has_peak, coalesce(2 * radius * sin(asin({sine_expr}) / 3) - a / 3, 0D), NULL)",
        last_observed="history[n]",
        last_change="d[n - 1] / 100",
        slope="(d[n - 1] + d[n - 2]) / 200",
    )


def linear(observations: DataFrame) -> DataFrame:
    """Fit a damped linear trend to each series, using the slope over its last three observations."""
    ranked = with_columns(
        observations,
        age="row_number() OVER (PARTITION BY economy, series ORDER BY obs_date DESC)",
        obs_value=round_to_hundredths("obs_value"),
    )
    last, third_last = (
        f"max(obs_value) FILTER (WHERE age = {rank})" for rank in (1, 3)
    )
    slope_expr = f"coalesce(({last} - {third_last}) / 2, 0D)"
    fits = aggregate_by(
        ranked.filter("age <= 3"),
        "economy",
        "series",
        last_observed=last,
        slope=slope_expr,
    )
    return with_columns(fits, phi="double(NULL)", last_change="double(NULL)")


def forecast_by_step(fits: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return one row per fit and ``step`` with its ``forecast``."""
    return with_columns(_with_steps(fits, horizon), forecast=_forecast_at("step"))


def apply_scenarios(
    fits: DataFrame, scenarios: Sequence[Scenario], horizon: int = HORIZON
) -> DataFrame:
    """Return one row per fit and scenario, with the ``shift``, the shifted ``end_value`` and its ``direction``."""
    shifts = [
        {name: getattr(scenario, name) for name in ("scenario", *_SHIFTS)}
        for scenario in scenarios
    ]
    shift_expr = "CASE macro_variable WHEN 'unemployment' THEN unemployment_delta WHEN 'rate' THEN rate_delta ELSE 0D END"
    scenario_fits = explode_records(
        with_columns(fits, unshifted=_forecast_at(str(horizon))), shifts
    )
    shifted = with_columns(
        scenario_fits,
        shift=shift_expr,
        end_value=round_to_hundredths(f"unshifted + {shift_expr}"),
    )
    end_hundredths = "rint(end_value * 100)"
    last_hundredths = "rint(last_observed * 100)"
    direction_expr = f"""CASE
        WHEN {end_hundredths} * 100 > {last_hundredths} * {RISING_ABOVE_PERCENT} THEN 'rising'
        WHEN {end_hundredths} * 100 < {last_hundredths} * {FALLING_BELOW_PERCENT} THEN 'falling'
        ELSE 'stable'
    END"""
    return with_columns(shifted, direction=direction_expr)


def forecast_by_scenario_step(
    fits: DataFrame, scenarios: Sequence[Scenario], horizon: int = HORIZON
) -> DataFrame:
    """Forecast each step under each scenario, phasing in the scenario's shift linearly over the horizon."""
    steps = _with_steps(apply_scenarios(fits, scenarios, horizon), horizon)
    return with_columns(
        steps,
        forecast=round_to_hundredths(
            f"{_forecast_at('step')} + shift * step / {horizon}"
        ),
    )


def build_macro_context(
    fits: DataFrame, scenarios: Sequence[Scenario], horizon: int = HORIZON
) -> DataFrame:
    """Aggregate the fits into one record per economy and scenario, with its stress level."""
    forecast_aggs = {
        f"{name}_forecast": f"max(end_value) FILTER (WHERE macro_variable = '{name}')"
        for name in STRESS_POINTS
    }
    forecast_aggs["rate_direction"] = (
        "max(direction) FILTER (WHERE macro_variable = 'rate')"
    )
    current_aggs = {name: f"max({name})" for name in ("provider", *QUOTED_SERIES)}
    records = aggregate_by(
        apply_scenarios(fits, scenarios, horizon),
        "economy",
        "scenario",
        **forecast_aggs,
        **current_aggs,
    )
    points_expr = " + ".join(
        label_by_thresholds(f"{name}_forecast", ">", bounds, 0)
        for name, bounds in STRESS_POINTS.items()
    )
    stress_level_expr = label_by_thresholds(
        "stress_points", ">=", STRESS_LEVEL_POINTS, "low"
    )
    return with_columns(records, stress_points=points_expr).selectExpr(
        "economy",
        "scenario",
        *forecast_aggs,
        "stress_points",
        f"{stress_level_expr} AS macro_stress",
        *current_aggs,
    )


def _with_steps(fits: DataFrame, horizon: int) -> DataFrame:
    return fits.selectExpr("*", f"explode(sequence(1, {horizon})) AS step")


def _forecast_at(step: str) -> str:
    arima_change = f"last_change * phi * (1 - power(phi, {step})) / (1 - phi)"
    return round_to_hundredths(
        f"last_observed + coalesce({arima_change}, {literal(LINEAR_DAMPING)} * {step} * slope)"
    )
