"""Conditions for scoring a loan portfolio: a scenario, its macro forecast and market risk."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from riskweave.functions.formulas import Value, with_constants, explode_records
from riskweave.operators.features import (
    MacroFactors,
    with_borrower_features,
    with_interactions,
)
from riskweave.operators.stress import Scenario, ShockSettings, apply_shocks

# Numeric encodings of the macro stress and market risk levels.
STRESS_FACTORS = {"low": 0.0, "medium": 0.5, "high": 1.0}
MARKET_FACTORS = {"low": 0.0, "medium": 0.33, "high": 0.66, "extreme": 1.0}

_REPORTED_MACRO = (
    "unemployment_forecast",
    "rate_forecast",
    "inflation_forecast",
    "macro_stress",
    "uf",
    "usdclp",
)


@dataclass(frozen=True)
class Conditions:
    """A scenario with its macro context row (empty if unavailable) and the market risk row."""

    scenario: Scenario
    macro: Mapping[str, Value]
    market: Mapping[str, Value]

    @property
    def name(self) -> str:
        """The scenario's name."""
        return self.scenario.scenario

    def renamed(self, name: str) -> "Conditions":
        """Return a copy with a different scenario name."""
        return replace(self, scenario=replace(self.scenario, scenario=name))

    @property
    def factors(self) -> MacroFactors:
        """The conditions as model inputs. Missing values fall back to unstressed defaults."""
        defaults = MacroFactors()
        return MacroFactors(
            unemployment_factor=self.macro.get(
                "unemployment_forecast", defaults.unemployment_factor
            ),
            rate_factor=self.macro.get("rate_forecast", defaults.rate_factor),
            stress_factor=STRESS_FACTORS[self.macro.get("macro_stress", "low")],
            market_factor=MARKET_FACTORS[self.market.get("market_risk", "low")],
            dollar_rise=max(0.0, self.market.get("dollar_return") or 0.0),
            copper_fall=max(0.0, -(self.market.get("copper_return") or 0.0)),
        )

    @property
    def context(self) -> dict[str, Value]:
        """The conditions as report fields. Missing values are None."""
        return {
            "scenario_label": self.scenario.scenario_label,
            "market_risk": self.market.get("market_risk"),
            **{name: self.macro.get(name) for name in _REPORTED_MACRO},
        }


def build_scenario_features(
    borrowers: DataFrame, conditions: Sequence[Conditions]
) -> DataFrame:
    """Return one row per borrower and scenario with all credit features, before shocks are applied."""
    records = [
        {**asdict(condition.scenario), **asdict(condition.factors)}
        for condition in conditions
    ]
    base_df = with_borrower_features(borrowers)
    scenario_df = (
        explode_records(base_df, records)
        if len(records) > 1
        else with_constants(base_df, **records[0])
    )
    return with_interactions(scenario_df)


def build_stressed_features(
    borrowers: DataFrame,
    conditions: Sequence[Conditions],
    shocks: ShockSettings = ShockSettings(),
) -> DataFrame:
    """Return one row per borrower and scenario with shocked credit features, scanning ``borrowers`` only once."""
    df = build_scenario_features(borrowers, conditions)
    return (
        apply_shocks(df, shocks)
        if any(condition.scenario.shocks for condition in conditions)
        else df
    )
