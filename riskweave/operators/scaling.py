"""Feature standardisation by mean and population standard deviation. MLlib's scaler uses the sample standard deviation."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskweave.functions.formulas import array, with_columns, literal, aggregate_by
from riskweave.functions.numeric import snap_to_zero


class Scale(NamedTuple):
    """A feature's mean and population standard deviation. A constant feature has ``spread`` 0."""

    center: float
    spread: float

    def apply(self, value: str) -> str:
        """Return the SQL expression for the standardised value, which is 0 for a constant feature."""
        if not self.spread:
            return "0D"
        return snap_to_zero(
            f"({value} - {literal(self.center)}) / {literal(self.spread)}"
        )


def fit_scales(df: DataFrame, features: Sequence[str]) -> dict[str, Scale]:
    """Fit all scales in one pass. Constant features are detected by range, as their stddev may be floating-point noise."""
    moments = aggregate_by(
        df.selectExpr(f"posexplode({array(features)}) AS (position, value)"),
        "position",
        center="avg(value)",
        spread="if(min(value) < max(value), stddev_pop(value), 0D)",
    )
    return {
        features[position]: Scale(mean, stddev)
        for position, mean, stddev in moments.collect()
    }


def standardize(df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Replace each feature in ``scales`` with its standardised value."""
    return with_columns(
        df, **{name: scale.apply(name) for name, scale in scales.items()}
    )
