"""Numeric expressions for risk rules that need different null, NaN or rounding semantics from Spark's built-ins."""

import sys

from riskweave.functions.formulas import literal

# Differences smaller than this are floating-point noise.
EPSILON = 1e-9

# Computed values are ranked at this many decimal places so floating-point noise cannot break ties.
EXACT_DECIMALS = 9


def is_finite(value: str) -> str:
    """Check whether a value is finite. Spark sorts NaN above infinity, so one comparison excludes both."""
    return f"abs({value}) <= {literal(sys.float_info.max)}"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def clip(value: str, lowest: float | None = None, highest: float | None = None) -> str:
    """Clip a value to the given bounds. Preserves nulls, whereas ``least`` and ``greatest`` would return a bound."""
    branches = " ".join(
        f"WHEN {value} {comparison} {literal(bound)} THEN {literal(bound)}"
        for comparison, bound in (("<", lowest), (">", highest))
        if bound is not None
    )
    return f"CASE {branches} ELSE {value} END"


def snap_to_zero(value: str) -> str:
    """Replace values within ``EPSILON`` of zero with exactly zero."""
    return f"if(abs({value}) <= {literal(EPSILON)}, 0D, {value})"


def round_half_even(value: str, decimals: int) -> str:
    """Round a double half to even, avoiding the string conversion that ``round`` performs."""
    scale = literal(10.0**decimals)
    return f"(rint(({value}) * {scale}) / {scale} + 0D)"


def round_to_hundredths(value: str) -> str:
    """Round a reported value to 2 decimal places, half to even.

    These values are inherently decimal and often fall exactly on a midpoint that a double cannot
    represent. Values within floating-point tolerance of a midpoint are therefore treated as ties.
    """
    steps_per_unit = round(1 / (2 * EPSILON))
    return f"(rint(rint(({value}) * {steps_per_unit}D) / {steps_per_unit // 100}D) / 100D + 0D)"


def to_basis_points(probability: str) -> str:
    """Convert a 4-decimal probability to integer basis points so that sums are exact and order-independent."""
    return f"bigint(rint({probability} * 10000D))"


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Divide two integers in decimal arithmetic and round half to even. Division by zero yields null."""
    quotient = f"try_divide(CAST({numerator} AS decimal(19, 0)), CAST({denominator} AS decimal(19, 0)))"
    return f"double(bround({quotient}, {decimals}))"
