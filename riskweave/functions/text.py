"""Display formatting for percentages, currency and templates. Number formatters return null for null input."""

from string import Formatter

from riskweave.functions.formulas import literal
from riskweave.functions.numeric import finite_or_null, round_half_even

UNAVAILABLE = "unavailable"


def format_percent(ratio: str, decimals: int = 1) -> str:
    """Format a ratio as a percentage, e.g. ``87.3%``, rounding its decimal value half to even."""
    exact = f"string(bround(try_cast({ratio} AS decimal(34, 20)) * 100, {decimals}))"
    overflow_fallback = (
        f"replace(format_number({finite_or_null(f'{ratio} * 100D')}, {decimals}), ',')"
    )
    return f"concat(coalesce({exact}, {overflow_fallback}), '%')"


def format_percent_points(value: str) -> str:
    """Format a value that is already a percentage, e.g. ``8.47%``."""
    return f"concat(format_number(double({value}), 2), '%')"


def format_money(amount: str, decimals: int = 0) -> str:
    """Format an amount as currency, e.g. ``$1,250,000`` or ``$-250,000``."""
    return f"concat({literal('$')}, format_number({amount}, {decimals}))"


def format_signed(value: str, decimals: int) -> str:
    """Format a number with an explicit sign, e.g. ``+0.125``."""
    return f"format_string('%+.{decimals}f', {round_half_even(value, decimals)})"


def fill_template(template: str, **fields: str) -> str:
    """Fill each ``{name}`` placeholder with its expression from ``fields``, defaulting to the column of that name.

    The result is never null: null values are rendered as ``unavailable``.
    """
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts.append(literal(text))
        if name:
            parts.append(
                f"coalesce(string({fields.get(name, name)}), {literal(UNAVAILABLE)})"
            )
    return f"concat({', '.join(parts)})"
