"""Extract the features that raise and lower a borrower's risk most from model explanations.

Each explanation row has a ``contributions`` array, plus ``raising`` and ``lowering`` arrays with the indices
of the top contributions in each direction. Listing factors is a row-level operation and needs no shuffle.
"""

from pyspark.sql import DataFrame

from riskweave.functions.formulas import (
    with_columns,
    format_literals,
    project,
    aggregate_by,
)
from riskweave.functions.numeric import EXACT_DECIMALS, round_half_even
from riskweave.functions.text import format_signed
from riskweave.schemas import CREDIT_FEATURES

REPORTED_FACTORS = 3
SIDES = ("raising", "lowering")

_FEATURE_NAMES = f"array({format_literals(CREDIT_FEATURES)})"


def explode_contributions(explanations: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each explanation into one row per ``feature``, with its ``position`` and ``contribution``."""
    exploded = explanations.selectExpr(
        *keep_cols, "posexplode_outer(contributions) AS (position, contribution)"
    )
    return with_columns(exploded, feature=f"{_FEATURE_NAMES}[position]")


def pivot_contributions(explanations: DataFrame, *keep_cols: str) -> DataFrame:
    """Pivot the ``contributions`` array into one column per feature."""
    feature_exprs = {
        name: f"contributions[{position}]"
        for position, name in enumerate(CREDIT_FEATURES)
    }
    return project(explanations, *keep_cols, **feature_exprs)


def explode_main_factors(explanations: DataFrame) -> DataFrame:
    """Return one row per borrower, side and rank. Signs are not checked, so a raising factor may be negative."""
    explode_expr = "posexplode_outer(concat(raising, lowering)) AS (index, position)"
    return project(
        explanations.selectExpr(
            "client_id",
            "contributions",
            "base_value",
            "size(raising) AS places",
            explode_expr,
        ),
        "client_id",
        side="if(index < places, 'raising', 'lowering')",
        place="index % places + 1",
        feature=f"{_FEATURE_NAMES}[position]",
        contribution=round_half_even("contributions[position]", 4),
        base_value=round_half_even("base_value", 4),
    )


def with_factor_text(
    explanations: DataFrame, top_n: int = REPORTED_FACTORS
) -> DataFrame:
    """Add ``raising_factors`` and ``lowering_factors`` (feature names), ``main_contribution`` and the ``reasons`` text."""

    def join_top_factors(side: str, item_expr: str, separator: str) -> str:
        return f"array_join(transform(slice({side}, 1, {top_n}), i -> {item_expr}), '{separator}')"

    name_expr = f"{_FEATURE_NAMES}[i]"
    raising, lowering = (
        join_top_factors(
            side,
            f"concat({name_expr}, ' ', {format_signed('contributions[i]', 3)})",
            ", ",
        )
        for side in SIDES
    )
    return with_columns(
        explanations,
        raising_factors=join_top_factors("raising", name_expr, ","),
        lowering_factors=join_top_factors("lowering", name_expr, ","),
        main_contribution=round_half_even("contributions[raising[0]]", 4),
        reasons=f"concat('Raising risk: ', {raising}, '; lowering risk: ', {lowering})",
    ).drop(*SIDES, "contributions")


def rank_features_by(explanations: DataFrame, group_col: str) -> DataFrame:
    """Rank the features within each group by mean absolute contribution."""
    means = aggregate_by(
        explode_contributions(
            with_columns(explanations, main_position="raising[0]"),
            group_col,
            "main_position",
        ),
        group_col,
        "position",
        mean_contribution="avg(contribution)",
        mean_size="avg(abs(contribution))",
        main_factor_clients="count_if(position = main_position)",
    )
    feature_stats = means.selectExpr(
        group_col, f"{_FEATURE_NAMES}[position] AS feature", *means.columns[2:]
    )
    order_by = f"{round_half_even('mean_size', EXACT_DECIMALS)} DESC, feature"
    return with_columns(
        feature_stats,
        place=f"row_number() OVER (PARTITION BY {group_col} ORDER BY {order_by})",
    )
