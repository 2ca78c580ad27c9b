"""Deduplication and upserts for versioned records.

``precedence`` lists the ordering columns by priority: the highest values are kept and nulls rank lowest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskweave.functions.formulas import with_columns, project, aggregate_by


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest precedence.

    Uses an aggregate instead of a window so that partial aggregation reduces hot keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *precedence)]
    latest = aggregate_by(
        df, *key_cols, winner=f"max(struct({', '.join([*precedence, *value_cols])}))"
    )
    return latest.selectExpr(
        *(name if name in key_cols else f"winner.{name}" for name in df.columns)
    )


def filter_newer_than_stored(
    incoming: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Filter already deduplicated incoming rows to those with a new key or higher precedence than the stored row.

    The result is unaffected by out-of-order or repeated delivery. The superseded row is included
    in the ``stored`` struct, which is null for a new key.
    """
    current = project(stored, *key_cols, stored="struct(*)")
    incoming_rank = ", ".join(precedence)
    stored_rank = ", ".join(f"stored.{name}" for name in precedence)
    is_newer = f"stored.{key_cols[0]} IS NULL OR struct({incoming_rank}) > struct({stored_rank})"
    return incoming.join(current, list(key_cols), "left").filter(is_newer)


def mark_initial_load(df: DataFrame) -> DataFrame:
    """Mark rows as a merged table's initial load by setting ``merge_action`` to ``kept``."""
    return with_columns(df, merge_action="'kept'")


def build_upserts(
    incoming: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Return the rows to upsert, each marked as ``inserted`` or ``updated`` relative to the initial load."""
    changes = filter_newer_than_stored(incoming, stored, key_cols, precedence)
    action_expr = (
        "if(stored.merge_action IN ('kept', 'updated'), 'updated', 'inserted')"
    )
    return with_columns(changes, merge_action=action_expr).drop("stored")
