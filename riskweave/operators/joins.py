"""Join helpers for null keys, skewed keys and tables of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.formulas import with_columns, project, aggregate_by

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_TASK = 2_000_000

# Maximum number of hot keys to broadcast. Any remaining key is joined unsalted, with the same
# result, and accounts for less than 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 10_000

# Keeps a broadcast of numeric keys under 100 MB.
MAX_BROADCAST_KEYS = 1_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping the left key columns."""
    key_aliases = {name: f"other_{name}" for name in join_keys}
    condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def anti_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no null-safe key match in ``right``."""
    return join_null_safe(left, right.selectExpr(*join_keys), join_keys, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with a null-safe key match in ``right``.

    Spark cannot broadcast the left side of a left outer or anti join, so looking up a few rows in a large
    table would shuffle that table. Prefiltering the large table with this semi join only requires a scan.
    """
    return join_null_safe(
        left, right.selectExpr(*join_keys).distinct(), join_keys, "left_semi"
    )


def prefilter_by_keys(
    df: DataFrame,
    filter_keys: DataFrame,
    join_key: str,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Filter ``df`` to the keys in ``filter_keys`` before expensive work, if there are few enough to broadcast.

    Above ``max_keys``, ``df`` is returned unfiltered, so the caller must still apply its own join.
    """
    distinct_keys = filter_keys.selectExpr(join_key).distinct()
    return (
        df.join(F.broadcast(distinct_keys), join_key, "left_semi")
        if distinct_keys.count() <= max_keys
        else df
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    fact_id_col: str,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join facts to a dimension (``inner`` or ``left``), salting hot keys to handle skew.

    Both sides may be too large to broadcast. Facts with a hot key are hashed by ``fact_id_col`` into salt
    buckets, whose number scales with the key's row count. Only dimension rows for hot keys are replicated.
    Facts with a null key never match and are distributed across partitions.
    """
    hot_keys = F.broadcast(
        aggregate_by(facts, join_key, salts=f"int(ceil(count(*) / {rows_per_task}))")
        .filter("salts > 1")
        .orderBy(F.desc("salts"), join_key)
        .limit(MAX_HOT_KEYS)
    )
    salt_expr = f"if({join_key} IS NULL, hash({fact_id_col}), pmod(hash({fact_id_col}), coalesce(salts, 1)))"
    salted_facts = with_columns(facts.join(hot_keys, join_key, "left"), salt=salt_expr)
    replicated_dim = project(
        dimension.join(hot_keys, join_key, "left"),
        "*",
        salt="explode(sequence(0, coalesce(salts, 1) - 1))",
    )
    return (
        salted_facts.drop("salts")
        .join(replicated_dim.drop("salts"), [join_key, "salt"], how)
        .drop("salt")
    )
