"""Helpers for computing narrow per-document tables and joining them back, null-safely and without name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.cluster import materialize
from riskweave.sources.paths import resolve_output_folder

DOC_KEY_COLUMNS = ("doc_id", "text_hash")

NULL_ID_SENTINEL = 2**63 - 1

MAX_BROADCAST_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 64


def identity() -> dict[str, Column]:
    """Return the composite key that identifies documents even when ids are null or duplicated."""
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null bigint that sorts null ids last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its mapping key, for use in ``select`` or ``groupBy``."""
    return [column.alias(name) for name, column in columns.items()]


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in ``df`` starts with."""
    prefix = "_work"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "_"
    return prefix


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column. The struct is computed once."""
    temp_col = unused_column_prefix(df)
    with_struct = df.withColumn(temp_col, struct_col)
    return with_struct.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def left_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join ``lookup_df`` on ``join_keys`` using null-safe equality, adding its non-key columns to ``df``."""
    prefix = unused_column_prefix(df)
    left_keys = {f"{prefix}_own_{name}": column for name, column in join_keys.items()}
    right_aliases = {name: f"{prefix}_fact_{name}" for name in lookup_df.columns}
    conditions = [
        F.col(left_key).eqNullSafe(F.col(right_aliases[name]))
        for left_key, name in zip(left_keys, join_keys, strict=True)
    ]
    joined = df.withColumns(left_keys).join(
        lookup_df.toDF(*right_aliases.values()), conditions, "left"
    )
    value_cols = {
        name: F.col(alias)
        for name, alias in right_aliases.items()
        if name not in join_keys
    }
    return joined.withColumns(value_cols).drop(*left_keys, *right_aliases.values())


def broadcast_if_small(
    df: DataFrame, variable_bytes: Column | None = None
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size is at most MAX_BROADCAST_BYTES.

    ``variable_bytes`` is the per-row size of strings and arrays. Larger inputs fall back to a shuffle join. Being
    materialized, they reach it through a plain exchange, which lets Spark split skewed keys.
    """
    materialized = materialize(df)
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    if variable_bytes is not None:
        row_bytes += variable_bytes
    total_bytes = materialized.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(materialized)
        if total_bytes <= MAX_BROADCAST_BYTES
        else materialized
    )


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    Parquet is smaller than a checkpoint and supports column pruning.
    """
    folder = str(resolve_output_folder(df.sparkSession))
    renamed = df.toDF(*(f"column_{position}" for position in range(len(df.columns))))
    renamed.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(renamed.schema).parquet(folder).toDF(*df.columns)
