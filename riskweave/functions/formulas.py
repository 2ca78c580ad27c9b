"""Helpers for building Spark SQL expressions from Python values and applying them to DataFrames.

Expressions are kept as SQL strings so that they read like the risk rules they implement.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.errors import MissingColumnsError

Value = str | float | int | bool | date | None

# The dollar sign is escaped because Spark would substitute ${...} even inside a string.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Value) -> str:
    """Format a value as a SQL literal. Floats are typed as doubles so Spark does not parse them as decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"({value})"


def format_literals(values: Iterable[Value]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def lookup(key: str, mapping: Mapping[Value, Value], default: Value = None) -> str:
    """Look up ``key`` in ``mapping`` by exact match. Null and unknown keys map to ``default``."""
    branches = " ".join(
        f"WHEN {literal(map_key)} THEN {literal(value)}"
        for map_key, value in mapping.items()
    )
    return f"CASE {key} {branches} ELSE {literal(default)} END"


def label_by_thresholds(
    value: str, comparison: str, thresholds: Mapping[Value, float], default: Value
) -> str:
    """Select the first label in ``thresholds`` where ``value <comparison> threshold`` is true, else ``default``."""
    branches = " ".join(
        f"WHEN {value} {comparison} {literal(threshold)} THEN {literal(label)}"
        for label, threshold in thresholds.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
        + ")"
    )


def array(exprs: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(exprs)})"


def with_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns. All expressions in one call are evaluated against the input columns."""
    select_exprs = [
        f"{exprs.pop(name)} AS {name}" if name in exprs else _quote_identifier(name)
        for name in rows.columns
    ]
    return project(rows, *select_exprs, **exprs)


def with_columns_no_pushdown(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add expensive columns and block predicate pushdown for filters on them.

    The optimizer pushes a filter down by inlining the column expressions and all their dependencies.
    It cannot do so through a generator, so these columns are produced by a single-row generator.
    """
    return rows.selectExpr("*", f"inline(array({struct(**exprs)}))")


def project(rows: DataFrame, /, *kept: str, **exprs: str) -> DataFrame:
    """Select the ``kept`` expressions, followed by ``exprs`` aliased to their keyword names."""
    return rows.selectExpr(
        *kept, *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def aggregate_by(rows: DataFrame, /, *keys: str, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute named aggregates. Without keys the result has exactly one row."""
    return rows.groupBy(*map(F.expr, keys)).agg(
        *(F.expr(f"{value} AS {name}") for name, value in aggregates.items())
    )


def with_constants(rows: DataFrame, /, **values: Value) -> DataFrame:
    """Add or replace literal columns. The optimizer constant-folds them into downstream expressions."""
    return with_columns(
        rows, **{name: literal(value) for name, value in values.items()}
    )


def explode_records(
    rows: DataFrame, records: Sequence[Mapping[str, Value]]
) -> DataFrame:
    """Repeat each row once per record in a small list, adding the record's fields as columns without a join."""
    records_expr = array(
        struct(**{name: literal(value) for name, value in record.items()})
        for record in records
    )
    return rows.selectExpr("*", f"inline({records_expr})")


def records_to_dataframe(
    spark: SparkSession,
    records: Sequence[Mapping[str, Value]],
    schema: Mapping[str, str],
) -> DataFrame:
    """Create a DataFrame from a small list of records. ``schema`` maps column names to SQL types."""
    values_sql = ", ".join(
        "("
        + ", ".join(
            f"CAST({literal(record.get(name))} AS {data_type})"
            for name, data_type in schema.items()
        )
        + ")"
        for record in records or [{}]
    )
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS t({', '.join(schema)}) LIMIT {len(records)}"
    )


def pad_groups(rows: DataFrame, column: str, group_keys: Iterable[str]) -> DataFrame:
    """Append a null-filled row for each key so that grouping by ``column`` includes empty groups."""
    padding_df = records_to_dataframe(
        rows.sparkSession, [{column: key} for key in group_keys], {column: "string"}
    )
    return rows.unionByName(padding_df, allowMissingColumns=True)


def require_columns(
    columns: Iterable[str], required: Iterable[str], description: str
) -> None:
    """Raise ``MissingColumnsError`` listing any ``required`` columns that are not in ``columns``."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"Columns missing from {description}: {', '.join(missing)}."
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
