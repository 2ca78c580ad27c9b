"""Helpers for building small test tables and comparing results. All generated rows are synthetic."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from riskweave.schemas import INPUT_TABLES, arrow_schema
from riskweave.sources.model_store import get_model_store
from riskweave.sources.paths import SharedPath
from riskweave.sql_statements import load_statement

NOON = datetime(2025, 6, 2, 12)

# Default column values for generated rows, which tests can override. Other columns are null.
DEFAULT_VALUES = {
    "borrowers": {
        "age": 40,
        "income": 1_000_000,
        "debt_ratio": 0.25,
        "employment_status": "employed",
        "credit_history_months": 59,
        "num_loans": 1,
        "loan_amount": 2_000_000,
        "missed_payments": 2,
        "savings_ratio": 0.2,
        "region": "RM",
        "origination_date": date(2022, 3, 4),
        "is_default": 0,
    },
    "card_transactions": {
        "client_id": 1,
        "amount": 20_000,
        "merchant_category": "retail",
        "hour_of_day": 12,
        "is_foreign": 0,
        "is_weekend": 0,
        "channel": "pos",
        "fraud": 0,
        "occurred_at": NOON,
        "booked_at": NOON,
    },
    "landed_lines": {
        "feed": "borrowers",
        "file_name": "borrowers/a.csv",
        "landed_at": NOON,
    },
    "report_requests": {"requested_at": NOON},
    "market_prices": {"symbol": "ipsa", "volume": 100, "fetched_at": NOON},
    "bank_series": {"economy": "home", "fetched_at": NOON},
    "indicator_payloads": {
        "economy": "home",
        "indicator_code": "tpm",
        "fetched_at": NOON,
    },
}


def make_records(table: str, rows: Iterable[Mapping]) -> list[dict]:
    """Fill partial rows with the input table's defaults. A leading ID column auto-increments from 1 unless given."""
    first_column = next(iter(INPUT_TABLES[table]))
    defaults = DEFAULT_VALUES.get(table, {})
    return [
        {first_column: i if first_column.endswith("_id") else None, **defaults, **row}
        for i, row in enumerate(rows, 1)
    ]


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        make_records(table, rows), arrow_schema(INPUT_TABLES[table])
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows))


class InputTables:
    """Builds a directory of input tables, using the small sample dataset for those a test does not supply."""

    def __init__(self, folder: Path, sample: Path):
        self.folder = folder
        self.sample = sample

    def sample_of(self, table: str) -> pa.Table:
        return pq.read_table(self.sample / f"{table}.parquet")

    def add(self, **table_data: Iterable[Mapping] | pa.Table) -> str:
        """Append one Parquet file to each named table and return the data directory."""
        for table, rows in table_data.items():
            table_dir = self.folder / f"{table}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
            pq.write_table(
                rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows),
                part_file,
            )
        return str(self.folder)

    def complete(
        self, without: Sequence[str] = (), **table_data: Iterable[Mapping] | pa.Table
    ) -> str:
        """Write the given tables plus sample data for all others not in ``without``, and return the data directory."""
        remaining_tables = [
            table for table in INPUT_TABLES if table not in (*table_data, *without)
        ]
        return self.add(
            **table_data, **{table: self.sample_of(table) for table in remaining_tables}
        )

    def emptied(self) -> str:
        """Write empty operational tables with the sample scenarios, baseline and models. Return the data directory."""
        return self.complete(**dict.fromkeys(DEFAULT_VALUES, ()))


def collect_rows(rows: DataFrame, *order_by: str) -> list[dict]:
    """Collect the rows as dicts, sorted by the ``order_by`` columns if given."""
    table = rows.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def collect_column(rows: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [
        row[column]
        for row in collect_rows(
            rows.select(*{column, *order_by}), *(order_by or [column])
        )
    ]


def collect_single_row(rows: DataFrame) -> dict:
    """Return the only row as a dict, failing unless there is exactly one."""
    (row,) = collect_rows(rows)
    return row


def count_model_saves(folder: SharedPath) -> list[int]:
    """Count the saved versions of the credit model, the explainer and the fraud detector."""
    return [
        len(get_model_store(folder).versions(name).folder.children())
        for name in ("credit", "explainer", "fraud")
    ]


def count_rows_written(folder: str, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows in the Parquet files it creates under ``folder``."""
    existing_files = set(Path(folder).rglob("*.parquet"))
    action()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(Path(folder).rglob("*.parquet")) - existing_files
    )


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    rows: DataFrame | pa.Table,
    data_dir: str,
    name: str,
    text_columns: Sequence[str] = (),
) -> None:
    """Assert that a result matches the named SQL statement. Free-form ``text_columns`` need only be non-null."""
    actual = rows.toArrow() if isinstance(rows, DataFrame) else rows
    assert all(actual[column].null_count == 0 for column in text_columns)
    assert_same_rows(
        actual.drop_columns(list(text_columns)), query(data_dir, load_statement(name))
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"\n{actual_row}\n{expected_row}"


def reference_roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = np.sort(scores[labels == 0])
    doubled_ranks = sum(
        negatives.searchsorted(scores[labels == 1], side) for side in ("left", "right")
    )
    return doubled_ranks.mean() / 2 / len(negatives)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the shared SparkSession's configuration, restoring it on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
