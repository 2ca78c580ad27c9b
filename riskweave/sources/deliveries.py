"""Parse delivered CSV files from ``landed_lines``, which holds one row per raw line.

Every data line is returned with its typed fields, a ``fault`` and a ``reason``. Both are
null for valid lines. A malformed line or file therefore never fails the rest of the batch.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskweave.functions.csv_fields import split_fields, parse_field
from riskweave.functions.formulas import (
    with_columns,
    with_columns_no_pushdown,
    literal,
    format_literals,
    lookup,
    project,
    aggregate_by,
)
from riskweave.operators.joins import salted_join
from riskweave.schemas import (
    BORROWER_COLUMNS,
    DELIVERED_TRANSACTION_COLUMNS,
    LANDED_LINE_COLUMNS,
    Columns,
)

# Ordered columns of each fixed-schema feed. The first column is the record ID.
FEED_COLUMNS = {
    "borrowers": BORROWER_COLUMNS,
    "transactions": DELIVERED_TRANSACTION_COLUMNS,
}

# Deduplication order: for lines with the same key, the latest delivery takes precedence.
LINE_PRECEDENCE = ("landed_at", "line_id")

# Columns read from price files, their CSV header names, and the ticker-to-symbol aliases.
PRICE_COLUMNS = {"price_date": "date", "close_price": "double", "volume": "bigint"}
PRICE_HEADERS = {"price_date": "Date", "close_price": "Close", "volume": "Volume"}
TICKER_SYMBOLS = {
    "IPSA.SN": "ipsa",
    "GSPC": "sp500",
    "USDCLP_X": "usdclp",
    "HG_F": "copper",
}

QUARANTINE_COLUMNS = {**LANDED_LINE_COLUMNS, "fault": "string", "reason": "string"}

_CSV_EXTENSION_PATTERN = r"\.csv\z"


def parse_feed(lines_df: DataFrame, feed: str) -> DataFrame:
    """Parse the data lines of a fixed-schema feed against its declared columns. The record ID is required."""
    columns = FEED_COLUMNS[feed]
    data_lines_df = lines_df.filter(f"feed = {literal(feed)} AND line_no != 1")
    positions = {name: str(position) for position, name in enumerate(columns)}
    return _parse_fields(
        data_lines_df,
        columns,
        positions,
        width=str(len(columns)),
        required=list(columns)[:1],
    )


def parse_price_files(lines_df: DataFrame) -> DataFrame:
    """Parse each price file using its own header and derive ``symbol`` from the file name.

    If a required header column is missing or duplicated, every line in the file is invalid, including the header.
    """
    prices_df = lines_df.filter("feed = 'prices'")
    headers_df = project(
        prices_df.filter("line_no = 1"), "file_name", headings=split_fields("line_text")
    )
    occurs_once_exprs = (
        f"size(array_remove(headings, '{header}')) = size(headings) - 1"
        for header in PRICE_HEADERS.values()
    )
    position_exprs = {
        f"{name}_at": f"int(array_position(headings, '{header}')) - 1"
        for name, header in PRICE_HEADERS.items()
    }
    layouts_df = project(
        headers_df,
        "file_name",
        width=f"if({' AND '.join(occurs_once_exprs)}, size(headings), NULL)",
        **position_exprs,
    )
    joined_df = salted_join(
        prices_df, layouts_df, "file_name", "line_id", "left"
    ).filter("line_no != 1 OR width IS NULL")
    positions = dict(zip(PRICE_COLUMNS, position_exprs))
    parsed_df = _parse_fields(
        joined_df,
        PRICE_COLUMNS,
        positions,
        width="width",
        required=["price_date", "close_price"],
    )
    with_symbol_df = with_columns(
        parsed_df,
        symbol=f"regexp_replace(substring_index(file_name, '/', -1), {literal(_CSV_EXTENSION_PATTERN)}, '')",
    )
    return with_columns(
        with_symbol_df, symbol=f"coalesce({lookup('symbol', TICKER_SYMBOLS)}, symbol)"
    )


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed_df.filter("fault IS NULL")


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation, in the quarantine schema."""
    return parsed_df.filter("fault IS NOT NULL").selectExpr(*QUARANTINE_COLUMNS)


def audit_deliveries(lines_df: DataFrame) -> DataFrame:
    """Count lines by validation status for each borrower and transaction file, including header-only files."""
    headers_df = lines_df.filter(
        f"feed IN ({format_literals(FEED_COLUMNS)}) AND line_no = 1"
    )
    statuses_df = project(
        headers_df, "file_name", "feed", verdict="'header'", record_id="NULL"
    )
    for feed, (id_column, *_) in FEED_COLUMNS.items():
        status_exprs = {
            "verdict": "coalesce(fault, 'valid')",
            "record_id": f"if(fault IS NULL, {id_column}, NULL)",
        }
        statuses_df = statuses_df.union(
            project(parse_feed(lines_df, feed), "file_name", "feed", **status_exprs)
        )
    return aggregate_by(
        statuses_df,
        "file_name",
        "feed",
        data_lines="count_if(verdict != 'header')",
        valid_lines="count_if(verdict = 'valid')",
        bad_shape="count_if(verdict = 'bad_shape')",
        bad_value="count_if(verdict = 'bad_value')",
        distinct_ids="count(DISTINCT record_id)",
    )


def _parse_fields(
    lines_df: DataFrame,
    columns: Columns,
    positions: Mapping[str, str],
    width: str,
    required: Sequence[str],
) -> DataFrame:
    """Parse and validate ``columns`` from the fields at ``positions``. Each line must have ``width`` fields."""
    field_exprs = {
        f"{name}_text": f"get(fields, {positions[name]})" for name in columns
    }
    raw_fields_df = with_columns(
        with_columns(lines_df, fields=split_fields("line_text")),
        found="size(fields)",
        **field_exprs,
    )
    typed_df = with_columns(
        raw_fields_df,
        **{
            name: parse_field(f"{name}_text", data_type)
            for name, data_type in columns.items()
        },
    )
    error_clauses = [
        f"WHEN {width} IS NULL THEN 'the header does not name each needed column once'",
        "WHEN coalesce(found, -1) < 0 THEN 'quotes are not balanced'",
        f"WHEN found != {width} THEN concat('expected ', {width}, ' fields but found ', found)",
        *(f"WHEN {name}_text = '' THEN '{name} is missing'" for name in required),
        *(
            f"WHEN {name} IS NULL AND {name}_text != '' THEN '{name} is not a valid {data_type}'"
            for name, data_type in columns.items()
            if data_type != "string"
        ),
    ]
    validated_df = with_columns_no_pushdown(
        typed_df, reason=f"CASE {' '.join(error_clauses)} END"
    )
    fault_expr = f"CASE WHEN reason IS NULL THEN NULL WHEN found = {width} THEN 'bad_value' ELSE 'bad_shape' END"
    return project(
        validated_df, *LANDED_LINE_COLUMNS, *columns, fault=fault_expr, reason="reason"
    )
