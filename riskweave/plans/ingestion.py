"""Ingest delivered files and feeds into typed tables. Every load is idempotent and safe to rerun after an interruption.

Loads into keyed tables are incremental: they parse and merge only the files or download dates missing from the table's
load log, and write only new rows and affected ranges. If ``since`` is given, only data landed or fetched on or after
that date is considered.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskweave.cluster import materialize, run_concurrently
from riskweave.defaults import AS_OF
from riskweave.functions.formulas import with_columns, literal, aggregate_by
from riskweave.operators import macro, market
from riskweave.operators.features import with_finite_ratios
from riskweave.operators.merging import (
    mark_initial_load,
    get_latest_per_key,
    build_upserts,
)
from riskweave.plans.macro import (
    read_bank_observations,
    read_parsed_payloads,
    read_public_observations,
)
from riskweave.schemas import (
    BORROWER_COLUMNS,
    CARD_TRANSACTION_COLUMNS,
    DELIVERED_TRANSACTION_COLUMNS,
    INDICATOR_PAYLOAD_COLUMNS,
    MARKET_PRICE_COLUMNS,
)
from riskweave.sources import deliveries, macro_feeds
from riskweave.sources.formats import CSV
from riskweave.sources.inputs import has_table, read_table
from riskweave.sources.landing import FEEDS, read_delivered_files
from riskweave.sources.load_log import BatchSpec, load_incremental
from riskweave.sources.paths import SharedPath, resolve_output_folder
from riskweave.sources.tables import KeyedTable, Table

OBSERVATION_COLUMNS = {
    "economy": "string",
    "series": "string",
    "obs_date": "date",
    "obs_value": "double",
}
LINE_ORIGIN_COLUMNS = {"line_id": "bigint", "landed_at": "timestamp_ntz"}
MERGE_ACTION_COLUMNS = {"merge_action": "string"}

# Downloads fetched before this cutoff form the price store's initial load; later ones are upserted.
PRICE_STORE_START = datetime(2025, 6, 1)
DOWNLOAD_PRECEDENCE = (*market.CLOSE_PRECEDENCE, "volume")

# Landed lines are immutable, so already loaded files can be identified without reading the line text.
BATCH_BY_FILE = BatchSpec(
    "file_name", identity=tuple(LINE_ORIGIN_COLUMNS), arrival="line_id"
)
BATCH_BY_DOWNLOAD_DAY = BatchSpec(
    "string(date(fetched_at))",
    identity=tuple(MARKET_PRICE_COLUMNS),
    arrival="fetched_at",
)


def land_files(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Append the lines of newly delivered CSV files to ``landed_lines`` and return the line count per file.

    Files are read from ``files_dir``, which defaults to the ``deliveries`` subfolder of ``data_dir``.
    """
    folder = SharedPath(spark, data_dir)
    existing_lines = (
        _read_lines(spark, data_dir)
        if has_table(spark, data_dir, "landed_lines")
        else None
    )
    lines = read_delivered_files(
        spark, files_dir or str(folder / "deliveries"), existing_lines
    )
    lines.write.mode("append").parquet(str(folder / "landed_lines.parquet"))
    return aggregate_by(lines, "feed", "file_name", "landed_at", lines="count(*)")


def ingest_borrower_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Load all valid lines from the delivered borrower files and quarantine invalid lines."""
    folder = resolve_output_folder(spark, output_dir)
    table = delivered_borrowers(folder)
    _load_new_files(
        _read_lines(spark, data_dir, since), "borrowers", folder, table, table.add
    )
    return table.read()


def ingest_transaction_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Load the latest valid version of each delivered transaction and quarantine invalid lines."""
    folder = resolve_output_folder(spark, output_dir)
    table = delivered_transactions(folder)
    _load_new_files(
        _read_lines(spark, data_dir, since), "transactions", folder, table, table.merge
    )
    return table.read().drop("landed_at")


def ingest_price_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Load the latest valid closing price per symbol and date from the delivered files, regardless of layout."""
    folder = resolve_output_folder(spark, output_dir)
    table = delivered_prices(folder)
    _load_new_files(
        _read_lines(spark, data_dir, since), "prices", folder, table, table.merge
    )
    return table.read().drop(*LINE_ORIGIN_COLUMNS)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid lines, malformed lines and lines with invalid values in each borrower and transaction file."""
    return deliveries.audit_deliveries(_read_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that a load would quarantine, with the rejection reason so the sender can correct it."""
    lines = _read_lines(spark, data_dir)
    return reduce(
        DataFrame.union,
        (deliveries.get_invalid_lines(_parse_lines(lines, feed)) for feed in FEEDS),
    )


def merge_borrower_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Upsert valid delivered records into the loan book, which is initialized from the borrowers table.

    Invalid lines are quarantined.
    """
    folder = resolve_output_folder(spark, output_dir)
    book = loan_book(folder)

    def merge_batch(valid_lines: DataFrame) -> None:
        if not book.exists():
            borrowers = with_finite_ratios(read_table(spark, data_dir, "borrowers"))
            book.replace(
                mark_initial_load(
                    with_columns(borrowers, line_id="NULL", landed_at="NULL")
                )
            )
        _upsert_with_action(
            book,
            valid_lines.selectExpr(*BORROWER_COLUMNS, *LINE_ORIGIN_COLUMNS),
            deliveries.LINE_PRECEDENCE,
        )

    _load_new_files(
        _read_lines(spark, data_dir, since), "borrowers", folder, book, merge_batch
    )
    return book.read().drop(*LINE_ORIGIN_COLUMNS)


def merge_transaction_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Upsert valid delivered transactions into the ledger, which is initialized from deduplicated card transactions.

    Delivered transactions have no timestamps. Invalid lines are quarantined.
    """
    folder = resolve_output_folder(spark, output_dir)
    ledger = transaction_ledger(folder)

    def merge_batch(valid_lines: DataFrame) -> None:
        if not ledger.exists():
            initialize_ledger(ledger, read_table(spark, data_dir, "card_transactions"))
        ledger.merge(_add_missing_columns(valid_lines, ledger))

    _load_new_files(
        _read_lines(spark, data_dir, since), "transactions", folder, ledger, merge_batch
    )
    return ledger.read().drop(*LINE_ORIGIN_COLUMNS)


def initialize_ledger(ledger: KeyedTable, card_transactions: DataFrame) -> DataFrame:
    """Initialize the ledger with deduplicated card transactions and return a snapshot unaffected by later merges."""
    ledger.fill_from(_add_missing_columns(card_transactions, ledger))
    return ledger.read().drop(*LINE_ORIGIN_COLUMNS)


def refresh_price_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_start: datetime = PRICE_STORE_START,
    since: date | None = None,
) -> DataFrame:
    """Upsert new, late and revised downloads into the price history. Invalid downloads never overwrite stored rows.

    The initial load ignores ``since`` and reads all downloads.
    """
    store = price_store(resolve_output_folder(spark, output_dir))
    downloads = market.filter_valid_downloads(
        read_table(spark, data_dir, "market_prices")
    )

    def merge_batch(new_downloads: DataFrame) -> None:
        if not store.exists():
            before_cutoff = f"fetched_at < TIMESTAMP_NTZ'{store_start.isoformat()}'"
            store.replace(
                mark_initial_load(
                    get_latest_per_key(
                        new_downloads.filter(before_cutoff),
                        store.key,
                        DOWNLOAD_PRECEDENCE,
                    )
                )
            )
            new_downloads = new_downloads.filter(f"NOT {before_cutoff}")
        _upsert_with_action(store, new_downloads, DOWNLOAD_PRECEDENCE)

    load_incremental(
        store,
        _filter_since(downloads, "fetched_at", since if store.exists() else None),
        BATCH_BY_DOWNLOAD_DAY,
        merge_batch,
    )
    return store.read()


def ingest_bank_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Unpivot the wide central bank table and write it as cleaned time series in long format."""
    table = Table(
        resolve_output_folder(spark, output_dir) / "bank_observations",
        OBSERVATION_COLUMNS,
    )
    table.replace(read_bank_observations(spark, data_dir, as_of))
    return table.read()


def ingest_indicator_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Load the public API's JSON payloads as time series in long format, and record those that fail to parse."""
    folder = resolve_output_folder(spark, output_dir)
    table = Table(folder / "public_observations", OBSERVATION_COLUMNS)
    run_concurrently(
        spark,
        lambda: table.replace(read_public_observations(spark, data_dir, as_of)),
        lambda: unreadable_payloads(folder).replace(
            macro_feeds.get_unparseable_payloads(read_parsed_payloads(spark, data_dir))
        ),
    )
    return table.read()


def align_indicator_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Pivot the daily and monthly public indicators by date, write them as CSV, and read the result back."""
    series = list(macro_feeds.INDICATOR_SERIES.values())
    columns = {
        "economy": "string",
        "obs_date": "date",
        **dict.fromkeys(series, "double"),
    }
    table = Table(
        resolve_output_folder(spark, output_dir) / "aligned_indicators", columns, CSV
    )
    table.replace(
        macro.pivot_series_by_date(
            read_public_observations(spark, data_dir, as_of), series
        )
    )
    # The CSV reader turns empty strings into nulls. Restore them, since economy is never null.
    return with_columns(table.read(), economy="coalesce(economy, '')")


def delivered_borrowers(folder: SharedPath) -> KeyedTable:
    """Return the table of all valid borrower lines, in arrival order."""
    return KeyedTable(
        folder / "delivered_borrowers",
        {"line_id": "bigint", **BORROWER_COLUMNS},
        ["line_id"],
    )


def delivered_transactions(folder: SharedPath) -> KeyedTable:
    """Return the table holding the latest valid record for each delivered transaction."""
    columns = {**DELIVERED_TRANSACTION_COLUMNS, **LINE_ORIGIN_COLUMNS}
    return KeyedTable(
        folder / "delivered_transactions",
        columns,
        ["transaction_id"],
        deliveries.LINE_PRECEDENCE,
    )


def delivered_prices(folder: SharedPath) -> KeyedTable:
    """Return the table of the latest valid delivered closing price per symbol and date, range-partitioned by date."""
    columns = {"symbol": "string", **deliveries.PRICE_COLUMNS, **LINE_ORIGIN_COLUMNS}
    return KeyedTable(
        folder / "delivered_prices",
        columns,
        market.PRICE_KEY,
        deliveries.LINE_PRECEDENCE,
        "price_date",
    )


def loan_book(folder: SharedPath) -> KeyedTable:
    """Return the borrower table that delivered records are merged into."""
    return KeyedTable(
        folder / "loan_book",
        {**BORROWER_COLUMNS, **MERGE_ACTION_COLUMNS, **LINE_ORIGIN_COLUMNS},
        ["client_id"],
    )


def transaction_ledger(folder: SharedPath) -> KeyedTable:
    """Return the card transaction table that delivered records are merged into."""
    columns = {**CARD_TRANSACTION_COLUMNS, **LINE_ORIGIN_COLUMNS}
    return KeyedTable(
        folder / "ledger", columns, ["transaction_id"], deliveries.LINE_PRECEDENCE
    )


def price_store(folder: SharedPath) -> KeyedTable:
    """Return the table of the latest valid download per symbol and date, range-partitioned by date."""
    columns = {**MARKET_PRICE_COLUMNS, **MERGE_ACTION_COLUMNS}
    return KeyedTable(
        folder / "price_store", columns, market.PRICE_KEY, ordered_by="price_date"
    )


def quarantine(folder: SharedPath, feed: str) -> KeyedTable:
    """Return the table of a feed's invalid lines in arrival order, with file, line number, text and reason."""
    return KeyedTable(
        folder / "quarantine" / feed, deliveries.QUARANTINE_COLUMNS, ["line_id"]
    )


def unreadable_payloads(folder: SharedPath) -> Table:
    """Return the table of public API payloads that failed to parse, with the failure reason."""
    return Table(
        folder / "unreadable_payloads",
        {**INDICATOR_PAYLOAD_COLUMNS, "reason": "string"},
    )


def load_delivery(
    parsed_lines: DataFrame,
    store: Callable[[DataFrame], None],
    quarantine_table: KeyedTable,
) -> None:
    """Pass valid lines to ``store`` and concurrently write invalid lines to ``quarantine_table``.

    Each branch parses the lines separately, which is cheaper than caching the parsed lines.
    """
    valid_lines = deliveries.get_valid_lines(parsed_lines)
    invalid_lines = deliveries.get_invalid_lines(parsed_lines)
    run_concurrently(
        parsed_lines.sparkSession,
        lambda: store(valid_lines),
        lambda: quarantine_table.add(invalid_lines),
    )


def _load_new_files(
    lines: DataFrame,
    feed: str,
    folder: SharedPath,
    table: KeyedTable,
    store: Callable[[DataFrame], None],
) -> None:
    """Parse the feed's files that are not yet loaded into ``table`` and pass their valid lines to ``store``."""

    def load_batch(new_lines: DataFrame) -> None:
        load_delivery(_parse_lines(new_lines, feed), store, quarantine(folder, feed))

    load_incremental(
        table, lines.filter(f"feed = {literal(feed)}"), BATCH_BY_FILE, load_batch
    )


def _add_missing_columns(rows: DataFrame, table: KeyedTable) -> DataFrame:
    missing_columns = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in table.columns.items()
        if name not in rows.columns
    }
    return with_columns(rows, **missing_columns)


def _parse_lines(lines: DataFrame, feed: str) -> DataFrame:
    return (
        deliveries.parse_price_files(lines)
        if feed == "prices"
        else deliveries.parse_feed(lines, feed)
    )


def _upsert_with_action(
    table: KeyedTable, rows: DataFrame, precedence: Sequence[str]
) -> None:
    """Upsert new or higher-precedence rows with their ``merge_action``, reading only the affected ranges."""
    incoming = materialize(get_latest_per_key(rows, table.key, precedence))
    table.upsert(
        build_upserts(incoming, table.read_near(incoming), table.key, precedence)
    )


def _read_lines(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Read ``landed_lines``, optionally keeping only lines landed on or after ``since``.

    All lines of a file share one ``landed_at``, so the filter never separates a line from its header.
    """
    return _filter_since(
        read_table(spark, data_dir, "landed_lines"), "landed_at", since
    )


def _filter_since(rows: DataFrame, moment: str, since: date | None) -> DataFrame:
    return (
        rows.filter(f"{moment} >= TIMESTAMP_NTZ'{since.isoformat()}'")
        if since
        else rows
    )
