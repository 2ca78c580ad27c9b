"""Refresh market monitoring from delivered price files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskweave.cluster import run_concurrently
from riskweave.defaults import AS_OF
from riskweave.functions.formulas import records_to_dataframe, with_constants
from riskweave.operators import market
from riskweave.operators.joins import anti_join
from riskweave.plans.ingestion import ingest_price_files, refresh_price_store
from riskweave.sources.formats import JSON
from riskweave.sources.paths import SharedPath, resolve_output_folder
from riskweave.sources.tables import KeyedTable, Table

# Date by which all deliveries after the default as-of date have arrived.
UPDATE_AS_OF = date(2025, 7, 24)

PRICE_HISTORY_COLUMNS = {
    "symbol": "string",
    "price_date": "date",
    "close_price": "double",
    "origin": "string",
}
SYMBOL_METRICS_COLUMNS = {
    "symbol": "string",
    "last_date": "date",
    **dict.fromkeys(
        ("last_price", "period_return", "volatility", "drawdown"), "double"
    ),
    **dict.fromkeys(("trend", "alert", "previous_alert"), "string"),
    "alert_changed": "boolean",
}
MARKET_SUMMARY_COLUMNS = {
    "as_of": "date",
    "symbols": "int",
    "points": "int",
    "market_risk": "string",
    "summary": "string",
}


def market_update_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = UPDATE_AS_OF,
    previous_as_of: date = AS_OF,
    since: date | None = None,
) -> DataFrame:
    """Upsert delivered prices into the price history, recompute metrics at ``as_of`` and flag changed alerts.

    A valid delivered close overrides the downloaded one. Invalid lines and files are quarantined. Alerts are compared
    with those computed from downloads alone at ``previous_as_of``. The metrics and ``market_summary`` are saved.
    """
    folder = resolve_output_folder(spark, output_dir)
    downloaded_df, delivered_df = run_concurrently(
        spark,
        lambda: refresh_price_store(spark, data_dir, str(folder), since=since),
        lambda: ingest_price_files(spark, data_dir, str(folder), since),
    )
    # The history is derived from the current state of both tables, so it is independent of load order.
    history_table = price_history(folder)
    history_table.upsert(
        anti_join(
            market.coalesce_price_sources(downloaded_df, delivered_df),
            history_table.read(),
            list(PRICE_HISTORY_COLUMNS),
        )
    )

    current_df = market.summarize_symbols_with_date(
        market.filter_valid_downloads(
            market.filter_to_lookback(history_table.read(), as_of)
        )
    )
    previous_df = market.summarize_symbols(
        market.filter_to_lookback(downloaded_df, previous_as_of)
    )
    metrics_table = Table(folder / "market_figures", SYMBOL_METRICS_COLUMNS)
    metrics_table.replace(market.with_alert_changes(current_df, previous_df))

    risk = market.market_risk(metrics_table.read()).first().asDict()
    get_market_summary_table(folder).replace(
        records_to_dataframe(spark, [{"as_of": as_of, **risk}], MARKET_SUMMARY_COLUMNS)
    )
    return with_constants(metrics_table.read(), market_risk=risk["market_risk"])


def price_history(folder: SharedPath) -> KeyedTable:
    """Return the table of all downloaded and delivered closes, as merged by ``market.coalesce_price_sources``."""
    return KeyedTable(
        folder / "price_history",
        PRICE_HISTORY_COLUMNS,
        market.PRICE_KEY,
        ordered_by="price_date",
    )


def get_market_summary_table(folder: SharedPath) -> Table:
    """Return the table holding the market risk level and summary from the latest update."""
    return Table(folder / "market_summary", MARKET_SUMMARY_COLUMNS, JSON)
