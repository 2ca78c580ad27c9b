"""Streaming job that updates the market monitor as prices arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskweave.cluster import materialize
from riskweave.defaults import AS_OF
from riskweave.operators import market
from riskweave.schemas import MARKET_PRICE_COLUMNS
from riskweave.sources.paths import resolve_output_folder
from riskweave.sources.tables import KeyedTable
from riskweave.streaming.runner import run_foreach_batch, read_stream

CLOSE_PRICE_COLUMNS = {
    name: MARKET_PRICE_COLUMNS[name]
    for name in (*market.PRICE_KEY, *market.CLOSE_PRECEDENCE)
}
METRICS_COLUMNS = {
    "symbol": "string",
    "last_price": "double",
    "period_return": "double",
    "volatility": "double",
    "drawdown": "double",
    "trend": "string",
    "alert": "string",
}


def stream_market_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Update each symbol's return, volatility, drawdown, trend and alert as prices arrive.

    A revised close can lower an earlier peak, so the metrics cannot be kept as running aggregates. Closes in the
    lookback window are stored clustered by symbol, and metrics are recomputed for the symbols in each micro-batch.
    """
    folder = (
        resolve_output_folder(spark, output_dir) / "market_monitor" / as_of.isoformat()
    )
    closes_table = KeyedTable(
        folder / "closes",
        CLOSE_PRICE_COLUMNS,
        market.PRICE_KEY,
        market.CLOSE_PRECEDENCE,
    )
    metrics_table = KeyedTable(folder / "table", METRICS_COLUMNS, ["symbol"])

    def update_metrics(batch_df: DataFrame) -> None:
        closes_table.merge(batch_df)
        symbols_df = materialize(batch_df.selectExpr("symbol").distinct())
        metrics_table.upsert(
            market.summarize_symbols(
                closes_table.read_near(symbols_df).join(
                    symbols_df, "symbol", "left_semi"
                )
            )
        )

    prices_df = read_stream(spark, data_dir, "market_prices", files_per_batch)
    run_foreach_batch(
        market.filter_valid_downloads(market.filter_to_lookback(prices_df, as_of)),
        update_metrics,
        folder / "checkpoint",
    )
    return metrics_table.read()
