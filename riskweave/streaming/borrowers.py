"""Streaming job that updates credit decisions as borrower files arrive."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.features import with_credit_features
from riskweave.plans.ingestion import LINE_ORIGIN_COLUMNS, load_delivery, quarantine
from riskweave.sources import deliveries
from riskweave.sources.paths import resolve_output_folder
from riskweave.sources.served_models import ServedModels
from riskweave.sources.tables import KeyedTable
from riskweave.streaming.runner import run_foreach_batch, read_stream

CURRENT_DECISION_COLUMNS = {
    "client_id": "bigint",
    **LINE_ORIGIN_COLUMNS,
    "pd": "double",
    "risk_level": "string",
    "decision": "string",
    "credit_score": "int",
}


def stream_borrower_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Validate and score incoming borrower records, and upsert the decision for each borrower's latest record.

    Invalid records are quarantined. A record only replaces a decision based on an older record, so
    arrival order does not matter and replaying a batch is idempotent.
    """
    folder = resolve_output_folder(spark, output_dir) / "borrower_decisions"
    model = ServedModels.at(spark, data_dir, models_dir).credit()
    decisions_table = KeyedTable(
        folder / "table",
        CURRENT_DECISION_COLUMNS,
        ["client_id"],
        deliveries.LINE_PRECEDENCE,
    )
    quarantine_table = quarantine(folder, "borrowers")

    def score_and_merge(valid_df: DataFrame) -> None:
        decisions_table.merge(model.score(with_credit_features(valid_df)))

    parsed_df = deliveries.parse_feed(
        read_stream(spark, data_dir, "landed_lines", files_per_batch), "borrowers"
    )
    run_foreach_batch(
        parsed_df,
        lambda batch_df: load_delivery(batch_df, score_and_merge, quarantine_table),
        folder / "checkpoint",
    )
    return decisions_table.read().drop("landed_at")
