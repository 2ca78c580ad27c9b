"""Streaming jobs for card transactions. Each transaction is counted exactly once, even if late or redelivered.

The ledger gives no upper bound on lateness, so no watermark is used: it would drop late records. As a result,
deduplication state grows by one ID per transaction, so size ``state_partitions`` for all future IDs.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskweave.cluster import materialize
from riskweave.functions.formulas import (
    with_columns,
    literal,
    aggregate_by,
    with_constants,
)
from riskweave.operators import fraud
from riskweave.operators.fraud import ScoreRange
from riskweave.operators.joins import semi_join
from riskweave.sources.formats import PARQUET
from riskweave.sources.inputs import read_table
from riskweave.sources.paths import resolve_output_folder
from riskweave.sources.served_models import ServedModels
from riskweave.sources.tables import KeyedTable
from riskweave.streaming.runner import run_available_now, run_foreach_batch, read_stream

# A stream has no complete dataset to normalize over, so use the supplied forest's typical raw score range.
STREAM_SCORE_RANGE = ScoreRange(lowest=-0.76, highest=-0.39)

VERDICT_COLUMNS = {
    "transaction_id": "bigint",
    "client_id": "bigint",
    **fraud.RESULT_COLUMNS,
}
HOURLY_ALERT_COLUMNS = {
    "hour_start": "timestamp_ntz",
    "channel": "string",
    "total_transactions": "bigint",
    "alerts": "bigint",
    "alert_amount": "bigint",
}
ACCOUNT_ALERT_COLUMNS = {
    "client_id": "bigint",
    "is_borrower": "boolean",
    "total_transactions": "bigint",
    "alerts": "bigint",
    "highest_rule_score": "double",
    "last_alert_at": "timestamp_ntz",
}


def stream_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    scale: ScoreRange | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score incoming transactions, append them to a table, and return all transactions scored so far.

    ``scale`` defaults to the training score range for a saved detector, or STREAM_SCORE_RANGE for a supplied one.
    """
    models = ServedModels.at(spark, data_dir, models_dir)
    training_range = models.facts("fraud").get("score_range")
    scale = scale or (
        ScoreRange(**training_range) if training_range else STREAM_SCORE_RANGE
    )
    job_dir = resolve_output_folder(spark, output_dir) / "fraud_scoring"
    stream = read_stream(spark, data_dir, "card_transactions", files_per_batch)
    deduplicated_df = _deduplicate_stream(stream, ["client_id", *fraud.SCORE_INPUTS])
    scored_df = (
        models.detector().score(deduplicated_df, scale).selectExpr(*VERDICT_COLUMNS)
    )
    writer = scored_df.writeStream.format("parquet").option(
        "path", str(job_dir / "table")
    )
    run_available_now(spark, writer, job_dir / "checkpoint", state_partitions)
    return PARQUET.read(spark, VERDICT_COLUMNS, job_dir / "table")


def stream_hourly_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert rule alert totals by hour and channel. A late transaction updates its event-time hour."""
    job_dir = resolve_output_folder(spark, output_dir) / "hourly_rule_alerts"
    stream = read_stream(spark, data_dir, "card_transactions", files_per_batch).filter(
        "occurred_at IS NOT NULL"
    )
    deduplicated_df = _deduplicate_stream(
        fraud.with_rules(stream), ["occurred_at", "channel", "amount", "rule_score"]
    )
    # Avoid date_trunc: it uses the session time zone and would shift hours that fall in a daylight saving gap.
    hourly_df = aggregate_by(
        with_columns(
            deduplicated_df, day="date(occurred_at)", hour="hour(occurred_at)"
        ),
        "day",
        "hour",
        "channel",
        total_transactions="count(*)",
        alerts="count_if(rule_score > 0)",
        alert_amount="coalesce(sum(if(rule_score > 0, amount, NULL)), 0)",
    )
    table = KeyedTable(
        job_dir / "table", HOURLY_ALERT_COLUMNS, ["hour_start", "channel"]
    )
    hour_start = "timestampadd(HOUR, hour, CAST(day AS timestamp_ntz))"
    run_foreach_batch(
        with_columns(hourly_df, hour_start=hour_start),
        table.upsert,
        job_dir / "checkpoint",
        state_partitions,
    )
    return table.read()


def stream_borrower_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert running rule alert totals for each account and flag accounts that have a loan."""
    job_dir = resolve_output_folder(spark, output_dir) / "borrower_rule_alerts"
    stream = read_stream(spark, data_dir, "card_transactions", files_per_batch).filter(
        "client_id IS NOT NULL"
    )
    account_totals_df = aggregate_by(
        _deduplicate_stream(
            fraud.with_rules(stream), ["client_id", "occurred_at", "rule_score"]
        ),
        "client_id",
        total_transactions="count(*)",
        alerts="count_if(rule_score > 0)",
        highest_rule_score="max(rule_score)",
        last_alert_at="max(if(rule_score > 0, occurred_at, NULL))",
    )
    borrowers_df = with_constants(
        read_table(spark, data_dir, "borrowers", ["client_id"]), has_loan=True
    )
    table = KeyedTable(job_dir / "table", ACCOUNT_ALERT_COLUMNS, ["client_id"])

    def upsert_batch(batch_df: DataFrame) -> None:
        """Upsert changed accounts, pushing their ID range down to the borrowers scan and joining only matching rows."""
        updates_df = materialize(batch_df)
        id_range = aggregate_by(
            updates_df, lowest="min(client_id)", highest="max(client_id)"
        ).first()
        in_range_df = borrowers_df.filter(
            f"client_id BETWEEN {literal(id_range.lowest)} AND {literal(id_range.highest)}"
        )
        matched_df = semi_join(in_range_df, updates_df, ["client_id"])
        table.upsert(
            with_columns(
                updates_df.join(matched_df, "client_id", "left"),
                is_borrower="has_loan IS NOT NULL",
            )
        )

    run_foreach_batch(
        account_totals_df, upsert_batch, job_dir / "checkpoint", state_partitions
    )
    return table.read()


def _deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate the stream by transaction ID, keeping only the ID and ``columns``.

    Stateful deduplication has no map-side step, so a heavily duplicated ID would overload one task.
    To limit this skew, duplicates within each Arrow batch are dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["transaction_id"].to_numpy(), return_index=True)[1]
            )

    projected_df = stream.selectExpr("transaction_id", *columns)
    return projected_df.mapInArrow(
        deduplicate_batches, projected_df.schema
    ).dropDuplicates(["transaction_id"])
