"""Refresh a scoring run from delivered borrower and transaction files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskweave.cluster import run_concurrently
from riskweave.functions.formulas import project
from riskweave.operators.lookups import VERDICT
from riskweave.plans.ingestion import (
    merge_borrower_deliveries,
    merge_transaction_deliveries,
    initialize_ledger,
    transaction_ledger,
)
from riskweave.plans.run import RunSettings, ScoringRun


def delivery_rescoring_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Run scoring, merge the delivered borrower and transaction files, then rescore and compare the results.

    Invalid lines are quarantined. The second run uses the same models and conditions and overwrites the first run's
    outputs. Fraud scores are scaled across all transactions, so alerts may change even for unmodified borrowers.

    Both runs export every borrower and transaction, so their CSV files are ``compressed`` by default.
    Transactions are deduplicated once, when the ledger is initialized, and both runs then read from the ledger.
    """
    initial_run = ScoringRun(
        spark, data_dir, output_dir, RunSettings(**{"compressed": True, **settings})
    )
    folder = str(initial_run.folder)
    ledger = transaction_ledger(initial_run.folder)
    if not ledger.exists():
        initial_ledger_df = initialize_ledger(ledger, initial_run.deliveries)
        initial_run = ScoringRun(
            spark,
            data_dir,
            folder,
            initial_run.settings,
            initial_run.borrowers,
            initial_ledger_df,
            repeats=False,
        )
    initial_outputs, borrowers_df, transactions_df = run_concurrently(
        spark,
        initial_run.execute,
        lambda: merge_borrower_deliveries(spark, data_dir, folder),
        lambda: merge_transaction_deliveries(spark, data_dir, folder),
    )
    rescoring_settings = replace(initial_run.settings, retrain=False)
    rescoring_run = ScoringRun(
        spark,
        data_dir,
        folder,
        rescoring_settings,
        borrowers_df.drop("merge_action"),
        transactions_df,
        repeats=False,
    )
    rescoring_outputs = rescoring_run.execute()
    previous_df = project(
        initial_outputs.read("scored_borrowers"),
        "client_id",
        previous_pd="pd",
        previous_decision="decision",
        previous_flagged="flagged_transactions",
    )
    current_df = rescoring_outputs.read("scored_borrowers").selectExpr(
        "client_id", *VERDICT, "flagged_transactions"
    )
    merge_actions_df = borrowers_df.selectExpr("client_id", "merge_action")
    comparison_df = merge_actions_df.join(previous_df, "client_id", "left").join(
        current_df, "client_id"
    )
    return project(
        comparison_df,
        "*",
        decision_changed="coalesce(previous_decision != decision, false)",
    )
