"""Score card transactions with the served fraud detector and compute monitoring metrics.

Anomaly scores are scaled over the whole table, so each job first scans it for the minimum and maximum scores.
Scanning twice is cheaper than persisting an intermediate score for every transaction.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskweave.cluster import materialize, run_concurrently
from riskweave.functions.formulas import project, aggregate_by, with_constants
from riskweave.models.isolation import FraudDetector
from riskweave.operators import fraud, fraud_monitoring
from riskweave.operators.joins import prefilter_by_keys
from riskweave.plans.credit import load_scored_book
from riskweave.schemas import CARD_TRANSACTION_COLUMNS
from riskweave.sources.inputs import read_table
from riskweave.sources.paths import resolve_output_folder
from riskweave.sources.served_models import ServedModels
from riskweave.sources.tables import Table

SCORED_TRANSACTION_COLUMNS = {**CARD_TRANSACTION_COLUMNS, **fraud.RESULT_COLUMNS}


def read_distinct_transactions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated transactions, selecting only the ID and ``columns`` to reduce shuffle size."""
    return fraud.deduplicate_transactions(_read_deliveries(spark, data_dir, *columns))


def load_scored_transactions(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None,
    *passthrough_columns: str,
    requests: DataFrame | None = None
) -> DataFrame:
    """Deduplicate and score transactions, keeping ``passthrough_columns``. Scores are scaled over the whole table.

    If ``requests`` is given, accounts that are not in it may be filtered out.
    """
    detector, transactions, score_range = _prepare_scoring_inputs(
        spark, data_dir, models_dir, passthrough_columns, requests
    )
    return detector.score_once(transactions, score_range, passthrough_columns)


def load_flagged_accounts(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Count flagged transactions for each account that has any. ``requests`` may prefilter the accounts."""
    detector, transactions, score_range = _prepare_scoring_inputs(
        spark, data_dir, models_dir, ["client_id"], requests
    )
    return fraud_monitoring.flagged_accounts(detector.score(transactions, score_range))


def load_flagged_accounts_and_rate(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> tuple[DataFrame, float]:
    """Return the result of ``load_flagged_accounts`` and the portfolio's unrounded share of flagged transactions."""

    def load_accounts_and_flagged_count() -> tuple[DataFrame, int]:
        accounts = materialize(load_flagged_accounts(spark, data_dir, models_dir))
        return (
            accounts,
            aggregate_by(accounts, flagged="coalesce(sum(flagged_transactions), 0)")
            .first()
            .flagged,
        )

    (accounts, flagged_count), total_count = run_concurrently(
        spark,
        load_accounts_and_flagged_count,
        lambda: fraud.count_distinct_transactions(_read_deliveries(spark, data_dir)),
    )
    return accounts, flagged_count / max(total_count, 1)


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight anomaly features for each transaction."""
    transactions = read_distinct_transactions(spark, data_dir, *fraud.SCORE_INPUTS)
    return project(transactions, "transaction_id", **fraud.ANOMALY_FEATURES)


def fraud_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business rules each transaction triggers and the sum of their weights."""
    rule_results = fraud.with_rules(
        read_distinct_transactions(spark, data_dir, *fraud.RULE_INPUTS)
    )
    return rule_results.selectExpr("transaction_id", *fraud.RULES, "rule_score")


def isolation_scores(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return each transaction's isolation forest anomaly score, both raw and scaled over all transactions."""
    scored = load_scored_transactions(spark, data_dir, models_dir)
    return scored.selectExpr(
        "transaction_id", "mean_path", "raw_score", "anomaly_score"
    )


def score_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score, flag and categorize every transaction, write it with all its columns, and return the fraud results."""
    table = Table(
        resolve_output_folder(spark, output_dir) / "scored_transactions",
        SCORED_TRANSACTION_COLUMNS,
    )
    table.replace(
        load_scored_transactions(spark, data_dir, models_dir, *CARD_TRANSACTION_COLUMNS)
    )
    return table.read().selectExpr(
        "transaction_id", "client_id", "amount", *fraud.RESULT_COLUMNS
    )


def fraud_kpis(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute the fraud KPIs over all transactions."""
    return fraud_monitoring.compute_kpis(
        fraud_monitoring.sums_by(
            load_scored_transactions(spark, data_dir, models_dir, "amount")
        )
    )


def fraud_by_merchant(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Rank merchant categories by their rate of flagged transactions."""
    scored = load_scored_transactions(spark, data_dir, models_dir, "merchant_category")
    return fraud_monitoring.rank_merchant_categories(
        fraud_monitoring.counts_by(scored, "merchant_category")
    )


def fraud_by_hour(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute the rate of flagged transactions for each hour of the day."""
    scored = load_scored_transactions(spark, data_dir, models_dir, "hour_of_day")
    return fraud_monitoring.hourly_flag_rates(
        fraud_monitoring.counts_by(scored, "hour_of_day")
    )


def fraud_label_backtest(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Backtest the detector's flags and scores against confirmed fraud labels for each channel."""
    scored = load_scored_transactions(spark, data_dir, models_dir, "channel", "fraud")
    return fraud_monitoring.backtest_against_labels(scored, "channel")


def borrower_fraud_alerts(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return each borrower's total and flagged transaction counts with the portfolio-wide fraud rate."""
    output_columns = ("client_id", "total_transactions", "flagged_transactions")
    accounts = materialize(_load_account_alerts(spark, data_dir, models_dir))
    portfolio_stats = aggregate_by(
        accounts,
        rate="coalesce(sum(flagged_transactions) / sum(total_transactions), 0D)",
    ).first()
    borrower_alerts = fraud_monitoring.with_account_alerts(
        read_table(spark, data_dir, "borrowers", ["client_id"]), accounts
    )
    return with_constants(
        borrower_alerts.selectExpr(*output_columns),
        portfolio_fraud_rate=portfolio_stats.rate,
    )


def decisions_with_fraud_alerts(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Aggregate borrowers, loan amounts and flagged transactions by credit decision and most severe fraud category."""
    book, accounts = run_concurrently(
        spark,
        lambda: load_scored_book(spark, data_dir, models_dir),
        lambda: _load_account_alerts(spark, data_dir, models_dir),
    )
    return aggregate_by(
        fraud_monitoring.with_account_alerts(book, accounts),
        "decision",
        "worst_category",
        total_clients="count(*)",
        loan_total="coalesce(sum(loan_amount), 0)",
        flagged_transactions="sum(flagged_transactions)",
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per merchant category, for comparison with the rules' amount thresholds."""
    return fraud_monitoring.amount_quantiles(
        read_distinct_transactions(spark, data_dir, "merchant_category", "amount")
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active and rule-triggering accounts, per day and over the trailing 30 days."""
    transactions = _read_deliveries(
        spark, data_dir, "client_id", "occurred_at", *fraud.RULE_INPUTS
    )
    return fraud_monitoring.active_accounts(transactions)


def _read_deliveries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(
        spark, data_dir, "card_transactions", ["transaction_id", *columns]
    )


def _prepare_scoring_inputs(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None,
    passthrough_columns: Sequence[str],
    requests: DataFrame | None,
) -> tuple[FraudDetector, DataFrame, fraud.ScoreRange]:
    detector = ServedModels.at(spark, data_dir, models_dir).detector()
    transactions = _read_deliveries(
        spark, data_dir, *fraud.SCORE_INPUTS, *passthrough_columns
    )
    transactions_to_score = (
        transactions
        if requests is None
        else prefilter_by_keys(transactions, requests, "client_id")
    )
    return detector, transactions_to_score, detector.score_range(transactions)


def _load_account_alerts(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> DataFrame:
    return fraud_monitoring.account_alerts(
        load_scored_transactions(spark, data_dir, models_dir, "client_id")
    )
