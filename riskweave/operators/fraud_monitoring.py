"""Card transaction metrics: fraud rates, alerts per account, and approximate amount percentiles and account activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.formulas import (
    with_columns,
    format_literals,
    lookup,
    project,
    aggregate_by,
)
from riskweave.functions.numeric import rounded_ratio
from riskweave.operators import metrics
from riskweave.operators.fraud import CATEGORIES, RULE_SCORE, deduplicate_transactions
from riskweave.operators.ordering import with_rank

PERCENTILES = (50, 90, 95, 99)

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Distinct counts use HyperLogLog sketches with 2^14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14
TRAILING_DAYS = 30

_FLAGGED = "count_if(fraud_flag = 1)"
_COUNTS = {"total_transactions": "count(*)", "flagged_transactions": _FLAGGED}
_HEADLINE_COUNTS = {
    **_COUNTS,
    "critical_transactions": "count_if(fraud_category = 'critical')",
}
_SUMS = {
    **_HEADLINE_COUNTS,
    "flagged_amounts": "count(amount) FILTER (WHERE fraud_flag = 1)",
    "flagged_amount": "sum(double(amount)) FILTER (WHERE fraud_flag = 1)",
}

# Aggregates over scored transactions that are reported in the run summary.
TOTALS = {
    **_HEADLINE_COUNTS,
    "fraud_rate": f"coalesce({rounded_ratio(_FLAGGED, 'count(*)', 4)}, 0D)",
}


def compute_totals(scored: DataFrame) -> dict:
    """Compute the ``TOTALS`` of scored transactions."""
    return aggregate_by(scored, **TOTALS).first().asDict()


def unrounded_flag_rate(totals: dict) -> float:
    """Return the fraction of flagged transactions in a ``compute_totals`` result, or 0 if there are none."""
    return totals["flagged_transactions"] / max(totals["total_transactions"], 1)


def counts_by(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Count total and flagged transactions per group."""
    return aggregate_by(scored, *group_cols, **_COUNTS)


def sums_by(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the ``counts_by`` counts plus the other per-group aggregates needed for the KPIs."""
    return aggregate_by(scored, *group_cols, **_SUMS)


def roll_up_sums(sums: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up ``sums_by`` output to a coarser grain without rescanning the transactions."""
    return aggregate_by(
        sums, *group_cols, **{name: f"coalesce(sum({name}), 0)" for name in _SUMS}
    )


def compute_kpis(sums: DataFrame) -> DataFrame:
    """Compute the fraud KPIs from the ``sums_by`` output for all transactions."""
    return project(
        sums,
        *_HEADLINE_COUNTS,
        fraud_rate=f"coalesce({rounded_ratio('flagged_transactions', 'total_transactions', 4)}, 0D)",
        avg_flagged_amount="coalesce(try_divide(flagged_amount, flagged_amounts), 0D)",
    )


def rank_merchant_categories(counts: DataFrame) -> DataFrame:
    """Rank merchant categories by flag rate, using ``counts_by`` output. Category values are not normalized."""
    rates = _flag_rates(counts, "merchant_category")
    return with_rank(
        rates, [F.desc("flag_rate"), F.asc_nulls_last("merchant_category")]
    )


def hourly_flag_rates(counts: DataFrame) -> DataFrame:
    """Compute the flag rate for each non-null hour from ``counts_by`` output."""
    return _flag_rates(counts.filter("hour_of_day IS NOT NULL"), "hour_of_day")


def backtest_against_labels(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute the flag's precision and recall and the score's ROC AUC against the ``fraud`` label, per group."""
    flag_aggs = {
        "flagged": _FLAGGED,
        "caught": "count_if(fraud_flag = 1 AND fraud = 1)",
    }
    curve = metrics.coarse_threshold_curve(
        metrics.count_by_score(
            scored, "fraud_score", "fraud", [group_col], **flag_aggs
        ),
        [group_col],
    )
    group_metrics = metrics.compute_auc_metrics(
        curve, [group_col], **{name: f"sum({name})" for name in flag_aggs}
    )
    return project(
        group_metrics,
        group_col,
        "labelled",
        "positives AS frauds",
        "flagged",
        "caught",
        precision_rate="try_divide(caught, flagged)",
        recall_rate="try_divide(caught, positives)",
        auc_roc="auc_roc",
    )


def account_alerts(scored: DataFrame) -> DataFrame:
    """Return transaction counts and the most severe fraud category per account, including the null account.

    Aggregating before the join with borrowers reduces high-volume accounts to one row, which avoids skew.
    """
    severity_expr = lookup(
        "fraud_category", {category: rank for rank, category in enumerate(CATEGORIES)}
    )
    worst_category_expr = lookup(f"max({severity_expr})", dict(enumerate(CATEGORIES)))
    return aggregate_by(
        scored, "client_id", **_COUNTS, worst_category=worst_category_expr
    )


def with_account_alerts(borrowers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Left join ``account_alerts`` output to borrowers, defaulting to zero counts and category ``none``."""
    count_exprs = {name: f"coalesce({name}, 0)" for name in _COUNTS}
    joined = borrowers.join(alerts, "client_id", "left")
    return with_columns(
        joined, **count_exprs, worst_category="coalesce(worst_category, 'none')"
    )


def flagged_accounts(scored: DataFrame) -> DataFrame:
    """Count distinct ``flagged_transactions`` per account that has any. Only the few flagged rows are shuffled."""
    flagged = deduplicate_transactions(
        scored.filter("fraud_flag = 1").selectExpr("transaction_id", "client_id")
    )
    return aggregate_by(flagged, "client_id", flagged_transactions="count(*)")


def with_flagged_count(borrowers: DataFrame, flagged_counts: DataFrame) -> DataFrame:
    """Left join the ``flagged_accounts`` counts to borrowers, defaulting to 0."""
    joined = borrowers.join(flagged_counts, "client_id", "left")
    return with_columns(
        joined, flagged_transactions="coalesce(flagged_transactions, 0)"
    )


def amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate amount percentiles per merchant category, using sketches to avoid sorting each category."""
    quantile_literals = format_literals(percentile / 100 for percentile in percentiles)
    quantiles = aggregate_by(
        transactions.filter("amount IS NOT NULL"),
        "merchant_category",
        total_transactions="count(*)",
        amounts=f"percentile_approx(amount, array({quantile_literals}), {QUANTILE_ACCURACY})",
    )
    exploded = quantiles.selectExpr(
        "*", "posexplode_outer(amounts) AS (position, amount)"
    )
    pct_expr = f"array({format_literals(percentiles)})[position] AS pct"
    return exploded.selectExpr(
        "merchant_category", pct_expr, "total_transactions", "amount"
    )


def active_accounts(transactions: DataFrame) -> DataFrame:
    """Estimate distinct paying and alerted accounts per day and over the 30-day window ending on that day.

    Transactions are aggregated into two HyperLogLog sketches per day, and only these are replicated across
    the trailing windows. Sketches ignore duplicates, so redelivered rows need no deduplication.
    """
    daily_sketches = aggregate_by(
        with_columns(
            transactions.filter("client_id IS NOT NULL AND occurred_at IS NOT NULL"),
            day="date(occurred_at)",
        ),
        "day",
        paying=f"hll_sketch_agg(client_id, {SKETCH_BITS})",
        alerted=f"hll_sketch_agg(client_id, {SKETCH_BITS}) FILTER (WHERE {RULE_SCORE} > 0)",
    )
    window_counts = aggregate_by(
        project(
            daily_sketches,
            "*",
            activity_date=f"explode(sequence(day, day + {TRAILING_DAYS - 1}))",
        ),
        "activity_date",
        accounts="hll_sketch_estimate(hll_union_agg(paying, true) FILTER (WHERE day = activity_date))",
        alerted_accounts="hll_sketch_estimate(hll_union_agg(alerted, true) FILTER (WHERE day = activity_date))",
        accounts_30d="hll_sketch_estimate(hll_union_agg(paying, true))",
        alerted_accounts_30d="hll_sketch_estimate(hll_union_agg(alerted, true))",
        last_day="max(day)",
    )
    return window_counts.filter("last_day = activity_date").drop("last_day")


def _flag_rates(counts: DataFrame, group_col: str) -> DataFrame:
    return project(
        counts,
        group_col,
        *_COUNTS,
        flag_rate="flagged_transactions / total_transactions",
    )
