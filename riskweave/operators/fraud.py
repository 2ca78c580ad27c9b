"""Fraud features, business rules and the blended fraud score. All transformations except deduplication are row-level."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskweave.functions.formulas import (
    with_columns,
    label_by_thresholds,
    literal,
    lookup,
)
from riskweave.functions.numeric import EPSILON, clip, round_half_even, snap_to_zero

# Risk scores by merchant category and payment channel.
MERCHANT_RISK = {
    "luxury": 0.8,
    "travel": 0.5,
    "online": 0.4,
    "atm": 0.3,
    "restaurant": 0.1,
    "retail": 0.1,
    "utility": 0.0,
}
CHANNEL_RISK = {"web": 0.3, "atm": 0.25, "mobile": 0.2, "pos": 0.1}
UNKNOWN_RISK = 0.2

# The eight isolation forest features, in order. All are non-null, and only the first has high cardinality.
ANOMALY_FEATURES = {
    "amount_log": "if(amount >= 0, ln(1D + amount), 0D)",
    "is_foreign": "double(coalesce(is_foreign, 0))",
    "is_weekend": "double(coalesce(is_weekend, 0))",
    "merchant_risk": lookup("merchant_category", MERCHANT_RISK, UNKNOWN_RISK),
    "channel_risk": lookup("channel", CHANNEL_RISK, UNKNOWN_RISK),
    "night_flag": "if(hour_of_day < 6 OR hour_of_day > 22, 1D, 0D)",
    "hour_sin": snap_to_zero("coalesce(sin(2 * pi() * hour_of_day / 24), 0D)"),
    "hour_cos": snap_to_zero("coalesce(cos(2 * pi() * hour_of_day / 24), 0D)"),
}

# Business rules as {name: (weight, condition)}.
RULES = {
    "large_amount": (0.30, "amount > 2000000"),
    "foreign_amount": (0.25, "is_foreign != 0 AND amount > 500000"),
    "night_amount": (0.20, "hour_of_day < 4 AND amount > 200000"),
    "foreign_luxury": (0.20, "is_foreign != 0 AND merchant_category = 'luxury'"),
}
RULE_SCORE = " + ".join(
    f"if({condition}, {literal(weight)}, 0D)" for weight, condition in RULES.values()
)

RULE_INPUTS = ("amount", "merchant_category", "hour_of_day", "is_foreign")
SCORE_INPUTS = (*RULE_INPUTS, "is_weekend", "channel")

# Fraud score weights, the threshold above which a transaction is flagged, and the inclusive
# upper bound of each category except the last.
ANOMALY_WEIGHT = 0.65
RULES_WEIGHT = 0.35
FLAG_THRESHOLD = 0.55
CATEGORY_UPPER_BOUNDS = {"normal": 0.30, "suspicious": 0.55, "high_risk": 0.75}
CATEGORIES = (*CATEGORY_UPPER_BOUNDS, "critical")

RESULT_COLUMNS = {
    "fraud_score": "double",
    "fraud_flag": "int",
    "fraud_category": "string",
}


@dataclass(frozen=True)
class ScoreRange:
    """Raw isolation scores that map to anomaly score 1 (``lowest``) and 0 (``highest``). Defaults to the full range."""

    lowest: float = -1.0
    highest: float = 0.0


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Remove duplicate transactions.

    Redelivered rows are identical in every column, so ``distinct`` is sufficient. Unlike dropping
    duplicates by id, it still uses a hash aggregate when there are string columns.
    """
    return transactions.distinct()


def count_distinct_transactions(transactions: DataFrame) -> int:
    """Count distinct transaction ids."""
    return deduplicate_transactions(transactions.selectExpr("transaction_id")).count()


def with_rules(transactions: DataFrame) -> DataFrame:
    """Add a boolean column per rule and ``rule_score``. A rule with a null input evaluates to false."""
    rule_exprs = {
        name: f"coalesce({condition}, false)" for name, (_, condition) in RULES.items()
    }
    return with_columns(transactions, **rule_exprs, rule_score=RULE_SCORE)


def classify(transactions: DataFrame, score_range: ScoreRange) -> DataFrame:
    """Normalize ``raw_score``, blend it with ``rule_score``, and assign the fraud flag and category.

    The flag uses the unrounded blended score, while the category uses the rounded score.
    """
    range_width = literal(score_range.highest - score_range.lowest + EPSILON)
    normalized = with_columns(
        transactions,
        anomaly_score=f"1 - (raw_score - {literal(score_range.lowest)}) / {range_width}",
    )
    score_expr = clip(
        f"{literal(ANOMALY_WEIGHT)} * anomaly_score + {literal(RULES_WEIGHT)} * rule_score",
        0.0,
        1.0,
    )
    scored = with_columns(
        normalized,
        fraud_score=round_half_even(score_expr, 4),
        fraud_flag=f"int({score_expr} > {literal(FLAG_THRESHOLD)})",
    )
    return with_columns(
        scored,
        fraud_category=label_by_thresholds(
            "fraud_score", "<=", CATEGORY_UPPER_BOUNDS, CATEGORIES[-1]
        ),
    )
