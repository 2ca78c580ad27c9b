"""Derive a risk level, a decision and a credit score from the two learners' default probabilities."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskweave.functions.formulas import (
    with_columns,
    label_by_thresholds,
    literal,
    lookup,
)
from riskweave.functions.numeric import to_basis_points, clip, round_half_even

# Each learner's weight in the blended probability of default (PD).
LOGISTIC_WEIGHT = 0.4
BOOSTED_WEIGHT = 0.6

# The risk levels from best to worst, with the bank's decision codes: approve, review, reject.
APPROVE = "APROBAR"
REVIEW = "REVISAR"
REJECT = "RECHAZAR"
DECISIONS = {"low": APPROVE, "medium": REVIEW, "high": REJECT}
RISK_LEVELS = tuple(DECISIONS)

# The credit score is BEST_SCORE - POINTS_PER_PD * PD, floored at WORST_SCORE.
BEST_SCORE = 850
WORST_SCORE = 300
POINTS_PER_PD = 700

BLENDED_PD = f"{literal(LOGISTIC_WEIGHT)} * pd_lr + {literal(BOOSTED_WEIGHT)} * pd_gbm"
RESULT_COLUMNS = {
    "pd_lr": "double",
    "pd_gbm": "double",
    "pd": "double",
    "risk_level": "string",
    "decision": "string",
    "credit_score": "int",
}


@dataclass(frozen=True)
class RiskPolicy:
    """Inclusive upper PD thresholds for the low and medium risk levels."""

    low_up_to: float = 0.30
    medium_up_to: float = 0.60


def apply_risk_policy(
    predictions: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Round ``pd_lr``, ``pd_gbm`` and ``pd``, and add ``risk_level``, ``decision`` and ``credit_score``.

    Thresholds apply to the rounded PD so that the reported PD is always consistent with the decision.
    """
    rounded_df = with_columns(
        predictions,
        **{name: round_half_even(name, 4) for name in ("pd_lr", "pd_gbm", "pd")},
    )
    risk_level = label_by_thresholds(
        "pd", "<=", {"low": policy.low_up_to, "medium": policy.medium_up_to}, "high"
    )
    score = f"int(rint(({BEST_SCORE} * 10000 - {POINTS_PER_PD} * {to_basis_points('pd')}) / 10000))"
    return with_columns(
        rounded_df,
        risk_level=risk_level,
        decision=lookup(risk_level, DECISIONS),
        credit_score=clip(score, WORST_SCORE, BEST_SCORE),
    )
