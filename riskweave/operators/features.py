"""Features for the credit default model: borrower ratios and their interactions with macro factors.

Nulls are preserved in every expression so that reports can distinguish "unknown" from zero. They are filled
with 0 only in ``model_input_exprs``. All transformations are row-level and need no shuffle.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from riskweave.functions.formulas import (
    with_columns,
    literal,
    lookup,
    project,
    require_columns,
    with_constants,
)
from riskweave.functions.numeric import clip, finite_or_null
from riskweave.schemas import CREDIT_FEATURES

# Employment status encoding. Any other status is treated as self-employed.
EMPLOYMENT_CODES = {"employed": 0, "self_employed": 1, "retired": 2, "unemployed": 3}
UNKNOWN_EMPLOYMENT = 1
UNEMPLOYED = EMPLOYMENT_CODES["unemployed"]

# Exposure to rising unemployment, by employment code.
UNEMPLOYMENT_EXPOSURE = {0: 0.1, 1: 0.5, 2: 0.2, 3: 1.0}

# Risk premium by region.
REGION_RISK = {
    "RM": 0.0,
    "Antofagasta": 0.02,
    "Valparaíso": 0.05,
    "Biobío": 0.10,
    "Maule": 0.12,
    "Araucanía": 0.18,
}
UNKNOWN_REGION_RISK = 0.10

# Credit policy flags a debt ratio above this, or at least this many missed payments.
POLICY_DEBT_RATIO = 0.70
POLICY_MISSED_PAYMENTS = 3

# Expressions that are re-evaluated after a stress shock changes their inputs.
FINANCIAL_BURDEN = finite_or_null("debt_ratio * loan_to_income")
PAYMENT_HISTORY_SCORE = clip("1 - missed_payments / 12D", 0.0, 1.0)
RULE_FLAG = f"""if(debt_ratio > {literal(POLICY_DEBT_RATIO)}
    OR missed_payments >= {POLICY_MISSED_PAYMENTS} OR employment_code = {UNEMPLOYED}, 1, 0)"""

PROFILE_COLUMNS = (
    "age",
    "income",
    "debt_ratio",
    "employment_status",
    "credit_history_months",
    "num_loans",
    "loan_amount",
    "missed_payments",
    "savings_ratio",
    "region",
)


@dataclass(frozen=True)
class MacroFactors:
    """The six macroeconomic factors. The defaults represent unstressed conditions."""

    unemployment_factor: float = 8.5
    rate_factor: float = 5.0
    stress_factor: float = 0.0
    market_factor: float = 0.0
    dollar_rise: float = 0.0
    copper_fall: float = 0.0


def loan_to_income(income_expr: str) -> str:
    """Build the expression for the ratio of loan amount to monthly income, clipped to [0, 20]."""
    return clip(f"loan_amount / {clip(income_expr, lowest=1.0)}", 0.0, 20.0)


def with_finite_ratios(borrowers: DataFrame) -> DataFrame:
    """Replace NaN and infinite ratios with null."""
    return with_columns(
        borrowers,
        debt_ratio=finite_or_null("debt_ratio"),
        savings_ratio=finite_or_null("savings_ratio"),
    )


def with_borrower_features(borrowers: DataFrame) -> DataFrame:
    """Encode employment and region by exact string match, and add the ratios and the policy flag."""
    require_columns(borrowers.columns, PROFILE_COLUMNS, "the borrowers")
    encoded = with_columns(
        with_finite_ratios(borrowers),
        employment_code=lookup(
            "employment_status", EMPLOYMENT_CODES, UNKNOWN_EMPLOYMENT
        ),
        region_risk=lookup("region", REGION_RISK, UNKNOWN_REGION_RISK),
        income_log="if(income >= 0, ln(1D + income), NULL)",
        credit_maturity="if(credit_history_months >= 0, ln(1D + credit_history_months), NULL)",
        loan_to_income=loan_to_income("income"),
        payment_history_score=PAYMENT_HISTORY_SCORE,
    )
    return with_columns(encoded, financial_burden=FINANCIAL_BURDEN, rule_flag=RULE_FLAG)


def with_interactions(features: DataFrame) -> DataFrame:
    """Add the eight interaction features. Requires the borrower features and the ``MacroFactors`` columns."""
    return with_columns(
        features,
        unemp_x_employment=f"unemployment_factor / 10 * {lookup('employment_code', UNEMPLOYMENT_EXPOSURE)}",
        unemp_x_debt="unemployment_factor / 10 * debt_ratio",
        rate_x_debt="rate_factor / 10 * debt_ratio",
        rate_x_loan_income=f"rate_factor / 100 * {clip('loan_to_income', highest=10.0)}",
        stress_x_missed="stress_factor * missed_payments + 0D",
        usdclp_x_income=f"dollar_rise / {clip('income_log', lowest=1.0)}",
        copper_x_region="copper_fall * region_risk",
        mkt_x_burden=f"market_factor * {clip('financial_burden', 0.0, 5.0)}",
    )


def with_credit_features(
    borrowers: DataFrame, factors: MacroFactors = MacroFactors()
) -> DataFrame:
    """Add all credit features for the given macro factors."""
    constants = asdict(factors)
    return with_interactions(
        with_constants(with_borrower_features(borrowers), **constants)
    ).drop(*constants)


def model_input_exprs(features: DataFrame) -> dict[str, str]:
    """Return expressions for the 21 inputs in model order, cast to double with nulls filled with 0."""
    require_columns(features.columns, CREDIT_FEATURES, "the credit features")
    return {name: f"coalesce(double({name}) + 0D, 0D)" for name in CREDIT_FEATURES}


def feature_matrix(features: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``client_id``, ``keep_cols`` and the 21 model inputs."""
    return project(features, "client_id", *keep_cols, **model_input_exprs(features))
