"""Stress scenarios and the shocks they apply to individual borrowers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskweave.defaults import SHOCK_SEED
from riskweave.functions.draws import uniform
from riskweave.functions.formulas import with_columns
from riskweave.functions.numeric import clip
from riskweave.operators import features

SHOCKS = (
    "income_drop",
    "debt_ratio_increase",
    "layoff_prob",
    "payment_stress",
    "savings_drain",
)

MAX_DEBT_RATIO = 0.98
MAX_MISSED_PAYMENTS = 12

# Number of upcoming instalments, each of which a borrower may miss under payment stress.
INSTALMENTS_AT_RISK = 3

LAID_OFF = f"employment_status = 'employed' AND employment_code = {features.UNEMPLOYED}"


@dataclass(frozen=True)
class Scenario:
    """A row of the scenarios table: two macro forecast deltas and five shock magnitudes."""

    scenario: str
    scenario_label: str = ""
    unemployment_delta: float = 0.0
    rate_delta: float = 0.0
    income_drop: float = 0.0
    debt_ratio_increase: float = 0.0
    layoff_prob: float = 0.0
    payment_stress: float = 0.0
    savings_drain: float = 0.0

    @property
    def shocks(self) -> dict[str, float]:
        """The magnitudes of the active (positive) borrower-level shocks, by name."""
        return {name: getattr(self, name) for name in SHOCKS if getattr(self, name) > 0}


@dataclass(frozen=True)
class ShockSettings:
    """Settings for how shocks are sampled and propagated to derived features.

    By default the income drop scales the *logarithm* of income, which is far more severe than its
    magnitude suggests: 15% off a log income of 13.5 cuts peso income by about 87%. ``drop_in_pesos``
    applies it to peso income instead. Interaction features keep their pre-shock values unless
    ``refresh_interactions`` is set.
    """

    seed: int = SHOCK_SEED
    drop_in_pesos: bool = False
    refresh_interactions: bool = False


def apply_shocks(df: DataFrame, settings: ShockSettings = ShockSettings()) -> DataFrame:
    """Apply shocks to rows containing borrower features and the columns of a ``Scenario``.

    A borrower's random draws are the same in every scenario, so scenarios differ by shock magnitude rather
    than sampling noise, and a borrower laid off in a mild scenario is also laid off in a severe one.
    """

    def draw_uniform(purpose: str) -> str:
        return uniform("client_id", settings.seed, purpose)

    income_factor = f"greatest(1 - income_drop * (0.5D + {draw_uniform('income')}), 0D)"
    income_log = (
        f"log1p(expm1(income_log) * {income_factor})"
        if settings.drop_in_pesos
        else f"income_log * {income_factor}"
    )
    debt_ratio = clip(
        f"debt_ratio + debt_ratio_increase * (0.5D + {draw_uniform('debt')})",
        0.0,
        MAX_DEBT_RATIO,
    )
    is_laid_off = (
        f"employment_status = 'employed' AND {draw_uniform('layoff')} < layoff_prob"
    )
    newly_missed = " + ".join(
        f"int({draw_uniform(f'payment {n}')} < payment_stress)"
        for n in range(INSTALMENTS_AT_RISK)
    )
    missed_payments = clip(
        f"bigint(missed_payments) + {newly_missed}", 0, MAX_MISSED_PAYMENTS
    )

    shocked = _update_where_shocked(
        df,
        income_log=("income_drop", income_log),
        debt_ratio=("debt_ratio_increase", debt_ratio),
        employment_code=(
            "layoff_prob",
            f"if({is_laid_off}, {features.UNEMPLOYED}, employment_code)",
        ),
        missed_payments=("payment_stress", f"int({missed_payments})"),
        savings_ratio=(
            "savings_drain",
            clip("savings_ratio * (1 - savings_drain)", 0.0, 1.0),
        ),
    )
    with_ratios = _update_where_shocked(
        shocked,
        loan_to_income=("income_drop", features.loan_to_income("expm1(income_log)")),
        payment_history_score=("payment_stress", features.PAYMENT_HISTORY_SCORE),
    )
    with_burden = _update_where_shocked(
        with_ratios, financial_burden=("debt_ratio_increase", features.FINANCIAL_BURDEN)
    )
    flagged = with_columns(with_burden, rule_flag=features.RULE_FLAG)
    return (
        features.with_interactions(flagged)
        if settings.refresh_interactions
        else flagged
    )


def _update_where_shocked(df: DataFrame, **updates: tuple[str, str]) -> DataFrame:
    """Update each column with its expression, only in rows where the corresponding shock is positive."""
    return with_columns(
        df,
        **{
            name: f"if({shock_col} > 0, {expr}, {name})"
            for name, (shock_col, expr) in updates.items()
        },
    )
