"""Metrics for a scored loan portfolio. Mean PDs are summed in basis points, so results are exactly reproducible."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.formulas import (
    records_to_dataframe,
    with_columns,
    literal,
    project,
    struct,
    aggregate_by,
)
from riskweave.functions.numeric import (
    EXACT_DECIMALS,
    to_basis_points,
    round_half_even,
    rounded_ratio,
)
from riskweave.operators import metrics
from riskweave.operators.decisions import REJECT, REVIEW, RISK_LEVELS
from riskweave.operators.ordering import top_n, with_rank
from riskweave.operators.stress import LAID_OFF

HISTOGRAM_BINS = 40

MEAN_PD = f"sum({to_basis_points('pd')}) / 10000D / count(*)"
ROUNDED_DEFAULT_RATE = rounded_ratio(
    "count_if(is_default = 1)", "count_if(is_default IN (0, 1))", 4
)
LEVEL_SHARES = {
    f"{level}_share": f"try_divide(count_if(risk_level = '{level}'), count(*))"
    for level in RISK_LEVELS
}
LEVEL_COUNTS = {
    f"{level}_clients": f"count_if(risk_level = '{level}')" for level in RISK_LEVELS
}
KPIS = {
    "total_clients": "count(*)",
    "default_rate": "avg(is_default) FILTER (WHERE is_default IN (0, 1))",
    "avg_pd": MEAN_PD,
    "avg_credit_score": "avg(credit_score)",
    "review_clients": f"count_if(decision = '{REVIEW}')",
    "rejected_clients": f"count_if(decision = '{REJECT}')",
    **LEVEL_SHARES,
}

# Rounded portfolio metrics for the run summary.
TOTALS = {
    "total_clients": "count(*)",
    "default_rate": ROUNDED_DEFAULT_RATE,
    "risk_distribution": struct(**dict(zip(RISK_LEVELS, LEVEL_COUNTS.values()))),
    "avg_pd": rounded_ratio(f"sum({to_basis_points('pd')})", "count(*) * 10000", 4),
    "avg_credit_score": rounded_ratio("sum(credit_score)", "count(*)", 1),
}


def compute_kpis(scored: DataFrame) -> DataFrame:
    """Compute the portfolio KPIs as a single row."""
    return aggregate_by(scored, **KPIS)


def risk_by_region(scored: DataFrame) -> DataFrame:
    """Rank raw region values by mean PD. Region is free text, so its cardinality may be high."""
    regions = aggregate_by(
        scored,
        "region",
        total_clients="count(*)",
        avg_pd=MEAN_PD,
        high_clients=LEVEL_COUNTS["high_clients"],
        high_share=LEVEL_SHARES["high_share"],
    )
    return with_rank(
        regions,
        [
            F.expr(round_half_even("avg_pd", EXACT_DECIMALS)).desc(),
            F.asc_nulls_last("region"),
        ],
    )


def pd_histogram(scored: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count borrowers per risk level and PD bin. Each bin includes its lower edge."""
    binned = with_columns(
        scored,
        bin_no=f"int(least({to_basis_points('pd')} * {bins} div 10000 + 1, {bins}))",
    )
    counts = aggregate_by(binned, "risk_level", "bin_no", total_clients="count(*)")
    return project(
        counts,
        "risk_level",
        "bin_no",
        bin_start=f"(bin_no - 1) / {bins}",
        total_clients="total_clients",
    )


def get_riskiest_borrowers(scored: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` borrowers by PD with their rank in ``place``, breaking ties by the lowest ID."""
    return top_n(scored, n, [F.desc("pd"), "client_id"])


def vintage_backtest(scored: DataFrame) -> DataFrame:
    """Compare predicted and actual defaults per origination quarter. A widening gap means retraining is due."""
    by = ["quarter_start"]
    counts = metrics.count_by_score(
        with_columns(scored, quarter_start="trunc(origination_date, 'quarter')"),
        "pd",
        by=by,
    )
    mean_pd = f"sum({to_basis_points('score')} * labelled) / 10000D / sum(labelled)"
    quarterly_metrics = metrics.compute_auc_metrics(
        metrics.coarse_threshold_curve(counts, by), by, avg_pd=mean_pd
    )
    outcome_exprs = ("positives AS defaults", "positives / labelled AS default_rate")
    return quarterly_metrics.selectExpr(
        "quarter_start", "labelled", *outcome_exprs, "avg_pd", "auc_roc"
    )


def risk_migration(scored: DataFrame, scenarios: Sequence[str]) -> DataFrame:
    """Count borrowers and sum loan amounts per ``base_level`` to ``risk_level`` transition, including empty ones."""
    schema = {
        "scenario": "string",
        "from_level": "string",
        "to_level": "string",
        "clients": "int",
        "loans": "bigint",
    }
    empty_transitions = [
        dict(zip(schema, (scenario, from_level, to_level, 0, 0)))
        for scenario in scenarios
        for from_level in RISK_LEVELS
        for to_level in RISK_LEVELS
    ]
    transitions = project(
        scored,
        "scenario",
        from_level="base_level",
        to_level="risk_level",
        clients="1",
        loans="loan_amount",
    )
    matrix = aggregate_by(
        transitions.unionByName(
            records_to_dataframe(scored.sparkSession, empty_transitions, schema)
        ),
        "scenario",
        "from_level",
        "to_level",
        pair_clients="sum(clients)",
        pair_loans="sum(loans)",
    )
    over_from_level = "OVER (PARTITION BY scenario, from_level)"
    return with_columns(
        matrix,
        from_clients=f"sum(pair_clients) {over_from_level}",
        from_loans=f"sum(pair_loans) {over_from_level}",
    )


def stress_impact_by(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's mean PD, its change from ``base_pd`` and the number of newly high-risk borrowers."""
    return aggregate_by(
        scored,
        group_col,
        avg_pd=MEAN_PD,
        pd_change=f"sum({to_basis_points('pd')} - {to_basis_points('base_pd')}) / 10000D / count(*)",
        newly_high_clients="count_if(risk_level = 'high' AND base_level != 'high')",
    )


def compare_scenarios(
    scored: DataFrame, stress_levels: Mapping[str, str | None], baseline: str
) -> DataFrame:
    """Return one row per scenario in ``stress_levels``, with its portfolio risk and the change from ``baseline``."""
    aggregates = {
        "total_clients": "count(*)",
        "laid_off": f"count_if({LAID_OFF})",
        "avg_pd": MEAN_PD,
        **LEVEL_SHARES,
    }
    totals = aggregate_by(scored, "scenario", **aggregates)
    comparison = with_columns(
        totals,
        pd_change=f"avg_pd - max(if(scenario = {literal(baseline)}, avg_pd, NULL)) OVER ()",
    )
    scenarios = records_to_dataframe(
        scored.sparkSession,
        [
            {"scenario": name, "macro_stress": level}
            for name, level in stress_levels.items()
        ],
        {"scenario": "string", "macro_stress": "string"},
    )
    return scenarios.join(comparison, "scenario", "left").selectExpr(
        "scenario",
        "coalesce(total_clients, 0) AS total_clients",
        "macro_stress",
        "coalesce(laid_off, 0) AS laid_off",
        "avg_pd",
        *LEVEL_SHARES,
        "pd_change",
    )
