"""Compute dashboard metrics from a run's outputs and write one small table per panel."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskweave.cluster import materialize, run_concurrently
from riskweave.defaults import SEED
from riskweave.operators import display, fraud_monitoring, portfolio
from riskweave.operators.fraud_monitoring import roll_up_sums
from riskweave.operators.sampling import uniform_sample
from riskweave.plans.run import RunSettings, ScoringRun
from riskweave.sources.formats import PARQUET
from riskweave.sources.paths import SharedPath
from riskweave.sources.run_outputs import RunOutputs
from riskweave.sources.tables import VersionedFolder

LISTED_BORROWERS = 10
SAMPLED_BORROWERS = 500

DISTRIBUTION_COLUMNS = {
    "panel": "string",
    "category": "string",
    "display_label": "string",
    "row_count": "bigint",
    "share": "double",
}

_BORROWER_COLUMNS = (
    "client_id",
    "income",
    "debt_ratio",
    "employment_status",
    "missed_payments",
    "region",
    "pd",
    "risk_level",
    "decision",
    "credit_score",
)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Execute a scoring run, refresh all panels, and return the risk, decision and fraud distributions."""
    run = ScoringRun(spark, data_dir, output_dir, RunSettings(**settings))
    run.execute()
    return read_distributions(refresh_panels(run.folder))


def read_distributions(panels_folder: SharedPath) -> DataFrame:
    """Read the risk, decision and fraud distributions from a folder of panel tables."""
    return PARQUET.read(
        panels_folder.spark, DISTRIBUTION_COLUMNS, panels_folder / "distributions"
    )


def refresh_panels(folder: SharedPath) -> SharedPath:
    """Compute all panels from the latest run in an output folder and return the folder they are written to.

    Panels are published as one version, so no stale metrics remain. A missing output leaves its panels empty.
    """

    def write_panel(builder: Callable[[], DataFrame], path: SharedPath) -> None:
        builder().write.parquet(str(path))

    builders = _make_panel_builders(RunOutputs.latest(folder))
    with VersionedFolder(folder / "dashboard").publish() as version:
        run_concurrently(
            folder.spark,
            *(
                partial(write_panel, builder, version / name)
                for name, builder in builders.items()
            )
        )
    return version


def _make_panel_builders(outputs: RunOutputs) -> dict[str, Callable[[], DataFrame]]:
    """Map each panel name to a function that builds its DataFrame.

    The two large outputs are parsed only once: borrowers are pruned to the displayed columns, transactions are
    pre-aggregated, and both are materialized.
    """
    group_columns = ("merchant_category", "hour_of_day", "fraud_category")
    borrowers, transaction_totals = run_concurrently(
        outputs.folder.spark,
        lambda: materialize(
            outputs.read("scored_borrowers").selectExpr(*_BORROWER_COLUMNS)
        ),
        lambda: materialize(
            fraud_monitoring.sums_by(
                outputs.read("scored_transactions"), *group_columns
            )
        ),
    )
    summary = outputs.read("summary")
    importance = outputs.read("feature_importance")

    def build_merchants_panel() -> DataFrame:
        ranked = fraud_monitoring.rank_merchant_categories(
            roll_up_sums(transaction_totals, "merchant_category")
        )
        return display.with_display_label(
            ranked, "merchant_category", display.MERCHANT_LABELS
        )

    return {
        "headline": lambda: summary.selectExpr(
            "scenario_label",
            "portfolio.*",
            "fraud.fraud_rate",
            "macro.market_risk",
            "model.auc_roc_ensemble",
        ),
        "macro": lambda: summary.selectExpr("scenario", "scenario_label", "macro.*"),
        "distributions": lambda: (
            display.category_distribution(borrowers, "risk_level", display.RISK_LABELS)
            .union(
                display.category_distribution(
                    borrowers, "decision", display.DECISION_LABELS
                )
            )
            .union(
                display.category_distribution(
                    transaction_totals,
                    "fraud_category",
                    display.FRAUD_LABELS,
                    "total_transactions",
                )
            )
        ),
        "regions": lambda: portfolio.risk_by_region(borrowers),
        "histogram": lambda: portfolio.pd_histogram(borrowers),
        "riskiest": lambda: display.format_borrower_listing(
            portfolio.get_riskiest_borrowers(borrowers, LISTED_BORROWERS)
        ),
        "sample": lambda: uniform_sample(
            borrowers, "client_id", SAMPLED_BORROWERS, SEED, "dashboard"
        ),
        "features": lambda: display.with_display_label(
            importance.filter("in_top_ten"), "feature", display.FEATURE_LABELS
        ),
        "fraud": lambda: fraud_monitoring.compute_kpis(
            roll_up_sums(transaction_totals)
        ),
        "merchants": build_merchants_panel,
        "hours": lambda: fraud_monitoring.hourly_flag_rates(
            roll_up_sums(transaction_totals, "hour_of_day")
        ),
    }
