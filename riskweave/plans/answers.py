"""Serve analyst requests from the outputs of a completed run, without loading a model or rescoring."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskweave.cluster import materialize, run_concurrently
from riskweave.errors import NoCompletedRunError
from riskweave.functions.formulas import with_columns, literal, project
from riskweave.functions.numeric import finite_or_null
from riskweave.operators import fraud_monitoring, lookups, reports
from riskweave.operators.conditions import Conditions
from riskweave.operators.joins import prefilter_by_keys, salted_join
from riskweave.operators.stress import Scenario
from riskweave.plans.dashboard import read_distributions, refresh_panels
from riskweave.plans.reports import store_portfolio_report
from riskweave.plans.run import RunSettings, ScoringRun
from riskweave.sources.inputs import read_table
from riskweave.sources.paths import SharedPath, resolve_output_folder
from riskweave.sources.run_outputs import RunOutputs


class FinishedRun:
    """The latest completed run in an output folder. Only the ``scored_borrowers`` output is required."""

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self.outputs = RunOutputs.latest(folder)
        if not self.outputs.has("scored_borrowers"):
            raise NoCompletedRunError(
                f"There is no data in {folder}; finish a risk_run into that folder first."
            )

    @cached_property
    def conditions(self) -> Conditions:
        """The scenario and economic conditions from the run summary. All are unknown if the summary is missing."""
        summary = self.outputs.read("summary").first()
        if summary is None:
            return Conditions(Scenario("", scenario_label=None), macro={}, market={})
        indicators = summary.macro.asDict()
        return Conditions(
            Scenario(summary.scenario, summary.scenario_label),
            macro=indicators,
            market=indicators,
        )

    @cached_property
    def fraud_totals(self) -> dict:
        """The counts and fraud rate of the run's scored transactions, or zeros if there are none."""
        return fraud_monitoring.compute_totals(self.outputs.read("scored_transactions"))

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return each request with a ``found`` flag and, if the borrower was scored, their profile and report."""
        requested_borrowers = lookups.requested(
            self.outputs.read("scored_borrowers"), requests
        )
        context_columns = ("scenario_label", "market_risk", "macro_stress")
        profiles = project(
            reports.with_borrower_report(requested_borrowers, self.conditions),
            "client_id",
            "true AS found",
            *lookups.VERDICT,
            "flagged_transactions",
            debt_ratio=finite_or_null("debt_ratio"),
            missed_payments="int(missed_payments)",
            portfolio_fraud_rate=literal(
                fraud_monitoring.unrounded_flag_rate(self.fraud_totals)
            ),
            **{
                name: f"string({literal(self.conditions.context[name])})"
                for name in context_columns
            },
            report="report",
        )
        joined = salted_join(requests, profiles, "client_id", "request_id", "left")
        return with_columns(joined, found="found IS NOT NULL").selectExpr(
            "request_id", *profiles.columns
        )

    def lookup(self, requests: DataFrame) -> DataFrame:
        """Join each requested borrower's profile to their transactions, keeping borrowers who have none."""
        borrowers = lookups.requested(self.outputs.read("scored_borrowers"), requests)
        transactions = prefilter_by_keys(
            self.outputs.read("scored_transactions"), requests, "client_id"
        )
        return lookups.with_transactions(
            materialize(borrowers.selectExpr(*lookups.PROFILE)),
            materialize(transactions.selectExpr(*lookups.PAYMENT)),
        )

    def portfolio_report(self) -> DataFrame:
        """Grade the portfolio and write its report and prompt to the run's output folder."""
        scored_borrowers = self.outputs.read("scored_borrowers")
        return store_portfolio_report(
            self.folder, scored_borrowers, self.fraud_totals, self.conditions
        )


def serve_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer all requests from the latest run, and refresh its dashboard panels and portfolio report.

    The only input table read is ``report_requests``. The run's own outputs are not modified.
    """
    run = FinishedRun(resolve_output_folder(spark, output_dir))
    answers = run.answers(
        read_table(spark, data_dir, "report_requests", ["request_id", "client_id"])
    )
    run_concurrently(spark, lambda: refresh_panels(run.folder), run.portfolio_report)
    return answers


def serve_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the requested borrowers and their transactions as scored by the latest run in the output folder."""
    run = FinishedRun(resolve_output_folder(spark, output_dir))
    return run.lookup(read_table(spark, data_dir, "report_requests", ["client_id"]))


def serve_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the dashboard panels from the latest run and return the risk, decision and fraud distributions."""
    return read_distributions(
        refresh_panels(FinishedRun(resolve_output_folder(spark, output_dir)).folder)
    )


def finished_run_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Execute a ``risk_run``, then call ``serve_answers`` on its outputs."""
    run = ScoringRun(spark, data_dir, output_dir, RunSettings(**settings))
    run.execute()
    return serve_answers(spark, data_dir, str(run.folder))
