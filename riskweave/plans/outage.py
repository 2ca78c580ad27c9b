"""Generate a report for every borrower, with failover during LLM outages."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskweave.defaults import AS_OF, BASE_SCENARIO
from riskweave.functions.formulas import with_columns
from riskweave.operators.narratives import (
    Backoff,
    EndpointDown,
    Writer,
    configured_writers,
    narrate,
    with_signatures,
)
from riskweave.plans.reports import prompted_book
from riskweave.sources.paths import SharedPath, resolve_output_folder
from riskweave.sources.tables import Table

SOURCED_REPORT_COLUMNS = {
    "client_id": "bigint",
    "pd": "double",
    "decision": "string",
    "report_source": "string",
    "report": "string",
    "failures": "array<string>",
}


@dataclass(frozen=True)
class StubModel:
    """Stub LLM for outage drills. Available for client IDs divisible by ``up_every``; fails on multiples of ``fails_every``."""

    model: str
    up_every: int
    fails_every: int = 5

    def __call__(self, prompt: str) -> str:
        client_id = int(re.search(r"^Borrower (-?\d+)$", prompt, re.MULTILINE)[1])
        if client_id % self.up_every:
            raise EndpointDown
        if client_id % self.fails_every == 0:
            raise RuntimeError(f"{self.model} fails as the drill prescribes.")
        return f"  Report {client_id}  "


DRILL_MODELS = {
    "hosted": StubModel("hosted-stand-in", up_every=3),
    "local": StubModel("local-stand-in", up_every=2),
}


def reports_during_outage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenario: str = BASE_SCENARIO,
    as_of: date = AS_OF,
    writers: Mapping[str, Writer] | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Save each borrower's report and its source: the first model to respond successfully, or the fallback template.

    Model-generated reports end with an attribution note. ``sourced_reports`` also records which models failed and how.
    ``writers`` defaults to the session's configured models. If there are none, the job runs an outage drill with stubs.
    """
    writers = configured_writers(spark) or DRILL_MODELS if writers is None else writers
    backoff = Backoff(0, 0) if writers is DRILL_MODELS else Backoff()
    narratives_df = narrate(
        prompted_book(spark, data_dir, scenario, as_of, models_dir),
        writers,
        backoff=backoff,
    )
    table = get_sourced_reports_table(resolve_output_folder(spark, output_dir))
    table.replace(
        with_columns(
            with_signatures(narratives_df, writers),
            report_source="author",
            report="narrative",
        )
    )
    return table.read().drop("failures")


def get_sourced_reports_table(folder: SharedPath) -> Table:
    """Return the table of the latest reports, each with its source and any preceding model failures."""
    return Table(folder / "sourced_reports", SOURCED_REPORT_COLUMNS)
