"""Track the batches loaded into a table, so that incremental loads scale with new data instead of the full history.

An input arrives in batches, such as delivered files or daily downloads. The log has one entry per batch, with its
row count and checksum. It is only an optimization: loads are idempotent, so the result is the same if the log is
lost or a job fails before writing it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskweave.cluster import materialize, run_concurrently
from riskweave.functions.formulas import with_columns, literal, aggregate_by
from riskweave.operators.joins import prefilter_by_keys, anti_join
from riskweave.sources.formats import JSON
from riskweave.sources.tables import KeyedTable, Table

LOG_COLUMNS = {
    "batch": "string",
    "n_rows": "bigint",
    "checksum": "bigint",
    "first_arrival": "string",
}

# Caps the broadcast at 50 MB for paths of up to 1 KB. Above this limit, already loaded batches are reprocessed.
MAX_BROADCAST_BATCHES = 50_000


@dataclass(frozen=True)
class BatchSpec:
    """Defines how an input is divided into batches.

    ``name`` is a SQL expression for a row's batch, and the ``identity`` columns uniquely identify the row. The
    ``arrival`` column is non-null and generally increases over time, which enables data skipping on older input.
    """

    name: str
    identity: Sequence[str]
    arrival: str

    def describe(self, rows: DataFrame) -> DataFrame:
        """Compute the log entry for each batch in ``rows``. Only one row per batch and task is shuffled."""
        return aggregate_by(
            with_columns(rows, batch=self.name),
            "batch",
            n_rows="count(*)",
            checksum=f"sum(hash({', '.join(self.identity)}))",
            first_arrival=f"string(min({self.arrival}))",
        )

    def select(self, rows: DataFrame, batches_df: DataFrame) -> DataFrame | None:
        """Filter ``rows`` to the batches in ``batches_df``, or return None if it is empty.

        Above the broadcast limit, the result may also include rows from other batches.
        """
        dtype = dict(rows.dtypes)[self.arrival]
        start = (
            aggregate_by(
                batches_df, start=f"string(min(CAST(first_arrival AS {dtype})))"
            )
            .first()
            .start
        )
        if start is None:
            return None
        recent_df = with_columns(
            rows.filter(f"{self.arrival} >= CAST({literal(start)} AS {dtype})"),
            batch=self.name,
        )
        return prefilter_by_keys(
            recent_df, batches_df, "batch", MAX_BROADCAST_BATCHES
        ).select(*rows.columns)


def get_load_log_table(table: KeyedTable) -> Table:
    """Return the table's load log. It is stored in the table's folder, so the two are moved together."""
    return Table(table.versions.folder / "_load_log", LOG_COLUMNS, JSON)


def load_incremental(
    table: KeyedTable,
    rows: DataFrame,
    batch_spec: BatchSpec,
    load_fn: Callable[[DataFrame], None],
) -> None:
    """Call ``load_fn`` to load each new or changed batch of ``rows`` into the table in full.

    The log is committed only after ``load_fn`` succeeds. The call is skipped if the table and its log already exist
    and no batch is new or changed.
    """
    log, entries_df = get_load_log_table(table), batch_spec.describe(rows)
    if table.exists() and log.exists():
        logged_df = log.read()
        pending_df = materialize(anti_join(entries_df, logged_df, list(LOG_COLUMNS)))
        if (rows := batch_spec.select(rows, pending_df)) is None:
            return
        entries_df = pending_df.unionByName(anti_join(logged_df, pending_df, ["batch"]))
    with log.versions.publish() as version:
        run_concurrently(
            table.spark,
            lambda: load_fn(rows),
            lambda: log.file_format.write(entries_df, LOG_COLUMNS, version),
        )
