"""Tests for incremental loads, which process only new or changed batches. The input lines are synthetic."""

from datetime import date, datetime

import pytest

from riskweave.plans import ingestion
from riskweave.sources import load_log as module
from riskweave.sources import tables as table_module
from riskweave.sources.inputs import read_table
from riskweave.sources.load_log import BatchSpec, get_load_log_table, load_incremental
from riskweave.sources.tables import KeyedTable
from tests.support import assert_same_rows, collect_column, collect_rows
from tests.test_ingestion import VALID_LINE, make_landed_lines

SENDER_BATCH_SPEC = BatchSpec("sender", identity=["id", "amount"], arrival="id")


@pytest.fixture
def table(folder):
    return KeyedTable(folder, {"id": "bigint", "amount": "bigint"}, ["id"])


@pytest.fixture
def offer(spark, table):
    """Provide an incremental loader for (sender, id, amount) rows that returns the loaded ids, or None if skipped."""

    def run_incremental_load(*rows, write=table.upsert):
        ids_per_load = []

        def load(pending_df):
            ids_per_load.append(collect_column(pending_df, "id"))
            write(pending_df)

        load_incremental(
            table,
            spark.createDataFrame(rows, "sender string, id bigint, amount bigint"),
            SENDER_BATCH_SPEC,
            load,
        )
        return ids_per_load[0] if ids_per_load else None

    return run_incremental_load


def test_only_new_or_changed_batches_are_loaded_in_full(offer, table):
    unchanged_rows = [("steady", 11, 0), ("steady", 200, 0)]
    assert offer(*unchanged_rows, ("grows", 9, 0), ("alters", 10, 0)) == [
        9,
        10,
        11,
        200,
    ]
    updated_rows = [
        *unchanged_rows,
        ("grows", 9, 0),
        ("grows", 300, 0),
        ("alters", 10, 1),
        ("new", 100, 0),
    ]
    assert offer(*updated_rows) == [9, 10, 100, 300]
    assert offer(*reversed(updated_rows)) is None
    logged_counts = {
        row["batch"]: row["n_rows"]
        for row in collect_rows(get_load_log_table(table).read(), "batch")
    }
    assert logged_counts == {"alters": 1, "grows": 2, "new": 1, "steady": 2}
    assert all(file.name.endswith(".parquet") for file in table.superseded_files())


def test_batch_is_retried_until_load_succeeds(offer, table):
    def fail_after_write(df):
        table.upsert(df)
        raise InterruptedError

    assert offer() == [] and table.exists()
    with pytest.raises(InterruptedError):
        offer(("a", 1, 0), write=fail_after_write)
    assert offer(("a", 1, 0)) == [1]
    assert collect_column(table.read(), "id") == [1]


def test_exceeding_broadcast_limit_loads_all_batches_and_keeps_absent_batches_logged(
    offer, monkeypatch
):
    monkeypatch.setattr(module, "MAX_BROADCAST_BATCHES", 1)
    offer(("archived", 0, 0), ("known", 2, 0))
    assert offer(("a", 1, 0), ("known", 2, 0), ("b", 3, 0)) == [1, 2, 3]
    assert offer(("archived", 0, 0), ("b", 3, 0)) is None


def test_loaded_files_are_skipped_with_column_pruning_and_predicate_pushdown(
    spark, tables
):
    def get_physical_plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    tables.add(landed_lines=make_landed_lines("header", VALID_LINE))
    data_dir = tables.add(
        landed_lines=make_landed_lines(
            "header", VALID_LINE, first_id=50, file_name="b.csv"
        )
    )
    lines_df = read_table(spark, data_dir, "landed_lines")
    files_df = ingestion.BATCH_BY_FILE.describe(lines_df)
    assert "line_text" not in get_physical_plan(files_df)
    pending_df = ingestion.BATCH_BY_FILE.select(
        lines_df, files_df.filter("batch = 'b.csv'")
    )
    assert "GreaterThanOrEqual(line_id,50)" in get_physical_plan(
        pending_df
    ) and collect_column(pending_df, "line_id") == [50, 51]


@pytest.mark.parametrize(
    "job", [ingestion.ingest_borrower_files, ingestion.merge_borrower_deliveries]
)
def test_checkpoints_exclude_previously_loaded_files(
    spark, tables, out, job, monkeypatch
):
    def make_delivery(ids, **file):
        return make_landed_lines(
            "header", *(f"{client_id}{VALID_LINE[1:]}" for client_id in ids), **file
        )

    def materialize_and_count(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    job(spark, tables.add(borrowers=[{}], landed_lines=make_delivery(range(2000))), out)
    row_counts = []
    materialize = table_module.materialize
    for target_module in (table_module, ingestion):
        monkeypatch.setattr(target_module, "materialize", materialize_and_count)
    loaded_df = job(
        spark,
        tables.add(
            landed_lines=make_delivery(
                range(2000, 2010), first_id=2**32, file_name="b.csv"
            )
        ),
        out,
    )
    assert (
        max(row_counts) == 10
        and loaded_df.filter("client_id BETWEEN 0 AND 2009").count() == 2010
    )


def test_late_arriving_download_with_old_fetch_date_is_merged(spark, tables, out):
    def make_download(day, close, fetched_at):
        return {
            "symbol": "a",
            "price_date": date(2025, 5, day),
            "close_price": close,
            "fetched_at": fetched_at,
        }

    first_fetch = datetime(2025, 5, 2)
    second_fetch = datetime(2025, 6, 2, 8)
    third_fetch = datetime(2025, 6, 3)
    initial_rows = [
        make_download(1, 1.0, first_fetch),
        make_download(2, 2.0, second_fetch),
        make_download(3, 3.0, third_fetch),
    ]
    ingestion.refresh_price_store(spark, tables.add(market_prices=initial_rows), out)
    data_dir = tables.add(
        market_prices=[
            make_download(1, 9.0, second_fetch.replace(hour=7, microsecond=5))
        ]
    )
    refreshed_df = ingestion.refresh_price_store(spark, data_dir, out)
    assert collect_column(refreshed_df, "close_price", "price_date") == [9, 2, 3]
    assert_same_rows(
        refreshed_df.toArrow(), ingestion.refresh_price_store(spark, data_dir).toArrow()
    )
