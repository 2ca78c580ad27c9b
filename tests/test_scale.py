"""Scalability tests: efficient query plans and balanced partitions under key skew."""

import contextlib
import gzip
import io
import re
from collections import Counter
from pathlib import Path

import pytest

from riskweave.operators.joins import prefilter_by_keys, salted_join
from riskweave.operators.ordering import with_row_number
from riskweave.plans import (
    credit,
    explanations,
    fraud,
    ingestion,
    macro,
    market,
    training,
)
from riskweave.plans.rescoring import delivery_rescoring_run
from tests.support import assert_same_rows, collect_column, session_settings

# Disable auto-broadcast and AQE partition coalescing so small test inputs get the same plans as large tables.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield


def get_physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def largest_share(df):
    partition_sizes = collect_column(
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("job", "shuffles", "python_steps"),
    [
        (credit.feature_matrix, 0, 0),
        (credit.score_borrowers, 0, 1),
        (credit.riskiest_borrowers, 0, 1),
        (credit.portfolio_kpis, 1, 1),
        (explanations.borrower_main_factors, 0, 1),
        (training.stratified_split, 0, 0),
        (training.background_sample, 0, 0),
        (fraud.fraud_rule_scores, 1, 0),
        (fraud.fraud_kpis, 2, 1),
        (market.market_monitor, 2, 0),
        (market.trend_signals, 2, 0),
        (macro.macro_context, 3, 0),
        (ingestion.delivery_audit, 2, 0),
    ],
)
def test_plan_has_expected_shuffle_and_python_udf_counts(
    spark, small, job, shuffles, python_steps
):
    plan = get_physical_plan(job(spark, small))
    assert (plan.count("Exchange "), plan.count("ArrowEvalPython")) == (
        shuffles,
        python_steps,
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def capture_query_plans(spark, action):
    """Run the action and return the concatenated physical plans of all queries it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    spark.range(1).count()
    listener_bus.waitUntilEmpty()
    first_id = status_store.executionsList().last().executionId() + 1
    action()
    listener_bus.waitUntilEmpty()
    execution_ids = range(
        first_id, status_store.executionsList().last().executionId() + 1
    )
    return "".join(
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    )


def count_table_scans(spark, action):
    """Count the scans of each input table across all queries the action executes."""
    plans = capture_query_plans(spark, action)
    return Counter(re.findall(r"Location: .*/(\w+)\.parquet\]", plans))


def test_rescoring_shuffles_full_transaction_rows_once_and_compresses_both_exports(
    spark, small, out
):
    plans = capture_query_plans(
        spark, lambda: delivery_rescoring_run(spark, small, out)
    )
    # One shuffle initializes the ledger; the other contains only the delivered transactions.
    assert len(re.findall(r"\) Exchange\nInput .*booked_at", plans)) == 2
    exports = list(Path(out).glob("runs/*/scored_*/part-*"))
    assert len({file.parent for file in exports}) == 4
    assert all(
        gzip.decompress(file.read_bytes()).startswith(
            (b"client_id,", b"transaction_id,")
        )
        for file in exports
    )


def test_watchlist_and_lookback_filters_are_pushed_down(spark, small):
    plan = get_physical_plan(market.market_risk(spark, small))
    pushed_filters = re.search(r"PushedFilters: (.*), ReadSchema", plan)[1]
    assert (
        "In(symbol" in pushed_filters
        and "GreaterThanOrEqual(price_date,2024-06-30)" in pushed_filters
        and "volume" not in plan
    )


def test_economy_filter_is_pushed_down_and_rates_are_broadcast(spark, small):
    plan = get_physical_plan(macro.indexed_transaction_amounts(spark, small))
    assert (
        "EqualTo(economy,home)" in plan
        and "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
    )


def test_daily_payloads_are_filtered_out_before_parsing(spark, small):
    lines = get_physical_plan(macro.arima_forecast(spark, small)).splitlines()
    parse_index = next(i for i, line in enumerate(lines) if "from_json" in line)
    assert "Filter" in lines[parse_index + 1] and "ipc_yoy" in lines[parse_index + 1]


def test_delivered_lines_are_split_once(spark, small):
    assert (
        get_physical_plan(ingestion.delivery_audit(spark, small)).count(
            "regexp_extract_all"
        )
        == 2
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_balances_hot_and_null_keys_and_matches_unsalted_join(spark, how):
    facts = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS account"
    )
    accounts = spark.range(0, 25_000).selectExpr("id AS account", "id * 2 AS balance")
    joined = salted_join(facts, accounts, "account", "id", how, rows_per_task=100)
    assert_same_rows(joined.toArrow(), facts.join(accounts, "account", how).toArrow())
    assert largest_share(joined) < 0.2


def test_prefilter_broadcasts_keys_only_up_to_max_keys(spark):
    df = spark.range(100)
    keys_df = spark.range(50).selectExpr("id % 10 AS id")
    within_limit_df, over_limit_df = (
        prefilter_by_keys(df, keys_df, "id", max_keys) for max_keys in (10, 9)
    )
    assert (
        "Broadcast" in get_physical_plan(within_limit_df)
        and within_limit_df.count() == 10
    )
    assert (
        "Broadcast" not in get_physical_plan(over_limit_df)
        and over_limit_df.count() == 100
    )


def test_row_numbering_stays_parallel_with_skewed_sort_key(spark):
    df = (
        spark.range(30_000)
        .selectExpr("id", "if(id % 3 > 0, 5, id) AS day")
        .repartition(5)
    )
    numbered = with_row_number(df, "row_no", ["day", "id"])
    assert collect_column(numbered, "row_no", "day", "id") == list(range(30_000))
    assert largest_share(numbered) < 0.25
