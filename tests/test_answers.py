"""Tests for serving requests from a completed run without access to its inputs or models."""

import shutil
from pathlib import Path

import pytest

from riskweave.errors import NoCompletedRunError
from riskweave.plans import answers
from tests.support import assert_matches_sql, collect_rows


@pytest.fixture(scope="module")
def finished(spark, small, tmp_path_factory):
    out = tmp_path_factory.mktemp("finished")
    return out, answers.finished_run_answers(spark, small, str(out)).toArrow()


def test_lookup_and_dashboard_need_only_requests_and_do_not_modify_run(
    spark, small, tables, finished
):
    out, _ = finished
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in (out / "runs").rglob("*")
    }
    data_dir = tables.add(report_requests=tables.sample_of("report_requests"))
    assert_matches_sql(
        answers.serve_lookup(spark, data_dir, str(out)), small, "serve_lookup"
    )
    assert_matches_sql(
        answers.serve_dashboard(spark, data_dir, str(out)), small, "dashboard_refresh"
    )
    assert mtimes_before == {
        file: file.stat().st_mtime_ns for file in (out / "runs").rglob("*")
    }


def test_serves_answers_without_scored_transactions_or_summary(
    spark, tables, out, finished
):
    shutil.copytree(
        finished[0] / "runs",
        Path(out, "runs"),
        ignore=shutil.ignore_patterns("scored_trans*", "summary"),
    )
    known_client = next(row for row in finished[1].to_pylist() if row["found"])
    data_dir = tables.add(
        report_requests=[{"client_id": known_client["client_id"]}, {"client_id": None}]
    )
    matched, unmatched = collect_rows(
        answers.serve_answers(spark, data_dir, out), "request_id"
    )
    assert (
        matched["pd"],
        matched["portfolio_fraud_rate"],
        matched["macro_stress"],
    ) == (known_client["pd"], 0, None)
    assert "Scenario: unavailable" in matched["report"]
    assert list(unmatched.values()) == [2, None, False] + [None] * 12


def test_serving_without_completed_run_raises_and_does_not_start_one(
    spark, small, out, folder
):
    with pytest.raises(NoCompletedRunError, match="no data"):
        answers.serve_answers(spark, small, out)
    assert not folder.exists()
