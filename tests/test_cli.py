"""Tests for the command-line interface."""

from datetime import date

import pytest

from riskweave.cli import main
from riskweave.jobs import JOBS
from tests.support import collect_column


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_accepts_options_and_prints_result(spark, small, capsys):
    assert main(["riskiest_borrowers", small, "--count", "3"]) == 0
    assert capsys.readouterr().out.count("RECHAZAR") == 3


def test_loads_settings_file_and_saves_result(spark, small, out, tmp_path):
    settings_path = tmp_path / "lenient.toml"
    settings_path.write_text("[policy]\nlow_up_to = 1.0\n")
    assert (
        main(
            ["score_borrowers", small, "--settings", str(settings_path), "--save", out]
        )
        == 0
    )
    assert set(collect_column(spark.read.parquet(out), "decision")) == {"APROBAR"}
