"""Tests that saved models either round-trip exactly or fail to load."""

from pathlib import Path

import pytest

from riskweave.errors import ModelNotFoundError, ModelIntegrityError
from riskweave.models.isolation import FraudDetector
from riskweave.plans.integrity import model_store_integrity
from riskweave.sources import model_store
from riskweave.sources.model_store import DIGEST_FILE, ARTIFACT_FILES, ModelStore
from riskweave.sql_statements import load_statement
from tests.support import collect_rows, query

DETECTOR = FraudDetector(
    [
        {
            "tree_no": 0,
            "node_no": 1,
            "is_leaf": True,
            "threshold": 0.1 + 0.2,
            "sample_rows": 3,
        }
    ]
)


@pytest.fixture
def store(folder):
    populated_store = ModelStore(folder)
    populated_store.save_fraud(DETECTOR, {"trained_on": 3})
    return populated_store


def test_model_round_trips_with_full_precision(store):
    assert store.load_fraud() == DETECTOR and store.record("fraud") == {"trained_on": 3}
    with pytest.raises(ModelNotFoundError):
        store.load_credit()


@pytest.mark.parametrize("edited", [*ARTIFACT_FILES, DIGEST_FILE])
def test_modified_file_fails_checksum_validation(store, edited):
    original = store.versions("fraud").latest()
    with store.versions("fraud").publish() as copy:
        for name in (*ARTIFACT_FILES, DIGEST_FILE):
            (copy / name).write_bytes(
                (original / name).read_bytes() + b" " * (name == edited)
            )
    with pytest.raises(ModelIntegrityError, match="SHA-256"):
        store.load_fraud()


def test_model_with_mismatched_features_is_rejected(store, monkeypatch):
    monkeypatch.setitem(model_store.MODEL_FEATURES, "fraud", ["amount_log"])
    with pytest.raises(ModelIntegrityError, match="other features"):
        store.load_fraud()


def test_partially_written_version_is_ignored(store):
    with pytest.raises(InterruptedError), store.versions("fraud").publish() as version:
        (version / ARTIFACT_FILES[0]).write_bytes(b"{")
        raise InterruptedError
    assert Path(str(version)).exists() and store.load_fraud() == DETECTOR


def test_integrity_check_loads_only_intact_models_and_scores_match_released_models(
    spark, small
):
    checks = {
        "credit": ("pd", "score_borrowers"),
        "explainer": ("base_value", "explain_portfolio"),
        "fraud": ("raw_score", "isolation_scores"),
    }
    expected = []
    for name, (column, statement_name) in checks.items():
        mean = query(
            small, f"SELECT avg({column}) FROM ({load_statement(statement_name)})"
        )[0][0].as_py()
        expected += [
            (name, "absent", "needs_training", None),
            (name, "altered", "refused", None),
            (name, "digest_missing", "refused", None),
            (name, "intact", "loaded", pytest.approx(mean, rel=1e-12)),
        ]
    outcomes = collect_rows(
        model_store_integrity(spark, small), "model_name", "store_state"
    )
    assert [tuple(row.values()) for row in outcomes] == expected
