"""Tests for the training jobs at their full settings, evaluated on held-out borrowers."""

import re
from dataclasses import replace

import numpy as np
import pytest
from riskweave.models.credit import IMPORTANCE_COLUMNS
from riskweave.models.validation import compute_walk_forward_metrics
from riskweave.plans import credit, training
from riskweave.schemas import CREDIT_FEATURES
from riskweave.sources.formats import CSV
from riskweave.sources.tables import Table
from tests.support import collect_column, collect_single_row, reference_roc_auc


def test_trained_model_is_accurate_calibrated_and_audited(spark, medium, out, folder):
    scored_pdf = training.train_credit_model(spark, medium, out).toPandas()
    test_pdf = scored_pdf[scored_pdf.subset == "test"]
    labelled_pdf = scored_pdf[scored_pdf.subset != "unlabelled"]
    store = training.get_model_store(folder)
    metadata = store.record("credit")
    for name, scores in (
        ("lr", test_pdf.pd_lr),
        ("gbm", test_pdf.pd_gbm),
        ("ensemble", test_pdf["pd"]),
    ):
        assert reference_roc_auc(test_pdf.is_default, scores) >= 0.73
        assert reference_roc_auc(test_pdf.is_default, scores) == pytest.approx(
            metadata[f"auc_roc_{name}"], abs=3e-4
        )
        assert scores.mean() == pytest.approx(labelled_pdf.is_default.mean(), abs=0.03)
    assert np.allclose(
        scored_pdf["pd"], 0.4 * scored_pdf.pd_lr + 0.6 * scored_pdf.pd_gbm, atol=1e-4
    )

    assert (metadata["train_size"], metadata["test_size"]) == (
        len(labelled_pdf) - len(test_pdf),
        len(test_pdf),
    )
    assert (
        metadata["data_hash"]
        == collect_single_row(training.training_data_fingerprint(spark, medium))[
            "data_hash"
        ]
    )
    assert (
        metadata["features"] == list(CREDIT_FEATURES)
        and 0 < metadata["optimal_threshold"] < 0.5
    )
    fold_aucs = [fold["auc_roc"] for fold in metadata["walk_forward_folds"]]
    assert len(fold_aucs) == 5 and metadata["walk_forward_mean"] >= 0.75
    assert metadata["walk_forward_std"] == pytest.approx(np.std(fold_aucs), abs=1e-4)

    assert (
        len(
            {
                (node["fold_no"], node["tree_no"])
                for node in store.load_credit().node_rows()
            }
        )
        == 5 * 300
    )
    importances = Table(folder / "feature_importance", IMPORTANCE_COLUMNS, CSV).read()
    assert sum(collect_column(importances, "importance")) == pytest.approx(1)


def test_logistic_fit_requires_both_classes(spark, small, tables):
    assert collect_column(training.fit_logistic(spark, small), "term") == sorted(
        [*CREDIT_FEATURES, "intercept"]
    )
    assert training.fit_logistic(
        spark, tables.add(borrowers=[{"is_default": 0}, {"is_default": None}])
    ).isEmpty()


def test_walk_forward_validation_is_skipped_without_origination_dates(spark, small):
    undated_df = credit.load_featured_book(spark, small).drop("origination_date")
    assert compute_walk_forward_metrics(undated_df)["walk_forward_mean"] is None
