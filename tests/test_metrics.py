"""Tests for ranking metrics, calibration and sketches, checked against brute-force calculations."""

import numpy as np
import pyarrow as pa
import pytest

from riskweave.operators import metrics
from riskweave.plans import validation
from riskweave.sql_statements import load_statement
from tests.support import collect_rows, collect_single_row, query, reference_roc_auc


def compute_threshold_curve(spark, labels, scores):
    df = spark.createDataFrame(
        pa.table({"is_default": labels, "pd": scores})
    ).repartition(3)
    return metrics.threshold_curve(metrics.count_by_score(df, "pd"))


def test_auc_and_best_f2_match_worked_example(spark):
    curve_df = compute_threshold_curve(
        spark, [0, 0, 1, 1, None, 2], [0.1, 0.4, 0.35, 0.8, 0.9, 0.9]
    )
    auc_metrics = collect_single_row(metrics.compute_auc_metrics(curve_df))
    assert auc_metrics == pytest.approx(
        {"labelled": 4, "positives": 2, "auc_roc": 0.75, "auc_pr": 5 / 6}
    )
    assert collect_single_row(metrics.best_f2(curve_df))["threshold"] == 0.35


def test_curves_with_heavily_tied_scores_match_brute_force(spark):
    rng = np.random.default_rng(3)
    scores = np.where(rng.random(3000) < 1 / 3, 0.25, rng.random(3000).round(4))
    labels = (rng.random(3000) < scores).astype(int)
    curve_df = compute_threshold_curve(spark, labels, scores)

    thresholds = np.unique(scores)[::-1]
    predictions = scores >= thresholds[:, None]
    precision = predictions @ labels / predictions.sum(axis=1)
    recall = predictions @ labels / labels.sum()
    actual = metrics.precision_recall(curve_df).toPandas().sort_values("point_no")
    assert actual.point_no.tolist() == list(range(1, len(thresholds) + 1))
    assert np.allclose(
        actual[["threshold", "precision_rate", "recall_rate"]].T,
        [thresholds, precision, recall],
    )

    auc_metrics = collect_single_row(metrics.compute_auc_metrics(curve_df))
    assert auc_metrics["auc_roc"] == pytest.approx(reference_roc_auc(labels, scores))
    assert auc_metrics["auc_pr"] == pytest.approx(
        np.diff(recall, prepend=0) @ precision
    )


def test_metrics_are_undefined_for_single_class(spark):
    curve_df = compute_threshold_curve(spark, [0, 0], [0.1, 0.2])
    assert collect_single_row(metrics.compute_auc_metrics(curve_df)) == {
        "labelled": 2,
        "positives": 0,
        "auc_roc": None,
        "auc_pr": None,
    }
    assert metrics.best_f2(curve_df).isEmpty()


def test_isotonic_calibration_matches_max_min_formula(spark, small):
    points = (
        validation.isotonic_calibration(spark, small).toPandas().sort_values("point_no")
    )
    expected = (
        query(small, load_statement("score_points"))
        .to_pandas()
        .query("model_name == 'ensemble'")
    )
    columns = ["score", "labelled", "defaults"]
    assert np.allclose(
        points[columns], expected.sort_values("score")[columns], rtol=0, atol=1e-12
    )

    cum_rows, cum_defaults = (
        np.concatenate([[0], points[name].cumsum()])
        for name in ("labelled", "defaults")
    )
    fitted = [
        max(
            (
                (cum_defaults[i + 1 :] - cum_defaults[start])
                / (cum_rows[i + 1 :] - cum_rows[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(points))
    ]
    assert points.calibrated.tolist() == pytest.approx(fitted, abs=1e-12)


def test_approx_feature_auc_is_close_to_exact_auc(spark, medium):
    labels = query(
        medium, "SELECT client_id, is_default FROM borrowers WHERE is_default IN (0, 1)"
    ).to_pandas()
    labelled_features = (
        query(medium, load_statement("feature_matrix")).to_pandas().merge(labels)
    )
    approx_aucs = collect_rows(validation.approx_feature_auc(spark, medium))
    assert len(approx_aucs) == 21
    for row in approx_aucs:
        values = labelled_features[row["feature"]]
        assert (row["labelled"], row["defaults"]) == (
            len(labelled_features),
            labelled_features.is_default.sum(),
        )
        assert abs(
            row["auc_roc"] - reference_roc_auc(labelled_features.is_default, values)
        ) <= (0.002 if values.nunique() > 1 else 0)
