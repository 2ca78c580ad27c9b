"""Validate the deployed model and its features against observed defaults."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.models.calibration import fit_isotonic
from riskweave.models.validation import compute_model_curves, compute_model_metrics
from riskweave.operators import features, metrics, portfolio
from riskweave.plans.credit import (
    load_book_and_model,
    load_featured_book,
    load_scored_book,
)
from riskweave.schemas import CREDIT_FEATURES


def ranking_metrics(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute ROC AUC and average precision for both learners and their ensemble."""
    return compute_model_metrics(
        compute_model_curves(_predict_probabilities(spark, data_dir, models_dir))
    )


def precision_recall_curve(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute precision and recall at every score threshold."""
    return metrics.precision_recall(
        _compute_threshold_curve(spark, data_dir, models_dir)
    )


def f2_threshold(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Find the threshold with the best F2 score, which favours recall. It is reported only and does not affect decisions."""
    return metrics.best_f2(_compute_threshold_curve(spark, data_dir, models_dir))


def isotonic_calibration(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Fit a non-decreasing mapping from each distinct score to the observed default rate."""
    curve_df = _compute_threshold_curve(spark, data_dir, models_dir)
    calibrated_df = fit_isotonic(curve_df).transform(curve_df)
    ascending_rank_expr = "all_points + 1 - point_no AS point_no"
    return calibrated_df.selectExpr(
        ascending_rank_expr, "score", "labelled", "positives AS defaults", "calibrated"
    )


def vintage_backtest(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compare predicted and actual defaults for each origination quarter."""
    return portfolio.vintage_backtest(load_scored_book(spark, data_dir, models_dir))


def approx_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each credit feature's ROC AUC against the default label. Features linked to lower risk score below 0.5."""
    features_df = features.feature_matrix(
        load_featured_book(spark, data_dir), "is_default"
    )
    return metrics.approximate_roc_auc(features_df, CREDIT_FEATURES).withColumnRenamed(
        "positives", "defaults"
    )


def _predict_probabilities(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> DataFrame:
    borrowers_df, model = load_book_and_model(spark, data_dir, models_dir)
    return model.with_probabilities(borrowers_df)


def _compute_threshold_curve(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> DataFrame:
    return metrics.threshold_curve(
        metrics.count_by_score(
            _predict_probabilities(spark, data_dir, models_dir), "pd"
        )
    )
