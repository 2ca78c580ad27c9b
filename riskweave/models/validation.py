"""Holdout and walk-forward validation of the credit default model."""

from pyspark.sql import DataFrame

from riskweave.cluster import collect_bounded, run_concurrently
from riskweave.functions.formulas import (
    records_to_dataframe,
    lookup,
    project,
    struct,
    aggregate_by,
    pad_groups,
)
from riskweave.functions.numeric import round_half_even
from riskweave.models.boosting import BoostingSettings, fit_boosted_trees
from riskweave.models.credit import with_margin_by_fold
from riskweave.models.training_sets import TrainingSets
from riskweave.operators import metrics, sampling
from riskweave.operators.features import feature_matrix

# Settings for the smaller, uncalibrated model used in walk-forward validation.
WALK_FORWARD_TREES = BoostingSettings(
    trees=100, depth=3, learning_rate=0.1, subsample=1.0, min_leaf_rows=1
)

# ROC AUC is too unreliable to report when the test set has fewer defaults than this.
MIN_TEST_DEFAULTS = 5

# Maps each model's name in the metrics to its probability column.
MODEL_COLUMNS = {"lr": "pd_lr", "gbm": "pd_gbm", "ensemble": "pd"}

WALK_FORWARD_COLUMNS = {
    "fold_no": "int",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "test_defaults": "bigint",
    "auc_roc": "double",
    "auc_mean": "double",
    "auc_std": "double",
}

RECORDED_FOLD_COLUMNS = {
    name: WALK_FORWARD_COLUMNS[name]
    for name in ("fold_no", "train_rows", "test_rows", "auc_roc")
}

_BY_MODEL = ["model_name"]


def compute_model_curves(predictions: DataFrame) -> DataFrame:
    """Compute ``metrics.threshold_curve`` by ``model_name`` for each learner and the ensemble in one scoring pass."""
    stack_args = ", ".join(
        f"'{name}', {column}" for name, column in MODEL_COLUMNS.items()
    )
    scores = predictions.selectExpr(
        "is_default",
        f"stack({len(MODEL_COLUMNS)}, {stack_args}) AS (model_name, value)",
    )
    return metrics.threshold_curve(
        metrics.count_by_score(scores, "value", by=_BY_MODEL), _BY_MODEL
    )


def compute_model_metrics(curves: DataFrame) -> DataFrame:
    """Compute ROC AUC and average precision from the model curves, to 4 decimals. Always returns a row per model."""
    return project(
        metrics.compute_auc_metrics(
            pad_groups(curves, "model_name", MODEL_COLUMNS), _BY_MODEL
        ),
        "model_name",
        "labelled",
        defaults="positives",
        auc_roc=round_half_even("auc_roc", 4),
        auc_pr=round_half_even("auc_pr", 4),
    )


def compute_holdout_metrics(predictions: DataFrame) -> dict:
    """Return each model's AUC metrics and the ensemble's best F2 threshold, keyed by audit record field."""
    curves = compute_model_curves(predictions)
    metric_rows, best_f2_row = run_concurrently(
        curves.sparkSession,
        lambda: collect_bounded(
            compute_model_metrics(curves), len(MODEL_COLUMNS), "model metrics"
        ).to_pylist(),
        lambda: metrics.best_f2(curves.filter("model_name = 'ensemble'")).first(),
    )
    aucs = {
        f"{metric}_{row['model_name']}": row[metric]
        for metric in ("auc_roc", "auc_pr")
        for row in metric_rows
    }
    return {
        **dict(sorted(aucs.items())),
        "optimal_threshold": best_f2_row and best_f2_row.threshold,
    }


def walk_forward_auc(
    features_df: DataFrame, settings: BoostingSettings = WALK_FORWARD_TREES
) -> DataFrame:
    """Train on older loans, test on the next ones, and return per-fold ROC AUC with its mean and standard deviation.

    A fold is skipped if its test set has too few defaults, or if its train or test set is missing a class.
    """
    folds_df = sampling.with_walk_forward_folds(
        feature_matrix(features_df, "is_default", "origination_date")
    )
    train_sizes = _usable_folds(folds_df)
    if not train_sizes:
        return records_to_dataframe(features_df.sparkSession, [], WALK_FORWARD_COLUMNS)
    with TrainingSets.of(
        folds_df, [f"first_train_fold <= {fold}" for fold in train_sizes]
    ) as training_sets:
        learners = dict(zip(train_sizes, fit_boosted_trees(training_sets, settings)))
    keys = ["test_fold"]
    counts = metrics.count_by_score(
        with_margin_by_fold(folds_df, "test_fold", learners),
        "1 / (1 + exp(-margin))",
        by=keys,
    )
    return project(
        metrics.compute_auc_metrics(metrics.threshold_curve(counts, keys), keys),
        fold_no="test_fold",
        train_rows=f"bigint({lookup('test_fold', train_sizes)})",
        test_rows="labelled",
        test_defaults="positives",
        auc_roc=round_half_even("auc_roc", 4),
        auc_mean=round_half_even("avg(auc_roc) OVER ()", 4),
        auc_std=round_half_even("stddev_pop(auc_roc) OVER ()", 4),
    )


def compute_walk_forward_metrics(
    features_df: DataFrame, settings: BoostingSettings = WALK_FORWARD_TREES
) -> dict:
    """Return ``walk_forward_auc`` results keyed by audit record field. Data without origination dates has no folds."""
    folds = []
    if "origination_date" in features_df.columns:
        fold_metrics = collect_bounded(
            walk_forward_auc(features_df, settings),
            sampling.WALK_FORWARD_FOLDS,
            "folds",
        )
        folds = fold_metrics.sort_by("fold_no").to_pylist()
    return {
        "walk_forward_mean": folds[0]["auc_mean"] if folds else None,
        "walk_forward_std": folds[0]["auc_std"] if folds else None,
        "walk_forward_folds": [
            {name: fold[name] for name in RECORDED_FOLD_COLUMNS} for fold in folds
        ],
    }


def _usable_folds(folds_df: DataFrame) -> dict[int, int]:
    """Return the training row count of each fold that is not skipped."""
    count_exprs = {
        f"fold_{fold}": struct(
            train_rows=f"count_if(first_train_fold <= {fold})",
            train_defaults=f"count_if(first_train_fold <= {fold} AND is_default = 1)",
            test_rows=f"count_if(test_fold = {fold})",
            test_defaults=f"count_if(test_fold = {fold} AND is_default = 1)",
        )
        for fold in range(sampling.WALK_FORWARD_FOLDS)
    }
    return {
        fold: stats.train_rows
        for fold, stats in enumerate(aggregate_by(folds_df, **count_exprs).first())
        if 0 < stats.train_defaults < stats.train_rows
        and MIN_TEST_DEFAULTS <= stats.test_defaults < stats.test_rows
    }
