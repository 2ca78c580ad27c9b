"""Training jobs: data splits, individual learners, and end-to-end credit and fraud model training."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from riskweave.defaults import SEED
from riskweave.errors import InsufficientDataError
from riskweave.functions.formulas import records_to_dataframe, project
from riskweave.functions.numeric import round_half_even
from riskweave.models import boosting, credit, logistic, training, validation
from riskweave.models.isolation import ForestSettings, fit_fraud_detector
from riskweave.models.training import TrainingSettings
from riskweave.models.training_sets import TrainingSets
from riskweave.operators import features, fraud, fraud_monitoring, metrics, sampling
from riskweave.operators.decisions import RESULT_COLUMNS
from riskweave.operators.fingerprint import fingerprint
from riskweave.plans.credit import feature_matrix, load_featured_book
from riskweave.schemas import CREDIT_FEATURES
from riskweave.sources.formats import CSV
from riskweave.sources.inputs import read_table
from riskweave.sources.model_store import ModelStore, get_model_store
from riskweave.sources.paths import resolve_output_folder
from riskweave.sources.tables import Table

_SPLIT_COLUMNS = ("client_id", "is_default", "subset")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign labelled borrowers to an exact 80/20 train/test split, stratified by default label."""
    return sampling.with_train_test_split(_read_labels(spark, data_dir), seed=seed)


def calibration_folds(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign labelled borrowers to five equally sized stratified folds."""
    return sampling.with_stratified_folds(_read_labels(spark, data_dir), seed=seed)


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number labelled borrowers in origination order and assign their walk-forward test and training folds."""
    borrowers_df = read_table(
        spark, data_dir, "borrowers", ["client_id", "is_default", "origination_date"]
    )
    folds_df = sampling.with_walk_forward_folds(borrowers_df)
    return folds_df.selectExpr("client_id", "row_no", "test_fold", "first_train_fold")


def background_sample(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return the reproducible sample of borrowers used as the explainer's background dataset."""
    return training.background_sample(load_featured_book(spark, data_dir), seed)


def training_data_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash all model inputs so an audit can check whether two training runs used the same data."""
    return fingerprint(feature_matrix(spark, data_dir), CREDIT_FEATURES)


def fit_logistic(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Fit a logistic model on all labelled borrowers. Return its scaling and coefficients, or no rows if a class is missing."""
    columns = {
        "term": "string",
        "center": "double",
        "spread": "double",
        "coefficient": "double",
    }
    try:
        with TrainingSets.of(
            features.feature_matrix(load_featured_book(spark, data_dir), "is_default")
        ) as training_sets:
            (learner,) = logistic.fit_logistic(training_sets, settings.logistic)
    except InsufficientDataError:
        return records_to_dataframe(spark, [], columns)
    terms = [
        {**term, "term": term["feature"], "coefficient": term["weight"]}
        for term in learner.terms
    ]
    return records_to_dataframe(
        spark,
        [*terms, {"term": "intercept", "coefficient": learner.intercept}],
        columns,
    )


def calibrated_logistic_scores(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return the logistic model's probabilities, calibrated to correct the bias from class balancing."""
    features_df = training.split_book(
        metrics.filter_labelled(load_featured_book(spark, data_dir)), settings
    )
    with training.CrossFitting(features_df, settings) as cross_fitting:
        learners = cross_fitting.logistic()
    return project(
        credit.with_calibrated_means(features_df, pd_lr=learners),
        *_SPLIT_COLUMNS,
        pd_lr=round_half_even("pd_lr", 4)
    )


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Fit boosted trees on the training set, save them, and return uncalibrated train and test predictions."""
    features_df = training.split_book(
        metrics.filter_labelled(load_featured_book(spark, data_dir)), settings
    )
    with TrainingSets.of(features_df, ["subset = 'train'"]) as training_sets:
        (trees,) = boosting.fit_boosted_trees(training_sets, settings.boosting)
    store = get_model_store(resolve_output_folder(spark, output_dir))
    store.save_boosted_trees(trees)
    predictions_df = credit.with_margin(features_df, store.load_boosted_trees())
    return project(
        predictions_df, *_SPLIT_COLUMNS, "margin", probability="1 / (1 + exp(-margin))"
    )


def walk_forward_auc(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Compute ROC AUC per walk-forward fold, training on older loans and testing on the next ones."""
    return validation.walk_forward_auc(
        load_featured_book(spark, data_dir), settings.walk_forward
    )


def train_credit_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train and save the credit model with its audit record and feature importances, then reload it and score borrowers."""
    folder = resolve_output_folder(spark, output_dir)
    training_result = training.train_credit_model(
        load_featured_book(spark, data_dir), settings
    )
    store = get_model_store(folder)
    store.save_credit(training_result.model, training_result.record)
    model = store.load_credit()
    Table(folder / "feature_importance", credit.IMPORTANCE_COLUMNS, CSV).replace(
        model.importances(spark)
    )
    return model.score(training_result.matrix).selectExpr(
        *_SPLIT_COLUMNS, *RESULT_COLUMNS
    )


def train_fraud_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train an unsupervised isolation forest on all transactions, save it, and return the scored transactions."""
    transactions_df = read_table(
        spark, data_dir, "card_transactions", ["transaction_id", *fraud.SCORE_INPUTS]
    )
    scored_df = train_and_score(
        transactions_df,
        get_model_store(resolve_output_folder(spark, output_dir)),
        settings,
    )
    return scored_df.selectExpr(
        "transaction_id",
        "raw_score",
        "anomaly_score",
        "rule_score",
        *fraud.RESULT_COLUMNS
    )


def train_and_score(
    transactions_df: DataFrame,
    store: ModelStore,
    settings: ForestSettings,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Fit an isolation forest, score transactions, and save the model with its metrics. Streaming reuses the score range."""
    detector = fit_fraud_detector(transactions_df, settings)
    scored_df, score_range = detector.score_and_keep(
        transactions_df, passthrough_columns
    )
    totals = fraud_monitoring.compute_totals(scored_df)
    training_metrics = {
        "trained_on": totals["total_transactions"],
        "detected_fraud_rate": totals["fraud_rate"],
    }
    store.save_fraud(
        detector,
        {**training_metrics, "score_range": asdict(score_range), **asdict(settings)},
    )
    return scored_df


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_labelled(
        read_table(spark, data_dir, "borrowers", ["client_id", "is_default"])
    )
