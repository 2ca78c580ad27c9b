"""Score the loan book with the served credit model under baseline conditions, and aggregate the scores."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.cluster import run_concurrently
from riskweave.models import credit
from riskweave.models.credit import CreditModel
from riskweave.operators import display, features, portfolio, scaling
from riskweave.operators.decisions import RESULT_COLUMNS, RiskPolicy
from riskweave.schemas import BORROWER_COLUMNS, CREDIT_FEATURES
from riskweave.sources.formats import CSV
from riskweave.sources.inputs import read_table
from riskweave.sources.paths import resolve_output_folder
from riskweave.sources.served_models import ServedModels
from riskweave.sources.tables import Table


def load_featured_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all borrowers and add the credit features under baseline conditions."""
    return features.with_credit_features(read_table(spark, data_dir, "borrowers"))


def load_book_and_model(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> tuple[DataFrame, CreditModel]:
    """Return the loan book with features and the served model, which loads while the feature plan is built."""
    served_models = ServedModels.at(spark, data_dir, models_dir)
    book, model = run_concurrently(
        spark, lambda: load_featured_book(spark, data_dir), served_models.credit
    )
    return book, model


def load_scored_book(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Load the loan book with features and score it with the served model."""
    book, model = load_book_and_model(spark, data_dir, models_dir)
    return model.score(book, policy)


def borrower_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's encoded employment and region, ratios and policy flag. Unknown values stay null."""
    return features.with_borrower_features(
        read_table(spark, data_dir, "borrowers")
    ).selectExpr(
        "client_id",
        "employment_code",
        "region_risk",
        "income_log",
        "credit_maturity",
        "loan_to_income",
        "financial_burden",
        "payment_history_score",
        "rule_flag",
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's 21 features in the order the model expects."""
    return features.feature_matrix(load_featured_book(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale the model features using statistics from the whole loan book."""
    matrix = feature_matrix(spark, data_dir)
    return scaling.standardize(matrix, scaling.fit_scales(matrix, CREDIT_FEATURES))


def score_borrowers(
    spark: SparkSession,
    data_dir: str,
    policy: RiskPolicy = RiskPolicy(),
    models_dir: str | None = None,
) -> DataFrame:
    """Return each borrower's probability of default, risk level, decision and credit score."""
    return load_scored_book(spark, data_dir, models_dir, policy).selectExpr(
        "client_id", *RESULT_COLUMNS
    )


def scored_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Export the scored borrowers as CSV, overwriting the previous export, and read the result back."""
    export = Table(
        resolve_output_folder(spark, output_dir) / "scored_export",
        {**BORROWER_COLUMNS, **RESULT_COLUMNS},
        CSV,
    )
    export.replace(load_scored_book(spark, data_dir, models_dir))
    return export.read()


def portfolio_kpis(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute the KPIs of the scored loan book."""
    return portfolio.compute_kpis(load_scored_book(spark, data_dir, models_dir))


def risk_by_region(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Rank regions by mean probability of default and include their share of high-risk borrowers."""
    return portfolio.risk_by_region(load_scored_book(spark, data_dir, models_dir))


def pd_histogram(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute a histogram of the probability of default for each risk level."""
    return portfolio.pd_histogram(load_scored_book(spark, data_dir, models_dir))


def riskiest_borrowers(
    spark: SparkSession, data_dir: str, count: int = 10, models_dir: str | None = None
) -> DataFrame:
    """Return the top ``count`` borrowers by probability of default, formatted for display."""
    return display.format_borrower_listing(
        portfolio.get_riskiest_borrowers(
            load_scored_book(spark, data_dir, models_dir), count
        )
    )


def feature_importance(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Rank the credit features by their gain in the served model's trees."""
    if models_dir:
        return ServedModels.at(spark, data_dir, models_dir).credit().importances(spark)
    return credit.feature_importance(read_table(spark, data_dir, "credit_trees"))
