"""Explain the served credit model's borrower scores with per-feature contributions."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.errors import ModelNotFoundError
from riskweave.models.credit import CreditModel
from riskweave.models.explainer import Explainer
from riskweave.operators import factors
from riskweave.operators.decisions import REJECT
from riskweave.plans.credit import load_book_and_model
from riskweave.sources.served_models import ServedModels


def explain_portfolio(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return exact Shapley contributions to the tree margin per borrower and feature. Positive values raise risk."""
    contributions = factors.explode_contributions(
        _load_explained_book(spark, data_dir, models_dir), "client_id", "base_value"
    )
    return contributions.selectExpr(
        "client_id", "feature", "contribution", "base_value"
    )


def contribution_matrix(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Pivot the Shapley contributions to one row per borrower and one column per feature, like the feature matrix."""
    return factors.pivot_contributions(
        _load_explained_book(spark, data_dir, models_dir), "client_id", "base_value"
    )


def borrower_main_factors(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the top five risk-raising and top five risk-lowering features for each borrower."""
    return factors.explode_main_factors(
        _load_explained_book(spark, data_dir, models_dir)
    )


def rejection_reasons(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the reasons for each rejected application. Contributions are computed only for rejected borrowers."""
    book, model, explainer = _load_book_and_models(spark, data_dir, models_dir)
    rejected = model.score(book).filter(f"decision = '{REJECT}'")
    explained = factors.with_factor_text(explainer.with_contributions(rejected))
    return explained.selectExpr(
        "client_id",
        "pd",
        "raising_factors",
        "lowering_factors",
        "main_contribution",
        "reasons",
    )


def factor_ranking_by_risk(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Rank features by their contribution within each risk level, across all borrowers."""
    book, model, explainer = _load_book_and_models(spark, data_dir, models_dir)
    return factors.rank_features_by(
        explainer.with_contributions(model.score(book)), "risk_level"
    )


def _load_book_and_models(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> tuple[DataFrame, CreditModel, Explainer]:
    book, model = load_book_and_model(spark, data_dir, models_dir)
    explainer = ServedModels.at(spark, data_dir, models_dir).explainer(model)
    if explainer is None:
        raise ModelNotFoundError(
            "The model in service has no explainer; a risk_run builds and saves one."
        )
    return book, model, explainer


def _load_explained_book(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> DataFrame:
    book, _, explainer = _load_book_and_models(spark, data_dir, models_dir)
    return explainer.with_contributions(book)
