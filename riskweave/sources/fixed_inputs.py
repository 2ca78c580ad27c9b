"""Read reference data that does not grow with the portfolio: scenarios, baseline histories and released models.

These tables are collected to the driver with a size check and embedded in the query plan, so no joins are needed.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskweave.cluster import collect_bounded, run_concurrently
from riskweave.errors import (
    MissingColumnsError,
    ModelNotFoundError,
    UnknownScenarioError,
)
from riskweave.models.credit import CreditModel
from riskweave.models.explainer import Explainer
from riskweave.models.isolation import FraudDetector
from riskweave.models.trees import MAX_NODES
from riskweave.operators.stress import Scenario
from riskweave.schemas import CREDIT_FOLD_COLUMNS
from riskweave.sources.inputs import has_table, read_table

MAX_ROWS = {
    "scenarios": 1_000,
    "baseline_history": 10_000,
    "credit_folds": 100,
    "credit_trees": MAX_NODES,
    "fraud_trees": MAX_NODES,
}


def read_scenarios(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> list[Scenario]:
    """Read the named scenarios in the given order, or all scenarios sorted by name. Raise on unknown names."""
    scenarios_by_name = {
        row["scenario"]: Scenario(**row)
        for row in _collect_table(spark, data_dir, "scenarios")
    }
    unknown_names = [name for name in names or () if name not in scenarios_by_name]
    if unknown_names:
        raise UnknownScenarioError(
            f"Unknown scenario {', '.join(unknown_names)}; choose from {', '.join(sorted(scenarios_by_name))}."
        )
    return [
        scenarios_by_name[name]
        for name in dict.fromkeys(names or sorted(scenarios_by_name))
    ]


def read_baseline(spark: SparkSession, data_dir: str) -> dict[str, list[float]]:
    """Read each macro variable's fallback history, oldest value first."""
    histories = defaultdict(list)
    for row in sorted(
        _collect_table(spark, data_dir, "baseline_history"),
        key=lambda row: row["seq_no"],
    ):
        histories[row["macro_variable"]].append(row["obs_value"])
    return dict(histories)


def read_credit_model(spark: SparkSession, data_dir: str) -> CreditModel:
    """Load the released credit model. The ``background`` column is not required."""
    folds, nodes = run_concurrently(
        spark,
        lambda: _collect_model_table(
            spark,
            data_dir,
            "credit_folds",
            [name for name in CREDIT_FOLD_COLUMNS if name != "background"],
        ),
        lambda: _collect_model_table(spark, data_dir, "credit_trees"),
    )
    return CreditModel.from_rows(folds, nodes)


def read_explainer(
    spark: SparkSession, data_dir: str, model: CreditModel
) -> Explainer | None:
    """Load the explainer for the released model's first fold. Return None if ``background`` is missing, null or empty."""
    try:
        folds = _collect_model_table(
            spark, data_dir, "credit_folds", ["fold_no", "background"]
        )
    except MissingColumnsError:
        return None
    background = min(folds, key=lambda row: row["fold_no"])["background"]
    return Explainer(model.explained_trees, background) if background else None


def read_fraud_detector(spark: SparkSession, data_dir: str) -> FraudDetector:
    """Load the released fraud detector."""
    return FraudDetector(_collect_model_table(spark, data_dir, "fraud_trees"))


def _collect_model_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> list[dict]:
    if not has_table(spark, data_dir, name):
        raise ModelNotFoundError(
            f"There is no model table {name} in {data_dir}; train a model first."
        )
    return _collect_table(spark, data_dir, name, columns)


def _collect_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> list[dict]:
    return collect_bounded(
        read_table(spark, data_dir, name, columns), MAX_ROWS[name], name
    ).to_pylist()
