"""Calibrated probability of default (PD) model: a logistic regression and a boosted-tree learner per fold."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.errors import ModelNotFoundError
from riskweave.functions.formulas import (
    with_columns,
    format_literals,
    require_columns,
    aggregate_by,
    pad_groups,
)
from riskweave.models.batches import predict_in_batches
from riskweave.models.trees import Leaf, Node, TreeEnsembleScorer, leaves_by_tree
from riskweave.operators.decisions import BLENDED_PD, RiskPolicy, apply_risk_policy
from riskweave.operators.features import model_input_exprs
from riskweave.operators.ordering import top_n
from riskweave.schemas import CREDIT_FEATURES, to_ddl

TOP_FEATURES = 10
IMPORTANCE_COLUMNS = {
    "feature": "string",
    "importance": "double",
    "place": "int",
    "in_top_ten": "boolean",
}

Knots = Sequence[Mapping[str, float]]

# Maps an (n_features, n_rows) matrix to one value per row. These functions are serialized to the executors.
BatchFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LinearLearner:
    """Logistic regression model. Each term holds a ``feature`` with its ``center``, ``spread`` and ``weight``."""

    intercept: float
    terms: Sequence[Mapping[str, Any]]

    def __post_init__(self):
        require_columns(
            CREDIT_FEATURES,
            (term["feature"] for term in self.terms),
            "the model's inputs",
        )

    def margin_function(self) -> BatchFunction:
        """Return a batch function that computes log-odds."""
        intercept = self.intercept
        terms = [
            (CREDIT_FEATURES.index(term["feature"]), term)
            for term in self.terms
            if term["spread"]
        ]

        def predict_margin(inputs: np.ndarray) -> np.ndarray:
            margins = np.full(inputs.shape[1], intercept)
            for feature_idx, term in terms:
                margins += (inputs[feature_idx] - term["center"]) * (
                    term["weight"] / term["spread"]
                )
            return margins

        return predict_margin


@dataclass(frozen=True)
class BoostedLearner:
    """Boosted trees stored as node rows. ``leaf_value`` is in log-odds, already scaled by the learning rate."""

    intercept: float
    nodes: Sequence[Node]

    @cached_property
    def leaves(self) -> list[list[Leaf]]:
        """The leaves, grouped by tree."""
        return leaves_by_tree(self.nodes, CREDIT_FEATURES, itemgetter("leaf_value"))

    def margin_function(self) -> BatchFunction:
        """Return a batch function that computes log-odds."""
        intercept, scorer = self.intercept, self._tree_sum
        return lambda inputs: intercept + scorer(inputs)

    @cached_property
    def _tree_sum(self) -> TreeEnsembleScorer:
        return TreeEnsembleScorer(self.leaves)


Learner = LinearLearner | BoostedLearner


@dataclass(frozen=True)
class CalibratedLearner:
    """A learner and the calibration knots that map its ``margin`` to a ``probability``."""

    learner: Learner
    knots: Knots

    def probability_function(self) -> BatchFunction:
        """Return a batch function that linearly interpolates probabilities between knots, clamping at both ends."""
        margin_fn = self.learner.margin_function()
        margins, probabilities = (
            np.array([knot[name] for knot in self.knots])
            for name in ("margin", "probability")
        )
        return lambda inputs: np.interp(margin_fn(inputs), margins, probabilities)


@dataclass(frozen=True)
class FoldLearners:
    """The linear and boosted learners fitted on the same fold."""

    linear: CalibratedLearner
    boosted: CalibratedLearner


@dataclass(frozen=True)
class CreditModel:
    """Predicts PD by averaging each learner's calibrated probability across folds and blending the two means."""

    folds: Sequence[FoldLearners]

    def __post_init__(self):
        if not self.folds or not all(fold.boosted.learner.nodes for fold in self.folds):
            raise ModelNotFoundError(
                "The credit model has no folds or no trees; train one first."
            )

    @classmethod
    def from_rows(
        cls, fold_rows: Sequence[Mapping[str, Any]], node_rows: Sequence[Node]
    ) -> "CreditModel":
        """Build the model from rows of the ``credit_folds`` and ``credit_trees`` tables, in any order."""
        nodes = defaultdict(list)
        for node in node_rows:
            nodes[node["fold_no"]].append(node)
        return cls(
            [
                FoldLearners(
                    CalibratedLearner(
                        LinearLearner(row["lr_intercept"], row["lr_terms"]),
                        row["lr_knots"],
                    ),
                    CalibratedLearner(
                        BoostedLearner(row["gbm_intercept"], nodes[row["fold_no"]]),
                        row["gbm_knots"],
                    ),
                )
                for row in sorted(fold_rows, key=itemgetter("fold_no"))
            ]
        )

    @property
    def explained_trees(self) -> BoostedLearner:
        """The first fold's boosted trees, which are used for explanations."""
        return self.folds[0].boosted.learner

    def fold_rows(self) -> list[dict[str, Any]]:
        """Serialize the folds as ``credit_folds`` rows."""
        return [
            {
                "fold_no": fold_no,
                "lr_intercept": fold.linear.learner.intercept,
                "lr_terms": fold.linear.learner.terms,
                "lr_knots": fold.linear.knots,
                "gbm_intercept": fold.boosted.learner.intercept,
                "gbm_knots": fold.boosted.knots,
            }
            for fold_no, fold in enumerate(self.folds)
        ]

    def node_rows(self) -> list[Node]:
        """Serialize the tree nodes as ``credit_trees`` rows."""
        nodes_by_fold = enumerate(fold.boosted.learner.nodes for fold in self.folds)
        return [
            {**node, "fold_no": fold_no}
            for fold_no, nodes in nodes_by_fold
            for node in nodes
        ]

    def importances(self, spark: SparkSession) -> DataFrame:
        """Compute ``feature_importance`` for this model's trees."""
        nodes = pa.Table.from_pylist(self.node_rows()).select(
            ["fold_no", "is_leaf", "feature", "gain"]
        )
        return feature_importance(spark.createDataFrame(nodes))

    def with_probabilities(self, features_df: DataFrame) -> DataFrame:
        """Add unrounded ``pd_lr``, ``pd_gbm`` and ``pd`` to a batch or streaming DataFrame of borrower features."""
        linear = [fold.linear for fold in self.folds]
        boosted = [fold.boosted for fold in self.folds]
        return with_columns(
            with_calibrated_means(features_df, pd_lr=linear, pd_gbm=boosted),
            pd=BLENDED_PD,
        )

    def score(
        self, features_df: DataFrame, policy: RiskPolicy = RiskPolicy()
    ) -> DataFrame:
        """Add the rounded probabilities, ``risk_level``, ``decision`` and ``credit_score``."""
        return apply_risk_policy(self.with_probabilities(features_df), policy)


def with_calibrated_means(
    df: DataFrame, **groups: Sequence[CalibratedLearner]
) -> DataFrame:
    """Add one column per named group of learners, holding the group's mean calibrated probability."""
    predictors = {
        name: [learner.probability_function() for learner in learners]
        for name, learners in groups.items()
    }

    def predict(inputs: np.ndarray) -> pa.Array:
        means = [
            sum(fn(inputs) for fn in group_fns) / len(group_fns)
            for group_fns in predictors.values()
        ]
        return pa.StructArray.from_arrays(means, names=list(predictors))

    means_col = predict_in_batches(
        predict, model_input_exprs(df), to_ddl(dict.fromkeys(groups, "double"))
    )
    return with_columns(
        df.withColumn("means", means_col), **{name: f"means.{name}" for name in groups}
    ).drop("means")


def with_margin(df: DataFrame, learner: Learner) -> DataFrame:
    """Add one learner's uncalibrated log-odds as ``margin``."""
    margin_fn = learner.margin_function()
    margin_col = predict_in_batches(
        lambda inputs: pa.array(margin_fn(inputs)), model_input_exprs(df), "double"
    )
    return df.withColumn("margin", margin_col)


def with_margin_by_fold(
    df: DataFrame, fold_col: str, learners: Mapping[int, Learner]
) -> DataFrame:
    """Filter to rows whose ``fold_col`` value has a learner, and add that learner's log-odds as ``margin``."""
    margin_fns = {
        fold_no: learner.margin_function() for fold_no, learner in learners.items()
    }

    def predict(inputs: np.ndarray) -> pa.Array:
        margins = np.empty(inputs.shape[1])
        for fold_no, margin_fn in margin_fns.items():
            fold_mask = inputs[-1] == fold_no
            margins[fold_mask] = margin_fn(inputs[:-1, fold_mask])
        return pa.array(margins)

    margin_col = predict_in_batches(
        predict, {**model_input_exprs(df), fold_col: f"double({fold_col})"}, "double"
    )
    return df.filter(f"{fold_col} IN ({format_literals(learners)})").withColumn(
        "margin", margin_col
    )


def feature_importance(nodes: DataFrame) -> DataFrame:
    """Rank all credit features by their share of each fold's split ``gain``, averaged across folds."""
    splits = pad_groups(nodes.filter("NOT is_leaf"), "feature", CREDIT_FEATURES)
    # Only one row per fold and feature remains, so coalesce to one partition to avoid further shuffles.
    gains = aggregate_by(splits, "fold_no", "feature", gain="sum(gain)").coalesce(1)
    shares = with_columns(
        gains,
        share="gain / sum(gain) OVER (PARTITION BY fold_no)",
        folds="size(collect_set(fold_no) OVER ())",
    )
    importances = aggregate_by(
        shares, "feature", importance="coalesce(try_divide(sum(share), max(folds)), 0D)"
    )
    ranked_df = top_n(
        importances, len(CREDIT_FEATURES), [F.desc("importance"), "feature"]
    )
    return with_columns(ranked_df, in_top_ten=f"place <= {TOP_FEATURES}")
