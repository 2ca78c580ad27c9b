"""Tests for optimized tree scoring and SHAP values against naive traversal and brute-force coalition enumeration."""

import tracemalloc
from itertools import combinations
from math import comb
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest

from riskweave.models import trees
from riskweave.models.credit import BoostedLearner
from riskweave.models.explainer import Explainer
from riskweave.operators import factors
from riskweave.schemas import CREDIT_FEATURES
from tests.support import collect_column, collect_rows

USED_FEATURES = CREDIT_FEATURES[:5]


def make_random_nodes(rng, num_trees, max_depth):
    """Generate random trees with unreachable branches and integer thresholds, so inputs often equal a threshold."""
    nodes = []
    for tree_no in range(num_trees):
        pending = [1]
        for node_no in pending:
            is_leaf = node_no >= 2 ** max_depth or rng.random() < 0.1
            split = {
                "feature": USED_FEATURES[rng.integers(len(USED_FEATURES))],
                "threshold": float(rng.integers(-3, 4)),
            }
            leaf = {"is_leaf": is_leaf, "leaf_value": rng.normal()}
            nodes.append({"tree_no": tree_no, "node_no": node_no, **split, **leaf})
            pending += [] if is_leaf else [2 * node_no, 2 * node_no + 1]
    return nodes


def make_random_rows(rng, num_rows):
    values = rng.integers(-4, 5, (num_rows, len(CREDIT_FEATURES))).astype(float)
    return [dict(zip(CREDIT_FEATURES, row)) for row in values.tolist()]


def make_tree_walker(nodes):
    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    roots = [node for node in nodes if node["node_no"] == 1]

    def score_row(row):
        total = 0.0
        for node in roots:
            while not node["is_leaf"]:
                node = nodes_by_key[
                    node["tree_no"],
                    2 * node["node_no"] + (row[node["feature"]] > node["threshold"]),
                ]
            total += node["leaf_value"]
        return total

    return score_row


def to_feature_batch(rows):
    return np.array([[row[name] for row in rows] for name in USED_FEATURES])


def test_large_ensemble_scoring_has_low_peak_memory():
    rng = np.random.default_rng(9)
    margin_fn = BoostedLearner(0.0, make_random_nodes(rng, 300, 4)).margin_function()
    inputs = to_feature_batch(make_random_rows(rng, 2000))
    tracemalloc.start()
    try:
        margin_fn(inputs)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1_500_000


@pytest.mark.parametrize("summer", [trees.TreeEnsembleScorer, trees.StepFunctionScorer])
@pytest.mark.parametrize(("count", "depth"), [(1, 0), (300, 4), (30, 8)])
def test_scores_match_naive_tree_traversal(summer, count, depth):
    rng = np.random.default_rng(depth)
    nodes = make_random_nodes(rng, count, depth)
    rows = make_random_rows(rng, 700)
    scorer = summer(
        trees.leaves_by_tree(reversed(nodes), USED_FEATURES, itemgetter("leaf_value"))
    )
    assert scorer(to_feature_batch(rows)) == pytest.approx(
        list(map(make_tree_walker(nodes), rows)), abs=1e-11
    )


@pytest.mark.parametrize("summer", [trees.TreeEnsembleScorer, trees.StepFunctionScorer])
def test_scores_are_identical_regardless_of_batching(summer, monkeypatch):
    monkeypatch.setattr(trees, "_MAX_KEPT_STEPS", 100)
    rng = np.random.default_rng(1)
    leaves = trees.leaves_by_tree(
        make_random_nodes(rng, 40, 5), USED_FEATURES, itemgetter("leaf_value")
    )
    rows = make_random_rows(rng, 200)
    row_scorer = summer(leaves)
    assert [row_scorer(to_feature_batch([row]))[0] for row in rows[::-1]] == summer(
        leaves
    )(to_feature_batch(rows)).tolist()[::-1]


def test_contributions_match_brute_force_shapley_values(spark):
    rng = np.random.default_rng(2)
    nodes = make_random_nodes(rng, 12, 4)
    background = make_random_rows(rng, 9)
    borrowers = make_random_rows(rng, 10)
    score_row = make_tree_walker(nodes)

    def sum_weighted_contributions(borrower, feature):
        def evaluate_coalition(coalition):
            return np.mean(
                [
                    score_row(row | {name: borrower[name] for name in coalition})
                    for row in background
                ]
            )

        other_features = [name for name in USED_FEATURES if name != feature]
        coalitions = (
            coalition
            for size in range(len(USED_FEATURES))
            for coalition in combinations(other_features, size)
        )
        return sum(
            (evaluate_coalition((*coalition, feature)) - evaluate_coalition(coalition))
            / comb(len(other_features), len(coalition))
            for coalition in coalitions
        )

    explainer = Explainer(BoostedLearner(0.7, nodes), background)
    for row in collect_rows(
        explainer.with_contributions(
            spark.createDataFrame(pa.Table.from_pylist(borrowers))
        )
    ):
        expected = [
            sum_weighted_contributions(row, feature) / len(USED_FEATURES)
            for feature in USED_FEATURES
        ]
        assert row["contributions"] == pytest.approx(
            expected + [0] * (len(CREDIT_FEATURES) - len(USED_FEATURES)), abs=1e-9
        )
        assert row["base_value"] + sum(row["contributions"]) == pytest.approx(
            0.7 + score_row(row)
        )


def test_factors_with_equal_contributions_keep_feature_order(spark):
    stump = [
        {
            "tree_no": 0,
            "node_no": 1,
            "is_leaf": False,
            "feature": "debt_ratio",
            "threshold": 0.5,
        },
        {"tree_no": 0, "node_no": 2, "is_leaf": True, "leaf_value": 0.0},
        {"tree_no": 0, "node_no": 3, "is_leaf": True, "leaf_value": 0.25},
    ]
    borrower = pa.Table.from_pylist(
        [{"client_id": 1, **dict.fromkeys(CREDIT_FEATURES, 1.0)}]
    )
    explainer = Explainer(
        BoostedLearner(0.0, stump), [dict.fromkeys(CREDIT_FEATURES, 0.0)]
    )
    contributions_df = explainer.with_contributions(spark.createDataFrame(borrower))
    unused_features = [
        "age",
        "income_log",
        "employment_code",
        "credit_maturity",
        "num_loans",
    ]
    assert collect_column(
        factors.explode_main_factors(contributions_df), "feature", "side", "place"
    ) == [*unused_features, "debt_ratio", *unused_features[:4]]
    assert collect_column(factors.with_factor_text(contributions_df), "reasons") == [
        "Raising risk: debt_ratio +0.250, age +0.000, income_log +0.000;"
        " lowering risk: age +0.000, income_log +0.000, employment_code +0.000"
    ]
