"""Fraud detection with an isolation forest (Liu, Ting and Zhou, 2008), which MLlib does not provide.

Random splits isolate unusual transactions early, so a short mean path length indicates an anomaly.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.cluster import collect_bounded, materialize
from riskweave.defaults import SEED
from riskweave.errors import ModelNotFoundError, InsufficientDataError
from riskweave.functions.formulas import (
    with_columns,
    literal,
    project,
    require_columns,
    aggregate_by,
)
from riskweave.models.batches import predict_in_batches
from riskweave.models.trees import MAX_NODES, Node, StepFunctionScorer, leaves_by_tree
from riskweave.operators import fraud
from riskweave.operators.fraud import ANOMALY_FEATURES, ScoreRange
from riskweave.operators.sampling import uniform_sample
from riskweave.schemas import FRAUD_TREE_COLUMNS, arrow_schema, to_ddl


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``contamination``, the expected fraud rate, is recorded but does not affect scores."""

    trees: int = 200
    sample_rows: int = 256
    contamination: float = 0.05
    seed: int = SEED


@dataclass(frozen=True)
class FraudDetector:
    """An isolation forest stored as rows of the ``fraud_trees`` table."""

    nodes: Sequence[Node]

    def __post_init__(self):
        if not self.nodes:
            raise ModelNotFoundError(
                "The fraud detector has no trees; train one first."
            )

    def score(self, transactions: DataFrame, score_range: ScoreRange) -> DataFrame:
        """Add raw, anomaly, rule and fraud scores, the flag and the category to every row of a batch or stream."""
        return self._judge(self._measure(transactions), score_range)

    def score_once(
        self, raw_df: DataFrame, score_range: ScoreRange, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Score and deduplicate transactions, keeping the transaction ID and ``extra_cols``."""
        return self._judge(self._measure_once(raw_df, extra_cols), score_range)

    def score_range(self, raw_df: DataFrame) -> ScoreRange:
        """Return a batch's min and max raw scores. Duplicates do not affect them, so no input rows are shuffled."""
        return self._range_of(self._measure(raw_df))

    def score_and_keep(
        self,
        raw_df: DataFrame,
        extra_cols: Sequence[str] = (),
        deduplicate: bool = True,
    ) -> tuple[DataFrame, ScoreRange]:
        """Score like ``score_once`` using the batch's own score range, for results that are read more than once.

        The forest is applied in a single scan, and the intermediate scores are materialized to shared storage.
        If the rows are known to be unique, set ``deduplicate`` to False to avoid the shuffle.
        """
        scores_df = materialize(self._measure_once(raw_df, extra_cols, deduplicate))
        score_range = self._range_of(scores_df)
        return self._judge(scores_df, score_range), score_range

    def _measure_once(
        self, raw_df: DataFrame, extra_cols: Sequence[str], deduplicate: bool = True
    ) -> DataFrame:
        """Compute ``mean_path`` and ``rule_score`` before deduplicating, to avoid shuffling all the input columns."""
        keys = dict.fromkeys(["transaction_id", *extra_cols])
        if not deduplicate:
            return self._measure(raw_df).selectExpr(*keys, "mean_path", "rule_score")
        return aggregate_by(
            self._measure(raw_df),
            *keys,
            mean_path="max(mean_path)",
            rule_score="max(rule_score)",
        )

    def _range_of(self, scores_df: DataFrame) -> ScoreRange:
        paths = aggregate_by(
            scores_df, shortest="min(mean_path)", longest="max(mean_path)"
        )
        (bounds,) = paths.selectExpr(
            *(f"coalesce({self._raw_score(name)}, 0D)" for name in paths.columns)
        ).collect()
        return ScoreRange(*bounds)

    def _measure(self, transactions: DataFrame) -> DataFrame:
        require_columns(transactions.columns, fraud.SCORE_INPUTS, "the transactions")
        return transactions.withColumns(
            {"mean_path": self._mean_path, "rule_score": F.expr(fraud.RULE_SCORE)}
        )

    def _judge(self, scores_df: DataFrame, score_range: ScoreRange) -> DataFrame:
        return fraud.classify(
            with_columns(scores_df, raw_score=self._raw_score("mean_path")), score_range
        )

    def _raw_score(self, mean_path_col: str) -> str:
        """Return SQL for the raw score, from -1 (most anomalous) to 0. Trees fitted on one row always give -0.5."""
        expected_length = expected_path_length(
            max(node["sample_rows"] for node in self.nodes)
        )
        return (
            f"-power(2D, -{mean_path_col} / {literal(expected_length)})"
            if expected_length
            else literal(-0.5)
        )

    @cached_property
    def _mean_path(self) -> Column:
        def path_length(leaf: Node) -> float:
            return (
                leaf["node_no"].bit_length()
                - 1
                + expected_path_length(leaf["sample_rows"])
            )

        trees = leaves_by_tree(self.nodes, list(ANOMALY_FEATURES), path_length)
        scorer = StepFunctionScorer(trees)
        n_trees = len(trees)
        return predict_in_batches(
            lambda inputs: pa.array(scorer(inputs) / n_trees),
            ANOMALY_FEATURES,
            "double",
        )


def expected_path_length(n_rows: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return float(n_rows - 1)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


def fit_fraud_detector(
    raw_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> FraudDetector:
    """Fit an isolation forest on deduplicated transactions. Labels are not used.

    Each tree draws its own row indices from the full population. A single pass then samples one
    transaction per distinct index, in random order. This is equivalent to sampling the whole table
    once per tree, but no task ever holds more than the forest's combined sample.
    """
    spark = raw_df.sparkSession
    n_rows = fraud.count_distinct_transactions(raw_df)
    if not n_rows:
        raise InsufficientDataError("There are no transactions to grow a forest on.")
    rng = np.random.default_rng(settings.seed)
    sample_size = min(settings.sample_rows, n_rows)
    row_ids = np.concatenate(
        [rng.choice(n_rows, sample_size, replace=False) for _ in range(settings.trees)]
    )
    unique_ids, pool_idx = np.unique(row_ids, return_inverse=True)
    draws = pa.table(
        {
            "tree_no": np.repeat(np.arange(settings.trees), sample_size),
            "draw_no": pool_idx + 1,
        }
    )

    transactions = fraud.deduplicate_transactions(
        raw_df.selectExpr("transaction_id", *fraud.SCORE_INPUTS)
    )
    pool = uniform_sample(
        transactions,
        "transaction_id",
        len(unique_ids),
        settings.seed,
        "forest",
        population=n_rows,
    )
    samples = project(
        pool.join(F.broadcast(spark.createDataFrame(draws)), "draw_no"),
        "tree_no",
        **ANOMALY_FEATURES,
    )
    node_schema = arrow_schema(FRAUD_TREE_COLUMNS)

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_no = sample["tree_no"][0].as_py()
        # Sines of symmetric hours differ only in the last bit. Round to avoid splitting on floating-point noise.
        rows = np.column_stack([sample[name] for name in ANOMALY_FEATURES]).round(12)
        nodes = _grow_subtree(
            rows,
            1,
            math.ceil(math.log2(len(rows))),
            np.random.default_rng([settings.seed, tree_no]),
        )
        return pa.Table.from_pylist(
            [{"tree_no": tree_no, **node} for node in nodes], node_schema
        )

    n_partitions = min(settings.trees, spark.sparkContext.defaultParallelism)
    forest = (
        samples.repartition(n_partitions, "tree_no")
        .groupBy("tree_no")
        .applyInArrow(fit_tree, to_ddl(FRAUD_TREE_COLUMNS))
    )
    nodes = collect_bounded(forest, MAX_NODES, "forest nodes")
    return FraudDetector(
        nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")]).to_pylist()
    )


def _grow_subtree(
    rows: np.ndarray, node_no: int, remaining_depth: int, rng: np.random.Generator
) -> Iterator[Node]:
    """Split random non-constant features at uniform thresholds until rows are identical or max depth is reached."""
    node = {
        "node_no": node_no,
        "is_leaf": True,
        "feature": "",
        "threshold": 0.0,
        "sample_rows": len(rows),
    }
    mins, maxs = rows.min(axis=0), rows.max(axis=0)
    candidate_features = np.flatnonzero(mins < maxs)
    if not remaining_depth or not len(candidate_features):
        yield node
        return
    feature = candidate_features[rng.integers(len(candidate_features))]
    threshold = min(
        rng.uniform(mins[feature], maxs[feature]),
        math.nextafter(maxs[feature], -math.inf),
    )
    yield {
        **node,
        "is_leaf": False,
        "feature": list(ANOMALY_FEATURES)[feature],
        "threshold": threshold,
    }
    left_mask = rows[:, feature] <= threshold
    yield from _grow_subtree(rows[left_mask], 2 * node_no, remaining_depth - 1, rng)
    yield from _grow_subtree(
        rows[~left_mask], 2 * node_no + 1, remaining_depth - 1, rng
    )
