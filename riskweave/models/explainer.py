"""Exact Shapley (SHAP) values of the credit features for a boosted-tree margin.

The value of a feature coalition is the mean margin over the background rows with those features set
to the borrower's values (interventional TreeSHAP, Lundberg et al., 2020). This value is additive over
leaves, and each leaf depends only on which of its few conditions a row satisfies. Per-leaf Shapley values
are therefore averaged over the background once, which reduces explaining a borrower to table lookups.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweave.functions.formulas import with_columns, with_constants
from riskweave.functions.numeric import EXACT_DECIMALS, EPSILON
from riskweave.models.batches import predict_in_batches
from riskweave.models.credit import BoostedLearner, CreditModel
from riskweave.models.trees import Leaf
from riskweave.operators.features import model_input_exprs
from riskweave.schemas import CREDIT_FEATURES, to_ddl

# Number of top features reported in each direction (raising and lowering risk).
MAIN_FACTORS = 5

_EXPLANATION_COLUMNS = {
    "contributions": "array<double>",
    "raising": "array<int>",
    "lowering": "array<int>",
}

# (feature index, threshold) pairs. A row's outcome has one bit per pair, set if the feature exceeds the threshold.
Splits = tuple[tuple[int, float], ...]


@dataclass(frozen=True)
class Explainer:
    """Explains the uncalibrated log-odds of ``trees`` relative to ``background`` rows of credit features."""

    trees: BoostedLearner
    background: Sequence[Mapping[str, float]]

    def __post_init__(self):
        if not self.background:
            raise ValueError("An explainer needs at least one background row.")

    @cached_property
    def base_value(self) -> float:
        """The mean margin of the background rows. A borrower's contributions sum to their margin minus this value."""
        return float(self.trees.margin_function()(self._background_inputs).mean())

    def explains(self, model: CreditModel) -> bool:
        """Return whether this explainer's trees match the model's ``explained_trees``."""
        return self.trees.leaves == model.explained_trees.leaves

    def with_contributions(self, df: DataFrame) -> DataFrame:
        """Add ``base_value`` and the ``contributions`` array, in ``CREDIT_FEATURES`` order.

        ``raising`` and ``lowering`` hold the indices of the largest and smallest contributions, most
        extreme first. Ties are broken by feature order.
        """
        shap_tables = self._payout_tables

        def explain(inputs: np.ndarray) -> pa.Array:
            contributions = np.zeros_like(inputs)
            for splits, shap_by_feature in shap_tables.items():
                outcomes = _evaluate_splits(splits, inputs)
                for feature, shap_values in shap_by_feature.items():
                    contributions[feature] += shap_values.take(outcomes)
            shap_by_row = np.where(
                np.abs(contributions) > EPSILON, contributions, 0.0
            ).T
            rounded = shap_by_row.round(EXACT_DECIMALS)
            raising, lowering = (
                keys.argsort(axis=1, kind="stable")[:, :MAIN_FACTORS]
                for keys in (-rounded, rounded)
            )
            fields = (shap_by_row, raising.astype(np.int32), lowering.astype(np.int32))
            return pa.StructArray.from_arrays(
                [_to_list_array(field) for field in fields], list(_EXPLANATION_COLUMNS)
            )

        explained_df = df.withColumn(
            "parts",
            predict_in_batches(
                explain, model_input_exprs(df), to_ddl(_EXPLANATION_COLUMNS)
            ),
        )
        flat_df = with_columns(
            explained_df, **{name: f"parts.{name}" for name in _EXPLANATION_COLUMNS}
        ).drop("parts")
        return with_constants(flat_df, base_value=self.base_value)

    @cached_property
    def _background_inputs(self) -> np.ndarray:
        return np.array(
            [[row[name] for row in self.background] for name in CREDIT_FEATURES],
            dtype=float,
        )

    @cached_property
    def _payout_tables(self) -> dict[Splits, dict[int, np.ndarray]]:
        """Lookup tables of SHAP values by feature and split outcome. Leaves with the same splits share a table."""
        shap_tables = {}
        for leaf in (leaf for tree in self.trees.leaves for leaf in tree if leaf.box):
            bounds = (
                (feature, bound)
                for feature, interval in leaf.box.items()
                for bound in interval
            )
            splits = tuple(sorted(split for split in bounds if math.isfinite(split[1])))
            masks = _conditions_met(leaf, splits)
            n_features = len(leaf.box)
            counts = np.bincount(
                masks[_evaluate_splits(splits, self._background_inputs)],
                minlength=1 << n_features,
            )
            shap_by_feature = shap_tables.setdefault(splits, defaultdict(float))
            for feature, shap_sums in zip(
                leaf.box, _unit_shapley_values(n_features) @ counts
            ):
                shap_by_feature[feature] += shap_sums[masks] * (
                    leaf.value / len(self.background)
                )
        return shap_tables


def _evaluate_splits(splits: Splits, inputs: np.ndarray) -> np.ndarray:
    outcomes = np.zeros(inputs.shape[1], np.min_scalar_type(1 << len(splits)))
    for feature, threshold in reversed(splits):
        outcomes += outcomes + (inputs[feature] > threshold).view(np.uint8)
    return outcomes.astype(np.intp)


def _conditions_met(leaf: Leaf, splits: Splits) -> np.ndarray:
    """Map each outcome of the leaf's splits to a bitmask of the features whose condition is satisfied."""
    split_bits = {split: 1 << position for position, split in enumerate(splits)}
    outcomes, masks = np.arange(1 << len(splits)), 0
    for player, (feature, interval) in enumerate(leaf.box.items()):
        lower_bit, upper_bit = (
            split_bits.get((feature, bound), 0) for bound in interval
        )
        masks = masks | (outcomes & (lower_bit | upper_bit) == lower_bit) << player
    return masks


@cache
def _unit_shapley_values(players: int) -> np.ndarray:
    """Return Shapley values for a leaf of value 1, indexed by player (feature), borrower mask and background mask.

    The leaf is reached when the coalition includes every feature whose condition only the borrower satisfies,
    and none that only the background row satisfies. The former contribute positively, the latter negatively.
    """
    n_masks = 1 << players
    values = np.zeros((players, n_masks, n_masks))
    for borrower, background in product(range(n_masks), repeat=2):
        if borrower | background != n_masks - 1:
            continue
        n_differing = (borrower ^ background).bit_count()
        for exclusive_mask, sign in (
            (borrower & ~background, 1),
            (background & ~borrower, -1),
        ):
            members = [
                player for player in range(players) if exclusive_mask >> player & 1
            ]
            for player in members:
                values[player, borrower, background] = sign / (
                    len(members) * math.comb(n_differing, len(members))
                )
    return values


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )
