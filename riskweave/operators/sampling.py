"""Reproducible samples, splits and folds of exact size.

Rows are assigned by a seeded hash of their ID (the random key, in column ``lot``), so row order has no effect.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Collection, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.cluster import collect_bounded
from riskweave.defaults import SEED
from riskweave.functions.draws import seeded_hash
from riskweave.functions.formulas import (
    with_columns,
    label_by_thresholds,
    literal,
    format_literals,
    project,
    aggregate_by,
)
from riskweave.operators.metrics import filter_labelled
from riskweave.operators.ordering import top_n, with_row_number

TEST_SHARE = 0.2
CALIBRATION_FOLDS = 5
WALK_FORWARD_FOLDS = 5
WALK_FORWARD_GAP_ROWS = 30

# Random keys are bucketed by their leading bits. The keys are uniform, so the buckets are balanced.
_BUCKET_BITS = 14

# With an expected candidate count of twice the sample size plus this margin, the chance of too few is below 1e-200.
_SPARE_CANDIDATES = 1000

# Maps the row counts of label 0 and label 1 to the split sizes for each label.
PartSizes = Callable[[int, int], Sequence[Sequence[int]]]


class _BucketPosition(NamedTuple):
    """A row's position within its label: the bucket of its random key and its rank in that bucket."""

    label: int
    bucket: int
    rank: int


def uniform_sample(
    df: DataFrame,
    key: str,
    size: int,
    seed: int,
    purpose: str,
    population: int | None = None,
) -> DataFrame:
    """Sample ``size`` rows, or all if there are fewer, numbered in random order by ``draw_no``.

    Selects the lowest random keys. For a large sample, pass the row count as ``population``: tasks then
    filter out keys too high to be selected instead of each emitting ``size`` candidates.
    """
    hashed = with_columns(df, lot=seeded_hash(key, seed, purpose))
    num_candidates = 2 * size + _SPARE_CANDIDATES
    if population and num_candidates < population:
        hashed = hashed.filter(
            f"lot <= {num_candidates * 2**64 // population - 2**63}L"
        )
    return top_n(hashed, size, ["lot"], name="draw_no").drop("lot")


def with_train_test_split(
    borrowers: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``subset``: train or test, stratified by default label, or unlabelled. The test size is rounded up."""

    def get_split_sizes(num_repaid: int, num_defaulted: int) -> Sequence[Sequence[int]]:
        total = num_repaid + num_defaulted
        test_size = math.ceil(round(total * test_share, 6))
        test_defaulted = round(test_size * num_defaulted / max(total, 1))
        test_repaid = test_size - test_defaulted
        return [test_repaid, num_repaid - test_repaid], [
            test_defaulted,
            num_defaulted - test_defaulted,
        ]

    subset_expr = _build_stratified_split_expr(
        borrowers,
        seeded_hash("client_id", seed, "split"),
        ["test", "train"],
        get_split_sizes,
    )
    return with_columns(borrowers, subset=f"coalesce({subset_expr}, 'unlabelled')")


def with_stratified_folds(
    borrowers: DataFrame, num_folds: int = CALIBRATION_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold_no``, which is null for unlabelled rows. Fold sizes are balanced overall and within each label."""

    def split_evenly(count: int) -> np.ndarray:
        return np.array(
            [len(range(fold, count, num_folds)) for fold in range(num_folds)]
        )

    def get_fold_sizes(num_repaid: int, num_defaulted: int) -> Sequence[Sequence[int]]:
        return (
            split_evenly(num_repaid).tolist(),
            (
                split_evenly(num_repaid + num_defaulted) - split_evenly(num_repaid)
            ).tolist(),
        )

    return with_columns(
        borrowers,
        fold_no=_build_stratified_split_expr(
            borrowers,
            seeded_hash("client_id", seed, "folds"),
            range(num_folds),
            get_fold_sizes,
        ),
    )


def with_walk_forward_folds(
    borrowers: DataFrame,
    num_folds: int = WALK_FORWARD_FOLDS,
    gap: int = WALK_FORWARD_GAP_ROWS,
) -> DataFrame:
    """Number labelled borrowers by origination date and add ``test_fold`` and ``first_train_fold``.

    Each fold tests on one of the last equal-sized blocks and trains on all rows up to ``gap`` rows
    before it. The training window expands, so a training row of one fold is also used by all later folds.
    """
    ordered = with_row_number(
        filter_labelled(borrowers),
        "row_no",
        [F.asc_nulls_last("origination_date"), "client_id"],
    )
    total = ordered.count()
    test_size = total // (num_folds + 1)
    if test_size == 0:
        return with_columns(
            ordered, test_fold="int(NULL)", first_train_fold="int(NULL)"
        )
    test_starts = {
        fold: total - (num_folds - fold) * test_size for fold in range(num_folds)
    }
    return with_columns(
        ordered,
        test_fold=label_by_thresholds(
            "row_no", ">=", dict(reversed(test_starts.items())), None
        ),
        first_train_fold=label_by_thresholds(f"row_no + {gap}", "<", test_starts, None),
    )


def _build_stratified_split_expr(
    borrowers: DataFrame,
    hash_expr: str,
    splits: Sequence[str | int],
    get_sizes: PartSizes,
) -> str:
    """Build an expression that assigns each label's rows, in random key order, to splits of exactly the given sizes.

    Ranking all rows would require a full sort. Only the first key of each split is needed, so a
    histogram locates the buckets containing those keys and only those buckets are ranked.
    """
    hashed = project(filter_labelled(borrowers), label="int(is_default)", lot=hash_expr)
    hashed = with_columns(hashed, bucket=f"shiftright(lot, {64 - _BUCKET_BITS})")
    boundaries = _find_split_boundaries(hashed, splits, get_sizes)
    boundary_keys = _lookup_random_keys(hashed, boundaries)

    def build_split_expr(label: int) -> str:
        thresholds = {
            split: boundary_keys[start]
            for start, split in reversed(boundaries.items())
            if start.label == label
        }
        return (
            label_by_thresholds(hash_expr, ">=", thresholds, splits[0])
            if thresholds
            else literal(splits[0])
        )

    return f"CASE is_default WHEN 0 THEN {build_split_expr(0)} WHEN 1 THEN {build_split_expr(1)} END"


def _find_split_boundaries(
    hashed: DataFrame, splits: Sequence[str | int], get_sizes: PartSizes
) -> dict[_BucketPosition, str | int]:
    """Find the position of the first row of each split, per label. Empty splits are omitted."""
    histogram = collect_bounded(
        aggregate_by(hashed, "label", "bucket", size="count(*)"),
        2 << _BUCKET_BITS,
        "lot buckets",
    )
    labels, bucket_ids, bucket_sizes = (
        column.to_numpy() for column in histogram.sort_by("bucket").columns
    )
    num_repaid, num_defaulted = (
        int(bucket_sizes[labels == label].sum()) for label in (0, 1)
    )
    boundaries = {}
    for label, split_sizes in enumerate(get_sizes(num_repaid, num_defaulted)):
        label_buckets = bucket_ids[labels == label].tolist()
        bucket_offsets = list(
            accumulate(bucket_sizes[labels == label].tolist(), initial=0)
        )
        for split, size, first_rank in zip(
            splits, split_sizes, accumulate(split_sizes, initial=0)
        ):
            if size:
                index = bisect_right(bucket_offsets, first_rank) - 1
                boundaries[
                    _BucketPosition(
                        label, label_buckets[index], first_rank - bucket_offsets[index]
                    )
                ] = split
    return boundaries


def _lookup_random_keys(
    hashed: DataFrame, positions: Collection[_BucketPosition]
) -> dict[_BucketPosition, int]:
    """Look up the random key at each position."""
    if not positions:
        return {}
    candidates = hashed.filter(
        f"bucket IN ({format_literals({position.bucket for position in positions})})"
    )
    ranked = with_columns(
        candidates,
        rank="row_number() OVER (PARTITION BY label, bucket ORDER BY lot) - 1",
    )
    predicate = " OR ".join(
        f"label = {label} AND bucket = {bucket} AND rank = {rank}"
        for label, bucket, rank in positions
    )
    matches = collect_bounded(
        ranked.filter(predicate), len(positions), "first lots"
    ).to_pylist()
    return {
        _BucketPosition(row["label"], row["bucket"], row["rank"]): row["lot"]
        for row in matches
    }
