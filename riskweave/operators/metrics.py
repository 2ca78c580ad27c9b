"""Binary classification metrics: ROC AUC, average precision and the optimal threshold.

Metrics are exact unless marked approximate. They are computed from counts per distinct score,
so ties and skewed scores add no cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskweave.cluster import materialize
from riskweave.functions.formulas import (
    with_columns,
    literal,
    project,
    aggregate_by,
    pad_groups,
)
from riskweave.functions.numeric import EXACT_DECIMALS, EPSILON, clip, round_half_even
from riskweave.operators.joins import join_null_safe

# Number of bands for bucketing probabilities. At 9 decimals a band holds at most a million distinct scores.
SCORE_BANDS = 1000

# Number of quantiles that approximate a distribution in ``approximate_roc_auc``, and the sketch's accuracy.
SCREENING_QUANTILES = 1000
SCREENING_ACCURACY = 2000


def filter_labelled(rows: DataFrame, label: str = "is_default") -> DataFrame:
    """Keep the rows whose label is 0 or 1."""
    return rows.filter(f"{label} IN (0, 1)")


def count_by_score(
    rows: DataFrame,
    score: str,
    label: str = "is_default",
    by: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Count ``labelled`` rows and ``positives`` per group and distinct ``score``, with any extra ``aggregates``."""
    scored = with_columns(
        filter_labelled(rows, label), score=round_half_even(score, EXACT_DECIMALS)
    )
    return aggregate_by(
        scored,
        *by,
        "score",
        labelled="count(*)",
        positives=f"count_if({label} = 1)",
        **aggregates,
    )


def coarse_threshold_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add running totals in descending score order: ``point_no``, ``predicted`` and ``true_positives``.

    Each group runs in a single task, so use this for low-cardinality scores, such as published 4-decimal ones.
    """
    cumulative_window = (
        f"{_partition_clause(by)} ORDER BY score DESC ROWS UNBOUNDED PRECEDING"
    )
    return with_columns(
        counts,
        point_no=f"count(*) OVER ({cumulative_window})",
        predicted=f"sum(labelled) OVER ({cumulative_window})",
        true_positives=f"sum(positives) OVER ({cumulative_window})",
    )


def threshold_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the threshold curve for probabilities of any cardinality, plus ``all_points`` and ``all_positives``.

    Applies ``coarse_threshold_curve`` within each score band, then offsets it by the totals of the higher bands.
    """
    banded = materialize(
        with_columns(counts, band=f"int({clip('score', 0.0, 1.0)} * {SCORE_BANDS})")
    )
    band_totals = aggregate_by(
        banded,
        *by,
        "band",
        points="count(*)",
        labelled="sum(labelled)",
        positives="sum(positives)",
    )
    cumulative_window = (
        f"{_partition_clause(by)} ORDER BY band DESC ROWS UNBOUNDED PRECEDING"
    )
    offsets = project(
        band_totals,
        *by,
        "band",
        points_above=f"sum(points) OVER ({cumulative_window}) - points",
        labelled_above=f"sum(labelled) OVER ({cumulative_window}) - labelled",
        positives_above=f"sum(positives) OVER ({cumulative_window}) - positives",
        all_points=f"sum(points) OVER ({_partition_clause(by)})",
        all_positives=f"sum(positives) OVER ({_partition_clause(by)})",
    )
    return with_columns(
        join_null_safe(
            coarse_threshold_curve(banded, [*by, "band"]), offsets, [*by, "band"]
        ),
        point_no="points_above + point_no",
        predicted="labelled_above + predicted",
        true_positives="positives_above + true_positives",
    ).drop("points_above", "labelled_above", "positives_above")


def compute_auc_metrics(
    points: DataFrame, by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Aggregate a curve into ``auc_roc`` (ties count half) and ``auc_pr`` (average precision); null without both classes."""
    total_pairs = "double(sum(positives)) * sum(labelled - positives)"
    concordant_pairs = "sum((labelled - positives) * (true_positives - positives / 2D))"
    precision_sum = "sum(positives * (true_positives / predicted))"
    return aggregate_by(
        points,
        *by,
        labelled="coalesce(sum(labelled), 0)",
        positives="coalesce(sum(positives), 0)",
        auc_roc=f"if({total_pairs} > 0, {concordant_pairs} / ({total_pairs}), NULL)",
        auc_pr=f"if({total_pairs} > 0, {precision_sum} / sum(positives), NULL)",
        **aggregates,
    )


def precision_recall(points: DataFrame) -> DataFrame:
    """Compute precision and recall for ``score >= threshold`` at every point of a ``threshold_curve``."""
    return project(
        points,
        "point_no",
        "score AS threshold",
        "predicted",
        "true_positives",
        precision_rate="true_positives / predicted",
        recall_rate="try_divide(true_positives, all_positives)",
    )


def best_f2(points: DataFrame) -> DataFrame:
    """Return the ``threshold_curve`` point with the best F2 score (lowest threshold on ties); empty without positives."""
    f2_expr = f"5 * precision_rate * recall_rate / (4 * precision_rate + recall_rate + {literal(EPSILON)})"
    f2_scores = project(
        precision_recall(points),
        "threshold",
        "predicted",
        "precision_rate",
        "recall_rate",
        f2=f2_expr,
    )
    return (
        f2_scores.filter("f2 IS NOT NULL")
        .orderBy(["f2", "threshold"], ascending=[False, True])
        .limit(1)
    )


def approximate_roc_auc(
    rows: DataFrame, features: Sequence[str], label: str = "is_default"
) -> DataFrame:
    """Estimate each feature's ROC AUC to within 0.002, in one pass and without sorting the rows.

    The distribution per feature and class is approximated by evenly spaced quantiles from a sketch.
    Its error is at most half a quantile step plus the sketch's error, 0.001 in total, and the AUC
    error is at most the sum of that bound over the two classes.
    """
    unpivoted = filter_labelled(rows, label).unpivot(
        label, list(features), "feature", "value"
    )
    quantile_grid = ", ".join(
        literal((step + 0.5) / SCREENING_QUANTILES)
        for step in range(SCREENING_QUANTILES)
    )
    quantiles_expr = (
        f"percentile_approx(value, array({quantile_grid}), {SCREENING_ACCURACY})"
    )
    sketches = aggregate_by(
        unpivoted, "feature", label, size="count(*)", quantiles=quantiles_expr
    )
    counts = aggregate_by(
        project(sketches, "feature", label, "size", score="explode_outer(quantiles)"),
        "feature",
        "score",
        labelled="count(*)",
        positives=f"count_if({label} = 1)",
        ones=f"max(if({label} = 1, size, 0))",
        zeros=f"max(if({label} = 0, size, 0))",
    )
    points = pad_groups(
        coarse_threshold_curve(counts, ["feature"]), "feature", features
    )
    auc_metrics = compute_auc_metrics(
        points,
        ["feature"],
        ones="coalesce(max(ones), 0)",
        zeros="coalesce(max(zeros), 0)",
    )
    return project(
        auc_metrics,
        "feature",
        labelled="ones + zeros",
        positives="ones",
        auc_roc="auc_roc",
    )


def _partition_clause(by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(by)}" if by else ""
