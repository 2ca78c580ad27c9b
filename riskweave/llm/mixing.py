"""Mix sources to target weights by sampling whole documents with the pivotal method (Deville and Tillé, 1998).

A source with a target of 1.3 times its word count includes each document once, and again with probability 0.3.
Rounding these probabilities independently would miss the target by many documents, so dependent rounding is used:
probability is randomly transferred between two documents at a time, preserving their expected word counts, until one
reaches 0 or 1. The other is carried forward. Documents are hash-partitioned across the leaves of a tree, and each node
passes its one undecided document to its parent.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.cluster import collect_bounded, materialize
from riskweave.llm.frames import (
    left_join_null_safe,
    unused_column_prefix,
    identity,
    broadcast_if_small,
    alias_columns,
)
from riskweave.llm.texts import WORD_PATTERN

Source = str | None

_PLAN_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "leaves": pa.int64(),
    }
)


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    The mix targets ``total_share`` times the corpus word count, capping each source at ``max_epochs`` times its size.

    ``weights`` maps sources to weights, defaulting to 0. A sequence of weights is assigned round-robin to the sources
    in code point order, nulls last. Exceeding ``max_sources`` sources raises an error. Each node of the sampling tree
    processes about ``fan_in`` documents.
    """

    weights: Mapping[Source, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 42
    fan_in: int = 1024
    max_sources: int = 1_000_000


def compute_source_targets(
    sizes: Mapping[Source, int], mixture: Mixture
) -> dict[Source, float]:
    """Return each source's target word count. Any excess over a source's cap is redistributed by weight."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    raw_weights = (
        mixture.weights
        if isinstance(mixture.weights, Mapping)
        else dict(zip(sources, cycle(mixture.weights)))
    )
    weights = {
        source: Fraction(raw_weights[source])
        for source in sources
        if raw_weights.get(source, 0) > 0
    }
    remaining_words = Fraction(mixture.total_share) * sum(sizes.values())
    remaining_weight = sum(weights.values())
    targets = dict.fromkeys(sources, 0.0)
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        target = min(
            remaining_words * weights[source] / remaining_weight,
            Fraction(mixture.max_epochs) * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - weights[source]
    return targets


def with_copy_counts(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, the source's ``target`` and ``copies`` (times the row is sampled).

    The last undecided document of each source is rounded to the nearest integer, so the source misses its target by
    at most half of that document. Null is treated as its own source. Texts without words are never sampled. Copies are
    distributed as evenly as possible across rows with the same id, source and text. The result depends on the seed,
    but not on row order or partitioning.
    """
    decision_col = unused_column_prefix(documents)
    fields = {
        name: F.col(decision_col)[name]
        for name in ("size", "source_size", "target", "copies")
    }
    return (
        _with_sampling_decision(documents, mixture, decision_col)
        .withColumns(fields)
        .drop(decision_col)
    )


def mix_sources(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row, unchanged, the number of times computed by ``with_copy_counts``."""
    decision_col = unused_column_prefix(documents)
    repeats = F.explode(F.array_repeat(F.lit(1), F.col(decision_col)["copies"]))
    return (
        _with_sampling_decision(documents, mixture, decision_col)
        .withColumn(decision_col, repeats)
        .drop(decision_col)
    )


def _unit() -> dict[str, Column]:
    return identity() | {"source": F.col("source").cast("string")}


def _with_sampling_decision(
    documents: DataFrame, mixture: Mixture, output_col: str
) -> DataFrame:
    """Add the sampling decision as the struct ``output_col``. Only rows in units with ``spare`` copies are numbered."""
    decisions = _compute_sampling_decisions(documents, mixture)
    lookup_df = decisions.select(
        *_unit(),
        F.struct("size", "source_size", "target", "copies", "spare").alias(output_col),
    )
    joined_df = left_join_null_safe(documents, lookup_df, _unit())
    if decisions.filter(F.col("spare") > 0).isEmpty():
        return joined_df
    decision = F.col(output_col)
    row_number_col = unused_column_prefix(joined_df)
    copies = decision["copies"] + (F.col(row_number_col) <= decision["spare"]).cast(
        "int"
    )
    numbered_df = _number_rows_within_units(
        joined_df.filter(decision["spare"] > 0), row_number_col
    )
    adjusted_df = numbered_df.withColumn(
        output_col, decision.withField("copies", copies)
    ).drop(row_number_col)
    return joined_df.filter(decision["spare"] == 0).union(adjusted_df)


def _number_rows_within_units(df: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of each sampling unit from 1, ordered by a hash of all columns.

    Identical rows are numbered in one batch per partition, so a large unit's texts are not shuffled to a single task.
    """
    batch_col = f"{output_col}_batch"
    offset_col = f"{output_col}_earlier"
    row_hash = F.xxhash64(F.struct("*").cast("string")).alias("content")
    batched_df = materialize(
        df.withColumn(
            batch_col, F.struct(row_hash, F.spark_partition_id().alias("partition"))
        )
    )
    keys = _unit() | {"batch": F.col(batch_col)}
    running_count = F.sum("count").over(Window.partitionBy(*_unit()).orderBy("batch"))
    offsets = (
        batched_df.groupBy(*alias_columns(keys))
        .count()
        .select(*keys, (running_count - F.col("count")).alias(offset_col))
    )
    row_in_batch = F.row_number().over(
        Window.partitionBy(*keys.values()).orderBy(offset_col)
    )
    return (
        left_join_null_safe(batched_df, offsets, keys)
        .withColumn(output_col, F.col(offset_col) + row_in_batch)
        .drop(batch_col, offset_col)
    )


def _compute_sampling_decisions(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the ``copies`` per row and the remainder (``spare``) for each sampling unit.

    A unit is a group of rows with the same id, source and text. The integer part of its total expected copy count is
    guaranteed; only the fractional part goes through pivotal sampling.
    """
    word_counts = documents.select(
        *alias_columns(_unit()),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size"),
    )
    units = materialize(
        word_counts.groupBy(*_unit(), "size").agg(F.count("*").alias("n_rows"))
    )
    unit_words = F.col("size") * F.col("n_rows")
    totals = units.groupBy("source").agg(
        F.sum(unit_words).alias("source_size"), F.count("*").alias("n_units")
    )
    source_stats = collect_bounded(totals, mixture.max_sources, "sources").to_pylist()
    targets = compute_source_targets(
        {row["source"]: row["source_size"] for row in source_stats}, mixture
    )
    for row in source_stats:
        row.update(
            target=targets[row["source"]],
            leaves=math.ceil(row["n_units"] / mixture.fan_in),
        )
    plan = documents.sparkSession.createDataFrame(
        pa.Table.from_pylist(source_stats, _PLAN_SCHEMA)
    )
    units_with_plan = left_join_null_safe(
        units,
        broadcast_if_small(plan, F.coalesce(F.octet_length("source"), F.lit(0))),
        {"source": F.col("source")},
    )
    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size") * F.col("n_rows")
    ).otherwise(0.0)
    unit_hash = F.xxhash64(F.lit(mixture.seed), *_unit())
    candidates = units_with_plan.withColumns(
        {
            "sure": F.floor(expected_copies),
            "chance": expected_copies % 1,
            "lot": unit_hash,
            "node": F.pmod(unit_hash, "leaves"),
        }
    )
    sampled_df = _run_pivotal_sampling(
        candidates,
        max((row["leaves"] for row in source_stats), default=1),
        mixture.fan_in,
    )
    copy_totals = sampled_df.withColumn(
        "taken", F.col("sure") + F.round("chance").cast("bigint")
    )
    copy_columns = {
        "copies": F.expr("taken DIV n_rows").cast("int"),
        "spare": F.col("taken") % F.col("n_rows"),
    }
    return copy_totals.select(
        *_unit(), "size", "source_size", "target", *alias_columns(copy_columns)
    )


def _run_pivotal_sampling(
    candidates: DataFrame, n_nodes: int, fan_in: int
) -> DataFrame:
    """Sample the tree level by level until each source has at most one ``chance`` strictly between 0 and 1."""
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided_dfs = []
    while True:
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64("lot", F.lit(len(decided_dfs))), 11) / 2**53
        )
        level_df = candidates.withColumn("draw", uniform_draw)
        sampled_df = materialize(
            level_df.groupBy("source", "node").applyInArrow(
                _sample_tree_node, level_df.schema
            )
        )
        if n_nodes == 1:
            return reduce(DataFrame.union, decided_dfs, sampled_df)
        decided_dfs.append(sampled_df.filter(~is_undecided))
        candidates = sampled_df.filter(is_undecided).withColumn(
            "node", F.floor(F.col("node") / fan_in)
        )
        n_nodes = math.ceil(n_nodes / fan_in)


def _sample_tree_node(node: pa.Table) -> pa.Table:
    """Run pivotal sampling within one node, pairing each undecided document with the current pivot.

    Each step transfers as many expected words as possible to or from the pivot. The probability of each direction is
    inversely proportional to the amount transferred, which preserves both documents' expected inclusion probabilities.
    """
    node = node.sort_by("lot")
    probabilities, sizes, draws = (
        node[name].to_pylist() for name in ("chance", "size", "draw")
    )
    expected_words = [
        probability * size
        for probability, size in zip(probabilities, sizes, strict=True)
    ]
    pivot = None
    for current in range(len(node)):
        if not 0 < expected_words[current] < sizes[current]:
            continue
        if pivot is None:
            pivot = current
            continue
        max_gain = min(sizes[pivot] - expected_words[pivot], expected_words[current])
        max_loss = min(sizes[current] - expected_words[current], expected_words[pivot])
        receiver, donor = (
            (pivot, current)
            if draws[current] * (max_gain + max_loss) < max_loss
            else (current, pivot)
        )
        pair_total = expected_words[pivot] + expected_words[current]
        expected_words[receiver] = min(pair_total, sizes[receiver])
        expected_words[donor] = pair_total - expected_words[receiver]
        pivot = next(
            (row for row in (receiver, donor) if 0 < expected_words[row] < sizes[row]),
            None,
        )
    probabilities = [
        min(words / size, 1.0) if size else 0.0
        for words, size in zip(expected_words, sizes, strict=True)
    ]
    return node.set_column(
        node.column_names.index("chance"),
        "chance",
        pa.array(probabilities, pa.float64()),
    )
