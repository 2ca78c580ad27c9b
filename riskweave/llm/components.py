"""Connected components: in-memory union-find within a task, and a distributed algorithm across the cluster."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.cluster import materialize


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of node indices in place so that ``roots`` maps each node to the smallest in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``input_edges`` must have two non-null columns of the same orderable type. Each iteration attaches a node and its
    smaller neighbours to the smallest of them, then redirects each edge to its target's parent, halving path lengths.
    The edge count never grows, and edges into a high-degree node are only brought together in a join, where Spark can
    split skewed partitions. Each iteration is checkpointed.
    """
    src, dst = (input_edges[name] for name in input_edges.columns)
    edges = input_edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")
    )
    while True:
        edges_with_parent = edges.distinct().withColumn(
            "parent", F.min("target").over(Window.partitionBy("node"))
        )
        is_parent = F.col("target") == F.col("parent")
        star_edges = materialize(
            edges_with_parent.select(
                F.when(is_parent, F.col("node"))
                .otherwise(F.col("target"))
                .alias("node"),
                F.col("parent").alias("target"),
                is_parent.alias("is_parent"),
            )
        )
        parents = star_edges.filter("is_parent").select(
            F.col("node").alias("target"), F.col("target").alias("above")
        )
        edges_with_grandparent = materialize(star_edges.join(parents, "target", "left"))
        if not edges_with_grandparent.filter(
            "NOT is_parent OR above IS NOT NULL"
        ).count():
            return star_edges.select("node", F.col("target").alias("root"))
        edges = edges_with_grandparent.select(
            "node", F.coalesce("above", "target").alias("target")
        )
