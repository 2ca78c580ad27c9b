"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.cluster import collect_bounded
from riskweave.llm.texts import text_bytes


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a training sample. Rows are sampled by hash.

    A text larger than ``largest_share`` of the byte budget is excluded because it would displace many others. It is
    still scored as usual.
    """

    rows: int
    text_bytes: int
    largest_share: float = 1 / 16


def sample_by_hash(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Return up to ``limit`` distinct rows with the lowest values of ``hash_col``, a 64-bit hash.

    Only about twice that many rows pass the scan filter, regardless of the number of partitions.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(hash_col / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(hash_col, *df.columns)
        .limit(limit)
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Return ``text`` and ``label`` for a sample of the ids in ``labels``.

    Ids are sampled first, so only their texts leave the scan stage. Null ids and labels other than 0 and 1 are dropped.
    """
    doc_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    sampled_labels = sample_by_hash(
        doc_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)"),
        F.xxhash64("doc_id"),
        limits.rows,
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )


def collect_sample(
    examples: DataFrame, limits: SampleLimits
) -> tuple[list[bytes], np.ndarray]:
    """Collect distinct texts and their 0/1 labels from a small ``examples`` table, up to ``limits``.

    Texts with conflicting labels carry no training signal and are dropped. The result is sorted by label, so taking
    every n-th row gives a stratified fold.
    """
    eligible = (
        examples.filter(F.col("label").isin(0, 1))
        .groupBy(text_bytes().alias("text"))
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(
            (F.col("label") == F.col("highest"))
            & (F.length("text") <= limits.text_bytes * limits.largest_share)
        )
        .withColumn("lot", F.xxhash64("text"))
    )
    cumulative_bytes = F.sum(F.length("text")).over(Window.orderBy("lot"))
    within_limits = (
        eligible.orderBy("lot")
        .limit(limits.rows)
        .withColumn("fits", cumulative_bytes <= limits.text_bytes)
        .filter("fits")
    )
    sample = collect_bounded(
        within_limits.select("text", "label", "lot"), limits.rows, "labelled texts"
    )
    sample = sample.sort_by([("label", "ascending"), ("lot", "ascending")])
    return sample["text"].to_pylist(), sample["label"].to_numpy()
