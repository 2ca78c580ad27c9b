from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riskweave.llm.queries import shard_assignments
from riskweave.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    to_pandas_by_doc_id,
    documents,
    preserves_input_columns,
    prose,
)


def reference_extendible_hashing(rows, max_bytes):
    """Map each doc_id to a shard ID by inserting rows one at a time and splitting buckets that overflow."""
    buckets = {"": []}
    for row in rows:
        prefix = next(
            row.bits[:depth] for depth in range(61) if row.bits[:depth] in buckets
        )
        buckets[prefix].append(row)
        pending = [prefix]
        while pending:
            prefix = pending.pop()
            if (
                len(buckets[prefix]) > 1
                and sum(member.size for member in buckets[prefix]) > max_bytes
            ):
                members = buckets.pop(prefix)
                for child_prefix in (prefix + "0", prefix + "1"):
                    buckets[child_prefix] = [
                        member
                        for member in members
                        if member.bits.startswith(child_prefix)
                    ]
                    pending.append(child_prefix)
    return {
        row.doc_id: int("1" + prefix, 2)
        for prefix, members in buckets.items()
        for row in members
    }


def collect_doc_hashes(docs):
    bits = F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0")
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    return docs.select("doc_id", bits.alias("bits"), size.alias("size")).collect()


def test_written_shards_match_reference_extendible_hashing(spark, data_dir, out):
    assignments = to_pandas_by_doc_id(
        shard_assignments(spark, data_dir, out, max_bytes=200_000)
    )
    assert assignments.shard_id.to_dict() == reference_extendible_hashing(
        collect_doc_hashes(spark.read.parquet(f"{data_dir}/documents.parquet")), 200_000
    )
    assert (
        assignments.groupby("shard_id").n_bytes.transform("sum")
        == assignments.shard_bytes
    ).all()
    assert (assignments.shard_bytes <= 200_000).all()
    assert (
        len(list(Path(out).glob("documents/*/*.parquet")))
        == assignments.shard_id.nunique()
    )


def test_multi_pass_bucket_splits_match_reference(spark):
    docs = documents(
        spark, [(doc_id, "x" * (40 + doc_id % 20)) for doc_id in range(400)]
    )
    shards = assign_shards(docs, max_bytes=100)
    assert to_pandas_by_doc_id(
        shards.documents
    ).shard_id.to_dict() == reference_extendible_hashing(collect_doc_hashes(docs), 100)
    assert shards.directory.agg(F.max("depth")).first()[0] > 12


def test_edge_case_rows_round_trip_and_only_single_document_shard_is_oversized(
    spark, folder
):
    rows = [
        (1, None),
        (2, ""),
        (None, "é" * 500),
        (4, prose(1, 100_000)),
        *[(5, "the same row again")] * 200,
    ]
    docs = documents(spark, rows, clashing=True).withColumnRenamed("source", "shard_id")
    shards = write_shards(assign_shards(docs, max_bytes=1000), folder)
    stored = shards.documents.collect()
    directory = shards.directory.collect()
    assert Counter((row.doc_id, row.text) for row in stored) == Counter(
        rows
    ) and preserves_input_columns(stored)
    assert Counter(row.shard_id for row in stored) == {
        row.shard_id: row.n_documents for row in directory
    }
    assert [
        (row.n_documents, row.oversized) for row in directory if row.n_bytes > 1000
    ] == [(1, True)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(shards, folder)


def test_empty_table(spark, folder):
    shards = write_shards(assign_shards(documents(spark, [])), folder)
    assert shards.documents.count() == shards.directory.count() == 0
