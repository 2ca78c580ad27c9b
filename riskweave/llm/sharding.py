"""Size-bounded sharding using extendible hashing.

Each shard contains the documents whose hashes start with its prefix. Starting from the empty prefix, a bucket is
split on the next bit only while it exceeds the size limit, so growing the corpus splits only the shards that overflow.
The shard directory is a distributed table and is broadcast only when it is small.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.cluster import materialize
from riskweave.llm.frames import (
    left_join_null_safe,
    unused_column_prefix,
    broadcast_if_small,
)
from riskweave.sources.paths import SharedPath

DEFAULT_SHARD_BYTES = 16 * 2**20

_HASH_BITS = 60

# Number of prefix bits (split levels) resolved in each pass over the hashes.
_BITS_PER_PASS = 12

_COPIES_PER_TASK = 10_000


@dataclass(frozen=True)
class Shards:
    """Sharded ``documents`` with a ``shard_id`` column, and a ``directory`` with one row per non-empty shard.

    In binary, a ``shard_id`` is a 1 followed by the shard's hash prefix. The directory's other columns are ``depth``
    (the prefix length), ``n_documents``, ``n_bytes`` and ``oversized``.
    """

    documents: DataFrame
    directory: DataFrame


def assign_shards(documents: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES) -> Shards:
    """Assign each row to a shard of at most ``max_bytes`` of UTF-8 text. Null text counts as zero bytes.

    Rows are hashed on id and text, which spreads duplicate texts and large sources across shards. Rows with the same
    id and text share a shard if they fit, and are salted otherwise. A single text above the limit gets its own shard,
    flagged as ``oversized``. ``shard_id`` is the last column.
    """
    hash_col = unused_column_prefix(documents)
    hashed_df = documents.withColumn(hash_col, _shard_hash("doc_id", "text"))
    directory = _build_shard_directory(hashed_df, hash_col, max_bytes)
    hot_hashes = directory.filter("oversized AND n_documents > 1").select(
        F.col("lowest").alias("hash")
    )
    if hot_hashes.count():
        hashed_df = _salt_hot_hashes(hashed_df, hash_col, hot_hashes)
        directory = _build_shard_directory(hashed_df, hash_col, max_bytes)
    depths = sorted(directory.agg(F.collect_set("depth")).first()[0]) or [0]
    bucket_col = f"{hash_col}_bucket"
    leaf_col = f"{hash_col}_leaf"
    # Explode each row into one candidate bucket per depth in use. Exactly one candidate matches the directory.
    candidates = hashed_df.withColumn(
        bucket_col,
        F.explode(F.array(*(_bucket_id(F.col(hash_col), depth) for depth in depths))),
    )
    leaves = broadcast_if_small(directory.select(F.col("shard_id").alias(leaf_col)))
    assigned_df = candidates.join(
        leaves, F.col(bucket_col) == F.col(leaf_col), "left_semi"
    )
    return Shards(
        assigned_df.drop("shard_id", hash_col).withColumnRenamed(
            bucket_col, "shard_id"
        ),
        directory.drop("lowest"),
    )


def write_shards(shards: Shards, output_dir: SharedPath) -> Shards:
    """Write one Parquet file per shard to ``output_dir/documents``, then ``output_dir/directory``, and read both back.

    Fails if either path exists. The shard directory is written last, so its absence indicates an incomplete write.
    """
    spark = shards.documents.sparkSession
    documents_path = str(output_dir / "documents")
    directory_path = str(output_dir / "directory")
    partitioned_df = shards.documents.repartition(
        max(shards.directory.count(), 1), "shard_id"
    )
    partitioned_df.sortWithinPartitions(
        "shard_id", _shard_hash("doc_id", "text")
    ).write.parquet(documents_path, partitionBy="shard_id", compression="zstd")
    shards.directory.hint("rebalance").write.parquet(directory_path)
    return Shards(
        spark.read.schema(shards.documents.schema).parquet(documents_path),
        spark.read.schema(shards.directory.schema).parquet(directory_path),
    )


def _shard_hash(*columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _HASH_BITS)


def _bucket_id(hash_value: Column, depth: int) -> Column:
    return F.shiftright(hash_value, _HASH_BITS - depth) + 2**depth


def _build_shard_directory(
    hashed_df: DataFrame, hash_col: str, max_bytes: int
) -> DataFrame:
    """Return the leaf buckets of the hash prefix tree. Later passes scan only the buckets that still need splitting."""
    pending_df = hashed_df.select(
        F.col(hash_col).alias("hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
    )
    sibling_window = Window.partitionBy(F.shiftright("shard_id", 1))
    parent_is_splittable = F.min("lowest").over(sibling_window) < F.max("highest").over(
        sibling_window
    )
    parent_needs_split = parent_is_splittable & (
        F.sum("n_bytes").over(sibling_window) > max_bytes
    )
    leaf_dfs = []
    for max_depth in range(_BITS_PER_PASS, _HASH_BITS + 1, _BITS_PER_PASS):
        depths = range(max_depth - _BITS_PER_PASS + 1 if leaf_dfs else 0, max_depth + 1)
        buckets = materialize(
            _bucket_totals(pending_df, depths)
            .withColumn("oversized", F.col("n_bytes") > max_bytes)
            .withColumn(
                "splits", F.col("oversized") & (F.col("lowest") < F.col("highest"))
            )
            .withColumn("reached", parent_needs_split | (F.col("depth") == 0))
            .filter("reached")
        )
        leaf_dfs.append(
            buckets.filter("NOT splits").select(
                "shard_id", "depth", "n_documents", "n_bytes", "oversized", "lowest"
            )
        )
        buckets_to_split = buckets.filter(
            F.col("splits") & (F.col("depth") == max_depth)
        ).select("shard_id")
        if not buckets_to_split.count():
            break
        pending_df = materialize(
            pending_df.join(
                broadcast_if_small(buckets_to_split),
                _bucket_id(F.col("hash"), max_depth) == F.col("shard_id"),
                "left_semi",
            )
        )
    return reduce(DataFrame.union, leaf_dfs)


def _bucket_totals(doc_sizes: DataFrame, depths: range) -> DataFrame:
    """Aggregate document count, bytes and hash range per bucket at each depth, rolling up from the deepest level."""
    deepest_totals = doc_sizes.groupBy(_bucket_id(F.col("hash"), depths[-1])).agg(
        F.count("*").alias("n_documents"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    ancestors = [
        F.struct(
            F.lit(depth).alias("depth"),
            _bucket_id(F.col("lowest"), depth).alias("shard_id"),
        )
        for depth in depths
    ]
    return (
        deepest_totals.select(
            "n_documents", "n_bytes", "lowest", "highest", F.inline(F.array(*ancestors))
        )
        .groupBy("shard_id", "depth")
        .agg(
            F.sum("n_documents").alias("n_documents"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def _salt_hot_hashes(
    hashed_df: DataFrame, hash_col: str, hot_hashes: DataFrame
) -> DataFrame:
    """Salt the rows that match ``hot_hashes`` so that each gets its own hash.

    Identical rows are collapsed for the shuffle and then expanded across many tasks to avoid skew.
    """
    is_hot_col, count_col, offset_col, salt_col = (
        f"{hash_col}_{name}" for name in ("crowded", "copies", "first", "number")
    )
    flagged_df = left_join_null_safe(
        hashed_df,
        broadcast_if_small(hot_hashes.withColumn(is_hot_col, F.lit(True))),
        {"hash": F.col(hash_col)},
    )
    hot_rows = (
        flagged_df.filter(is_hot_col)
        .drop(is_hot_col)
        .select(F.struct("*").alias("row"))
    )
    row_counts = hot_rows.groupBy("row").agg(F.count("*").alias(count_col))
    max_salt = F.col(count_col) - 1
    exploded_df = (
        row_counts.withColumn(
            offset_col,
            F.explode(F.sequence(F.lit(0), max_salt, F.lit(_COPIES_PER_TASK))),
        )
        .repartition(F.col("row")[hash_col], offset_col)
        .withColumn(
            salt_col,
            F.explode(
                F.sequence(
                    offset_col,
                    F.least(F.col(offset_col) + _COPIES_PER_TASK - 1, max_salt),
                )
            ),
        )
        .withColumn("content", F.col("row").cast("string"))
    )
    salted_df = exploded_df.select(
        F.col("row").withField(hash_col, _shard_hash("content", salt_col)).alias("row")
    ).select("row.*")
    return (
        flagged_df.filter(F.col(is_hot_col).isNull()).drop(is_hot_col).union(salted_df)
    )
