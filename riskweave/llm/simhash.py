"""SimHash near-duplicate detection with exact Hamming-distance search over a Gray-order index.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance d match in at least one of d + 1 blocks,
so each is indexed d + 1 times, rotated to bring each block to the front. The entries are range-partitioned by Gray
rank into equal-sized cells, regardless of skew. Cell summaries form the upper levels of the index and route each
fingerprint to the few other cells that may contain a neighbour. Each cell holds its own lower levels.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.cluster import collect_bounded, materialize
from riskweave.llm.components import connected_components, union_components
from riskweave.llm.frames import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    left_join_null_safe,
    unused_column_prefix,
    identity,
    broadcast_if_small,
    alias_columns,
    doc_id_sort_key,
)
from riskweave.llm.gray_index import GrayIndex, TreeLevel
from riskweave.llm.texts import hash_all, map_text_blocks, text_bytes

# Caps the broadcast upper levels of the index at about 45 MB. Beyond this limit, cells grow larger instead.
_MAX_CELLS = 2**20


@dataclass(frozen=True)
class SimHashSettings:
    """Words per shingle, maximum Hamming distance between matching fingerprints, and target entries per index cell."""

    shingle_words: int = 3
    max_distance: int = 2
    cell_entries: int = 200_000

    @property
    def block_bits(self) -> int:
        """Block width in bits, chosen so that matching fingerprints share at least one block."""
        return 64 // (self.max_distance + 1)


def cluster_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a bigint) and ``component_id`` for each row of ``documents``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's ASCII-lowercased
    shingles; ties give 0. A text with too few words forms a single shingle. A null text or one without words has
    fingerprint 0, which is matched like any other. ``component_id`` is the smallest id in the connected component,
    and is null only if all of the component's ids are null.
    """
    root_id = F.col("root.id")
    component_id = F.when(root_id == NULL_ID_SENTINEL, F.col("doc_id")).otherwise(
        root_id
    )
    return _assign_clusters(documents, settings).select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one unmodified row per cluster: the one with the smallest id, or any one copy if it is duplicated."""
    is_root_col = unused_column_prefix(documents)
    doc_counts = (
        _assign_clusters(documents, settings)
        .groupBy(*DOC_KEY_COLUMNS, (_node_key() == F.col("root")).alias(is_root_col))
        .count()
    )
    duplicate_keys = broadcast_if_small(
        doc_counts.filter(~F.col(is_root_col) | (F.col("count") > 1)).drop("count")
    )
    flagged_df = left_join_null_safe(documents, duplicate_keys, identity())
    deduplicated_df = flagged_df.filter(F.col(is_root_col).isNull())
    if duplicate_keys.filter(is_root_col).count():
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter(is_root_col).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated_df.drop(is_root_col)


def find_near_duplicate_edges(
    nodes: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``node`` pairs that span exactly the components formed by distinct fingerprints within ``max_distance``.

    Each cell reduces its edges to a spanning forest, which avoids emitting every pair in a dense cluster.
    """
    n_rotations = settings.max_distance + 1
    spark = nodes.sparkSession
    n_cells = max(
        math.ceil(n_rotations * nodes.count() / settings.cell_entries),
        spark.sparkContext.defaultParallelism,
    )
    rotated_codes = F.array(
        *(
            _rotate_left(F.col("fingerprint"), rotation * settings.block_bits)
            for rotation in range(n_rotations)
        )
    )
    entries = materialize(
        nodes.select("node", F.posexplode(rotated_codes).alias("turn", "code"))
        .withColumn("rank", _gray_rank(F.col("code")))
        .repartitionByRange(min(n_cells, _MAX_CELLS), "turn", "rank")
        .withColumns({"cell": F.spark_partition_id(), "at_home": F.lit(True)})
    )
    cell_summaries = entries.groupBy("turn", "cell").agg(
        F.bit_and("code").alias("ones"),
        F.bitwise_not(F.bit_or("code")).alias("zeros"),
        F.min("rank").alias("lowest"),
        F.max("rank").alias("highest"),
    )
    broadcast_summaries = spark.sparkContext.broadcast(
        collect_bounded(
            cell_summaries, _MAX_CELLS + n_rotations, "index cells"
        ).sort_by("lowest")
    )
    replicas = entries.mapInArrow(
        lambda batches: _replicate_to_candidate_cells(
            broadcast_summaries.value, settings, batches
        ),
        entries.schema,
    )
    node_type = entries.schema["node"].dataType
    edge_schema = StructType().add("node", node_type).add("other", node_type)
    return (
        entries.union(replicas.withColumn("at_home", F.lit(False)))
        .groupBy("turn", "cell")
        .applyInArrow(lambda cell: _link_cell_components(settings, cell), edge_schema)
    )


def _assign_clusters(documents: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's document key, fingerprint and ``root``, the smallest node key in its cluster."""
    fingerprint_struct = map_text_blocks(
        partial(_compute_fingerprints, settings.shingle_words),
        text_bytes(),
        "fingerprint bigint",
    )
    fingerprints = materialize(
        documents.select(
            *alias_columns(identity()),
            fingerprint_struct["fingerprint"].alias("fingerprint"),
        )
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(_node_key()).alias("node"))
    )
    clustered_nodes = nodes.join(
        connected_components(find_near_duplicate_edges(nodes, settings)), "node", "left"
    )
    return fingerprints.join(
        clustered_nodes.select("fingerprint", F.coalesce("root", "node").alias("root")),
        "fingerprint",
    )


def _node_key() -> Column:
    return F.struct(doc_id_sort_key().alias("id"), "text_hash")


def _compute_fingerprints(
    shingle_words: int, texts: list[bytes]
) -> dict[str, np.ndarray]:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        )
        hashes = hash_all(map(b" ".join, shingles))
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        fingerprint_bits[row] = bit_counts > len(hashes) // 2
    return {"fingerprint": np.packbits(fingerprint_bits).view(np.int64)}


def _rotate_left(code: Column, bits: int) -> Column:
    return (
        F.shiftleft(code, bits).bitwiseOR(F.shiftrightunsigned(code, 64 - bits))
        if bits
        else code
    )


def _gray_rank(code: Column) -> Column:
    """Convert a reflected Gray code to its rank using a prefix XOR from the most significant bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _replicate_to_candidate_cells(
    cell_summaries: pa.Table,
    settings: SimHashSettings,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replicate each entry to every other cell that the upper index levels cannot prune."""
    index_by_rotation = {}
    for rotation in pc.unique(cell_summaries["turn"]).to_pylist():
        rotation_cells = cell_summaries.filter(pc.field("turn") == rotation)
        leaves = TreeLevel(
            *(
                rotation_cells[name].to_numpy()
                for name in ("ones", "zeros", "lowest", "highest")
            )
        )
        index_by_rotation[rotation] = (
            GrayIndex(leaves),
            rotation_cells["cell"].to_numpy(),
        )
    for batch in batches:
        for rotation in pc.unique(batch["turn"]).to_pylist():
            index, cell_ids = index_by_rotation[rotation]
            rows = batch.filter(pc.equal(batch["turn"], rotation))
            codes, ranks, source_cell_ids = (
                rows[name].to_numpy() for name in ("code", "rank", "cell")
            )
            for query_indices, leaf_indices in index.search(
                codes, ranks, settings.max_distance, settings.block_bits
            ):
                is_other_cell = cell_ids[leaf_indices] != source_cell_ids[query_indices]
                yield rows.take(query_indices[is_other_cell]).set_column(
                    rows.column_names.index("cell"),
                    "cell",
                    pa.array(cell_ids[leaf_indices[is_other_cell]]),
                )


def _link_cell_components(settings: SimHashSettings, cell: pa.Table) -> pa.Table:
    """Link each entry to the smallest node of its connected component within this cell."""
    cell = cell.sort_by("node")
    codes = cell["code"].to_numpy()
    ranks = cell["rank"].to_numpy()
    local_indices = np.flatnonzero(cell["at_home"].to_numpy())
    local_indices = local_indices[np.argsort(ranks[local_indices])]
    index = GrayIndex(
        TreeLevel(
            codes[local_indices],
            ~codes[local_indices],
            ranks[local_indices],
            ranks[local_indices],
        )
    )
    roots = np.arange(len(cell))
    for query_indices, leaf_indices in index.search(
        codes, ranks, settings.max_distance, settings.block_bits
    ):
        union_components(roots, query_indices, local_indices[leaf_indices])
    non_root_indices = np.flatnonzero(roots != np.arange(len(cell)))
    return pa.table(
        {
            "node": cell["node"].take(non_root_indices),
            "other": cell["node"].take(roots[non_root_indices]),
        }
    )
