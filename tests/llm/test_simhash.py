import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from riskweave.llm.components import connected_components
from riskweave.llm.queries import simhash_classes
from riskweave.llm.simhash import (
    SimHashSettings,
    find_near_duplicate_edges,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    to_pandas_by_doc_id,
    documents,
    make_df,
    preserves_input_columns,
    prose,
    read_pandas_table,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its component, using label propagation until convergence."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def find_close_pairs(fingerprints, max_distance):
    ids = np.array(list(fingerprints))
    hashes = np.array(list(fingerprints.values()), np.uint64)
    return ids[
        np.argwhere(np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance)
    ].tolist()


def test_clusters_match_brute_force(spark, data_dir):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in read_pandas_table(data_dir, "documents").itertuples()
    }
    result = to_pandas_by_doc_id(simhash_classes(spark, data_dir))
    assert result.fingerprint.to_dict() == {
        doc_id: f"{value:016x}" for doc_id, value in fingerprints.items()
    }
    assert result.component_id.to_dict() == reference_connected_components(
        fingerprints, find_close_pairs(fingerprints, 2)
    )


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_edges_preserve_connectivity_across_cells_for_chains_and_dense_clusters(
    spark, distance
):
    rng = random.Random(distance)

    def flip_random_bits(fingerprint, num_bits):
        return fingerprint ^ sum(2**bit for bit in rng.sample(range(64), num_bits))

    hashes = [
        0,
        1,
        2**63,
        2**64 - 1,
        *(flip_random_bits(0x0123456789ABCDEF, rng.randint(1, 4)) for _ in range(700)),
    ]
    for _ in range(1400):
        hashes.append(
            flip_random_bits(hashes[-1], rng.randint(1, distance + 1))
            if rng.random() < 0.8
            else rng.getrandbits(64)
        )
    fingerprints = dict(enumerate(set(hashes)))
    signed = np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    nodes = make_df(spark, enumerate(signed), node="int64", fingerprint="int64")
    edges = find_near_duplicate_edges(
        nodes, SimHashSettings(max_distance=distance, cell_entries=300)
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )
    assert len(edges) < 10 * len(fingerprints)


def test_connected_components_handles_shuffled_path_star_and_self_loops(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((300, leaf) for leaf in range(100, 300)),
        (500, 500),
        (7, 7),
    ]
    components = connected_components(
        make_df(spark, edges, one="int64", other="int64")
    ).collect()
    assert sorted(components) == [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in range(101, 301)),
    ]


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    rows = [
        (9, None),
        (8, ""),
        (7, " \n"),
        (6, long_text),
        (5, f"{long_text} end"),
        (None, "two words"),
        (4, "TWO\twords"),
    ]
    rows += [(None, "alone"), (3, prose(2)), (3, prose(2)), (3, prose(3))]
    docs = documents(spark, rows, clashing=True)
    clusters = sorted(
        cluster_near_duplicates(docs).select("doc_id", "component_id").collect(),
        key=str,
    )
    assert clusters == [(3, 3)] * 3 + [
        (4, 4),
        (5, 5),
        (6, 5),
        (7, 7),
        (8, 7),
        (9, 7),
        (None, 4),
        (None, None),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    deduplicated_rows = deduplicated_df.collect()
    assert sorted((row.doc_id for row in deduplicated_rows), key=str) == [
        3,
        3,
        4,
        5,
        7,
        None,
    ]
    assert deduplicated_df.columns == docs.columns and preserves_input_columns(
        deduplicated_rows
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
