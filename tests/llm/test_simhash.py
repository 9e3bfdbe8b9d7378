"""Test SimHash fingerprints and clusters against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.builders import make_df, sorted_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_TEXTS, with_conflicting_columns
from windrow.llm.jobs import simhash_dedup
from windrow.llm.linked_groups import linked_groups
from windrow.llm.simhash import find_near_duplicates, find_similarity_edges, tile_pairs
from windrow.sources.tables import read_table


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[n : n + 3]), 42)
            for n in shingle_starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def expected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def expected_clusters(rows) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    cluster_ids = expected_components(fingerprints, edges)
    return sorted(
        (doc_id, fingerprints[doc_id], cluster_ids[doc_id]) for doc_id, _ in rows
    )


def test_simhash_dedup_matches_brute_force(spark, medium_dir):
    expected = expected_clusters(
        sorted_rows(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    )
    assert sorted_rows(simhash_dedup(spark, medium_dir)) == [
        (doc_id, f"{bits:016x}", cluster_id) for doc_id, bits, cluster_id in expected
    ]


def test_find_near_duplicates_handles_edge_case_rows(spark):
    rows = [*enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, f"{LONG_TEXT} more"]), (3, "one")]
    df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", [*rows, (None, "")]),
        "fingerprint",
        "mask",
    )
    actual = sorted_rows(find_near_duplicates(df))
    assert [
        (doc_id, bits % 2**64, cluster_id) for doc_id, bits, cluster_id in actual
    ] == expected_clusters(rows)


@pytest.mark.parametrize(("radius", "cell_size"), [(2, 100), (3, 8192), (0, 100)])
def test_similarity_edges_preserve_connectivity_in_dense_clusters_and_chains(
    spark, radius, cell_size
):
    rng = random.Random(radius)
    fingerprints = {rng.getrandbits(64) for _ in range(500)}
    centre = rng.getrandbits(64)
    flippable_bits = rng.sample(range(64), 14)
    fingerprints |= {
        centre ^ sum(1 << bit for bit in rng.sample(flippable_bits, 5))
        for _ in range(400)
    }
    fingerprints |= {(1 << popcount) - 1 for popcount in range(0, 65, 2)}
    signed = [bits - 2**64 * (bits >> 63) for bits in fingerprints]

    edges = sorted_rows(
        find_similarity_edges(
            make_df(spark, "fingerprint long", [(bits,) for bits in signed]),
            radius,
            cell_size,
        )
    )
    expected_edges = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    assert expected_components(signed, edges) == expected_components(
        signed, expected_edges
    )


def test_tile_pairs_are_pruned_when_popcount_gap_exceeds_radius():
    pairs = tile_pairs(
        np.array([10, 11, 13, 14, 17, 17], np.uint8), radius=2, tile_size=2
    )
    assert [(rows.start, columns.start) for rows, columns in pairs] == [
        (0, 0),
        (0, 2),
        (2, 2),
        (4, 4),
    ]


def test_connected_components_are_found_across_tasks(spark):
    edges = [(n, n + 1) for n in range(40) if n != 20] + [
        (100, n) for n in range(101, 130)
    ]
    labels = sorted_rows(
        linked_groups(make_df(spark, "a long, b long", edges), links_per_task=25)
    )
    nodes = [node for node, _ in labels]
    assert expected_components(nodes, labels) == expected_components(nodes, edges)
    assert len(nodes) == 71 and len({component for _, component in labels}) == 3
