"""Tests for SimHash fingerprints and duplicate clusters against brute-force references."""

import numpy as np
import pytest
import xxhash

from cardsieve.llm import bk_trees, queries
from cardsieve.llm.links import name_components
from cardsieve.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    compute_fingerprints,
)
from cardsieve.sources.tables import create_local_dataframe
from tests.llm.support import (
    LONG_TEXT,
    documents,
    connected_component_ids,
    get_physical_plan,
    generate_text,
    create_documents_df,
    tokenize_words,
)
from tests.support import assert_same_rows


def reference_simhash(text, shingle_size=3):
    words = tokenize_words(text)
    shingles = [
        words[n : n + shingle_size]
        for n in range(max(len(words) - shingle_size + 1, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def generate_clustered_points(count, flip_prob):
    """Generate distinct 64-bit fingerprints clustered around three random centres."""
    rng = np.random.default_rng(count)
    centres = rng.random((3, 64)) < 0.5
    bits = centres[rng.integers(3, size=count)] ^ (rng.random((count, 64)) < flip_prob)
    return rng.permutation(np.unique(np.packbits(bits, axis=1).view(np.int64)))


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    points = generate_clustered_points(700, 0.05)
    tree_ids = np.arange(len(points)) % 2
    probe_tree_ids = np.arange(len(points)) % 3
    edges = bk_trees.build_trees(tree_ids, points)
    parents, edge_distances = np.divmod(edges[edges >= 0], 65)
    assert (
        edge_distances == bk_trees.distance(points[edges >= 0], points[parents])
    ).all()
    assert len(set(edges[edges >= 0])) == len(points) - 2

    batches = bk_trees.search(tree_ids, points, edges, probe_tree_ids, points, radius)
    actual = [pair for batch in batches for pair in zip(*batch)]
    in_radius = bk_trees.distance(points[:, None], points) <= radius
    assert sorted(actual) == list(
        zip(*np.nonzero(in_radius & (probe_tree_ids[:, None] == tree_ids)))
    )


@pytest.mark.parametrize("distance, tight", [(3, True), (5, False)])
def test_skewed_shards_preserve_connected_components(spark, request, distance, tight):
    if tight:
        request.getfixturevalue("tight_limits")
    points = generate_clustered_points(1500, 0.05)
    nodes_df = create_local_dataframe(
        spark, enumerate(points.tolist()), "least_id long, node long"
    )
    components_df = name_components(
        nodes_df, find_fingerprint_edges(nodes_df, distance, part_size=40)
    )
    adjacency = bk_trees.distance(points[:, None], points) <= distance
    expected_ids = connected_component_ids(range(len(points)), adjacency)
    assert 3 < len(set(expected_ids)) < len(points) / 2
    assert_same_rows(
        components_df.select("least_id", "component_id").collect(),
        enumerate(expected_ids),
    )


def test_fingerprint_covers_full_text_with_custom_shingle_size(spark):
    texts = [LONG_TEXT, "four words are few"]
    actual = compute_fingerprints(documents(spark, texts), shingle_words=5).collect()
    expected = enumerate(reference_simhash(text, 5) for text in texts)
    assert_same_rows(
        [(doc_id, fingerprint % 2**64) for doc_id, fingerprint in actual], expected
    )


@pytest.mark.usefixtures("either_limits")
def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    expected = [
        (1, generate_text(1)),
        (1, generate_text(2)),
        (4, generate_text(3)),
        (None, generate_text(4)),
        (None, generate_text(5)),
    ]
    duplicates = [
        (None, generate_text(1)),
        (9, generate_text(3).replace(" ", "\n")),
    ] + [(1, generate_text(2))] * 40
    assert_same_rows(
        drop_near_duplicates(
            create_documents_df(spark, duplicates + expected)
        ).collect(),
        expected,
    )


def test_dropping_few_duplicates_does_not_shuffle_texts(spark):
    deduped_df = drop_near_duplicates(
        documents(spark, [generate_text(1), generate_text(2), generate_text(1)])
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1]
    assert "hashpartitioning" not in get_physical_plan(deduped_df)
