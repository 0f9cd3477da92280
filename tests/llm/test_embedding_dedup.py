"""Test embedding deduplication against brute-force cosine similarity, and E8 lattice properties."""

import numpy as np
import pytest

from cardsieve.llm import queries
from cardsieve.llm.embedding_dedup import near_copy_vectors
from cardsieve.llm.lattice import ROOTS, LatticeHash, nearest_e8_points
from cardsieve.sources.tables import create_local_dataframe
from tests.llm.support import connected_component_ids, with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_links(vectors):
    """Build an adjacency matrix from all pairwise cosine similarities.

    Vectors of different dimensions use disjoint coordinates; invalid vectors are treated as zero.
    """
    lengths = sorted({len(vector or []) for vector in vectors})
    matrix = np.zeros((len(vectors), sum(lengths)))
    for row, vector in zip(matrix, vectors):
        values = np.array(vector or [], float)
        if np.isfinite(values).all() and values.any():
            start = sum(lengths[: lengths.index(len(values))])
            row[start : start + len(values)] = normalize(values)
    return (matrix @ matrix.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def outcome(ids, adjacency):
    component_ids = connected_component_ids(ids, adjacency)
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, adjacency.sum(1), component_ids)
    ]


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (5000, 8))
    nearest = nearest_e8_points(points)
    assert len(ROOTS) == 240 and ((ROOTS**2).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ ROOTS.T <= 1).all()


@pytest.mark.parametrize("dimensions", [8, 64, 384])
def test_pairs_at_threshold_collide_and_unrelated_pairs_do_not(dimensions):
    base_vectors, random_vectors = normalize(
        np.random.default_rng(1).standard_normal((2, 3000, dimensions))
    )
    orthogonal = normalize(
        random_vectors
        - (random_vectors * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    lsh = LatticeHash()

    def collision_rate(other_vectors):
        collisions = np.zeros(len(base_vectors), bool)
        for table in range(lsh.tables):
            a, b = (
                lsh.cells(vectors, 0.95, table)
                for vectors in (base_vectors, other_vectors)
            )
            collisions |= (a == b[:, :1]).any(axis=1) | (b == a[:, :1]).any(axis=1)
        return collisions.mean()

    assert (
        collision_rate(0.95 * base_vectors + np.sqrt(1 - 0.95**2) * orthogonal) > 0.99
    )
    assert collision_rate(orthogonal) < 0.005


@pytest.mark.parametrize("part_size, tables_per_pass", [(512, 12), (30, 5)])
def test_colliding_pairs_are_counted_once_with_high_recall(
    spark, part_size, tables_per_pass
):
    rng, lsh = np.random.default_rng(2), LatticeHash()
    centroids = rng.standard_normal((3, 32))
    tight_cluster, loose_cluster = (
        centroids[n] + rng.normal(0, std, (120, 32))
        for n, std in enumerate((0.02, 0.24))
    )
    chain = [
        np.cos(n / 4) * np.eye(32)[0] + np.sin(n / 4) * np.eye(32)[1] for n in range(20)
    ]
    vectors = np.vstack(
        [
            tight_cluster,
            loose_cluster,
            chain,
            [loose_cluster[0]] * 30,
            rng.standard_normal((100, 32)),
        ]
    )

    collisions = np.zeros((len(vectors),) * 2, bool)
    for table in range(lsh.tables):
        cells = lsh.cells(normalize(vectors), 0.95, table)
        collisions |= (cells[:, None, :1] == cells).any(axis=2)
    true_links = brute_force_links(vectors.tolist())
    expected_links = true_links & (collisions | collisions.T)
    assert expected_links.sum() > 0.99 * true_links.sum()

    ids = rng.permutation(len(vectors)).tolist()
    vectors_df = create_local_dataframe(spark, zip(ids, vectors.tolist()), SCHEMA)
    actual = near_copy_vectors(
        vectors_df, part_size=part_size, tables_per_pass=tables_per_pass
    ).collect()
    assert_same_rows(actual, outcome(ids, expected_links))


@pytest.mark.usefixtures("tight_limits")
def test_handles_threshold_duplicates_null_ids_and_conflicting_columns(spark):
    max_angle = np.arccos(0.95)
    just_inside, just_outside = (
        [np.cos(angle), np.sin(angle)]
        for angle in (max_angle - 1e-9, -max_angle - 1e-9)
    )
    rows = [(1, [1e300, 0.0]), (2, just_inside), (3, just_outside), (None, [-1.0, 0.0])]
    rows += [(4, [0.0, 1.0])] * 60
    actual = near_copy_vectors(
        with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    ).collect()
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (None, 0, None, False),
    ]
    assert_same_rows(actual, expected + [(4, 59, 4, True)] * 60)
