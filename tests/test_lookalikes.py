"""Validate nearest neighbours, fraud rings and hop counts against brute-force pairwise results."""

import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from cardsieve.investigation import queries
from cardsieve.investigation.lookalikes import SIMILARITY_TOLERANCES
from cardsieve.operators.components import connected_components
from cardsieve.operators.joins import cogroup_in_tiles
from cardsieve.operators.proximity import find_proximity_components
from cardsieve.schema import KEY_COMPONENTS
from cardsieve.session import MAX_TASK_ROWS, defaults
from cardsieve.sources.tables import create_local_dataframe
from tests.support import (
    assert_same_rows,
    message,
    read_pandas,
    transaction,
    write_tables,
)

COMPONENT_COLUMNS = list(KEY_COMPONENTS)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write dense and sparse clusters, a chain at the tolerance limit, duplicates and near misses."""
    rng = random.Random(3)

    def make_cluster(count, start_s, duration_s, spread, fraud_share):
        return [
            {name: rng.uniform(-spread, spread) for name in COMPONENT_COLUMNS}
            | {
                "time_s": start_s + rng.uniform(0, duration_s),
                "amount": rng.choice([None, 2.5]),
            }
            | {
                "class_label": (
                    1 if rng.random() < fraud_share else rng.choice([0, 2, None])
                )
            }
            for _ in range(count)
        ]

    rows = make_cluster(700, 100, 400, 0.033, 0.01) + make_cluster(
        250, 9000, 900, 0.09, 0.3
    )
    rows += [
        {
            "time_s": -600.0 * n,
            "v1": 0.0625 * n,
            "v2": -0.0625 * n,
            "class_label": int(n in (0, 8)),
        }
        for n in range(9)
    ]
    rows += [{"time_s": 50_000.0, "class_label": int(n == 7)} for n in range(60)]
    rows += [{"time_s": 50_600.001}, {"time_s": 50_000.0, "v17": 17.0626}]
    rows += [{"time_s": 50_000.0, "v3": None}, {"time_s": None}]
    # Two large groups with bounding boxes within tolerance, connected only by an optional bridge point.
    for time_s, has_bridge in ((70_000.0, False), (80_000.0, True)):
        for n in range(600):
            offset = (n - 300) / 10_000
            rows.append(
                {
                    "time_s": time_s,
                    "v1": offset,
                    "v2": -offset,
                    "class_label": int(n == 0),
                }
            )
            rows.append(
                {"time_s": time_s, "v1": 0.0635 + offset, "v2": 0.0635 - offset}
            )
        rows += [{"time_s": time_s, "v1": 0.06248, "v2": 0.06248}] * has_bridge
    ids = rng.sample(range(2**60, 2**60 + 10_000), len(rows))
    feed = [message(message_id, **row) for message_id, row in zip(ids, rows)]
    output_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(
        output_dir, 3, transaction_feed=feed + feed[:50], raw_transactions=feed
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def brute_force_links(data_dir):
    messages = read_pandas(data_dir, "transaction_feed").dropna(
        subset=list(SIMILARITY_TOLERANCES)
    )
    messages = messages.sort_values("message_id", ignore_index=True)
    adjacency = np.ones((len(messages), len(messages)), dtype=bool)
    for column, tolerance in SIMILARITY_TOLERANCES.items():
        values = messages[column].to_numpy()
        adjacency &= np.abs(values[:, None] - values) <= tolerance
    return messages, adjacency


@pytest.mark.usefixtures("either_limits")
def test_fraud_rings_match_brute_force(spark, data_dir):
    messages, adjacency = brute_force_links(data_dir)
    expected = {}
    for fraud_index in np.flatnonzero(messages.class_label == 1):
        ring_mask = adjacency[fraud_index]
        while (
            expanded_mask := adjacency[ring_mask].any(axis=0)
        ).sum() > ring_mask.sum():
            ring_mask = expanded_mask
        ring = messages[ring_mask]
        if len(ring) > 1:
            metrics = (len(ring), (ring.class_label == 1).sum(), ring.amount.sum())
            expected |= dict.fromkeys(
                ring.message_id, (ring.message_id.min(), *metrics)
            )
    actual = queries.fraud_rings(spark, data_dir).collect()
    assert_same_rows(actual, [(member, *ring) for member, ring in expected.items()])


@pytest.mark.usefixtures("either_limits")
def test_suspicion_hops_match_breadth_first_search(spark, data_dir):
    messages, adjacency = brute_force_links(data_dir)
    ids = messages.message_id
    amounts = messages.amount.replace({np.nan: None})
    frontier = {node: ids[node] for node in np.flatnonzero(messages.class_label == 1)}
    visited, expected, hops = set(frontier), [], 0
    while frontier:
        hops, reached = hops + 1, {}
        for node, source in sorted(frontier.items(), key=lambda item: -item[1]):
            reached |= dict.fromkeys(
                set(np.flatnonzero(adjacency[node])) - visited, source
            )
        expected += [
            (ids[node], hops, source, amounts[node]) for node, source in reached.items()
        ]
        frontier = reached
        visited = visited | set(reached)
    assert_same_rows(queries.suspicion_hops(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("task_rows, most_passes", [(2000, 0), (1000, 4)])
def test_long_chain_uses_bounded_cogroup_passes(
    spark, tmp_path, monkeypatch, task_rows, most_passes
):
    cogroup_spy = Mock(wraps=cogroup_in_tiles)
    monkeypatch.setattr("cardsieve.operators.hops.cogroup_in_tiles", cogroup_spy)
    chain = [message(n, 600.0 * n, class_label=int(n == 0)) for n in range(2000)]
    with defaults(spark, {MAX_TASK_ROWS: str(task_rows)}):
        hops_df = queries.suspicion_hops(
            spark, write_tables(tmp_path, transaction_feed=chain)
        )
    assert_same_rows(hops_df.collect(), [(n, n, 0, 1.0) for n in range(1, 2000)])
    assert cogroup_spy.call_count <= most_passes


def test_large_cells_just_outside_tolerance_stay_separate(spark):
    offset = "(id div 2) * 1.2e-6 - 0.03"
    origin = "id % 2 * 0.0635D"
    points_df = spark.range(100_000).selectExpr(
        "id",
        "rand(1) * 200 AS t",
        f"{origin} + ({offset}) AS x",
        f"{origin} - ({offset}) AS y",
    )
    actual = find_proximity_components(
        points_df, "id", {"t": 600.0, "x": 0.0625, "y": 0.0625}
    )
    assert sorted(actual.groupBy("component").count().collect()) == [
        (0, 50_000),
        (1, 50_000),
    ]


@pytest.mark.usefixtures("either_limits")
def test_connected_components_of_chain_star_and_isolated_pairs(spark):
    edges = [(n, n + 1) for n in range(999)] + [(1500, n) for n in range(1000, 2000)]
    edges += [(n * 1000, n * 1000 + 1) for n in range(2, 50)]
    actual = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(row.node for row in actual) == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(row.component // 1000 == row.node // 1000 for row in actual)
    assert len({row.component for row in actual}) == 50


@pytest.mark.usefixtures("either_limits")
def test_nearest_frauds_match_brute_force(spark, data_dir):
    messages = read_pandas(data_dir, "transaction_feed").dropna(
        subset=COMPONENT_COLUMNS
    )
    frauds = (
        read_pandas(data_dir, "raw_transactions")
        .dropna(subset=COMPONENT_COLUMNS)
        .query("class_label == 1")
    )
    fraud_details = frauds[["time_s", "amount"]].replace({np.nan: None}).to_numpy()
    fraud_vectors = frauds[COMPONENT_COLUMNS].to_numpy()
    neighbours = {}
    for row in sorted(
        queries.similar_known_frauds(spark, data_dir).collect(), key=lambda r: r[:2]
    ):
        neighbours.setdefault(row.message_id, []).append(row)

    assert set(neighbours) == set(messages.message_id)
    for message_id, vector in zip(
        messages.message_id, messages[COMPONENT_COLUMNS].to_numpy()
    ):
        rows, distances = neighbours[message_id], np.linalg.norm(
            fraud_vectors - vector, axis=1
        )
        assert [row.neighbour_rank for row in rows] == [1, 2, 3]
        assert np.allclose(
            [row.distance for row in rows], np.sort(distances)[:3], rtol=1e-12
        )
        for (*fraud, distance), count in Counter(row[2:] for row in rows).items():
            assert (
                fraud_details[np.abs(distances - distance) < 1e-9].tolist().count(fraud)
                >= count
            )


@pytest.mark.parametrize("frauds", [0, 2])
def test_fewer_known_frauds_than_requested_neighbours(spark, tmp_path, frauds):
    history = [transaction(class_label=1, v1=4.0)] * frauds
    data_dir = write_tables(
        tmp_path, raw_transactions=history, transaction_feed=[message(9)]
    )
    actual = queries.similar_known_frauds(spark, data_dir).collect()
    assert_same_rows(actual, [(9, rank + 1, 0.0, 1.0, 3.0) for rank in range(frauds)])
