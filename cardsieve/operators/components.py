"""Connected components of an edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): each node is merged into the neighbour with the lowest hash, which shrinks any
graph, including long chains, by a constant factor per iteration. Once the remaining edges fit in
a single task, their components are computed locally in that task.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.joins import salted_join
from cardsieve.session import max_task_rows
from cardsieve.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between bigint nodes ``a`` and ``b``.

    Each component is identified by the id of one of its nodes.
    """
    max_edges = max_task_rows(edges.sparkSession)
    edges = materialize(edges.select("a", "b"))
    contractions = []
    while edges.count() > max_edges:
        leaders = materialize(_select_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            joined = salted_join(
                edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.withColumn(endpoint, F.col("leader")).drop("leader")
        canonical_edges = edges.where("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(canonical_edges.distinct())

    labels = materialize(
        edges.coalesce(1).mapInPandas(
            _compute_local_components, "node long, component long"
        )
    )
    for leaders in reversed(contractions):
        nodes = salted_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = materialize(
            nodes.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return labels


def union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets connected by the edges ``a``-``b``, using union-find within a task.

    ``root`` maps each index to the lowest index in its set. Callers must replace it with the result.
    """
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS choice",
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(choice, xxhash64({seed}, choice)) leader")
    )


def _compute_local_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    edges = np.concatenate(
        [np.empty((0, 2), dtype=np.int64), *(b.to_numpy() for b in batches)]
    )
    nodes, node_indices = np.unique(edges, return_inverse=True)
    root = union_sets(np.arange(len(nodes)), *node_indices.reshape(edges.shape).T)
    yield pd.DataFrame({"node": nodes, "component": nodes[root]})
