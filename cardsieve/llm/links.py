"""Group distinct fingerprints or vectors into connected components labelled by their minimum id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.components import connected_components
from cardsieve.operators.joins import salted_join
from cardsieve.sources.scratch import materialize, stores_result


def spanning_edges(
    nodes: np.ndarray, root_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its root, enough to preserve connectivity."""
    is_non_root = nodes != nodes[root_idx]
    return nodes[is_non_root], nodes[root_idx[is_non_root]]


@stores_result
def name_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component_id`` to each ``node``: the minimum ``least_id`` in its connected component.

    Each row of ``edges`` connects nodes ``a`` and ``b``. An isolated node forms its own component.
    """
    edges = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = materialize(
        labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    )
    return salted_join(labelled, min_ids, ["component"]).drop("component")
