"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), vectorized across a task's trees.

A node's children are keyed by their Hamming distance to it, and every node in a child's subtree is
at that same distance. By the triangle inequality, a probe at distance ``d`` from a node can only
have matches within ``radius`` in the subtrees keyed ``d - radius`` to ``d + radius``.
"""

from collections.abc import Iterator

import numpy as np

from cardsieve.llm.text import spread

ROOT = -1
_NUM_DISTANCES = 65
_FRONTIER_SIZE = 1 << 16


def build_trees(tree_ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Insert each point into the tree given by ``tree_ids``, one level at a time.

    Return each point's incoming edge, encoded as ``parent * 65 + distance``, or ``ROOT``.
    """
    edges = np.full(len(points), ROOT)
    pending = np.arange(len(points))
    subtree_keys = tree_ids
    while len(pending):
        _, first_idx, group_idx = np.unique(
            subtree_keys, return_index=True, return_inverse=True
        )
        parent = pending[first_idx][group_idx]
        pending, parent = pending[parent != pending], parent[parent != pending]
        subtree_keys = parent * _NUM_DISTANCES + distance(
            points[pending], points[parent]
        )
        edges[pending] = subtree_keys
    return edges


def search(
    tree_ids: np.ndarray,
    points: np.ndarray,
    edges: np.ndarray,
    probe_tree_ids: np.ndarray,
    probes: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of probe and point indices for matches within ``radius`` in each probe's tree.

    The traversal is depth-first, and the frontier size is bounded regardless of the match count.
    """
    children = np.argsort(edges)
    sorted_edges = edges[children]
    roots = np.flatnonzero(edges == ROOT)
    roots = roots[np.argsort(tree_ids[roots])]
    active_probes = np.flatnonzero(np.isin(probe_tree_ids, tree_ids[roots]))
    stack = [
        (
            active_probes,
            roots[np.searchsorted(tree_ids[roots], probe_tree_ids[active_probes])],
        )
    ]
    while stack:
        probe, node = stack.pop()
        if len(probe) > _FRONTIER_SIZE:
            stack.append((probe[_FRONTIER_SIZE:], node[_FRONTIER_SIZE:]))
            probe = probe[:_FRONTIER_SIZE]
            node = node[:_FRONTIER_SIZE]
        distances = distance(probes[probe], points[node])
        yield probe[distances <= radius], node[distances <= radius]

        min_edge = node * _NUM_DISTANCES + np.maximum(distances - radius, 0)
        max_edge = node * _NUM_DISTANCES + np.minimum(
            distances + radius, _NUM_DISTANCES - 1
        )
        starts = np.searchsorted(sorted_edges, min_edge)
        frontier_idx, offsets = spread(
            np.searchsorted(sorted_edges, max_edge, "right") - starts
        )
        if len(frontier_idx):
            stack.append(
                (probe[frontier_idx], children[starts[frontier_idx] + offsets])
            )


def distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between two arrays of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
