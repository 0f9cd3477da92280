"""Exact k-nearest-neighbour join for low-dimensional data.

A small reference set is broadcast. A large one is partitioned into evenly sized k-d tree leaves:
each query point searches its own leaf first, then only the leaves that are closer than its
current k-th neighbour. Each task runs the same two steps locally on smaller leaves.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.joins import cogroup_in_tiles
from cardsieve.operators.ordering import top_n_per_group
from cardsieve.session import max_broadcast_rows, max_task_rows
from cardsieve.sources.scratch import materialize

_POINTS_PER_LOCAL_BOX = 128
_SAMPLES_PER_BOX = 32
_MAX_DEPTH = 17


@dataclass(frozen=True)
class KDTree:
    """Array-backed k-d tree. Node ``n`` has children ``2n`` (below the split) and ``2n + 1``."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, num_leaves: float, min_size: int) -> Self:
        """Split near medians into about ``num_leaves`` leaves of at least ``min_size`` points."""
        depth = math.ceil(math.log2(max(num_leaves, 1)))
        axes = np.zeros(2**depth, dtype=int)
        splits = np.full(2**depth, np.inf)
        points_by_node = {1: points}
        for node in range(1, 2**depth):
            subset = points_by_node.pop(node)
            for axis in (
                np.argsort(-subset.std(axis=0)) if len(subset) >= 2 * min_size else ()
            ):
                values, left_sizes = np.unique(
                    np.sort(subset[:, axis]), return_index=True
                )
                median_idx = np.abs(left_sizes - len(subset) / 2).argmin()
                if min_size <= left_sizes[median_idx] <= len(subset) - min_size:
                    axes[node], splits[node] = axis, values[median_idx]
                    break
            is_right = subset[:, axes[node]] >= splits[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                subset[~is_right],
                subset[is_right],
            )
        return cls(depth, axes, splits)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf containing each point."""
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + (
                points[np.arange(len(points)), self.axes[node]] >= self.cuts[node]
            )
        return node

    def others_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with every leaf closer than its radius, excluding its own."""
        index = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        gaps = np.zeros_like(points)
        for _ in range(self.depth):
            offset = points[index, self.axes[node]] - self.cuts[node]
            far_gaps = gaps.copy()
            far_gaps[np.arange(len(index)), self.axes[node]] = offset
            crosses_split = np.linalg.norm(far_gaps, axis=1) < radii[index]
            near_child = 2 * node + (offset >= 0)
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            index = np.concatenate([index, index[crosses_split]])
            gaps = np.concatenate([gaps, far_gaps[crosses_split]])
        return index[len(points) :], node[len(points) :]


class _LocalNeighbourIndex:
    """In-memory k-d tree over one task's reference rows, with a tight bounding box per node."""

    def __init__(
        self, reference_pdf: pd.DataFrame, axes: list[str], count: int
    ) -> None:
        self.known = reference_pdf
        self.axes = axes
        self.count = min(count, len(reference_pdf))
        self.points = np.ascontiguousarray(reference_pdf[axes].to_numpy())
        self.boxes = KDTree.fit(
            self.points, len(reference_pdf) / _POINTS_PER_LOCAL_BOX, count
        )
        leaf_ids = self.boxes.home(self.points)
        self.members = _group_indices_by_label(leaf_ids)
        self.extents = {
            node: (self.points[indices].min(axis=0), self.points[indices].max(axis=0))
            for level in range(self.boxes.depth + 1)
            for node, indices in _group_indices_by_label(leaf_ids >> level).items()
        }

    def matches(
        self, query_pdf: pd.DataFrame, key: str, payload_cols: list[str]
    ) -> pd.DataFrame:
        """Return each query's key with its nearest reference rows, in rank order."""
        neighbour_idx, sq_dists = self._nearest(
            np.ascontiguousarray(query_pdf[self.axes].to_numpy())
        )
        return (
            self.known[payload_cols]
            .iloc[neighbour_idx.ravel()]
            .assign(
                **{key: np.repeat(query_pdf[key].to_numpy(), self.count)},
                neighbour_rank=np.tile(
                    np.arange(1, self.count + 1, dtype=np.int32), len(query_pdf)
                ),
                distance=np.sqrt(sq_dists.ravel()),
            )
        )

    def _nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Empty slots hold NaN, which sorts last, so any real neighbour replaces them.
        sq_dists = np.full((len(queries), self.count), np.nan)
        neighbour_idx = np.zeros((len(queries), self.count), dtype=int)
        if not self.count:
            return neighbour_idx, sq_dists

        def search_leaf(leaf: int, query_idx: np.ndarray) -> None:
            members = self.members[leaf]
            leaf_sq_dists = np.zeros((len(query_idx), len(members)))
            for query_coords, reference_coords in zip(
                queries[query_idx].T, self.points[members].T
            ):
                leaf_sq_dists += (query_coords[:, None] - reference_coords) ** 2
            closest = np.argpartition(leaf_sq_dists, self.count - 1, axis=1)[
                :, : self.count
            ]
            merged_sq_dists = np.hstack(
                [
                    sq_dists[query_idx],
                    np.take_along_axis(leaf_sq_dists, closest, axis=1),
                ]
            )
            merged_idx = np.hstack([neighbour_idx[query_idx], members[closest]])
            top_k = np.argsort(merged_sq_dists, axis=1)[:, : self.count]
            sq_dists[query_idx] = np.take_along_axis(merged_sq_dists, top_k, axis=1)
            neighbour_idx[query_idx] = np.take_along_axis(merged_idx, top_k, axis=1)

        leaf_ids = self.boxes.home(queries)
        for leaf, idx in _group_indices_by_label(leaf_ids).items():
            search_leaf(leaf, idx)
        stack = [(1, np.arange(len(queries)))]
        while stack:
            node, idx = stack.pop()
            gaps = queries[idx] - queries[idx].clip(*self.extents[node])
            idx = idx[
                (np.einsum("ij,ij->i", gaps, gaps) < sq_dists[idx, -1])
                & (leaf_ids[idx] != node)
            ]
            if len(idx) and node in self.members:
                lower_bounds = _squared_distance_lower_bounds(
                    queries[idx], self.points[self.members[node]]
                )
                search_leaf(node, idx[lower_bounds < sq_dists[idx, -1]])
            elif len(idx):
                children = (2 * node, 2 * node + 1)
                stack += [(child, idx) for child in children if child in self.extents]
        return neighbour_idx, sq_dists


def nearest_neighbours(
    query_df: DataFrame,
    key: str,
    reference_df: DataFrame,
    axes: Sequence[str],
    count: int,
) -> DataFrame:
    """Find each query's ``count`` nearest reference rows by Euclidean distance over ``axes``.

    The result contains the query's unique ``key``, a 1-based ``neighbour_rank``, the reference
    row's non-axis columns and the ``distance``. Axis columns must be non-null on both sides.
    """
    spark, axes = query_df.sparkSession, list(axes)
    payload_cols = [name for name in reference_df.columns if name not in axes]
    query_df = query_df.select(key, *axes)
    schema = ", ".join(
        [query_df.select(key).schema.toNullable().toDDL(), "neighbour_rank int"]
        + [
            reference_df.select(*payload_cols).schema.toNullable().toDDL(),
            "distance double",
        ]
    )
    # No query can match more than ``count`` rows with identical coordinates, so drop the rest.
    reference_df = materialize(
        top_n_per_group(reference_df, axes, payload_cols, count, "_copy").drop("_copy")
    )
    num_rows = reference_df.count()
    if num_rows > max_broadcast_rows(spark):
        return _search_by_box(
            materialize(query_df), reference_df, num_rows, axes, count, schema
        )

    reference_broadcast = spark.sparkContext.broadcast(
        reference_df.toArrow().to_pandas()
    )

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = _LocalNeighbourIndex(reference_broadcast.value, axes, count)
        return (index.matches(batch, key, payload_cols) for batch in batches)

    return query_df.mapInPandas(search_partition, schema)


def _search_by_box(
    query_df: DataFrame,
    reference_df: DataFrame,
    num_rows: int,
    axes: list[str],
    count: int,
    schema: str,
) -> DataFrame:
    key = query_df.columns[0]
    payload_cols = [name for name in reference_df.columns if name not in axes]
    num_leaves = min(num_rows / max_task_rows(query_df.sparkSession), 2**_MAX_DEPTH)
    sample = reference_df.select(*axes).sample(
        min(1.0, (num_leaves + 1) * _SAMPLES_PER_BOX / num_rows), seed=0
    )
    tree = KDTree.fit(sample.toArrow().to_pandas().to_numpy(), num_leaves, count)

    def with_leaf_id(df: DataFrame) -> DataFrame:
        @F.pandas_udf("long")
        def find_leaf(points: pd.DataFrame) -> pd.Series:
            return pd.Series(tree.home(points.to_numpy()))

        return df.withColumn("box", find_leaf(F.struct(*axes)))

    def replicate_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            radii = batch.pop("radius").fillna(np.inf).to_numpy()
            query_idx, leaf_ids = tree.others_within(batch[axes].to_numpy(), radii)
            yield batch.iloc[query_idx].assign(box=leaf_ids)

    def search_tile(
        query_pdf: pd.DataFrame, reference_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return _LocalNeighbourIndex(reference_pdf, axes, count).matches(
            query_pdf, key, payload_cols
        )

    leaf_queries = with_leaf_id(query_df)
    leaf_points = materialize(with_leaf_id(reference_df))
    first_pass = materialize(
        cogroup_in_tiles(leaf_queries, leaf_points, "box", search_tile, schema)
    )
    kth_neighbours = first_pass.where(F.col("neighbour_rank") == count)
    radii = kth_neighbours.groupBy(key).agg(F.min("distance").alias("radius"))
    replicated_df = materialize(
        query_df.join(radii, key, "left").mapInPandas(
            replicate_queries, leaf_queries.schema
        )
    )
    candidates = first_pass.unionByName(
        cogroup_in_tiles(replicated_df, leaf_points, "box", search_tile, schema)
    )
    return top_n_per_group(
        candidates, [key], ["distance", *payload_cols], count, "neighbour_rank"
    )


def _squared_distance_lower_bounds(
    queries: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Tightly lower-bound each query's minimum squared distance using one matrix product."""
    queries, points = queries - points[0], points - points[0]
    query_norms, point_norms = (
        (1 - 1e-12) * (x**2).sum(axis=1) for x in (queries, points)
    )
    return query_norms + (point_norms[:, None] - 2 * points @ queries.T).min(axis=0)


def _group_indices_by_label(labels: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return dict(zip(unique_labels, np.split(order, starts[1:])))
