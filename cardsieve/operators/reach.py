"""Neighbour search: distributed spatial blocking and local search within a task.

Two points are neighbours when they differ by at most the *reach*, a per-axis distance threshold.
Space is partitioned into a grid of blocks a few reaches wide, and each row is replicated to every
block within its reach.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.positions import with_row_number
from cardsieve.session import max_task_rows

Reach = Mapping[str, float]

UNREACHED = 2**31 - 1

# Wider blocks replicate fewer rows across boundaries; narrower blocks need fewer comparisons.
_REACHES_PER_BLOCK = 6
_ROUNDING_MARGIN = 1 + 1e-9
_DIRECT_COMPARISONS = 50_000


def replicate_to_blocks(
    df: DataFrame, reach: Reach, min_corner: str, max_corner: str
) -> DataFrame:
    """Replicate each row to every ``block`` between two corners.

    Each corner is a SQL template formatted per axis, such as ``"{axis} + {reach}"``.
    """
    exploded_df = df
    for axis, threshold in reach.items():
        bounds = ", ".join(
            _block_index_sql(corner, axis, threshold)
            for corner in (min_corner, max_corner)
        )
        exploded_df = exploded_df.selectExpr(
            "*", f"explode(sequence({bounds})) AS block_{axis}"
        )
    block_columns = ", ".join(f"block_{axis}" for axis in reach)
    return exploded_df.selectExpr(*df.columns, f"xxhash64({block_columns}) AS block")


def block_id_sql(corner: str, reach: Reach) -> str:
    """Return SQL for the ID of the block containing a corner."""
    return f"xxhash64({', '.join(_block_index_sql(corner, *axis) for axis in reach.items())})"


def split_into_chunks(
    points_df: DataFrame, group_column: str, reach: Reach
) -> DataFrame:
    """Split each group, sorted by the axes, into chunks sized so that two fit in one task."""
    chunk_size = (max_task_rows(points_df.sparkSession) + 1) // 2
    numbered_df = with_row_number(points_df, group_column, list(reach), "position")
    return numbered_df.selectExpr(
        *points_df.columns,
        f"array({group_column}, (position - 1) div {chunk_size}) chunk",
    )


def bounding_box(reach: Reach) -> list[Column]:
    """Return the ``min_<axis>`` and ``max_<axis>`` aggregates for each axis."""
    return [
        F.expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in reach
        for bound in ("min", "max")
    ]


def boxes_within_reach_sql(reach: Reach) -> str:
    """Return a SQL predicate testing whether bounding boxes ``a`` and ``b`` are within reach."""
    return " AND ".join(
        f"a.min_{axis} - b.max_{axis} <= {threshold}D AND b.min_{axis} - a.max_{axis} <= {threshold}D"
        for axis, threshold in reach.items()
    )


def separating_axis_count_sql(reach: Reach) -> str:
    """Return SQL counting the axes on which points in boxes ``a`` and ``b`` can be out of reach."""
    return " + ".join(
        f"int(greatest(a.max_{axis} - b.min_{axis}, b.max_{axis} - a.min_{axis}) > {threshold}D)"
        for axis, threshold in reach.items()
    )


def find_first_neighbours(
    targets: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the index of each target's first neighbour in ``candidates``, or -1 if it has none.

    Each batch of targets is compared with the first few candidates within reach of its bounding
    box. Unmatched targets are split in half along an axis that can separate them from the
    remaining candidates, and the search continues on each half.
    """
    neighbour_idx = np.full(len(targets), -1)
    stack = [(np.arange(len(targets)), np.arange(len(candidates)))]
    while stack:
        target_idx, nearby_idx = stack.pop()
        if not len(target_idx) or not len(nearby_idx):
            continue
        low = targets[target_idx].min(axis=0)
        high = targets[target_idx].max(axis=0)
        nearby_idx = nearby_idx[
            (
                np.maximum(candidates[nearby_idx] - high, low - candidates[nearby_idx])
                <= thresholds
            ).all(1)
        ]
        probe_idx, nearby_idx = np.split(
            nearby_idx, [_DIRECT_COMPARISONS // len(target_idx) + 1]
        )
        is_neighbour = np.ones((len(target_idx), len(probe_idx)), dtype=bool)
        for target_coords, probe_coords, threshold in zip(
            targets[target_idx].T, candidates[probe_idx].T, thresholds
        ):
            is_neighbour &= np.abs(target_coords[:, None] - probe_coords) <= threshold
        if (has_match := is_neighbour.any(axis=1)).any():
            neighbour_idx[target_idx[has_match]] = probe_idx[
                is_neighbour[has_match].argmax(axis=1)
            ]
        if len(nearby_idx):
            max_distances = np.maximum(
                candidates[nearby_idx].max(0) - low,
                high - candidates[nearby_idx].min(0),
            )
            split_axis = (
                (max_distances > thresholds) * (high - low) / thresholds
            ).argmax()
            unmatched_idx = target_idx[~has_match][
                np.argsort(targets[target_idx[~has_match], split_axis])
            ]
            stack += [(half, nearby_idx) for half in np.array_split(unmatched_idx, 2)]
    return neighbour_idx


def relax_hops(
    points: np.ndarray,
    hops: np.ndarray,
    sources: np.ndarray,
    seeds: np.ndarray,
    thresholds: np.ndarray,
) -> None:
    """Update each point's (``hops``, ``sources``) in place to the minimum over all paths.

    ``points`` must be sorted on the first axis. Runs a multi-source breadth-first search in which
    each of the ``seeds`` enters the frontier at its own hop count.
    """
    sorted_coords = points[:, 0].copy()
    seeds = seeds[np.argsort(hops[seeds])]
    seed_hops, frontier = hops[seeds], seeds[:0]
    while len(frontier) or len(seeds):
        level = hops[frontier[0]] if len(frontier) else seed_hops[0]
        level_seeds, seeds = np.split(seeds, [seed_hops.searchsorted(level, "right")])
        seed_hops = seed_hops[len(level_seeds) :]
        if not len(
            frontier := np.append(frontier, level_seeds[hops[level_seeds] == level])
        ):
            continue
        frontier = frontier[np.argsort(sources[frontier])]
        start = sorted_coords.searchsorted(
            sorted_coords[frontier].min() - 2 * thresholds[0]
        )
        stop = sorted_coords.searchsorted(
            sorted_coords[frontier].max() + 2 * thresholds[0], "right"
        )
        candidate_idx = start + np.flatnonzero(hops[start:stop] > level)
        parent_idx = find_first_neighbours(
            points[candidate_idx], points[frontier], thresholds
        )
        reached_idx = candidate_idx[parent_idx >= 0]
        new_sources = sources[frontier[parent_idx[parent_idx >= 0]]]
        is_improved = (hops[reached_idx] > level + 1) | (
            new_sources < sources[reached_idx]
        )
        frontier = reached_idx[is_improved]
        hops[frontier], sources[frontier] = level + 1, new_sources[is_improved]


def _block_index_sql(corner: str, axis: str, threshold: float) -> str:
    coordinate = corner.format(axis=axis, reach=f"{threshold * _ROUNDING_MARGIN}D")
    return f"floor(({coordinate}) / {threshold * _REACHES_PER_BLOCK}D)"
