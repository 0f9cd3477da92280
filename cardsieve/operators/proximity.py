"""Connected components of nearby points, without enumerating all pairs in dense regions.

Points are assigned to a grid whose cell size is the per-axis distance threshold (``reach``). All
points in a cell are connected, so each cell becomes a single graph node. Cells are compared only
within blocks, and the number of cells per block is bounded independently of the data. No task
holds an entire dense block or dense cell.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.components import connected_components
from cardsieve.operators.joins import (
    TILE_COLUMNS,
    cogroup_in_tiles,
    partition_into_tiles,
    lookup_join,
    union_all,
)
from cardsieve.operators.ordering import top_n_per_group
from cardsieve.operators.reach import (
    UNREACHED,
    Reach,
    block_id_sql,
    bounding_box,
    boxes_within_reach_sql,
    find_first_neighbours,
    replicate_to_blocks,
    split_into_chunks,
    separating_axis_count_sql,
    relax_hops,
)
from cardsieve.session import max_task_rows
from cardsieve.sources.scratch import materialize

_DENSE_BLOCK_CELL_THRESHOLD = 2000
_CELLS_PER_TILE = 10_000
_SEEDS_PER_PART = 16
_POINT_SAMPLE_SIZE = 256


def find_proximity_components(points: DataFrame, key: str, reach: Reach) -> DataFrame:
    """Return the points that have a neighbour, each labelled with its connected ``component``.

    ``key`` must be a unique bigint column, and axis columns must be non-null.
    """
    cell_sql = ", ".join(
        f"rint({axis} / {width}D) + 0D" for axis, width in reach.items()
    )
    points = materialize(points).withColumn("cell", F.expr(f"array({cell_sql})"))
    cells = materialize(
        points.groupBy("cell").agg(
            F.min(key).alias("node"),
            F.count("*").alias("points"),
            *(F.min_by(axis, key).alias(axis) for axis in reach),
            *bounding_box(reach),
        )
    )
    candidates = materialize(_find_candidate_edges(cells, reach))
    edges = candidates.where("certain")
    if not (unverified := candidates.where("NOT certain")).isEmpty():
        edges = union_all(
            [
                edges,
                _verify_candidate_pairs(
                    unverified.select("a", "b"), cells, points, reach
                ),
            ]
        )
    cell_components = (
        cells.join(connected_components(edges), "node", "left")
        .where("component IS NOT NULL OR points > 1")
        .selectExpr("cell", "coalesce(component, node) AS component")
    )
    return lookup_join(points, materialize(cell_components), ["cell"]).drop("cell")


def _find_candidate_edges(cells: DataFrame, reach: Reach) -> DataFrame:
    """Return enough cell pairs (``a``, ``b``) to span every component, with a ``certain`` flag.

    Each cell is replicated only to blocks within reach in the positive direction. Two cells are
    then compared in the block containing the per-axis maximum of their lower corners.
    """
    block_cells = replicate_to_blocks(
        cells.drop("cell", "points"), reach, "min_{axis}", "max_{axis} + {reach}"
    )
    threshold = min(_DENSE_BLOCK_CELL_THRESHOLD, max_task_rows(cells.sparkSession))
    dense_blocks = materialize(
        block_cells.groupBy("block").count().where(F.col("count") > threshold)
    )
    if dense_blocks.isEmpty():
        return _join_adjacent_cells(
            block_cells, block_cells, ["block"], "a.node < b.node", reach
        )

    sparse_df = block_cells.join(dense_blocks, "block", "left_anti")
    dense_edges = _find_dense_block_edges(
        lookup_join(block_cells, dense_blocks, ["block"]), reach
    )
    return _join_adjacent_cells(
        sparse_df, sparse_df, ["block"], "a.node < b.node", reach
    ).unionByName(dense_edges)


def _find_dense_block_edges(block_cells: DataFrame, reach: Reach) -> DataFrame:
    """Find edges in dense blocks. Only cells outside a block's largest cluster need comparing."""
    clusters = connected_components(_link_cells_from_seeds(block_cells, reach)).toDF(
        "node", "clump"
    )
    clustered_df = block_cells.join(clusters, "node", "left").withColumn(
        "clump", F.coalesce("clump", "node")
    )
    clustered_df = materialize(clustered_df)
    cluster_sizes = clustered_df.groupBy("block", "clump").count()
    largest_clusters = cluster_sizes.groupBy("block").agg(
        F.max_by("clump", "count").alias("largest")
    )
    clustered_df = lookup_join(clustered_df, materialize(largest_clusters), ["block"])

    chunk_size = min(_CELLS_PER_TILE, max_task_rows(block_cells.sparkSession))
    tiled_dfs = partition_into_tiles(
        clustered_df.where("clump <> largest"), clustered_df, "block", chunk_size
    )
    cross_edges = _join_adjacent_cells(
        *tiled_dfs,
        ["block", *TILE_COLUMNS],
        "a.clump < b.clump OR b.clump = b.largest",
        reach,
    )
    return cross_edges.union(
        clusters.where("node <> clump").withColumn("certain", F.lit(True))
    )


def _link_cells_from_seeds(block_cells: DataFrame, reach: Reach) -> DataFrame:
    """Connect most cells in each block by searching from a few seeds, using one point per cell.

    A block of ``count`` cells is split into random subsets, which overlap so their clusters can
    merge. This is only an optimization: cells left unconnected are still compared afterwards.
    """
    axes = list(reach)
    widths = np.array(list(reach.values()))

    def expand_clusters(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values([axes[0], "node"])
        coords = cells[axes].to_numpy()
        nodes = cells["node"].to_numpy()
        hops = np.full(len(cells), UNREACHED)
        seed_nodes = nodes.copy()
        rng = np.random.default_rng(0)
        for _ in range(_SEEDS_PER_PART):
            if len(unvisited := np.flatnonzero(hops == UNREACHED)):
                seed = rng.choice(unvisited, 1)
                hops[hops < UNREACHED] = hops[seed] = 0
                relax_hops(coords, hops, seed_nodes, seed, widths)
        return pd.DataFrame({"a": nodes, "b": seed_nodes})[nodes != seed_nodes]

    num_parts_sql = f"ceil(2 * count / {max_task_rows(block_cells.sparkSession)})"
    part_ids_sql = f"array(pmod(xxhash64(1, node), {num_parts_sql}), pmod(xxhash64(2, node), {num_parts_sql}))"
    replicated_df = block_cells.selectExpr(
        "block", f"explode(array_distinct({part_ids_sql})) AS part", "node", *axes
    )
    return (
        replicated_df.groupBy("block", "part")
        .applyInPandas(expand_clusters, "a long, b long")
        .distinct()
    )


def _join_adjacent_cells(
    left: DataFrame, right: DataFrame, keys: list[str], predicate: str, reach: Reach
) -> DataFrame:
    """Join cells on ``keys`` where ``predicate`` holds and their bounding boxes are within reach.

    A pair is ``certain`` if at most one axis can separate the two cells' points, because the
    closest two points along that axis must then be within reach.
    """
    corner_block = block_id_sql("greatest(a.min_{axis}, b.min_{axis})", reach)
    key_conditions = [f"a.{key} = b.{key}" for key in keys]
    condition = " AND ".join(
        [
            *key_conditions,
            f"({predicate})",
            boxes_within_reach_sql(reach),
            f"a.block = {corner_block}",
        ]
    )
    # Prevent a broadcast join: file size estimates do not account for the cells' replication.
    pairs = left.alias("a").join(right.alias("b").hint("merge"), F.expr(condition))
    return pairs.selectExpr(
        "a.node AS a",
        "b.node AS b",
        f"{separating_axis_count_sql(reach)} <= 1 AS certain",
    )


def _verify_candidate_pairs(
    pairs: DataFrame, cells: DataFrame, points: DataFrame, reach: Reach
) -> DataFrame:
    """Keep the cell pairs that have at least one pair of points within reach.

    A small sample from each cell resolves nearly every pair. The rest are searched exhaustively.
    """
    candidate_cells = cells.join(_explode_endpoints(pairs), "node", "left_semi")
    cell_points = lookup_join(
        points, materialize(candidate_cells.select("cell", "node")), ["cell"]
    )
    cell_points = materialize(cell_points.select("node", *reach).distinct())
    samples = materialize(
        top_n_per_group(
            cell_points, ["node"], [F.xxhash64(*reach)], _POINT_SAMPLE_SIZE, "draw"
        )
        .groupBy("node")
        .agg(F.collect_list(F.struct(*reach)).alias("spots"))
    )
    within_reach_sql = " AND ".join(
        f"abs(p.{axis} - q.{axis}) <= {width}D" for axis, width in reach.items()
    )
    checked_pairs = materialize(
        pairs.join(samples.toDF("a", "a_spots"), "a")
        .join(samples.toDF("b", "b_spots"), "b")
        .selectExpr(
            "a",
            "b",
            f"exists(a_spots, p -> exists(b_spots, q -> {within_reach_sql})) AS linked",
            f"greatest(size(a_spots), size(b_spots)) < {_POINT_SAMPLE_SIZE} AS complete",
        )
    )
    confirmed = checked_pairs.where("linked").select("a", "b")
    if (
        unresolved := checked_pairs.where("NOT linked AND NOT complete").select(
            "a", "b"
        )
    ).isEmpty():
        return confirmed
    cell_points = cell_points.join(_explode_endpoints(unresolved), "node", "left_semi")
    return confirmed.union(_search_large_cell_pairs(unresolved, cell_points, reach))


def _search_large_cell_pairs(
    pairs: DataFrame, cell_points: DataFrame, reach: Reach
) -> DataFrame:
    """Find the connected pairs of large cells by running a range search on their nearby chunks."""
    axes = list(reach)
    widths = np.array(list(reach.values()))
    cell_points = materialize(split_into_chunks(cell_points, "node", reach))
    chunk_bounds = cell_points.groupBy("node", "chunk").agg(*bounding_box(reach))
    chunk_pairs = materialize(
        pairs.toDF("one", "other")
        .join(chunk_bounds.alias("a"), F.expr("a.node = one"))
        .join(
            chunk_bounds.alias("b"),
            F.expr(f"b.node = other AND {boxes_within_reach_sql(reach)}"),
        )
        .selectExpr("array(a.chunk, b.chunk) AS meeting")
    )

    def find_edge(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        neighbour_idx = find_first_neighbours(
            left[axes].to_numpy(), right[axes].to_numpy(), widths
        )
        return pd.DataFrame({"a": left["node"], "b": right["node"].iloc[0]})[
            neighbour_idx >= 0
        ].head(1)

    sides = (
        chunk_pairs.selectExpr("meeting", f"meeting[{side}] AS chunk")
        for side in (0, 1)
    )
    left, right = (lookup_join(cell_points, side, ["chunk"]) for side in sides)
    return cogroup_in_tiles(
        left, right, "meeting", find_edge, "a long, b long"
    ).distinct()


def _explode_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(a, b)) AS node")
