"""Multi-source shortest paths, without materializing the edge list.

Each point is labelled (hops, source), and an edge propagates that label with one additional hop.
Small components are solved in a single task. Large ones are split into chunks, each of which
converges locally and then sends its changed points to neighbouring chunks. One distributed
iteration therefore traverses a whole chunk, regardless of how many hops that takes.
"""

from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.operators.joins import cogroup_in_tiles, lookup_join
from cardsieve.operators.reach import (
    UNREACHED,
    Reach,
    bounding_box,
    boxes_within_reach_sql,
    replicate_to_blocks,
    split_into_chunks,
    separating_axis_count_sql,
    relax_hops,
)
from cardsieve.session import max_task_rows
from cardsieve.sources.scratch import materialize, temporary_path, temporary_results

_LABEL_SCHEMA = "point long, hops int, source_id long"


def hops_from_sources(points: DataFrame, id_col: str, reach: Reach) -> DataFrame:
    """Return each non-source point's ``id_col``, minimum ``hops`` and nearest ``source_id``.

    ``points`` must have ``is_source``, ``component`` and ``component_size`` columns, and every
    component must contain a source. Ties between sources are broken by the lowest id.
    """
    labelled = points.selectExpr(
        "component",
        "component_size",
        f"{id_col} AS point",
        f"IF(is_source, 0, {UNREACHED}) AS hops",
        f"{id_col} AS source_id",
        *reach,
    )

    def relax_component(members: pd.DataFrame) -> pd.DataFrame:
        return _relax_labels(
            members[members["hops"] > 0], members[members["hops"] == 0], reach
        )

    is_small = F.col("component_size") <= max_task_rows(points.sparkSession)
    result = (
        labelled.where(is_small)
        .groupBy("component")
        .applyInPandas(relax_component, _LABEL_SCHEMA)
    )
    if not (large_components := labelled.where(~is_small)).isEmpty():
        result = result.union(
            _propagate_across_chunks(large_components, reach)
            .where("hops > 0")
            .select(*result.columns)
        )
    return result.withColumnRenamed("point", id_col)


def _relax_labels(
    points: pd.DataFrame, frontier: pd.DataFrame, reach: Reach
) -> pd.DataFrame:
    """Propagate labels transitively from ``frontier`` and return the points that improved."""
    axes = list(reach)
    combined = pd.concat(
        [points.assign(offers=False), frontier.assign(offers=True)], join="inner"
    )
    combined = combined.sort_values(axes[0])
    hops = combined["hops"].to_numpy(copy=True)
    sources = combined["source_id"].to_numpy(copy=True)
    widths = np.array(list(reach.values()))
    relax_hops(
        combined[axes].to_numpy(),
        hops,
        sources,
        np.flatnonzero(combined["offers"]),
        widths,
    )
    improved = ~combined["offers"] & (
        (hops != combined["hops"]) | (sources != combined["source_id"])
    )
    return combined[["point"]].assign(hops=hops, source_id=sources)[improved.to_numpy()]


def _propagate_across_chunks(points: DataFrame, reach: Reach) -> DataFrame:
    """Return all points with converged labels, alternating between two checkpoint directories."""
    spark = points.sparkSession
    points = materialize(
        split_into_chunks(points, "component", reach).selectExpr(
            "*", "hops = 0 changed"
        )
    )
    neighbours = materialize(_find_neighbouring_chunks(points, reach))

    def relax_chunk(chunk_points: pd.DataFrame, frontier: pd.DataFrame) -> pd.DataFrame:
        return _relax_labels(chunk_points, frontier, reach)

    for checkpoint_dir in cycle([temporary_path(spark, "labels") for _ in range(2)]):
        with temporary_results():
            if (
                candidates := materialize(
                    _build_candidate_updates(points, neighbours, reach)
                )
            ).isEmpty():
                return points
            improved = cogroup_in_tiles(
                points, candidates, "chunk", relax_chunk, _LABEL_SCHEMA
            )
            min_labels = improved.groupBy("point").agg(
                F.expr("min(struct(hops, source_id)) AS new")
            )
            label_cols = {
                name: F.coalesce(f"new.{name}", name) for name in ("hops", "source_id")
            }
            updated = points.join(min_labels, "point", "left").withColumns(label_cols)
            updated = updated.withColumn("changed", F.isnotnull("new")).drop("new")
            updated.write.parquet(checkpoint_dir, mode="overwrite")
            points = spark.read.schema(updated.schema).parquet(checkpoint_dir)


def _find_neighbouring_chunks(points: DataFrame, reach: Reach) -> DataFrame:
    """Pair each ``chunk`` with every ``receiver`` chunk within reach.

    Includes the receiver's bounding box and ``covers``, which is true if every point in one chunk
    is adjacent to every point in the other.
    """
    boxes = points.groupBy("component", "chunk").agg(*bounding_box(reach))
    first_axis_reach = dict([next(iter(reach.items()))])
    replicated = replicate_to_blocks(
        boxes, first_axis_reach, "min_{axis}", "max_{axis} + {reach}"
    )
    return (
        replicated.alias("a")
        .join(replicated.alias("b"), ["component", "block"])
        .where(boxes_within_reach_sql(reach))
        .selectExpr(
            "a.chunk",
            "b.chunk AS receiver",
            f"{separating_axis_count_sql(reach)} = 0 AS covers",
            *(f"b.{bound}_{axis}" for axis in reach for bound in ("min", "max")),
        )
        .distinct()
    )


def _build_candidate_updates(
    points: DataFrame, neighbours: DataFrame, reach: Reach
) -> DataFrame:
    """Replicate each changed point to every ``chunk`` in which it might improve a label.

    A candidate must improve on the chunk's worst label and be no worse than any candidate that
    reaches the whole chunk. A point's own chunk has already propagated its label, so that chunk is
    skipped unless the point is a source.
    """
    candidate_label = "struct(hops + 1 AS hops, source_id)"
    frontier = points.where("changed")
    min_candidates = frontier.groupBy("chunk").agg(
        F.expr(f"min({candidate_label}) AS best")
    )
    max_labels = points.groupBy(F.expr("chunk receiver")).agg(
        F.expr("max((hops, source_id)) AS worst")
    )
    upper_bound = F.min(F.when(F.col("covers"), F.col("best"))).over(
        Window.partitionBy("receiver")
    )
    routes = (
        neighbours.join(min_candidates, "chunk")
        .join(max_labels, "receiver")
        .where("best < worst")
    )
    routes = routes.withColumn("ceiling", F.least(upper_bound, "worst")).where(
        "best <= ceiling"
    )
    within_reach = " AND ".join(
        f"min_{axis} - {axis} <= {width}D AND {axis} - max_{axis} <= {width}D"
        for axis, width in reach.items()
    )
    return (
        lookup_join(frontier, materialize(routes), ["chunk"])
        .where(
            f"(hops = 0 OR receiver <> chunk) AND {candidate_label} <= ceiling AND {within_reach}"
        )
        .selectExpr("receiver AS chunk", "point", "hops", "source_id", *reach)
    )
