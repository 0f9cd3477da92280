"""Near-duplicate embedding detection: E8 lattice LSH candidates, verified by cosine similarity.

Identical vectors are deduplicated first. Cell keys are shuffled without their vectors, which are
joined back only for cells with more than one vector. Large cells are split into parts, and each
pair of parts forms a tile whose similarities are computed by one task. A tile emits a neighbour
count and a component root per vector, never the pairs; a pair that collides in several hash tables
is counted only in the first. The keys for all tables take more space than a short vector, so the
tables are searched in passes, each of which frees its keys before the next.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.lattice import TABLE_BITS, LatticeHash
from cardsieve.llm.links import name_components
from cardsieve.llm.text import Columns, map_slices
from cardsieve.operators.components import union_sets
from cardsieve.operators.joins import lookup_join, union_all
from cardsieve.session import shuffle_partitions
from cardsieve.sources.scratch import materialize, stores_result

_IS_FINITE_NONZERO = """coalesce(
    forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0), false)"""
_HASH_BATCH_COMPONENTS = 1 << 17
_VERIFY_BATCH_VECTORS = 4096
_SMALL_TILE = 16
_ROUNDING_MARGIN = 1e-9


@stores_result
def near_copy_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    hasher: LatticeHash = LatticeHash(),
    part_size: int = 512,
    tables_per_pass: int = 4,
) -> DataFrame:
    """Group near-duplicates; return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if the cosine similarity of their ``embedding``, in double precision, is at
    least ``min_cosine``. ``component_id`` is the minimum id in the connected component, and the row
    with that id is kept. ``part_size`` bounds task memory and ``tables_per_pass`` bounds disk
    usage; neither affects the results.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked,
    nor are vectors of different lengths. Every input row is returned, and repeated rows are linked
    like any other duplicates. Rows with a null id are not kept. Other columns are ignored, and
    empty input produces empty output.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    valid_rows = rows.filter(_IS_FINITE_NONZERO)
    distinct = valid_rows.groupBy("embedding").agg(
        F.min("vec_id").alias("least_id"), F.count("*").alias("copies")
    )
    vectors = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    matches = union_all(
        _search_hash_tables(vectors, min_cosine, hasher, tables, part_size)
        for tables in batched(range(hasher.tables), tables_per_pass)
    )
    edges = matches.filter("node <> root").selectExpr("node AS a", "root AS b")
    node_stats = materialize(
        name_components(vectors.drop("embedding"), edges)
        .join(
            matches.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .withColumn("n_links", F.expr("copies - 1 + zeroifnull(partners)"))
    )
    # Only exact duplicates need a join on the embedding; for other rows, least_id is the vec_id.
    duplicates = materialize(vectors.filter("copies > 1").select("embedding", "node"))
    members = lookup_join(valid_rows, duplicates, ["embedding"]).select(
        "vec_id", "node"
    )
    members = members.union(vectors.filter("copies = 1").select("least_id", "node"))
    valid_results = lookup_join(materialize(members), node_stats, ["node"])
    valid_results = valid_results.select("vec_id", "n_links", "component_id")
    invalid_results = rows.filter(f"NOT {_IS_FINITE_NONZERO}").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return valid_results.union(invalid_results).withColumn(
        "kept", F.expr("coalesce(vec_id = component_id, false)")
    )


@stores_result
def _search_hash_tables(
    vectors: DataFrame,
    min_cosine: float,
    hasher: LatticeHash,
    tables: Sequence[int],
    part_size: int,
) -> DataFrame:
    """Build tiles for the given hash tables and run :func:`_verify_candidates` on them."""
    return _verify_candidates(
        _build_tiles(vectors, min_cosine, hasher, tables, part_size), min_cosine, hasher
    )


def _build_tiles(
    vectors: DataFrame,
    min_cosine: float,
    hasher: LatticeHash,
    tables: Sequence[int],
    part_size: int,
) -> DataFrame:
    """Return one row per cell and pair of its parts, with the ``members`` of both parts."""

    def assign_cells(batch: pa.RecordBatch) -> Iterator[Columns]:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            group = batch.filter(lengths == length)
            unit_vectors = _normalize_vectors(group["embedding"])
            for table in tables:
                cells = hasher.cells(unit_vectors, min_cosine, table)
                yield {
                    "node": np.repeat(group["node"].to_numpy(), cells.shape[1]),
                    "cell": cells.ravel(),
                    "home": np.arange(cells.size) % cells.shape[1] == 0,
                }

    schema = "node long, cell long, home boolean"
    hash_input = vectors.select("node", "embedding")
    assignments = materialize(
        map_slices(
            hash_input, assign_cells, schema, "embedding", _HASH_BATCH_COMPONENTS
        )
    )
    candidate_cells = (
        assignments.groupBy("cell")
        .agg(F.count("*").alias("size"), F.max("home").alias("inhabited"))
        .filter("inhabited AND size > 1")
        .select("cell", F.ceil(F.col("size") / part_size).alias("parts"))
    )
    # Cell keys are hashes, so vectors of different lengths may collide.
    tile_keys = ["cell", "low", "high", "length"]
    return (
        lookup_join(assignments, materialize(candidate_cells), ["cell"])
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        .join(vectors.withColumn("length", F.size("embedding")), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .repartition(shuffle_partitions(vectors.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.expr(
                "collect_list(struct(node, home, part, copies, embedding)) AS members"
            )
        )
    )


def _verify_candidates(
    tiles: DataFrame, min_cosine: float, hasher: LatticeHash
) -> DataFrame:
    """For each tile and linked ``node``, return its newly linked row count and local ``root``."""

    def verify_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        results = []
        candidates = batch.filter(_prefilter_tiles(batch, min_cosine))
        for cell, low, high, members in zip(
            *candidates.select(["cell", "low", "high", "members"])
        ):
            table = cell.as_py() % (1 << TABLE_BITS)
            a, b = _find_new_edges(
                members.values, table, low == high, min_cosine, hasher
            )
            if len(a):
                nodes, copies = (
                    members.values.field(x).to_numpy() for x in ("node", "copies")
                )
                link_counts = np.bincount(
                    np.append(a, b), copies[np.append(b, a)], len(nodes)
                )
                root = union_sets(np.arange(len(nodes)), a, b)
                summary = np.array([nodes, link_counts.astype(np.int64), nodes[root]])
                results.append(summary[:, link_counts > 0])
        if results:
            yield dict(zip(("node", "partners", "root"), np.hstack(results)))

    schema = "node long, partners long, root long"
    return map_slices(tiles, verify_batch, schema, "members", _VERIFY_BATCH_VECTORS)


def _prefilter_tiles(tiles: pa.RecordBatch, min_cosine: float) -> np.ndarray:
    """Return a mask that excludes small tiles with no similar pair.

    Small tiles are numerous, so those with the same shape are checked in one batch.
    """
    sizes = tiles["members"].value_lengths().to_numpy()
    lengths = tiles["length"].to_numpy()
    is_candidate = sizes > _SMALL_TILE
    for size, length in set(zip(sizes[~is_candidate], lengths[~is_candidate])):
        shape_mask = (sizes == size) & (lengths == length)
        members = tiles["members"].filter(shape_mask).flatten()
        unit_vectors = _normalize_vectors(members.field("embedding")).reshape(
            -1, size, length
        )
        is_similar = unit_vectors @ unit_vectors.mT >= min_cosine - _ROUNDING_MARGIN
        is_candidate[shape_mask] = np.triu(is_similar, 1).any(axis=(1, 2))
    return is_candidate


def _find_new_edges(
    members: pa.StructArray,
    table: int,
    is_diagonal: bool,
    min_cosine: float,
    hasher: LatticeHash,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the linked pairs of a tile's members, excluding pairs reported by another tile."""
    nodes = members.field("node").to_numpy()
    parts = members.field("part").to_numpy()
    home_idx = np.flatnonzero(members.field("home").to_numpy(zero_copy_only=False))
    unit_vectors = _normalize_vectors(members.field("embedding"))
    src, dst = np.nonzero(unit_vectors[home_idx] @ unit_vectors.T >= min_cosine)
    src = home_idx[src]
    is_new = src != dst if is_diagonal else parts[src] != parts[dst]
    src, dst = src[is_new], dst[is_new]

    for table_idx in range(table + 1):
        if not len(src):
            break
        has_edge = np.bincount(np.append(src, dst), minlength=len(unit_vectors)) > 0
        cells = np.zeros((len(unit_vectors), 1 + hasher.probes), np.int64)
        cells[has_edge] = hasher.cells(unit_vectors[has_edge], min_cosine, table_idx)
        has_reverse_match = (cells[src] == cells[dst, :1]).any(axis=1)
        if table_idx < table:
            is_new = ~has_reverse_match & (cells[dst] != cells[src, :1]).all(axis=1)
        else:
            is_new = ~has_reverse_match | (nodes[src] < nodes[dst])
        src, dst = src[is_new], dst[is_new]
    return src, dst


def _normalize_vectors(embeddings: pa.ListArray) -> np.ndarray:
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix**2).sum(axis=1, keepdims=True))
