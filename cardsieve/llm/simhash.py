"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Only distinct fingerprints are searched. Their bits are split into ``max_distance + 2`` blocks, so
any two within ``max_distance`` match on at least two blocks. There is one tree for each value of
each pair of blocks, and a fingerprint only probes the trees that contain it, so the search is exact
without querying every shard. Oversized shards are split into parts of bounded size. Each part's
trees are built once and replicated to the other parts of the same shard. They are shuffled between
executors, so the fingerprints are never collected in one place.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.literals import sql_name
from cardsieve.llm import bk_trees
from cardsieve.llm.links import name_components, spanning_edges
from cardsieve.llm.text import (
    Columns,
    lengths_to_offsets,
    combine_hashes,
    select_id_and_text,
    map_slices,
    split_words,
    spread,
    with_row_key,
)
from cardsieve.operators.components import union_sets
from cardsieve.operators.joins import lookup_join, salted_join
from cardsieve.session import shuffle_partitions
from cardsieve.sources.scratch import materialize, stores_result

SHINGLE_SEED = 42
_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
_FOREST_SCHEMA = "layouts array<smallint>, points array<long>, edges array<long>"


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in over half of the XXH64 hashes of the text's word shingles, after
    ASCII lowercasing. A text with fewer than ``shingle_words`` words forms a single shingle; null
    or blank texts get a fingerprint of zero.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        hashes, shingle_counts = _hash_shingles(batch["text"], shingle_words)
        yield {
            "doc_id": batch["doc_id"],
            "fingerprint": _majority_bits(hashes, shingle_counts),
        }

    return map_slices(
        select_id_and_text(documents),
        fingerprint_batch,
        "doc_id long, fingerprint long",
    )


@stores_result
def near_copy_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    part_size: int = 8192,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints within Hamming distance ``max_distance`` are connected. Identical ones always are,
    so null and blank texts form one group. ``component_id`` is the smallest non-null id in the
    connected component. Texts are not truncated. All rows are returned, including duplicates.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints_df = materialize(
        compute_fingerprints(documents, shingle_words).toDF("doc_id", "node")
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("doc_id").alias("least_id"))
    )
    components_df = name_components(
        nodes_df, find_fingerprint_edges(nodes_df, max_distance, part_size)
    )
    joined_df = salted_join(fingerprints_df, components_df, ["node"])
    return joined_df.selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per group from :func:`near_copy_groups`, preserving all columns.

    The row with the smallest id is kept, with nulls last and ties broken by storage order. Duplicate
    rows are therefore removed, while unrelated texts that share an id are all kept. Texts are
    shuffled only if there are too many dropped row keys to broadcast.
    """
    document_struct = F.struct(*map(sql_name, documents.columns)).alias("document")
    keyed_df = with_row_key(
        documents.select(F.col("doc_id").cast("long"), document_struct)
    )
    texts_df = keyed_df.selectExpr("row AS doc_id", "document.text")
    groups_df = near_copy_groups(
        texts_df, shingle_words, max_distance
    ).withColumnRenamed("doc_id", "row")
    retained_df = (
        groups_df.join(keyed_df.select("row", "doc_id"), "row")
        .groupBy("component_id")
        .agg(
            F.min_by("row", F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("row")
        )
    )
    dropped_df = materialize(
        groups_df.join(retained_df, "row", "anti").selectExpr("row", "true AS dropped")
    )
    return (
        lookup_join(keyed_df, dropped_df, ["row"], "left")
        .filter("dropped IS NULL")
        .select("document.*")
    )


def find_fingerprint_edges(
    nodes: DataFrame, max_distance: int, part_size: int
) -> DataFrame:
    """Return edges ``a``, ``b`` spanning each component of the distinct fingerprints in ``node``.

    A task holds two parts of about ``part_size`` fingerprints and emits at most one edge per
    fingerprint.
    """
    masks = _block_pair_masks(max_distance)
    forests_df = materialize(_build_forests(nodes, masks, part_size))
    trees_df = forests_df.selectExpr(
        "shard",
        "part AS tree_part",
        "explode(sequence(part, parts - 1)) AS probe_part",
        "forest",
    )
    probes_df = forests_df.withColumnRenamed("forest", "probes").selectExpr(
        "shard",
        "explode(sequence(0L, part)) AS tree_part",
        "part AS probe_part",
        "probes",
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for forest, probe_forest in zip(batch["forest"], batch["probes"]):
                a, b = _search_forest(forest, probe_forest, masks, max_distance)
                yield pa.record_batch({"a": a, "b": b})

    join_keys = ["shard", "tree_part", "probe_part"]
    num_partitions = shuffle_partitions(nodes.sparkSession)
    joined_df = trees_df.repartition(num_partitions, *join_keys).join(
        probes_df.hint("merge"), join_keys
    )
    return joined_df.select("forest", "probes").mapInArrow(
        search_batches, "a long, b long"
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, word_counts = split_words(pc.ascii_lower(texts).cast(pa.string()))
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
    data = joined.cast(pa.binary())[0].as_py()
    offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices, positions = spread(shingle_counts)
    first_word = lengths_to_offsets(word_counts)[text_indices] + positions
    spans = zip(
        offsets[first_word].data,
        (
            offsets[first_word + np.minimum(word_counts, shingle_words)[text_indices]]
            - 1
        ).data,
    )
    digest = xxhash.xxh64_intdigest
    hashes = (digest(data[start:end], SHINGLE_SEED) for start, end in spans)
    return np.fromiter(hashes, np.uint64, len(first_word)), shingle_counts


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    """Take a bitwise majority vote over each text's hashes, using a histogram per byte position."""
    bin_offsets = np.repeat(np.arange(len(shingle_counts)) * 256, shingle_counts)
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(shingle_counts)).reshape(
            -1, 256
        )
        @ _BYTE_BITS
        for byte in hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(votes) > shingle_counts[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()


def _block_pair_masks(max_distance: int) -> np.ndarray:
    """Return the bit mask for each layout (a pair of blocks)."""
    num_blocks = max_distance + 2
    blocks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    return np.array([a | b for a, b in combinations(blocks, 2)], np.uint64).view(
        np.int64
    )


def _compute_tree_keys(
    layouts: np.ndarray, points: np.ndarray, masks: np.ndarray
) -> np.ndarray:
    return combine_hashes(
        layouts.astype(np.uint64), (points & masks[layouts]).view(np.uint64)
    )


def _build_forests(nodes: DataFrame, masks: np.ndarray, part_size: int) -> DataFrame:
    """Build a ``forest`` of BK-trees for each ``shard`` and ``part``, one per output row."""
    num_partitions = shuffle_partitions(nodes.sparkSession)
    num_shards = max(num_partitions, 2 * len(masks) * nodes.count() // part_size)
    sharded_df = nodes.select("node", F.posexplode(F.lit(masks.tolist()))).selectExpr(
        "node",
        "smallint(pos) AS layout",
        f"pmod(xxhash64(pos, node & col), {num_shards}) AS shard",
    )
    part_counts_df = sharded_df.groupBy("shard").agg(
        F.ceil(F.count("*") / part_size).alias("parts")
    )
    oversized_df = materialize(part_counts_df.filter("parts > 1"))
    sharded_df = lookup_join(sharded_df, oversized_df, ["shard"], "left").fillna(
        {"parts": 1}
    )

    def build_forest(part: pa.Table) -> pa.Table:
        layouts, points = part["layout"].to_numpy(), part["node"].to_numpy()
        tree_keys = _compute_tree_keys(layouts, points, masks)
        if (
            part["parts"][0].as_py() == 1
        ):  # In an unsplit shard, single-node trees have no matches.
            _, tree_indices, tree_sizes = np.unique(
                tree_keys, return_inverse=True, return_counts=True
            )
            layouts, points, tree_keys = (
                x[tree_sizes[tree_indices] > 1] for x in (layouts, points, tree_keys)
            )
        forest = {
            "layouts": layouts,
            "points": points,
            "edges": bk_trees.build_trees(tree_keys, points),
        }
        list_arrays = [
            pa.ListArray.from_arrays([0, len(points)], x) for x in forest.values()
        ]
        group_keys = part.select(["shard", "part", "parts"])[:1]
        return group_keys.append_column(
            "forest", pa.StructArray.from_arrays(list_arrays, list(forest))
        )

    return (
        sharded_df.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        .groupBy("shard", "part")
        .applyInArrow(
            build_forest,
            f"shard long, part long, parts long, forest struct<{_FOREST_SCHEMA}>",
        )
    )


def _search_forest(
    forest: pa.StructScalar,
    probe_forest: pa.StructScalar,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    layouts, points, edges = (field.values.to_numpy() for field in forest.values())
    probe_layouts, probes, _ = (
        field.values.to_numpy() for field in probe_forest.values()
    )
    tree_keys = _compute_tree_keys(layouts, points, masks)
    probe_tree_keys = _compute_tree_keys(probe_layouts, probes, masks)
    nodes, node_indices = np.unique(
        np.concatenate([points, probes]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    for probe, point in bk_trees.search(
        tree_keys, points, edges, probe_tree_keys, probes, radius
    ):
        roots = union_sets(
            roots, node_indices[len(points) + probe], node_indices[point]
        )
    return spanning_edges(nodes, roots)
