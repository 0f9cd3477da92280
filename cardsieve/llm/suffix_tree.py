"""Language-model scoring with a word-level probabilistic suffix tree.

The tree (Ron, Singer and Tishby, "The power of amnesia", 1996) has a node for each context, however
rare, whose next-token distribution differs from that of its shorter suffix. Each token is scored
using the longest preceding context in the tree. The root is a unigram model with add-half
smoothing, and each node is smoothed towards its parent by Witten-Bell interpolation.

The nodes and their next-token counts grow with the corpus, so they are stored in a table. Tasks
keep only the hot contexts in memory, as these are too frequent to shuffle to a single bucket. Every
other context is on a cold branch below a hot context (its stem), and each branch is small enough to
be counted and evaluated within one bucket. The hot/cold split does not affect the model. A log
probability is a sum of one term per node on the path to the longest matching context, so scoring is
a join on (context, token) followed by a sum per document.

Tokens are the words of a text, with ASCII letters lowercased, plus one end-of-text marker. They are
identified by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.buckets import (
    BLOCK_SCHEMA,
    PROBE,
    SETTLED,
    TABLE,
    partition_records,
    join_buckets,
    map_buckets,
    make_records,
    reduce_buckets,
    unpack_blocks,
)
from cardsieve.llm.hashed import HashIndex, factorize, find_representative_indices
from cardsieve.llm.text import (
    SLICE_BYTES,
    Columns,
    lengths_to_offsets,
    get_bytes_and_offsets,
    combine_hashes,
    to_binary_array,
    hash_words,
    select_id_and_text,
    map_slices,
    mix,
    with_row_key,
)
from cardsieve.operators.joins import union_all
from cardsieve.session import defaults
from cardsieve.sources import files
from cardsieve.sources.scratch import (
    SHUFFLE_CLEANUP_CONF,
    materialize,
    stores_result,
    temporary_path,
    temporary_results,
)

_END = np.uint64(1)
# Sentinel next token under which a cold context's escape term is stored in the gains table.
_ESCAPE = np.uint64(2)
_GAINS_SCHEMA = "at_root boolean, is_escape boolean, tier long, entries long, keys binary, gains binary"
# To save scratch space, contexts are fitted and joined in partitions keyed by their last token.
_LEAST_PARTS, _MOST_PARTS, _EVERY_PART = 2, 6, -1
_BUCKETS_PER_PART = 8
_BUCKET_RECORDS = 400_000
# Starting a task and indexing its lookups costs about as much as processing one bucket.
_BUCKETS_PER_TASK = 5
_MAX_BROADCAST_ENTRIES = 1_500_000
_MAX_BLOOM_FILTER_WORDS = 1 << 21
# Counting uses most of the executor heap, so keep the buffered Arrow batches of text small.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}

_PACKED_TOKEN_DTYPES = {"vocabulary": "u8", "index": "i4", "row": "i8"}
_PACKED_COUNT_DTYPES = {"tokens": "u8", "lengths": "i4", "nodes": "i4", "counts": "i8"}
_COUNT_DTYPE = np.dtype([("token", "u8"), ("node", "i4"), ("count", "i8")])
_VALUE_DTYPE = np.dtype([("key", "u8"), ("value", "f8"), ("at_root", "?")])
_PROBE_DTYPE = np.dtype([("key", "u8"), ("row", "i8")])
_SUMS_DTYPE = np.dtype(
    [(name, "i8") for name in ("row", "n_tokens", "n_known")]
    + [("base_score", "f8"), ("score", "f8")]
)
_SUM_FIELDS = _SUMS_DTYPE.names[1:]
# A (cold context, next token) entry. ``level`` is the depth within the branch. ``inherited``, the
# parent's probability of the token, is only populated at level 0.
_COLD_ENTRY_DTYPE = np.dtype(
    [(name, "u8") for name in ("context", "parent", "token")]
    + [("count", "i8"), ("inherited", "f8"), ("level", "i2")]
)


@dataclass(frozen=True)
class Contexts:
    """The hot nodes of a suffix tree, root first. A parent is its child minus the oldest token."""

    keys: np.ndarray
    parent_keys: np.ndarray
    depths: np.ndarray
    tokens: np.ndarray | None = None
    distinct_tokens: np.ndarray | None = None

    @cached_property
    def index(self) -> HashIndex:
        return HashIndex(self.keys)

    @cached_property
    def parents(self) -> np.ndarray:
        return self.index.get_indexer(self.parent_keys)

    @cached_property
    def escapes(self) -> np.ndarray:
        """Each node's escape (backoff) probability; for the root, the unknown-token probability."""
        escapes = self.distinct_tokens / np.maximum(
            self.tokens + self.distinct_tokens, 1
        )
        escapes[0] = 0.5 / (self.tokens[0] + 0.5 * (self.distinct_tokens[0] + 1))
        return escapes

    def parts_of(self, nodes: np.ndarray, tokens: np.ndarray, parts: int) -> np.ndarray:
        """Return each entry's partition ID, consistent with :func:`_find_partition_positions`."""
        ancestors = np.arange(len(self.keys))
        for _ in range(1, self.depths.max()):
            ancestors = np.where(
                self.depths[ancestors] > 1, self.parents[ancestors], ancestors
            )
        return _partition_ids(
            np.where(nodes == 0, mix(tokens), self.keys[ancestors][nodes]), parts
        )

    def paths(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth, yield the positions whose context is in the tree, and their nodes."""
        yield np.arange(len(tokens)), np.zeros(len(tokens), np.int64)
        for pos, _, _, nodes in _walk_contexts(
            tokens, self.depths.max(), self.index.get_indexer
        ):
            yield pos, nodes


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree model. Only the ``hot`` contexts are held in memory.

    The model has one entry per observed (context, token) pair and one escape entry per cold context.
    Entries are split into ``parts`` partitions by context, or by token at the root. Each row of
    ``gains`` packs entries of the same partition, kind and count ``tier``; the ``entries`` column
    holds their number.
    """

    hot: Contexts
    gains: DataFrame
    max_depth: int
    parts: int

    @property
    def train_tokens(self) -> int:
        return int(self.hot.tokens[0])

    def count_contexts(self) -> int:
        return len(self.hot.keys) + _sum_column(
            self.gains.where("is_escape"), "entries"
        )


@dataclass(frozen=True)
class _RetentionCriterion:
    """Thresholds a context must meet to be retained, unless one of its descendants is retained."""

    train_tokens: int
    min_share: float
    min_divergence: float

    def passes(self, tokens: np.ndarray, nats: np.ndarray) -> np.ndarray:
        penalized_nats = nats - np.log1p(self.train_tokens)
        is_frequent = tokens >= max(self.min_share * self.train_tokens, 1)
        return is_frequent & (penalized_nats >= self.min_divergence * tokens)


def fit_suffix_tree(
    documents: DataFrame,
    max_depth: int = 3,
    min_share: float = 0.0,
    min_divergence: float = 0.1,
    hot_share: float = 1e-4,
    local_entries: int = _MAX_BROADCAST_ENTRIES,
) -> SuffixTree:
    """Fit a suffix tree on all tokens of all rows. A null or blank text is just the end marker.

    A context of up to ``max_depth`` tokens is retained, along with its suffixes, if it diverges from
    its parent by at least ``min_divergence`` nats. The Kullback-Leibler divergence uses a
    leave-one-out estimate, since sparse counts always look divergent otherwise. To correct for
    multiple comparisons, its sum is penalized by the log of the corpus size, which is what the best
    of that many contexts gains by chance. There is no minimum frequency by default; set
    ``min_share`` to require that a context precede that fraction of all tokens.

    Tasks keep in memory the contexts that precede ``hot_share`` of the tokens (at most
    ``2 * max_depth / hot_share`` contexts) and up to ``local_entries`` of their probabilities.
    Neither setting affects the fitted model.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents).select("text")
    gains_path = temporary_path(spark, "gains")

    def append_parquet(df_writer: DataFrameWriter, path: str) -> None:
        writer = df_writer.mode("append").option("parquet.enable.dictionary", False)
        with defaults(spark, SHUFFLE_CLEANUP_CONF):
            writer.parquet(path, compression="zstd")

    with temporary_results(), defaults(spark, _SMALL_BATCH_CONF):
        corpus = materialize(_tokenize(texts), "zstd")
        num_buckets = 1 + _sum_column(corpus, "tokens") // _BUCKET_RECORDS
        parts = min(_LEAST_PARTS + num_buckets // _BUCKETS_PER_PART, _MOST_PARTS)
        num_buckets = 1 + num_buckets // parts
        corpus = corpus.coalesce(_get_num_tasks(corpus, num_buckets))
        hot = _find_frequent_contexts(corpus, max_depth, hot_share)
        counts = materialize(
            _count_next_tokens(corpus, hot, num_buckets * parts), "zstd"
        )
        counts = counts.coalesce(_get_num_tasks(counts, num_buckets))

        totals, distinct = _token_totals(counts, hot)
        hot = replace(hot, tokens=totals, distinct_tokens=distinct)
        criterion = _RetentionCriterion(int(totals[0]), min_share, min_divergence)
        probs_path = temporary_path(spark, "probabilities")
        probs = _compute_probabilities(counts, hot, local_entries, num_buckets, parts)
        append_parquet(probs.write.partitionBy("part"), probs_path)
        for part in range(parts):
            events = _extract_cold_events(
                corpus, hot, max_depth, num_buckets, part, parts
            )
            stored_probs = spark.read.schema(probs.schema).parquet(probs_path)
            part_probs = stored_probs.where(F.col("part").isin(part, _EVERY_PART)).drop(
                "part"
            )
            with temporary_results():
                gains = _compute_cold_gains(
                    events, part_probs, hot, max_depth, criterion, num_buckets
                )
                append_parquet(gains.write, f"{gains_path}/part={part}")
            fs, part_path = files.resolve_hadoop_path(
                spark, f"{probs_path}/part={part}"
            )
            fs.delete(part_path, True)

        retained = criterion.passes(totals, _divergence_sums(counts, hot))
        stems = spark.read.schema("stems array<long>").parquet(gains_path)
        stems = stems.select(F.explode("stems").alias("stem")).distinct()
        retained[np.append(0, stems.toArrow()["stem"].to_numpy())] = True
        for _ in range(max_depth):
            retained[hot.parents[retained]] = True
        append_parquet(
            _compute_gains(counts, hot, retained, parts).write.partitionBy("part"),
            gains_path,
        )

    node_arrays = (hot.keys, hot.parent_keys, hot.depths, totals, distinct)
    hot = Contexts(*(values[retained] for values in node_arrays))
    return SuffixTree(
        hot,
        spark.read.schema(f"{_GAINS_SCHEMA}, part int").parquet(gains_path),
        max_depth,
        parts,
    )


@stores_result
def score_documents(
    documents: DataFrame, tree: SuffixTree, local_entries: int = _MAX_BROADCAST_ENTRIES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each row.

    ``n_known`` counts the tokens seen in training. ``score`` uses the full tree and ``base_score``
    only its root. The most frequent entries, at most ``local_entries`` of 16 bytes each, are
    broadcast. Only the remaining entries are joined, which avoids skew from hot keys; the split does
    not affect the scores.

    Texts of any length are scored in full, and a null or blank text is scored as just the end
    marker. Every input row produces an output row, including duplicates and rows with a null ID.
    Other columns are ignored, and empty input gives empty output. A tree fitted on an empty corpus
    scores everything as zero.
    """
    hot = tree.hot
    max_depth = tree.max_depth
    parts = tree.parts
    with defaults(documents.sparkSession, _SMALL_BATCH_CONF):
        keyed_docs = with_row_key(select_id_and_text(documents))
        corpus = materialize(_tokenize(keyed_docs.select("text", "row")), "zstd")
    num_records = max(_sum_column(corpus, "tokens"), _sum_column(tree.gains, "entries"))
    num_buckets = 1 + num_records // parts // _BUCKET_RECORDS
    num_tasks = _get_num_tasks(corpus, num_buckets)
    is_frequent = F.col("tier") > _find_tier_cutoff(tree.gains, local_entries)
    log_escapes = np.append(np.log10(hot.escapes), 0)
    cold_node = len(hot.keys)

    def score_slice(
        part: int, broadcast: Broadcast, *arrays: np.ndarray
    ) -> Iterator[Columns]:
        lookup_gains, may_be_cold = broadcast.value

        def find_nodes(contexts: np.ndarray) -> np.ndarray:
            nodes = hot.index.get_indexer(contexts)
            missing = np.flatnonzero(nodes < 0)
            nodes[
                missing.compress(
                    may_be_cold(combine_hashes(contexts[missing], _ESCAPE))
                )
            ] = cold_node
            return nodes

        def sum_local_terms(
            pos: np.ndarray, keys: np.ndarray, log_escape: np.ndarray | float = 0
        ) -> np.ndarray:
            """Sum the locally available terms per document and queue missing keys for the join."""
            (gains, missing), doc_indices = lookup_gains(keys), token_docs[pos].astype(
                np.int64
            )
            missing_docs.append(doc_indices[missing])
            missing_keys.append(keys[missing])
            return np.bincount(doc_indices, log_escape + gains, len(row_keys))

        vocabulary, index, row_keys = arrays
        tokens = vocabulary[index]
        missing_docs = []
        missing_keys = []
        lengths = np.diff(np.flatnonzero(tokens == _END), prepend=-1)
        token_docs = np.repeat(np.arange(len(row_keys), dtype=np.int32), lengths)
        part_pos, next_pos = _find_partition_positions(vocabulary, index, part, parts)
        score = base_score = sum_local_terms(
            part_pos, mix(tokens[part_pos]), log_escapes[0]
        )
        for pos, _, contexts, nodes in _walk_contexts(
            tokens, max_depth, find_nodes, next_pos
        ):
            score = score + sum_local_terms(
                pos, combine_hashes(contexts, tokens[pos]), log_escapes[nodes]
            )
            cold_idx = np.flatnonzero(nodes == cold_node)
            score = score + sum_local_terms(
                pos[cold_idx], combine_hashes(contexts[cold_idx], _ESCAPE)
            )
        keys = np.concatenate(missing_keys)
        probes = make_records(
            _PROBE_DTYPE, key=keys, row=row_keys[np.concatenate(missing_docs)]
        )
        yield partition_records(probes, keys, num_buckets, PROBE)
        n_tokens = np.bincount(token_docs[part_pos], minlength=len(row_keys))
        n_known = n_tokens - np.bincount(missing_docs[0], minlength=len(row_keys))
        sums = {
            "n_tokens": n_tokens,
            "n_known": n_known,
            "base_score": base_score,
            "score": score,
        }
        yield partition_records(
            make_records(_SUMS_DTYPE, row=row_keys, **sums), row_keys, num_buckets
        )

    def score_probes(table: np.ndarray, index: pd.Index, probes: np.ndarray) -> Columns:
        matches = index.get_indexer(probes["key"])
        (doc_indices, row_keys), matches = (
            pd.factorize(probes["row"][matches >= 0]),
            matches[matches >= 0],
        )
        gain = table["value"][matches]
        at_root = table["at_root"][matches]
        terms = {"n_known": at_root, "base_score": gain * at_root, "score": gain}
        sums = {
            name: np.bincount(doc_indices, values) for name, values in terms.items()
        }
        return partition_records(
            make_records(_SUMS_DTYPE, row=row_keys, **sums), row_keys, num_buckets
        )

    def sum_by_row(terms: np.ndarray) -> Iterator[Columns]:
        doc_indices, row_keys = pd.factorize(terms["row"])
        sums = {
            name: np.bincount(doc_indices, terms[name]).astype(_SUMS_DTYPE[name])
            for name in _SUM_FIELDS
        }
        yield {"row": row_keys} | sums

    def score_partition(part: int) -> DataFrame:
        """Materialize one row per document, so the join leaves no intermediate data on disk."""
        gains = tree.gains.where(F.col("part") == part)
        lookups = _build_gain_lookup(gains.where(is_frequent)), _build_bloom_filter(
            gains.where("is_escape")
        )
        table = _build_join_table(gains.where(~is_frequent), num_buckets)
        schema = (
            "row long, n_tokens long, n_known long, base_score double, score double"
        )
        with _temporary_broadcast(gains.sparkSession, lookups) as broadcast:
            blocks = _map_tokens(
                corpus.coalesce(num_tasks),
                partial(score_slice, part, broadcast),
                BLOCK_SCHEMA,
            )
            terms = join_buckets(
                blocks.union(table), _VALUE_DTYPE, _PROBE_DTYPE, score_probes, num_tasks
            )
            return materialize(
                map_buckets(terms, _SUMS_DTYPE, sum_by_row, schema, num_tasks)
            )

    with defaults(documents.sparkSession, _SMALL_BATCH_CONF):
        sums = union_all(
            [keyed_docs.select("row", "doc_id"), *map(score_partition, range(parts))]
        )
    totals = (F.sum(name).alias(name) for name in _SUM_FIELDS)
    return sums.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *totals).drop("row")


@contextmanager
def _temporary_broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` and destroy it on exit. Materialize dependent results inside the block."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def _sum_column(rows: DataFrame, column: str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def _get_num_tasks(rows: DataFrame, num_buckets: int) -> int:
    """Return the task count for ``num_buckets`` buckets, at least enough to use every core."""
    return max(
        num_buckets // _BUCKETS_PER_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _factorize_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token hashes and each token's index into them."""
    word_hashes, word_counts = hash_words(pc.ascii_lower(texts))
    index, vocabulary = factorize(np.insert(word_hashes, np.cumsum(word_counts), _END))
    return vocabulary, index


def _tokenize(texts: DataFrame) -> DataFrame:
    """Pack each slice's :func:`_factorize_tokens` output and any row keys into a reusable row."""
    key_columns = [name for name in texts.columns if name == "row"]

    def pack(batch: pa.RecordBatch) -> Iterator[Columns]:
        vocabulary, index = _factorize_tokens(batch["text"])
        packed = {
            "vocabulary": [vocabulary.tobytes()],
            "index": [index.astype("i4").tobytes()],
        }
        packed |= {name: [batch[name].to_numpy().tobytes()] for name in key_columns}
        yield packed | {"tokens": [len(index)]}

    columns_ddl = ", ".join(
        f"{name} binary" for name in ("vocabulary", "index", *key_columns)
    )
    return map_slices(texts, pack, f"{columns_ddl}, tokens long")


def _map_tokens(
    corpus: DataFrame, kernel: Callable[..., Iterator[Columns]], schema: str
) -> DataFrame:
    """Run ``kernel`` on the vocabulary, index and any row keys of each :func:`_tokenize` slice."""
    dtypes = {
        name: _PACKED_TOKEN_DTYPES[name]
        for name in corpus.columns
        if name in _PACKED_TOKEN_DTYPES
    }
    return _map_arrays(corpus, dtypes, kernel, schema)


def _map_arrays(
    rows: DataFrame,
    layouts: dict[str, str],
    kernel: Callable[..., Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``kernel`` on each row's binary columns, decoded with the dtypes in ``layouts``."""

    def apply_kernel(batch: pa.RecordBatch) -> Iterator[Columns]:
        for cells in zip(*batch.columns):
            buffers = (cell.as_buffer() for cell in cells)
            yield from kernel(*map(np.frombuffer, buffers, layouts.values()))

    return map_slices(rows.select(*layouts), apply_kernel, schema, next(iter(layouts)))


def _concat_arrays(column: pa.Array, dtype: str) -> np.ndarray:
    """Concatenate the arrays packed in a binary column."""
    return (
        get_bytes_and_offsets(column)[0].view(dtype)
        if len(column)
        else np.zeros(0, dtype)
    )


def _partition_ids(keys: np.ndarray, parts: int) -> np.ndarray:
    return (keys - keys // parts * parts).astype("i4")


def _find_partition_positions(
    vocabulary: np.ndarray, index: np.ndarray, part: int, parts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a partition's token positions and the next positions, whose contexts belong to it."""
    pos = np.flatnonzero((_partition_ids(mix(vocabulary), parts) == part).take(index))
    return pos, np.where(pos + 1 < len(index), pos + 1, 0)


def _walk_contexts(
    tokens: np.ndarray,
    max_depth: int,
    find_nodes: Callable[[np.ndarray], np.ndarray],
    pos: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Extend each context one token at a time while ``find_nodes`` returns a non-negative ID.

    Yields positions, parent keys, keys and node IDs for each depth. The preceding end marker acts as
    a text's start marker, wrapping around for the first text. No context extends past it.
    """
    pos = np.arange(len(tokens)) if pos is None else pos
    keys = np.zeros(len(pos), np.uint64)
    for depth in range(1, max_depth + 1):
        oldest_tokens = tokens[pos - depth]
        child_keys = combine_hashes(keys, oldest_tokens)
        nodes = find_nodes(child_keys)
        matched = np.flatnonzero(nodes >= 0)
        yield pos[matched], keys[matched], child_keys[matched], nodes[matched]
        extendable = np.flatnonzero((nodes >= 0) & (oldest_tokens != _END))
        pos = pos[extendable]
        keys = child_keys[extendable]


def _find_frequent_contexts(
    corpus: DataFrame, max_depth: int, min_share: float
) -> Contexts:
    """Find all contexts with at least ``min_share`` of the tokens, and none with under half that.

    Each slice emits only the contexts that exceed half that share of its own tokens, so a global
    count is underestimated by at most the other half.
    """

    def count_contexts(vocabulary: np.ndarray, index: np.ndarray) -> Iterator[Columns]:
        def find_frequent(keys: np.ndarray) -> np.ndarray:
            nodes = find_representative_indices(keys)
            return np.where(
                np.bincount(nodes)[nodes] > min_share / 2 * len(index), nodes, -1
            )

        yield {"key": [0], "parent": [0], "depth": [0], "count": [len(index)]}
        levels = _walk_contexts(vocabulary[index], max_depth, find_frequent)
        for depth, (_, parents, keys, nodes) in enumerate(levels, 1):
            counts = np.bincount(nodes)
            nonzero = np.flatnonzero(counts > 0)
            representatives = np.empty(len(counts), np.int64)
            representatives[nodes] = np.arange(len(nodes))
            yield {
                "key": keys[representatives[nonzero]].view(np.int64),
                "parent": parents[representatives[nonzero]].view(np.int64),
                "depth": np.full(len(nonzero), depth),
                "count": counts[nonzero],
            }

    slice_counts = _map_tokens(
        corpus, count_contexts, "key long, parent long, depth long, count long"
    )
    sums = materialize(
        slice_counts.groupBy("key", "parent", "depth").agg(
            F.sum("count").alias("count")
        )
    )
    total_tokens = _sum_column(sums.where("depth = 0"), "count")
    frequent = sums.where(
        (F.col("depth") > 0) & (F.col("count") >= min_share / 2 * total_tokens)
    )
    frequent = frequent.toArrow().sort_by(
        [("count", "descending"), ("key", "ascending")]
    )
    keys, parents, depths = (
        np.append(0, frequent[x].to_numpy()) for x in ("key", "parent", "depth")
    )
    return Contexts(keys.view(np.uint64), parents.view(np.uint64), depths)


def _count_next_tokens(
    corpus: DataFrame, contexts: Contexts, num_buckets: int
) -> DataFrame:
    """Count (node, next token) pairs, returning one ``_PACKED_COUNT_DTYPES`` row per bucket.

    Each of a row's ``tokens`` has a run of ascending ``nodes``, starting at the root, with their
    ``counts``. ``tiers`` is a histogram of those counts, binned by :func:`_counts_to_tiers`.
    """
    node_bits = len(contexts.keys).bit_length()
    node_mask = (1 << node_bits) - 1

    def count_pairs(vocabulary: np.ndarray, index: np.ndarray) -> Iterator[Columns]:
        dtype = np.min_scalar_type(len(vocabulary) << node_bits)
        paths = contexts.paths(vocabulary[index])
        pairs = [
            index[pos].astype(dtype) << node_bits | nodes.astype(dtype)
            for pos, nodes in paths
        ]
        pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        tokens = vocabulary[pairs >> node_bits]
        yield partition_records(
            make_records(
                _COUNT_DTYPE, token=tokens, node=pairs & node_mask, count=counts
            ),
            tokens,
            num_buckets,
        )

    def merge_counts(entries: np.ndarray) -> np.ndarray:
        representatives = find_representative_indices(
            combine_hashes(contexts.keys[entries["node"]], entries["token"])
        )
        counts = np.bincount(representatives, entries["count"])
        nonzero = np.flatnonzero(counts > 0)
        merged = entries.take(nonzero)
        merged["count"] = counts[nonzero]
        return merged

    def pack_by_token(entries: np.ndarray) -> Columns:
        index, tokens = pd.factorize(entries["token"])
        order = np.argsort(index << node_bits | entries["node"])
        arrays = (
            tokens,
            np.bincount(index),
            entries["node"][order],
            entries["count"][order],
        )
        fields = zip(_PACKED_COUNT_DTYPES.items(), arrays)
        columns = {
            name: [values.astype(dtype).tobytes()] for (name, dtype), values in fields
        }
        return columns | {"tiers": [np.bincount(_counts_to_tiers(entries["count"]))]}

    schema = ", ".join(
        [*(f"{name} binary" for name in _PACKED_COUNT_DTYPES), "tiers array<long>"]
    )
    blocks = _map_tokens(corpus, count_pairs, BLOCK_SCHEMA)
    return reduce_buckets(
        blocks,
        _COUNT_DTYPE,
        merge_counts,
        pack_by_token,
        schema,
        _get_num_tasks(corpus, num_buckets),
    )


def _counts_to_tiers(counts: np.ndarray) -> np.ndarray:
    """Bin counts on a log scale, with eight tiers per power of two."""
    return (8 * np.log2(counts)).astype(np.uint16)


def _sum_by_node(rows: DataFrame, contexts: Contexts) -> list[np.ndarray]:
    """Group by ``node`` and return an array of sums for each remaining column."""
    totals = rows.groupBy("node").sum(*rows.drop("node").columns).toArrow().to_pandas()
    totals = totals.set_index("node").reindex(range(len(contexts.keys)), fill_value=0)
    return [totals[name].to_numpy() for name in totals]


def _token_totals(counts: DataFrame, contexts: Contexts) -> list[np.ndarray]:
    """Return the total and distinct next-token counts for each node."""

    def sum_counts(nodes: np.ndarray, count: np.ndarray) -> Iterator[Columns]:
        totals = np.bincount(nodes, count).astype(np.int64)
        distinct = np.bincount(nodes)
        nonzero = np.flatnonzero(distinct)
        yield {"node": nonzero, "tokens": totals[nonzero], "kinds": distinct[nonzero]}

    dtypes = {name: _PACKED_COUNT_DTYPES[name] for name in ("nodes", "counts")}
    sums = _map_arrays(counts, dtypes, sum_counts, "node long, tokens long, kinds long")
    return _sum_by_node(sums, contexts)


def _map_entries(
    counts: DataFrame,
    contexts: Contexts,
    kernel: Callable[..., Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``kernel`` on the entries' tokens, nodes, counts and parent probabilities."""

    def apply_kernel(
        tokens: np.ndarray, lengths: np.ndarray, nodes: np.ndarray, count: np.ndarray
    ) -> Iterator[Columns]:
        nodes = nodes.astype(np.int64)
        parent_idx = np.repeat(lengths_to_offsets(lengths)[:-1], lengths)
        key_offsets = parent_idx * len(contexts.keys)
        depths = contexts.depths[nodes]
        deep_idx = np.flatnonzero(depths > 1)
        parent_keys = key_offsets[deep_idx] + contexts.parents[nodes[deep_idx]]
        parent_idx[deep_idx] = np.searchsorted(key_offsets + nodes, parent_keys)
        probs = contexts.escapes[0] * (1 + 2 * count)
        for depth in range(1, contexts.depths.max()):
            idx = np.flatnonzero(depths == depth)
            scaled_counts = count[idx] / contexts.distinct_tokens[nodes[idx]]
            probs[idx] = contexts.escapes[nodes[idx]] * (
                scaled_counts + probs[parent_idx[idx]]
            )
        return kernel(np.repeat(tokens, lengths), nodes, count, probs[parent_idx])

    return _map_arrays(counts, _PACKED_COUNT_DTYPES, apply_kernel, schema)


def _leave_one_out_divergence(
    count: np.ndarray, tokens: np.ndarray, distinct: np.ndarray, inherited: np.ndarray
) -> np.ndarray:
    """Return each entry's divergence term, given its context's total and distinct token counts."""
    leave_one_out_probs = (count - 1 + distinct * inherited) / (tokens - 1 + distinct)
    return count * np.log(leave_one_out_probs / inherited)


def _divergence_sums(counts: DataFrame, contexts: Contexts) -> np.ndarray:
    """Return each node's leave-one-out log-likelihood ratio against its parent, in nats."""

    def sum_divergence(*entries: np.ndarray) -> Iterator[Columns]:
        _, nodes, count, inherited = entries
        totals = contexts.tokens[nodes]
        distinct = contexts.distinct_tokens[nodes]
        sums = np.bincount(
            nodes, _leave_one_out_divergence(count, totals, distinct, inherited)
        )
        yield {"node": np.flatnonzero(sums), "nats": sums[sums != 0]}

    return _sum_by_node(
        _map_entries(counts, contexts, sum_divergence, "node long, nats double"),
        contexts,
    )[0]


def _pack_gains(
    keys: np.ndarray, gains: np.ndarray, counts: np.ndarray, **constants: object
) -> Columns:
    """Pack entries into one ``_GAINS_SCHEMA`` row per tier, repeating ``constants`` in each row."""
    tiers = _counts_to_tiers(counts)
    order = np.argsort(tiers, kind="stable")
    lengths = np.bincount(tiers)
    nonzero = np.flatnonzero(lengths)
    offsets = lengths_to_offsets(lengths[nonzero])
    return {name: [value] * len(nonzero) for name, value in constants.items()} | {
        "tier": nonzero,
        "entries": lengths[nonzero],
        "keys": to_binary_array(keys[order], offsets),
        "gains": to_binary_array(gains[order], offsets),
    }


def _compute_gains(
    counts: DataFrame, contexts: Contexts, retained: np.ndarray, parts: int
) -> DataFrame:
    """Compute gains: the log10 ratio of a token's probability at a node to its backoff estimate."""

    def emit_gains(*entries: np.ndarray) -> Iterator[Columns]:
        tokens, nodes, count, inherited = (x[retained[entries[1]]] for x in entries)
        prior = np.where(nodes == 0, 0.5, contexts.distinct_tokens[nodes] * inherited)
        keys = combine_hashes(contexts.keys[nodes], tokens)
        gains = np.log10(1 + count / prior)
        part_ids = contexts.parts_of(nodes, tokens, parts)
        is_root = nodes == 0
        for part, at_root in product(range(parts), (True, False)):
            idx = np.flatnonzero((part_ids == part) & (is_root == at_root))
            constants = {"at_root": at_root, "is_escape": False, "part": part}
            yield _pack_gains(keys[idx], gains[idx], count[idx], **constants)

    return _map_entries(counts, contexts, emit_gains, f"{_GAINS_SCHEMA}, part int")


def _compute_probabilities(
    counts: DataFrame, hot: Contexts, local_entries: int, num_buckets: int, parts: int
) -> DataFrame:
    """Return smoothed probabilities as blocks: ``SETTLED`` for frequent entries, else ``TABLE``.

    ``part`` is the partition whose branches can inherit from a block. Root blocks are shared by all
    partitions.
    """
    histogram = counts.select(F.posexplode("tiers").alias("tier", "entries"))
    tier_cutoff = _find_tier_cutoff(histogram, local_entries)

    def smooth(*entries: np.ndarray) -> Iterator[Columns]:
        tokens, nodes, count, inherited = entries
        keys = combine_hashes(hot.keys[nodes], tokens)
        weight = np.where(
            nodes == 0, 1 + 2 * count, count / hot.distinct_tokens[nodes] + inherited
        )
        values = make_records(_VALUE_DTYPE, key=keys, value=hot.escapes[nodes] * weight)
        is_rare = _counts_to_tiers(count) <= tier_cutoff
        part_ids = np.where(nodes == 0, _EVERY_PART, hot.parts_of(nodes, tokens, parts))
        for part in (_EVERY_PART, *range(parts)):
            for mask, fanout, role in (is_rare, num_buckets, TABLE), (
                ~is_rare,
                1,
                SETTLED,
            ):
                idx = np.flatnonzero(mask & (part_ids == part))
                blocks = partition_records(values.take(idx), keys[idx], fanout, role)
                yield blocks | {"part": [part] * len(blocks["data"])}

    return _map_entries(counts, hot, smooth, f"{BLOCK_SCHEMA}, part int")


def _compute_cold_gains(
    events: DataFrame,
    probs: DataFrame,
    hot: Contexts,
    max_depth: int,
    criterion: _RetentionCriterion,
    num_buckets: int,
) -> DataFrame:
    """Compute gains and escapes for retained cold contexts, listing their hot parents in ``stems``.

    A branch inherits probabilities from its stem, and fetching the rare ones requires a join.
    Branches are therefore prefiltered using lower bounds for those probabilities, which can only
    overestimate the divergence. The remaining candidates are re-evaluated with the exact values.
    """
    frequent = unpack_blocks(
        probs.where(F.col("role") == SETTLED).collect(), _VALUE_DTYPE
    )
    lookup = HashIndex(frequent["key"].copy()), frequent["value"].copy()

    def select_candidates(
        broadcast: Broadcast, events: np.ndarray
    ) -> Iterator[Columns]:
        frequent_index, frequent_probs = broadcast.value
        entries, branch_keys = _aggregate_cold_events(events, hot, criterion)
        top_idx = np.flatnonzero(entries["level"] == 0)
        keys = combine_hashes(entries["parent"], entries["token"])
        matches = frequent_index.get_indexer(keys[top_idx])
        needs_join = np.zeros(len(entries), bool)
        entries["inherited"][top_idx[matches >= 0]] = frequent_probs[
            matches[matches >= 0]
        ]
        needs_join[top_idx[matches < 0]] = True
        retained = _evaluate_branches(entries, criterion)[0]
        pending = np.flatnonzero(retained & needs_join)
        resolved = np.flatnonzero(retained & ~needs_join)
        yield partition_records(
            entries.take(pending), keys[pending], num_buckets, PROBE
        )
        yield partition_records(
            entries.take(resolved), branch_keys[resolved], num_buckets
        )

    def join_parent_probs(
        table: np.ndarray, index: pd.Index, entries: np.ndarray
    ) -> Columns:
        matches = index.get_indexer(combine_hashes(entries["parent"], entries["token"]))
        entries["inherited"] = table["value"][matches]
        return partition_records(entries, entries["context"], num_buckets)

    def emit_gains(entries: np.ndarray) -> Iterator[Columns]:
        retained, *stats = _evaluate_branches(entries, criterion)
        entries, totals, distinct, inherited = (
            x.compress(retained) for x in (entries, *stats)
        )
        contexts = entries["context"].copy()
        count = entries["count"]
        keys = combine_hashes(contexts, entries["token"])
        gains = np.log10(1 + count / (distinct * inherited))
        yield _pack_gains(
            keys, gains, count, at_root=False, is_escape=False, stems=None
        )
        unique_idx = np.flatnonzero(
            find_representative_indices(contexts) == np.arange(len(contexts))
        )
        keys = combine_hashes(contexts[unique_idx], _ESCAPE)
        gains = np.log10(
            distinct[unique_idx] / (totals[unique_idx] + distinct[unique_idx])
        )
        escapes = _pack_gains(
            keys, gains, totals[unique_idx], at_root=False, is_escape=True, stems=None
        )
        if len(unique_idx):
            stems = np.unique(hot.index.get_indexer(entries["parent"][unique_idx]))
            escapes["stems"][0] = stems[stems >= 0]
        yield escapes

    num_tasks = _get_num_tasks(events, num_buckets)
    dtype = _event_dtype(max_depth)
    with _temporary_broadcast(events.sparkSession, lookup) as broadcast:
        prefiltered = map_buckets(
            events,
            dtype,
            partial(select_candidates, broadcast),
            BLOCK_SCHEMA,
            num_tasks,
        )
        candidates = materialize(prefiltered)
    table = probs.where(F.col("role") == TABLE)
    entries = join_buckets(
        candidates.union(table),
        _VALUE_DTYPE,
        _COLD_ENTRY_DTYPE,
        join_parent_probs,
        num_tasks,
    )
    return map_buckets(
        entries,
        _COLD_ENTRY_DTYPE,
        emit_gains,
        f"{_GAINS_SCHEMA}, stems array<long>",
        num_tasks,
    )


def _event_dtype(max_depth: int) -> np.dtype:
    """Return the dtype for an occurrence of ``token`` after a cold context.

    ``stem`` is the context's longest hot suffix, and ``older`` its earlier tokens, padded with 0.
    """
    return np.dtype(
        [("stem", "i4"), ("token", "u8"), ("older", "u8", (max(max_depth, 1),))]
    )


def _extract_cold_events(
    corpus: DataFrame,
    hot: Contexts,
    max_depth: int,
    num_buckets: int,
    part: int,
    parts: int,
) -> DataFrame:
    """Return blocks of the tokens that follow one partition's cold contexts, bucketed by branch."""

    def extract_events(vocabulary: np.ndarray, index: np.ndarray) -> Iterator[Columns]:
        tokens = vocabulary[index]
        stems = np.zeros(len(index), np.int32)
        _, event_pos = _find_partition_positions(vocabulary, index, part, parts)
        for pos, _, _, nodes in _walk_contexts(
            tokens, max_depth, hot.index.get_indexer, event_pos
        ):
            stems[pos] = nodes
        depths = hot.depths[stems[event_pos]]
        extendable = (depths < max_depth) & (
            (depths == 0) | (tokens[event_pos - depths] != _END)
        )
        event_pos = event_pos[extendable]
        depths = depths[extendable]
        extendable = True
        events = make_records(
            _event_dtype(max_depth), stem=stems[event_pos], token=tokens[event_pos]
        )
        for level in range(max_depth):
            depths += 1
            older_tokens = tokens.take(event_pos - depths, mode="wrap")
            events["older"][:, level] = older_tokens * extendable
            extendable &= (depths < max_depth) & (older_tokens != _END)
        branch_keys = combine_hashes(hot.keys[events["stem"]], events["older"][:, 0])
        yield partition_records(events, branch_keys, num_buckets)

    return _map_tokens(corpus, extract_events, BLOCK_SCHEMA)


def _aggregate_cold_events(
    events: np.ndarray, hot: Contexts, criterion: _RetentionCriterion
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate the events of complete branches into (context, token) counts.

    Returns the entries, with lower bounds for their inherited probabilities, and their branch keys.
    """
    idx, contexts = np.arange(len(events)), hot.keys[events["stem"]]
    branch_keys = combine_hashes(contexts, events["older"][:, 0])
    level_entries = []
    level_branch_keys = []
    # A context that occurs only once has zero leave-one-out divergence.
    min_tokens = 1 if criterion.passes(1, 0.0) else 2
    for level, older_tokens in enumerate(events["older"].T):
        extendable = np.flatnonzero(older_tokens[idx] != 0)
        idx, parents = idx[extendable], contexts[extendable]
        contexts = combine_hashes(parents, older_tokens[idx])
        nodes = find_representative_indices(contexts)
        eligible = np.flatnonzero((np.bincount(nodes) >= min_tokens)[nodes])
        idx, parents, contexts = (x[eligible] for x in (idx, parents, contexts))
        count = np.bincount(
            find_representative_indices(combine_hashes(contexts, events["token"][idx]))
        )
        unique_idx = np.flatnonzero(count > 0)
        stems = events["stem"][idx[unique_idx]]
        count = count[unique_idx]
        entries = make_records(
            _COLD_ENTRY_DTYPE,
            context=contexts[unique_idx],
            parent=parents[unique_idx],
            token=events["token"][idx[unique_idx]],
            count=count,
            inherited=(level == 0)
            * count
            / (hot.tokens[stems] + hot.distinct_tokens[stems]),
            level=level,
        )
        level_entries.append(entries)
        level_branch_keys.append(branch_keys[idx[unique_idx]])
    return np.concatenate(level_entries), np.concatenate(level_branch_keys)


def _evaluate_branches(
    entries: np.ndarray, criterion: _RetentionCriterion
) -> tuple[np.ndarray, ...]:
    """Apply the retention criterion to cold branches.

    Returns, for each entry, whether its context is retained, the context's total and distinct token
    counts, and the parent's probability of the token.
    """
    nodes, contexts = pd.factorize(entries["context"])
    count, inherited, levels = (
        entries[name].copy() for name in ("count", "inherited", "level")
    )
    node_totals = np.bincount(nodes, count)
    totals = node_totals[nodes]
    distinct = np.bincount(nodes)[nodes]
    parents = np.arange(len(contexts))
    height = levels.max(initial=0)
    for level in range(height):
        level_idx = np.flatnonzero(levels == level)
        child_idx = np.flatnonzero(levels == level + 1)
        index = pd.Index(
            combine_hashes(entries["context"][level_idx], entries["token"][level_idx])
        )
        parent_idx = level_idx[
            index.get_indexer(
                combine_hashes(
                    entries["parent"][child_idx], entries["token"][child_idx]
                )
            )
        ]
        inherited[child_idx] = (
            count[parent_idx] + distinct[parent_idx] * inherited[parent_idx]
        ) / (totals[parent_idx] + distinct[parent_idx])
        parents[nodes[child_idx]] = nodes[parent_idx]
    nats = np.bincount(
        nodes, _leave_one_out_divergence(count, totals, distinct, inherited)
    )
    retained = criterion.passes(node_totals, nats)
    for _ in range(height):
        retained[parents[retained]] = True
    return retained[nodes], totals, distinct, inherited


def _build_join_table(gains: DataFrame, num_buckets: int) -> DataFrame:
    """Convert the gains to ``TABLE`` blocks, the build side of a bucketed join."""

    def pack(batch: pa.RecordBatch) -> Iterator[Columns]:
        keys = _concat_arrays(batch["keys"], "u8")
        values = _concat_arrays(batch["gains"], "f8")
        at_root = np.repeat(np.asarray(batch["at_root"]), batch["entries"].to_numpy())
        yield partition_records(
            make_records(_VALUE_DTYPE, key=keys, value=values, at_root=at_root),
            keys,
            num_buckets,
            TABLE,
        )

    return map_slices(
        gains.select("at_root", "entries", "keys", "gains"), pack, BLOCK_SCHEMA, "keys"
    )


def _build_gain_lookup(
    gains: DataFrame,
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Build a lookup to broadcast. It returns each key's gain (or 0) and the missing keys' indices."""
    keys, values = (
        column.combine_chunks() for column in gains.select("keys", "gains").toArrow()
    )
    index = HashIndex(_concat_arrays(keys, "u8").copy())
    values = np.append(_concat_arrays(values, "f8"), 0)
    return partial(_lookup_gains, index, values)


def _lookup_gains(
    index: HashIndex, values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    matches = index.get_indexer(keys)
    return values[matches], np.flatnonzero(matches < 0)


def _build_bloom_filter(gains: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter over the keys of ``gains``. False positives only cost an extra lookup."""
    num_words = min(
        1 << (_sum_column(gains, "entries") // 4).bit_length(), _MAX_BLOOM_FILTER_WORDS
    )

    def set_bits(batch: pa.RecordBatch) -> Iterator[Columns]:
        slice_bitmap = np.zeros(num_words, np.uint64)
        np.bitwise_or.at(
            slice_bitmap,
            *_bloom_filter_bits(_concat_arrays(batch["keys"], "u8"), num_words),
        )
        yield {
            "word": np.flatnonzero(slice_bitmap),
            "bits": slice_bitmap[slice_bitmap != 0].view(np.int64),
        }

    slice_bitmaps = map_slices(
        gains.select("keys"), set_bits, "word long, bits long", "keys"
    )
    merged = slice_bitmaps.groupBy("word").agg(F.bit_or("bits"))
    word_idx, bits = (column.to_numpy() for column in merged.toArrow())
    bitmap = np.zeros(num_words, np.uint64)
    bitmap[word_idx] = bits.view(np.uint64)
    return partial(_might_contain, bitmap)


def _bloom_filter_bits(
    keys: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index in the bitmap and the mask of its two bits in that word."""
    return ((keys >> 12) & (num_words - 1)).view(np.int64), 1 << (keys & 63) | 1 << (
        (keys >> 6) & 63
    )


def _might_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    word_idx, bits = _bloom_filter_bits(keys, len(bitmap))
    return (bitmap[word_idx] & bits) == bits


def _find_tier_cutoff(histogram: DataFrame, entries: int) -> int:
    """Return the lowest ``tier`` with at most ``entries`` entries above it, or -1 if all fit."""
    for tier, tier_size in sorted(
        histogram.groupBy("tier").sum("entries").collect(), reverse=True
    ):
        if (entries := entries - tier_size) < 0:
            return tier
    return -1
