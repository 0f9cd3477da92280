"""Pack documents into training sequences so that similar documents are adjacent.

Each document's hashed token counts are projected to a low-dimensional point. The documents are
range-sorted along a Hilbert curve through those points, concatenated, and split into fixed-length
sequences. Only the final sequence can be short, and the layout does not depend on the partitioning.
Texts are tokenised once and their token ids are shuffled once.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.text import (
    Columns,
    get_bytes_and_offsets,
    to_binary_array,
    select_id_and_text,
    map_slices,
    mix,
    iter_slices,
    spread,
)
from cardsieve.llm.token_ids import TextEncoder
from cardsieve.session import shuffle_partitions
from cardsieve.sources.scratch import materialize

DIMENSIONS = 4
BITS_PER_DIMENSION = 9
# A hash of doc_id breaks ties between equal keys, so large groups of duplicates can span ranges.
# Range bounds are doubles, so the key and hash together must fit in 53 bits.
_TIE_BITS = 16
_NUM_FEATURES = 1 << 16
_ENCODE_BATCH_BYTES = 32 << 20
_CURVE_KEY_BATCH_TOKENS = 1 << 19
_SAMPLES_PER_RANGE = 50
_MAX_SAMPLES = 1_000_000

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " curve_key long, ids binary"
)


def pack_documents(
    documents: DataFrame, encoder: TextEncoder, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per document piece; each token, including ``end_id``, is in exactly one piece.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is
    placed at ``offset`` in ``sequence_id``. ``ids`` stores the token ids as little-endian uint32.

    Null or empty text encodes to just ``end_id``, and long text spans as many sequences as needed.
    Every row is packed, including duplicates and rows with a null ``doc_id``; a hash of ``doc_id``
    breaks ties on the curve. Other columns are ignored, and empty input produces no pieces.
    """
    id_dtype = np.dtype(
        "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    )
    encoded = materialize(_encode(documents, encoder, end_id, id_dtype), "zstd")
    tiebreaker = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _TIE_BITS))
    bucketed = _assign_range_partitions(
        encoded.withColumn("place", F.shiftleft("curve_key", _TIE_BITS) + tiebreaker)
    )

    tokens_per_range = dict(
        sorted(bucketed.groupBy("range").sum("doc_tokens").collect())
    )
    range_offsets = dict(
        zip(tokens_per_range, accumulate(tokens_per_range.values(), initial=0))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_packed = 0
        for batch in batches:
            for start, end in iter_slices(batch["ids"], _CURVE_KEY_BATCH_TOKENS):
                chunk = batch[start:end]
                global_offset = range_offsets[chunk["range"][0].as_py()] + tokens_packed
                yield _split_into_pieces(
                    chunk, global_offset, sequence_length, id_dtype
                )
                tokens_packed += int(chunk["doc_tokens"].to_numpy().sum())

    return (
        bucketed.repartitionById(max(tokens_per_range, default=0) + 1, "range")
        .sortWithinPartitions("place", "doc_id", "ids")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    A short sequence is right-padded unless ``n_tokens`` is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given as a row of coordinates below ``2**bits``.

    Implements the transform from Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = cells.T.astype(np.int64)
    for bit in reversed(range(1, bits)):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> bit)) & 1)
    return keys


def _encode(
    documents: DataFrame, encoder: TextEncoder, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        id_to_feature = (
            mix(np.arange(encoder.vocabulary_size)) % _NUM_FEATURES
        ).astype(np.int32)
        projection = np.random.default_rng(0).standard_normal(
            (DIMENSIONS, _NUM_FEATURES)
        )
        id_lists = encoder.encode(batch["text"])
        for start, end in iter_slices(id_lists, _CURVE_KEY_BATCH_TOKENS):
            ids = id_lists[start:end].flatten().to_numpy()
            lengths = id_lists[start:end].value_lengths().to_numpy().astype(np.int64)
            terminated_ids = np.insert(ids, np.cumsum(lengths), end_id).astype(id_dtype)
            yield {
                "doc_id": batch["doc_id"][start:end],
                "curve_key": _compute_curve_keys(
                    id_to_feature[ids], lengths, projection
                ),
                "doc_tokens": lengths + 1,
                "ids": to_binary_array(
                    terminated_ids, np.append(0, np.cumsum(lengths + 1))
                ),
            }

    schema = "doc_id long, curve_key long, doc_tokens long, ids binary"
    return map_slices(
        select_id_and_text(documents), encode_batch, schema, size=_ENCODE_BATCH_BYTES
    )


def _compute_curve_keys(
    features: np.ndarray, lengths: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Compute each document's Hilbert key from a random projection of its token frequencies.

    Taking square roots gives unit vectors and stops common tokens from dominating. The projections
    are approximately standard normal, so ``tanh`` spreads them evenly over the grid.
    """
    flat_idx = np.repeat(np.arange(len(lengths)) * _NUM_FEATURES, lengths) + features
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    doc_idx, feature_idx = np.divmod(flat_idx, _NUM_FEATURES)
    values = np.sqrt(counts / lengths[doc_idx])
    points = [
        np.bincount(doc_idx, values * axis[feature_idx], len(lengths))
        for axis in projection
    ]
    cells = (
        (1 + np.tanh(0.85 * np.transpose(points))) / 2 * ((1 << BITS_PER_DIMENSION) - 1)
    )
    return hilbert_keys(np.rint(cells), BITS_PER_DIMENSION)


def _assign_range_partitions(encoded: DataFrame) -> DataFrame:
    """Bucket ``place`` into ranges with roughly equal token counts, using sampled boundaries."""
    num_ranges = shuffle_partitions(encoded.sparkSession)
    sample_size = min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    stride = (encoded.agg(F.sum("doc_tokens")).first()[0] or 0) // sample_size + 1
    sample = encoded.filter(
        F.pmod(F.xxhash64("place"), F.lit(stride)) < F.col("doc_tokens")
    )
    keys = np.sort(
        sample.select("place").limit(2 * sample_size).toArrow()["place"].to_numpy()
    )
    boundaries = {
        float(chunk[0]) for chunk in np.array_split(keys, num_ranges)[1:] if len(chunk)
    }
    splits = [-np.inf, *sorted(boundaries or {0.0}), np.inf]
    bucketed = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(
        encoded
    )
    return bucketed.withColumn("range", F.col("range").cast("int"))


def _split_into_pieces(
    documents: pa.RecordBatch,
    global_offset: int,
    sequence_length: int,
    id_dtype: np.dtype,
) -> pa.RecordBatch:
    """Split consecutive documents at sequence boundaries, starting at token ``global_offset``."""
    data, doc_offsets = get_bytes_and_offsets(documents["ids"])
    doc_offsets = global_offset + doc_offsets.astype(np.int64) // id_dtype.itemsize
    first_seq = doc_offsets[:-1] // sequence_length
    last_seq = (doc_offsets[1:] - 1) // sequence_length
    doc_idx, piece_idx = spread(last_seq - first_seq + 1)
    sequence_ids = first_seq[doc_idx] + piece_idx
    piece_starts = np.maximum(doc_offsets[doc_idx], sequence_ids * sequence_length)
    piece_offsets = np.append(piece_starts, doc_offsets[-1]) - global_offset
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_idx),
            "start": piece_starts - doc_offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "doc_tokens": documents["doc_tokens"].take(doc_idx),
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "curve_key": documents["curve_key"].take(doc_idx),
            "ids": to_binary_array(data.view(id_dtype).astype("<u4"), piece_offsets),
        }
    )
