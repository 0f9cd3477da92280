"""Shared task-side helpers for text operators: size-bounded slicing, tokenization and hashing."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cardsieve.sources.scratch import materialize

SLICE_BYTES = 4 << 20
_LONG_WORD_BYTES = 64

Columns = Mapping[str, np.ndarray | pa.Array | list]


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the :func:`sanitize_text` result to avoid column name conflicts."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def with_row_key(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` key that is stable across task retries.

    Uses ``doc_id`` if it is unique and non-null. Otherwise, generates IDs and materializes the rows.
    """
    if df.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return df.withColumn("row", F.col("doc_id"))
    return materialize(df.withColumn("row", F.monotonically_increasing_id()), "zstd")


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: StructType | str,
    size_column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``kernel`` on each slice from :func:`iter_slices`. It must yield columns keyed by name."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_slices(batch[size_column], size):
                for columns in kernel(batch[start:end]):
                    yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def iter_slices(values: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``size`` text bytes or list items, without splitting any value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1] // size
    )
    return pairwise([*np.unique(slice_ids, return_index=True)[1], len(values)])


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each item's run ID and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and the offsets that delimit them."""
    strings = strings.cast(pa.binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` at ``offsets`` into an Arrow binary array, without copying it."""
    offsets_buffer = pa.py_buffer((offsets * data.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. ``index`` maps each word to ``vocabulary``."""

    vocabulary: pa.Array
    index: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, word_counts = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), word_counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, in order."""
        return hash_strings(self.vocabulary)[self.index]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning all non-empty words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_nonempty), np.diff(
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, values), np.uint64, len(values))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word (see :func:`split_words`) and the word count per text.

    Words are read directly from the text buffer in vectorized eight-byte chunks. Only very long
    words are hashed individually.
    """
    data, offsets = get_bytes_and_offsets(texts)
    in_word = np.pad((data != 0x20) & (data - 0x09 > 0x0D - 0x09), 1)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    lengths = np.flatnonzero(is_boundary & in_word[:-1]) - starts
    chunks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    hashes = combine_hashes(
        lengths.view(np.uint64), mix(chunks[starts] & masks[np.minimum(lengths, 8)])
    )
    idx = np.flatnonzero(lengths > 8)
    for bytes_read in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[idx] - bytes_read
        hashes[idx] = combine_hashes(
            hashes[idx],
            chunks[starts[idx] + bytes_read] & masks[np.minimum(remaining, 8)],
        )
        idx = idx[remaining > 8]
    hashes[idx] = [
        xxhash.xxh64_intdigest(data[starts[i] : starts[i] + lengths[i]]) for i in idx
    ]
    return hashes, np.diff(np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one. The result depends on their order."""
    return mix(first * 0x9E3779B97F4A7C15 + second)
