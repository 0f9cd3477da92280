"""Shuffle large numbers of small records as packed binary blocks instead of individual rows."""

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cardsieve.llm.text import (
    SLICE_BYTES,
    Columns,
    lengths_to_offsets,
    to_binary_array,
    mix,
)

BLOCK_SCHEMA = (
    "bucket long, role long, size long, widths binary, bases binary, data binary"
)
TABLE, PROBE, SETTLED = range(3)
_BLOCK_COLUMNS = BLOCK_SCHEMA.split()[::2]

Block = tuple[int, int, int, bytes, bytes, bytes]


def make_records(dtype: np.dtype, **columns: np.ndarray) -> np.ndarray:
    """Build a structured array from the given columns. Omitted fields default to zero."""
    records = np.zeros(len(next(iter(columns.values()))), dtype)
    for name, values in columns.items():
        records[name] = values
    return records


def partition_records(
    records: np.ndarray, keys: np.ndarray, num_buckets: int, role: int = SETTLED
) -> Columns:
    """Hash-partition records by key into ``BLOCK_SCHEMA`` blocks, one per non-empty bucket.

    Hashes compress poorly, so frame-of-reference encoding is used instead: each signed integer
    field is stored as an offset from its minimum, in the narrowest type that fits.
    """
    bucket_ids = ((mix(keys) >> 32) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    lengths = np.bincount(bucket_ids)
    columns = {name: records[name] for name in records.dtype.names}
    widths = []
    bases = []
    for name in _signed_fields(records.dtype):
        values = columns[name].copy()
        min_value, max_value = (
            (int(values.min()), int(values.max())) if len(records) else (0, 0)
        )
        columns[name] = (values - min_value).astype(
            np.min_scalar_type(max_value - min_value)
        )
        widths.append(columns[name].itemsize)
        bases.append(min_value)
    packed = np.empty(len(records), _narrow_dtype(records.dtype, bytes(widths)))
    for name, values in columns.items():
        packed[name] = values.take(order, axis=0)
    non_empty = np.flatnonzero(lengths)
    return {
        "bucket": non_empty,
        "role": np.full(len(non_empty), role),
        "size": lengths[non_empty] * records.itemsize,
        "widths": pa.repeat(bytes(widths), len(non_empty)),
        "bases": pa.repeat(np.array(bases, np.int64).tobytes(), len(non_empty)),
        "data": to_binary_array(
            packed.view(np.uint8),
            lengths_to_offsets(lengths[non_empty]) * packed.itemsize,
        ),
    }


def unpack_blocks(blocks: Iterable[Block], dtype: np.dtype) -> np.ndarray:
    """Decode the blocks and concatenate their records into one structured array."""
    blocks, signed_fields = list(blocks), _signed_fields(dtype)
    lengths = np.array([block[2] for block in blocks], np.int64) // dtype.itemsize
    records, start = np.empty(lengths.sum(), dtype), 0
    for widths, group in groupby(blocks, itemgetter(3)):
        data = b"".join(map(itemgetter(5), group))
        packed = np.frombuffer(data, _narrow_dtype(dtype, bytes(widths)))
        records[start : start + len(packed)] = packed
        start += len(packed)
    bases = np.frombuffer(b"".join(map(itemgetter(4), blocks)), np.int64)
    for field_idx, name in enumerate(signed_fields):
        if (field_bases := bases[field_idx :: len(signed_fields)]).any():
            records[name] += np.repeat(field_bases.astype(dtype[name]), lengths)
    return records


def map_buckets(
    blocks: DataFrame,
    dtype: np.dtype,
    kernel: Callable[[np.ndarray], Iterable[Columns]],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Run ``kernel`` on all records of each bucket. It must yield results keyed by column name."""
    return _apply_per_bucket(
        blocks,
        lambda bucket: kernel(unpack_blocks(bucket, dtype)),
        schema,
        num_partitions,
    )


def reduce_buckets(
    blocks: DataFrame,
    dtype: np.dtype,
    merge: Callable[[np.ndarray], np.ndarray],
    finalize: Callable[[np.ndarray], Columns],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Aggregate each bucket incrementally with ``merge``, so that hot keys need no extra memory."""

    def reduce_bucket(bucket: Iterator[Block]) -> Iterator[Columns]:
        merged = np.zeros(0, dtype)
        for batch in _batch_blocks(bucket, 4 * SLICE_BYTES):
            merged = merge(np.concatenate([merged, unpack_blocks(batch, dtype)]))
        yield finalize(merged)

    return _apply_per_bucket(blocks, reduce_bucket, schema, num_partitions)


def join_buckets(
    blocks: DataFrame,
    table_dtype: np.dtype,
    probe_dtype: np.dtype,
    kernel: Callable[[np.ndarray, pd.Index, np.ndarray], Columns],
    num_partitions: int,
) -> DataFrame:
    """Hash-join each bucket, replacing its ``PROBE`` blocks with the blocks ``kernel`` returns.

    The kernel receives a bucket's ``TABLE`` records, an index on their ``key``, and a batch of its
    probes. Only the table is held fully in memory, so any number of probes may share a join key.
    ``SETTLED`` blocks pass through unchanged.
    """

    def join_bucket(bucket: Iterator[Block]) -> Iterator[Columns]:
        table = np.zeros(0, table_dtype)
        for role, role_blocks in groupby(bucket, itemgetter(1)):
            if role == TABLE:
                table = unpack_blocks(role_blocks, table_dtype)
            elif role == PROBE:
                index = pd.Index(table["key"].copy())
                yield from (
                    kernel(table, index, unpack_blocks(batch, probe_dtype))
                    for batch in _batch_blocks(role_blocks)
                )
            else:
                for batch in _batch_blocks(role_blocks):
                    yield dict(zip(_BLOCK_COLUMNS, map(list, zip(*batch))))

    return _apply_per_bucket(blocks, join_bucket, BLOCK_SCHEMA, num_partitions)


def _signed_fields(dtype: np.dtype) -> list[str]:
    return [name for name in dtype.names if dtype[name].kind == "i"]


@cache
def _narrow_dtype(dtype: np.dtype, widths: bytes) -> np.dtype:
    """Return ``dtype`` with signed integers replaced by unsigned ones of the given byte widths."""
    narrow_types = {
        name: f"u{width}" for name, width in zip(_signed_fields(dtype), widths)
    }
    return np.dtype(
        [(name, narrow_types.get(name, dtype[name])) for name in dtype.names]
    )


def _apply_per_bucket(
    blocks: DataFrame,
    kernel: Callable[[Iterator[Block]], Iterable[Columns]],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, bucket in groupby(rows, itemgetter(0)):
            for columns in kernel(bucket):
                yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    sorted_blocks = blocks.repartition(num_partitions, "bucket").sortWithinPartitions(
        "bucket", "role"
    )
    return sorted_blocks.mapInArrow(process_partition, schema)


def _batch_blocks(
    blocks: Iterable[Block], batch_bytes: int = SLICE_BYTES
) -> Iterator[list[Block]]:
    """Group consecutive blocks into batches of about ``batch_bytes`` of unpacked records."""
    batch, size = [], 0
    for block in blocks:
        batch.append(block)
        if (size := size + block[2]) >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
