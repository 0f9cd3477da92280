"""Single-shuffle row numbering for groups that are too large for one task.

The leading sort column is split into evenly sized buckets. A row's position is its row number
within its bucket plus its group's row count in earlier buckets, which comes from a scan of that
column alone. A hot value, such as the timestamp of a batch posting, can be too frequent for any
bucket; only its rows are range-partitioned on the full sort key, materialized and then numbered.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.literals import is_one_of, sql_name
from cardsieve.operators.joins import broadcast_if_small, join_null_safe
from cardsieve.operators.ordering import ascending, range_partition
from cardsieve.session import max_task_rows, shuffle_partitions
from cardsieve.sources.scratch import materialize

_SAMPLES_PER_BUCKET = 100
_MIN_BUCKETS = 8
# About 0.5 GB of full transaction rows, so that each bucket can be sorted in memory.
_MAX_ROWS_PER_BUCKET = 2_000_000


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. Tied rows are numbered consecutively.

    ``order_by`` sorts ascending with nulls last and must start with a double column. ``df`` is
    read more than once, so it must not change. Uses a plain window if every group fits one task.
    """
    spark = df.sparkSession
    num_rows, max_group_size = (
        df.groupBy(group_col).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not num_rows or max_group_size <= max_task_rows(spark):
        return df.withColumn(output_col, _row_number([group_col], order_by))

    leading_col = order_by[0]
    bucket_keys = [group_col, "_band"]
    num_buckets = max(
        _MIN_BUCKETS, shuffle_partitions(spark), num_rows // _MAX_ROWS_PER_BUCKET
    )
    boundaries, hot_values = _estimate_bucket_boundaries(
        df.select(leading_col), num_rows, num_buckets
    )
    bucketed_df = _with_bucket(df, leading_col, boundaries)
    offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_band")
    ) - F.col("count")
    bucket_sizes = bucketed_df.groupBy(*bucket_keys).count()
    offsets_df = broadcast_if_small(
        bucket_sizes.select(*bucket_keys, offset.alias("_before"))
    )

    is_hot = is_one_of(sql_name(leading_col), list(hot_values))
    numbered_df = (
        bucketed_df.filter(f"{is_hot} IS NOT TRUE")
        .repartitionById(len(boundaries) + 3, "_band")
        .withColumn("_number", _row_number(bucket_keys, order_by))
        .transform(join_null_safe, offsets_df, bucket_keys)
    )
    if hot_values:
        num_slices = max(sum(hot_values.values()), shuffle_partitions(spark))
        sliced_df = range_partition(
            bucketed_df.filter(is_hot), [*bucket_keys, *order_by], num_slices
        )
        numbered_df = numbered_df.unionByName(
            _number_partition_rows(sliced_df, bucket_keys, offsets_df)
        )
    return numbered_df.select(
        *df.columns, (F.col("_before") + F.col("_number")).alias(output_col)
    )


def _row_number(group_by: Sequence[str], order_by: Sequence[str]) -> Column:
    return (
        F.row_number()
        .over(Window.partitionBy(*group_by).orderBy(*ascending(order_by)))
        .cast("long")
    )


def _estimate_bucket_boundaries(
    values_df: DataFrame, num_rows: int, num_buckets: int
) -> tuple[list[float], dict[float | None, int]]:
    """Return the bucket lower bounds, and the hot values with how many buckets each would fill.

    Both are estimated from a bounded sample. They affect only partitioning, never the result.
    """
    sample = (
        values_df.sample(min(1.0, num_buckets * _SAMPLES_PER_BUCKET / num_rows), seed=0)
        .toArrow()[0]
        .sort()
    )
    quantiles = sample.take(
        np.arange(1, num_buckets + 1) * (len(sample) - 1) // num_buckets
    ).to_pylist()
    hot_values = {
        value: count for value, count in Counter(quantiles).items() if count > 1
    }
    upper_bounds = [
        np.nextafter(value, np.inf) for value in hot_values if value is not None
    ]
    boundaries = {
        x for x in (*quantiles, *upper_bounds) if x is not None and np.isfinite(x)
    }
    # Even if only nulls were sampled, bucketing the non-null values needs at least one boundary.
    return sorted(boundaries) or [0.0], hot_values


def _with_bucket(df: DataFrame, column: str, boundaries: Sequence[float]) -> DataFrame:
    """Add ``_band``, the count of boundaries <= the value. NaN and null get the last two IDs."""
    # Adding zero normalizes -0.0 to 0.0; Bucketizer distinguishes the two but sorting does not.
    splits = [-np.inf, *(boundary + 0.0 for boundary in boundaries), np.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_lead", outputCol="_at", handleInvalid="keep"
    )
    bucketed_df = bucketizer.transform(df.withColumn("_lead", F.col(column) + 0.0))
    return bucketed_df.selectExpr(
        *df.columns, f"coalesce(int(_at), {len(splits)}) AS _band"
    )


def _number_partition_rows(
    sliced_df: DataFrame, bucket_keys: Sequence[str], offsets_df: DataFrame
) -> DataFrame:
    """Add a sequential ``_number`` within each sorted slice, and its offset ``_before``."""
    numbered_df = materialize(
        sliced_df.withColumn("_number", F.monotonically_increasing_id())
    )
    slice_keys = [*bucket_keys, "_slice"]
    slice_stats = numbered_df.groupBy(*slice_keys).agg(
        F.count("*").alias("_rows"), F.max("_number").alias("_last")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*bucket_keys).orderBy("_slice")
    )
    offset = F.col("_before") + running_count - F.col("_last")
    slice_offsets = join_null_safe(slice_stats, offsets_df, bucket_keys).select(
        *slice_keys, offset.alias("_before")
    )
    return join_null_safe(
        numbered_df, broadcast_if_small(slice_offsets), slice_keys
    ).drop("_slice")
