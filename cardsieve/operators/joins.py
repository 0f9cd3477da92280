"""Join helpers that broadcast a side if it is small enough, and otherwise split hot keys."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from cardsieve.functions.literals import is_one_of, sql_name
from cardsieve.session import max_broadcast_rows, max_task_rows, shuffle_partitions
from cardsieve.sources.scratch import materialize

TILE_COLUMNS = ("_left", "_right")

_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DatetimeType)
_MAX_IN_LIST_SIZE = 10_000
_MAX_HOT_KEYS = 1000
_SAMPLES_PER_HOT_KEY = 50


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def can_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized or cheap DataFrame fits the broadcast row and byte limits."""
    return _within_broadcast_limits(df, df.agg(*_size_aggregates(df)).first().asDict())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize and measure ``df`` in one pass, adding a broadcast hint if it fits the limits."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *_size_aggregates(df)))
    return (
        F.broadcast(materialized_df)
        if _within_broadcast_limits(df, observation.get)
        else materialized_df
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe key equality, keeping the left side's key columns."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def where_in(df: DataFrame, column: str, filter_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``column`` value appears in ``filter_df``, matching nulls too.

    A short value list is applied as a filter to allow partition pruning; a long one as a semi-join.
    """
    values_df = filter_df.select(column).distinct()
    if (values := collect_if_small(values_df)) is None:
        return join_null_safe(df, values_df, [column], "left_semi")
    return df.where(is_one_of(sql_name(column), values))


def collect_if_small(df: DataFrame) -> list | None:
    """Collect a single-column DataFrame, or return None if it is too large for an IN list."""
    limit = min(_MAX_IN_LIST_SIZE, max_broadcast_rows(df.sparkSession))
    values = [value for (value,) in df.take(limit + 1)]
    return values if len(values) <= limit else None


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a narrow lookup table to rows whose join keys may be heavily skewed.

    Broadcasts a small lookup and otherwise falls back to :func:`salted_join`. The lookup's size
    is measured first, so it should be materialized or cheap to compute.
    """
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys to spread them across all reducers.

    Only the lookup rows for hot keys are replicated. The keys are sampled first, so ``df``
    should be materialized or cheap to compute.
    """
    spark = df.sparkSession
    key_hash = f"xxhash64({', '.join(map(sql_name, keys))})"
    is_hot = F.expr(is_one_of(key_hash, _find_hot_keys(df.selectExpr(key_hash))))
    num_salts = F.when(is_hot, shuffle_partitions(spark)).otherwise(1)
    # Salting by input partition ID is deterministic across task retries, even for duplicate rows.
    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def partition_into_tiles(
    left: DataFrame, right: DataFrame, key: str, chunk_size: int
) -> list[DataFrame]:
    """Partition both sides into tiles identified by ``key`` and ``TILE_COLUMNS``.

    Each key's rows are split into chunks of about ``chunk_size`` rows per side, and every pair of
    left and right chunks forms one tile. Rows must be distinct within each side.
    """
    num_partitions = shuffle_partitions(left.sparkSession)

    def count_chunks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count("*") / chunk_size).alias(output_col))

    chunk_counts = materialize(
        count_chunks(left, "_lefts").join(count_chunks(right, "_rights"), key)
    )

    def assign_tiles(df: DataFrame, chunk_col: str, other_chunk_col: str) -> DataFrame:
        replicated_df = lookup_join(df, chunk_counts, [key]).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), F.col(f"{chunk_col}s")).alias(chunk_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_chunk_col}s") - 1)).alias(
                other_chunk_col
            ),
        )
        # Re-alias the columns to avoid ambiguous references in a self-join.
        return replicated_df.toDF(*replicated_df.columns).repartition(
            num_partitions, key, *TILE_COLUMNS
        )

    return [
        assign_tiles(left, *TILE_COLUMNS),
        assign_tiles(right, *reversed(TILE_COLUMNS)),
    ]


def cogroup_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each tile of every shared key; the caller merges per-tile results."""
    tiled_dfs = partition_into_tiles(left, right, key, max_task_rows(left.sparkSession))
    left_groups, right_groups = (df.groupBy(key, *TILE_COLUMNS) for df in tiled_dfs)
    return left_groups.cogroup(right_groups).applyInPandas(compare, schema)


def _size_aggregates(df: DataFrame) -> list[Column]:
    """Build aggregates for the row count (``rows``) and estimated in-memory size (``bytes``)."""
    variable_widths = [
        f"zeroifnull(octet_length(string({sql_name(field.name)})))"
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    row_width_sql = " + ".join([f"{8 * len(df.columns)}L", *variable_widths])
    return [
        F.count("*").alias("rows"),
        F.expr(f"zeroifnull(sum({row_width_sql})) AS bytes"),
    ]


def _within_broadcast_limits(df: DataFrame, size: Mapping[str, int]) -> bool:
    max_rows = max_broadcast_rows(df.sparkSession)
    return size["rows"] <= max_rows and size["bytes"] <= _MAX_BROADCAST_BYTES


def _find_hot_keys(keys_df: DataFrame) -> list[int]:
    """Sample the keys to find those with too many rows for a single task.

    Only the most frequent are returned; any key past the cap has at most 0.1% of the rows.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / max_task_rows(keys_df.sparkSession))
    hot_keys_df = (
        keys_df.toDF("value")
        .sample(fraction, seed=0)
        .groupBy("value")
        .count()
        .where(F.col("count") >= fraction * max_task_rows(keys_df.sparkSession))
        .orderBy(F.desc("count"))
    )
    return [row.value for row in hot_keys_df.take(_MAX_HOT_KEYS)]
