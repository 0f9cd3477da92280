"""Running totals, rolling windows and top-N queries that never need a whole group in one task.

A window function sorts each group in a single task. These operators instead range-partition
rows into evenly sized slices, regardless of group. Each slice is processed independently, and
the aggregates of preceding slices are joined in from a table with one row per slice and group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardsieve.functions.literals import sql_name
from cardsieve.operators.joins import broadcast_if_small, join_null_safe
from cardsieve.sources.scratch import materialize

_SPANS_PER_BLOCK = 8


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each input partition, so a skewed group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def range_partition(
    df: DataFrame, order_by: Sequence[str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition and sort the rows on ``order_by``, adding the partition ID as ``_slice``.

    The input partition ID is the last sort key, so even large runs of duplicates can be split.
    Spark resamples the range bounds for every action, so callers must materialize the result.
    """
    sort_keys = ascending([*order_by, "_origin"])
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*([num_slices] if num_slices else []), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*df.columns, F.spark_partition_id().alias("_slice"))
    )


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates within each group, up to and including the current row.

    Each column ``x`` in ``sum_cols`` adds the running sum ``x_so_far`` and the group total
    ``x_in_all``; each in ``max_cols`` adds the running max ``x_so_far``. ``group_by`` may be empty.
    """
    if not group_by:
        # Spark warns about any unpartitioned window, even the one over the slice totals below.
        keyed_df = df.withColumn("_group", F.lit(0))
        return with_running_aggregates(
            keyed_df, ["_group"], order_by, sum_cols, max_cols
        ).drop("_group")

    slice_keys = [*group_by, "_slice"]
    aggregates = {name: F.sum(name) for name in sum_cols} | {
        name: F.max(name) for name in max_cols
    }

    def aggregate_over(window: WindowSpec, prefix: str) -> list[Column]:
        return [
            expr.over(window).alias(f"{prefix}_{name}")
            for name, expr in aggregates.items()
        ]

    sliced_df = materialize(range_partition(df, [*group_by, *order_by]))
    slice_window = Window.partitionBy(*slice_keys).orderBy(*ascending(order_by))
    running_df = sliced_df.repartitionById(
        len(sliced_df.inputFiles()), "_slice"
    ).select(
        "*",
        *aggregate_over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0), "_within"
        ),
    )
    group_window = Window.partitionBy(*group_by)
    totals_df = sliced_df.groupBy(*slice_keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    offsets_df = totals_df.select(
        *slice_keys,
        *aggregate_over(
            group_window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1),
            "_before",
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_in_all") for name in sum_cols),
    )
    return join_null_safe(
        running_df, broadcast_if_small(offsets_df), slice_keys
    ).selectExpr(
        *map(sql_name, df.columns),
        *(
            f"zeroifnull(_before_{x}) + zeroifnull(_within_{x}) AS {x}_so_far"
            for x in sum_cols
        ),
        *(f"greatest(_before_{x}, _within_{x}) AS {x}_so_far" for x in max_cols),
        *(f"{x}_in_all" for x in sum_cols),
    )


def with_rolling_aggregates(
    df: DataFrame,
    index_col: str,
    lookback: int,
    build_aggregates: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add rolling aggregates that look back at most ``lookback`` steps along an integer index.

    Rows are split into blocks, and each block's last ``lookback`` steps are copied to the next.
    ``build_aggregates`` receives a window ordered by ``index_col`` and must set its range frame.
    """
    own_block = F.floor(F.col(index_col) / (lookback * _SPANS_PER_BLOCK))
    last_block = F.floor((F.col(index_col) + lookback) / (lookback * _SPANS_PER_BLOCK))
    return (
        df.withColumn("_block", F.explode(F.sequence(own_block, last_block)))
        .withColumns(
            dict(build_aggregates(Window.partitionBy("_block").orderBy(index_col)))
        )
        .filter(F.col("_block") == own_block)
        .drop("_block")
    )


def with_global_aggregates(summary_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to each row of a fixed-size summary, such as one row per tier."""
    return summary_df.agg(
        F.collect_list(F.struct(*summary_df.columns)).alias("_rows"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    ).select(F.inline("_rows"), *aggregates)
