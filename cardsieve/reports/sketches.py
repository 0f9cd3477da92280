"""Approximate aggregations that scan the input once and shuffle only mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import HOURS_PER_DAY, elapsed_day, elapsed_hour
from cardsieve.functions.measures import is_labelled
from cardsieve.schema import FEATURES, VALUE_COLUMNS

HOURLY_SKETCHES = "gold.hourly_sketches"

_QUANTILE_ACCURACY = 1000  # 0.1% rank error
_HLL_LOG2_REGISTERS = 14  # 0.8% standard error, at most 16 KB per sketch
_TRACKED_AMOUNTS = 10_000  # Count error below 0.04% of the row count


def daily_quantiles(
    transactions: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute approximate daily quantiles per feature. Every estimate is an observed value."""
    fractions = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    feature_structs = ", ".join(
        f"struct('{name}' AS feature, count({name}) AS value_count, "
        f"percentile_approx({name}, {fractions}, {_QUANTILE_ACCURACY}) AS estimates)"
        for name in features
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        transactions.groupBy(elapsed_day())
        .agg(F.expr(f"array({feature_structs})").alias("features"))
        .select("elapsed_day", F.inline("features"))
        .select("*", F.explode(percentile_map).alias("percent", "estimate"))
        .select("feature", "elapsed_day", "percent", "value_count", "estimate")
    )


def build_hourly_sketches(transactions: DataFrame) -> DataFrame:
    """Build hourly row counts and HyperLogLog sketches of amounts and full transaction rows."""
    # xxhash64 skips nulls, so (null, 1) and (1, null) would collide.
    # NaN is a safe null sentinel because it never occurs in the data.
    hash_inputs = ", ".join(
        f"coalesce({name}, double('NaN'))" for name in VALUE_COLUMNS
    )
    amount_hash = F.when(F.col("amount").isNotNull(), F.xxhash64("amount"))
    return (
        transactions.filter("time_s IS NOT NULL")
        .select(
            elapsed_hour(),
            amount_hash.alias("amount"),
            F.expr(f"xxhash64({hash_inputs}) AS whole"),
        )
        .groupBy("transaction_hour")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("amount", _HLL_LOG2_REGISTERS).alias("amounts"),
            F.hll_sketch_agg("whole", _HLL_LOG2_REGISTERS).alias("transactions"),
        )
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate hourly, daily and overall distinct amounts and transactions."""
    day_expr = f"int(floor(transaction_hour / {HOURS_PER_DAY}))"
    periods_expr = f"stack(3, 'hour', transaction_hour, 'day', {day_expr}, 'all', 0)"
    return (
        sketches.selectExpr("*", f"{periods_expr} AS (grain, period_index)")
        .groupBy("grain", "period_index")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"distinct_{name}")
                for name in ("amounts", "transactions")
            ),
        )
    )


def find_frequent_amounts(
    transactions: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Find amounts occurring in at least a ``min_support`` fraction of either class's rows.

    The cutoff is 10% below ``min_support`` so that sketch error causes no false negatives.
    """
    cutoff = 0.9 * min_support
    max_tracked = max(_TRACKED_AMOUNTS, math.ceil(50 / min_support))
    return (
        transactions.filter(is_labelled() & F.col("amount").isNotNull())
        .groupBy("class_label")
        .agg(
            F.count("*").alias("class_rows"),
            # Add zero to normalise -0.0 to 0.0; the sketch would otherwise count them separately.
            F.expr(
                f"approx_top_k(amount + 0D, {math.ceil(2 / cutoff)}, {max_tracked})"
            ).alias("top"),
        )
        .select(
            "class_label",
            F.inline("top").alias("amount", "estimated_count"),
            "class_rows",
        )
        .filter(F.col("estimated_count") >= cutoff * F.col("class_rows"))
    )
