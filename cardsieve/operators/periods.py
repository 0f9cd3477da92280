"""Filter a table to selected hours or minutes, with predicate pushdown to the Parquet scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import elapsed_periods, within_periods
from cardsieve.operators.joins import join_null_safe, collect_if_small


def filter_by_periods(
    transactions: DataFrame,
    periods_df: DataFrame,
    period_seconds: int,
    time_col: str = "time_s",
) -> DataFrame:
    """Keep the transactions whose elapsed period is in the single-column ``periods_df``.

    A null period matches a missing time. A short list becomes range predicates on ``time_col``;
    a long one becomes a min/max range filter followed by a semi-join. If ``time_col`` already
    holds period numbers, set ``period_seconds`` to 1.
    """
    periods_df = periods_df.toDF("_period").distinct()
    if (periods := collect_if_small(periods_df)) is not None:
        return transactions.filter(within_periods(periods, period_seconds, time_col))
    first, last = periods_df.agg(F.min("_period"), F.max("_period")).fillna(0).first()
    in_range = F.col(time_col).between(
        first * period_seconds, (last + 1) * period_seconds
    ) | F.isnull(time_col)
    filtered_df = transactions.filter(in_range).withColumn(
        "_period", elapsed_periods(period_seconds, time_col)
    )
    return join_null_safe(filtered_df, periods_df, ["_period"], "left_semi").drop(
        "_period"
    )
