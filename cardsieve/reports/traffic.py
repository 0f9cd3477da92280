"""Time series reports of transaction counts, amounts and fraud."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from cardsieve.functions.clock import (
    HOUR,
    HOURS_PER_DAY,
    MINUTE,
    elapsed_hour,
    elapsed_periods,
)
from cardsieve.functions.measures import (
    fraud_cases,
    fraud_rate_pct,
    fraud_volume,
    is_labelled,
)
from cardsieve.operators.distribution import percentiles, value_counts
from cardsieve.operators.hourly import report_from_transactions
from cardsieve.operators.ordering import (
    with_rolling_aggregates,
    with_global_aggregates,
    with_running_aggregates,
)
from cardsieve.operators.periods import filter_by_periods
from cardsieve.sources.scratch import materialize

_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def fraud_rate_by(transactions: DataFrame, *keys: Column) -> DataFrame:
    """Compute row count, label sum and rounded fraud rate per group, as in the hourly report."""
    return transactions.groupBy(*keys).agg(
        F.count("*").alias("total_transactions"),
        F.sum("class_label").alias("total_fraud_transactions"),
        fraud_rate_pct(),
    )


def earliest_hours(transactions: DataFrame, hours: int = 10) -> DataFrame:
    """Build the full report for the earliest non-empty hours, scoring only those hours."""
    sort_order = F.asc_nulls_last("transaction_hour")
    selected_hours = (
        transactions.select(elapsed_hour()).distinct().orderBy(sort_order).limit(hours)
    )
    filtered = filter_by_periods(transactions, selected_hours, HOUR)
    return report_from_transactions(filtered).orderBy(sort_order)


def gap_filled_hourly_counts(
    transactions: DataFrame, *aggregates: Column
) -> tuple[DataFrame, int]:
    """Return zero-filled aggregates from hour 0 to the latest hour, and the number of hours."""
    filtered = transactions.filter("time_s >= 0")
    (max_hour,) = filtered.agg(F.max(elapsed_hour())).first()
    num_hours = 0 if max_hour is None else max_hour + 1
    hour_spine = transactions.sparkSession.range(num_hours).selectExpr(
        "int(id) AS transaction_hour"
    )
    hourly = filtered.groupBy(elapsed_hour()).agg(*aggregates)
    return hour_spine.join(hourly, "transaction_hour", "left").fillna(0), num_hours


def gap_filled_trend(transactions: DataFrame) -> DataFrame:
    """Build a gap-filled hourly time series.

    Includes the rolling 24-hour fraud rate, day-over-day count change and cumulative fraud volume.
    """
    hourly, _ = gap_filled_hourly_counts(
        transactions,
        F.count("*").alias("transactions"),
        F.count_if(is_labelled()).alias("labelled"),
        fraud_cases(),
        fraud_volume(),
    )

    def build_rolling_metrics(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rangeBetween(1 - HOURS_PER_DAY, 0)
        lag_window = window.rangeBetween(-HOURS_PER_DAY, -HOURS_PER_DAY)
        frauds = F.sum("fraud_cases").over(rolling_window)
        labelled = F.sum("labelled").over(rolling_window)
        lagged_count = F.sum("transactions").over(lag_window)
        return {
            "fraud_rate_24h_pct": F.try_divide(frauds * 100, labelled),
            "change_from_day_before": F.col("transactions") - lagged_count,
        }

    cumulative = with_running_aggregates(
        hourly, [], ["transaction_hour"], ["fraud_volume"]
    )
    return with_rolling_aggregates(
        cumulative, "transaction_hour", HOURS_PER_DAY, build_rolling_metrics
    ).select(
        "transaction_hour",
        "transactions",
        "fraud_cases",
        "fraud_rate_24h_pct",
        "change_from_day_before",
        F.col("fraud_volume_so_far").alias("cumulative_fraud_volume"),
    )


def profile_by_hour_of_day(transactions: DataFrame) -> DataFrame:
    """Aggregate by hour of day, including each hour's lift over the overall fraud rate."""
    aggregates = {
        "transactions": F.count("*"),
        "fraud_cases": fraud_cases(),
        "labelled": F.count_if(is_labelled()),
        "amounts": F.count("amount"),
        "volume": F.sum("amount"),
    }
    hour_of_day_totals = (
        transactions.filter("time_s >= 0")
        .groupBy(elapsed_hour())
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .groupBy((F.col("transaction_hour") % HOURS_PER_DAY).alias("hour_of_day"))
        .agg(
            F.count("*").alias("active_days"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
    )
    overall_rate = F.try_divide(F.sum("fraud_cases") * 100, F.sum("labelled"))
    hourly_rate = F.try_divide(F.col("fraud_cases") * 100, "labelled")
    return with_global_aggregates(hour_of_day_totals, overall_rate=overall_rate).select(
        "hour_of_day",
        "transactions",
        "active_days",
        "fraud_cases",
        hourly_rate.alias("fraud_rate_pct"),
        F.try_divide(hourly_rate, "overall_rate").alias("lift"),
        F.try_divide("volume", "amounts").alias("mean_amount"),
    )


def hourly_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute exact quartiles and tail percentiles of transaction amounts per hour."""
    amounts = transactions.select(elapsed_hour(), F.col("amount").alias("value"))
    counts = value_counts(amounts.filter("value IS NOT NULL"), ["transaction_hour"])
    return percentiles(counts, ["transaction_hour"], _PERCENTILES)


def find_spikes(
    transactions: DataFrame,
    lookback_minutes: int = 60,
    factor: int = 5,
    min_count: int = 5,
) -> DataFrame:
    """Find minutes with at least ``min_count`` rows and over ``factor`` times the trailing mean.

    The most frequent amount is computed only for the minutes identified as spikes.
    """
    minute_col = "elapsed_minute"
    with_minute = transactions.filter("time_s >= 0").withColumn(
        minute_col, elapsed_periods(MINUTE)
    )
    minute_counts = with_minute.groupBy(minute_col).agg(
        F.count("*").alias("transactions"), fraud_cases()
    )

    def build_lookback_metrics(window: WindowSpec) -> dict[str, Column]:
        lookback_count = F.sum("transactions").over(
            window.rangeBetween(-lookback_minutes, -1)
        )
        return {"previous_hour_transactions": F.zeroifnull(lookback_count)}

    spikes = materialize(
        with_rolling_aggregates(
            minute_counts, minute_col, lookback_minutes, build_lookback_metrics
        ).filter(
            f"{minute_col} >= {lookback_minutes} AND transactions >= {min_count} "
            f"AND {lookback_minutes} * transactions > {factor} * previous_hour_transactions"
        )
    )
    top_amounts = (
        filter_by_periods(
            with_minute.filter("amount IS NOT NULL"), spikes.select(minute_col), MINUTE
        )
        .groupBy(minute_col, "amount")
        .count()
        .groupBy(minute_col)
        .agg(F.min(F.struct(-F.col("count"), "amount"))["amount"].alias("top_amount"))
    )
    return spikes.join(top_amounts, minute_col, "left").select(
        minute_col,
        "transactions",
        "previous_hour_transactions",
        "fraud_cases",
        "top_amount",
    )
