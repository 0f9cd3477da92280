"""Sliding-window signals that span hour boundaries, computed without a range join.

A window total is the running total at the window's end minus the running total at its start. The
history is aggregated per timestamp, and marker rows that add nothing to the totals are inserted at
both bounds of every window. One running total, computed in slices, then covers all windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import HOUR, MINUTE
from cardsieve.functions.measures import high_precision_money, is_fraud
from cardsieve.functions.risk import DEFAULT_RULE, RiskRule
from cardsieve.operators.joins import lookup_join, union_all
from cardsieve.operators.ordering import with_running_aggregates
from cardsieve.operators.velocity import SHORT_ORDER
from cardsieve.sources.scratch import materialize


def rolling_risk(
    transactions: DataFrame, window_seconds: int = HOUR, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Return each transaction with its trailing-window row count and risk level.

    The window includes rows with the same timestamp and excludes rows exactly ``window_seconds``
    earlier.
    """
    grouped_by_time = transactions.filter("time_s IS NOT NULL").groupBy("time_s")
    counts_by_time = grouped_by_time.agg(F.count("*").alias("rows"))
    timeline = union_all(
        [counts_by_time, _build_lookback_markers(counts_by_time, 0, window_seconds)]
    )
    markers_last = timeline.withColumn("turn", F.col("marks").isNotNull())
    rolling_counts = (
        with_running_aggregates(markers_last, [], ["time_s", "turn"], ["rows"])
        .filter("marks IS NOT NULL")
        .groupBy(F.col("marks").alias("time_s"))
        .agg(_lookback_total("rows", window_seconds).alias("rolling_count"))
    )
    risk_level = rule.level(F.col("rolling_count"), F.col("amount"))
    joined = lookup_join(transactions, materialize(rolling_counts), ["time_s"], "left")
    return joined.select(*SHORT_ORDER, "rolling_count", risk_level)


def compute_point_in_time_signals(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each message's velocity and fraud signals from strictly earlier rows and messages."""
    messages = materialize(messages.filter("time_s IS NOT NULL"))
    events = union_all(df.select(*SHORT_ORDER) for df in (history, messages))
    totals = (
        events.filter("time_s IS NOT NULL")
        .groupBy("time_s")
        .agg(
            F.count("*").alias("rows"),
            F.count("amount").alias("amounts"),
            high_precision_money(F.sum("amount")).alias("volume"),
            F.max(F.when(is_fraud(), F.col("time_s"))).alias("fraud_time"),
        )
    )
    markers = _build_lookback_markers(
        messages.select("time_s").distinct(), 0, 10 * MINUTE, HOUR
    )
    markers_first = union_all([totals, markers]).withColumn(
        "turn", F.col("marks").isNull()
    )
    sum_cols = ["rows", "amounts", "volume"]
    mean_amount = F.try_divide(
        _lookback_total("volume", HOUR).cast("double"), _lookback_total("amounts", HOUR)
    )
    signals = (
        with_running_aggregates(
            markers_first, [], ["time_s", "turn"], sum_cols, ["fraud_time"]
        )
        .filter("marks IS NOT NULL")
        .groupBy(F.col("marks").alias("time_s"))
        .agg(
            _lookback_total("rows", 10 * MINUTE).alias("count_10m"),
            _lookback_total("rows", HOUR).alias("count_1h"),
            mean_amount.alias("mean_amount_1h"),
            (F.col("marks") - F.max("fraud_time_so_far")).alias("seconds_since_fraud"),
        )
    )
    message_times = messages.select("message_id", "time_s")
    return lookup_join(message_times, materialize(signals), ["time_s"]).drop("time_s")


def _build_lookback_markers(times: DataFrame, *lookback_seconds: int) -> DataFrame:
    """Return one marker row per distinct timestamp (``marks``) and lookback offset (``back``)."""
    exploded = times.select(
        "time_s", F.explode(F.lit(list(lookback_seconds))).alias("back")
    )
    return exploded.selectExpr("time_s AS marks", "back", "time_s - back AS time_s")


def _lookback_total(measure: str, window_seconds: int) -> Column:
    """Return the running total at a timestamp minus the total ``window_seconds`` earlier."""
    running_total = F.col(f"{measure}_so_far")
    offset = F.col("back")
    return F.sum(
        F.when(offset == 0, running_total).when(
            offset == window_seconds, -running_total
        )
    )
