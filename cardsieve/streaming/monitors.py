"""Streaming monitors for the live feed: fraud rate, data quality, late data and fraud bursts."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.clock import (
    DEFAULT_ORIGIN,
    HOUR,
    elapsed_hour,
    elapsed_periods,
    timestamp_literal,
    seconds_between,
)
from cardsieve.functions.faults import has_invalid_label, has_negative, has_null
from cardsieve.functions.measures import (
    fraud_cases,
    fraud_volume,
    is_fraud,
    is_labelled,
    rounded_percent,
    total,
)
from cardsieve.operators.ordering import (
    with_rolling_aggregates,
    with_running_aggregates,
)
from cardsieve.operators.velocity import SHORT_ORDER
from cardsieve.quality.checks import FRAUD_RATE_CEILING_PCT
from cardsieve.schema import VALUE_COLUMNS
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming.runtime import (
    add_up,
    append_batch_idempotent,
    deduplicate_across_batches,
    merge_summaries_idempotent,
    start,
    start_message_stream,
)

OPEN_ALERTS = "gold.open_fraud_alerts"
FEED_QUALITY = "gold.feed_quality"
LATE_MESSAGES = "silver.late_messages"
HOUR_CLOSINGS = "gold.hour_closings"
FRAUD_BURSTS = "gold.fraud_bursts"

_FRAUD_WINDOWS = "silver.fraud_windows"
_FRAUD_SLOTS = "silver.fraud_slots"
_PERIOD_COUNTS = "silver.feed_period_counts"


def alert_on_fraud_rate(
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    slide_seconds: int = 300,
    threshold_pct: float = FRAUD_RATE_CEILING_PCT,
) -> StreamingQuery:
    """Alert on one-hour sliding windows at or above the fraud rate threshold; clear the rest."""
    event_time = F.timestamp_seconds(F.floor("time_s"))
    fraud_rate = rounded_percent(F.col("fraud_cases"), F.col("transactions"))

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        batch_summaries = (
            messages.withColumn(
                "window", F.window(event_time, "1 hour", f"{slide_seconds} seconds")
            )
            .groupBy(F.unix_seconds("window.start").alias("window_start_s"))
            .agg(F.count("*").alias("transactions"), fraud_cases(), fraud_volume())
        )
        updated_summaries = merge_summaries_idempotent(
            warehouse, _FRAUD_WINDOWS, batch_summaries, batch_id, add_up
        ).select(
            "window_start_s",
            "transactions",
            "fraud_cases",
            fraud_rate.alias("fraud_rate_pct"),
            "fraud_volume",
        )
        should_alert = F.col("fraud_rate_pct") >= threshold_pct
        warehouse.upsert(
            OPEN_ALERTS, updated_summaries, "window_start_s", keep=should_alert
        )

    eligible_messages = feed.filter(is_labelled() & (F.col("time_s") >= 0))
    return start_message_stream(
        "alert_on_fraud_rate",
        eligible_messages,
        SHORT_ORDER,
        warehouse,
        write_batch,
        every,
    )


def monitor_quality(
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    period: str = "10 minutes",
) -> StreamingQuery:
    """Count messages, redeliveries and quality violations per tumbling window of ``sent_at``."""
    violation_flags = {
        "null_messages": has_null(),
        "negative_messages": has_negative(),
        "bad_label_messages": has_invalid_label(),
    }
    window_start = F.window("sent_at", period)["start"].alias("window_start")

    def write_batch(deliveries: DataFrame, batch_id: int) -> None:
        new_messages = deduplicate_across_batches(
            warehouse, "monitor_quality", deliveries, batch_id
        )
        counts = new_messages.groupBy(window_start).agg(
            F.count("*").alias("messages"),
            *(F.count_if(name).alias(name) for name in violation_flags),
        )
        batch_summaries = (
            deliveries.groupBy(window_start)
            .count()
            .join(counts, "window_start", "left")
        )
        updated_summaries = merge_summaries_idempotent(
            warehouse, _PERIOD_COUNTS, batch_summaries, batch_id, add_up
        ).selectExpr(
            "window_start",
            "messages",
            "count - messages AS redeliveries",
            *violation_flags,
            f"{' + '.join(violation_flags)} = 0 AS passed",
        )
        warehouse.upsert(FEED_QUALITY, updated_summaries, "window_start")

    flagged_feed = feed.withColumns(violation_flags).drop(*VALUE_COLUMNS)
    return start("monitor_quality", flagged_feed, warehouse, write_batch, every)


def close_hours(
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    origin: datetime = DEFAULT_ORIGIN,
    grace_seconds: int = 600,
) -> StreamingQuery:
    """Record messages sent after their hour's grace period, and report on-time and late totals."""
    cutoff_seconds = (F.col("transaction_hour").cast("long") + 1) * HOUR + grace_seconds
    late_seconds = (
        seconds_between(timestamp_literal(origin), F.col("sent_at")) - cutoff_seconds
    )
    is_late = F.col("late_seconds").isNotNull()
    aggregates = {
        "on_time_count": F.count_if(~is_late),
        "late_count": F.count_if(is_late),
        "on_time_volume": total(F.when(~is_late, F.col("amount"))),
        "late_volume": total(F.when(is_late, F.col("amount"))),
        "late_fraud_cases": F.count_if(is_late & is_fraud()),
    }

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        enriched = messages.select("*", elapsed_hour())
        enriched = enriched.withColumn(
            "late_seconds", F.when(late_seconds > 0, late_seconds.cast("double"))
        )
        append_batch_idempotent(
            warehouse,
            LATE_MESSAGES,
            enriched.filter(is_late).hint("rebalance"),
            batch_id,
        )
        batch_summaries = enriched.groupBy("transaction_hour").agg(
            *(expr.alias(name) for name, expr in aggregates.items()),
            F.max("late_seconds").alias("max_late_seconds"),
        )
        merge_summaries_idempotent(
            warehouse,
            HOUR_CLOSINGS,
            batch_summaries,
            batch_id,
            partial(add_up, max_late_seconds=F.max),
        )

    eligible_messages = feed.filter("time_s >= 0")
    return start_message_stream(
        "close_hours", eligible_messages, SHORT_ORDER, warehouse, write_batch, every
    )


def track_bursts(
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap_seconds: int = 300,
) -> StreamingQuery:
    """Sessionize fraud events into bursts, with at most ``gap_seconds`` between consecutive events.

    A session window over the whole feed would have a single key and run in a single task. The
    stream instead aggregates into slots of ``gap_seconds``. A slot never spans two bursts, so
    bursts can be built by merging adjacent slots.
    """
    merge_slots = partial(add_up, first_time_s=F.min, last_time_s=F.max)

    def flag_burst_start(window: WindowSpec) -> dict[str, Column]:
        gap = F.col("first_time_s") - F.max("last_time_s").over(
            window.rangeBetween(-1, -1)
        )
        return {"bursts": F.when(gap <= gap_seconds, 0).otherwise(1)}

    def write_batch(fraud_messages: DataFrame, batch_id: int) -> None:
        batch_summaries = fraud_messages.groupBy(
            elapsed_periods(gap_seconds).alias("slot")
        ).agg(
            F.min("time_s").alias("first_time_s"),
            F.max("time_s").alias("last_time_s"),
            fraud_cases(),
            fraud_volume(),
        )
        merge_summaries_idempotent(
            warehouse, _FRAUD_SLOTS, batch_summaries, batch_id, merge_slots
        )
        flagged_slots = with_rolling_aggregates(
            warehouse.read(_FRAUD_SLOTS), "slot", 1, flag_burst_start
        )
        bursts = with_running_aggregates(
            flagged_slots, [], ["slot"], ["bursts"]
        ).groupBy("bursts_so_far")
        totals = bursts.agg(
            F.min("first_time_s").alias("first_time_s"),
            F.max("last_time_s").alias("last_time_s"),
            F.sum("fraud_cases").alias("fraud_cases"),
            F.sum("fraud_volume").alias("fraud_volume"),
        )
        warehouse.replace(FRAUD_BURSTS, totals.drop("bursts_so_far"))

    eligible_messages = feed.filter(is_fraud() & (F.col("time_s") >= 0))
    return start_message_stream(
        "track_bursts", eligible_messages, SHORT_ORDER, warehouse, write_batch, every
    )
