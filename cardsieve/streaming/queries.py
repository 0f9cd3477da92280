"""Run the streaming jobs until they have processed all available data in an input directory.

Each function runs its job in a separate scratch warehouse and returns the job's output.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.clock import DEFAULT_ORIGIN
from cardsieve.functions.measures import decimals_as_doubles
from cardsieve.learning import scorecard
from cardsieve.operators.joins import union_all
from cardsieve.sources.tables import read_raw, read_table, stream_table
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming import ingest, marts, monitors, verdicts
from cardsieve.streaming.facts import LIVE_FACTS


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed exactly once and return each message with its destination."""
    warehouse = _run_until_caught_up(spark, data_dir, ingest.ingest_feed)
    destinations = {"raw": ingest.FEED_MESSAGES, "quarantine": ingest.FEED_QUARANTINE}
    return union_all(
        warehouse.read(relation).withColumn("destination", F.lit(name))
        for name, relation in destinations.items()
    ).select(
        "message_id", "destination", "time_s", "amount", "class_label", "ingested_at"
    )


def stream_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's risk-scored fact table, updated for late-arriving messages."""
    facts = _run_until_caught_up(spark, data_dir, marts.maintain_facts).read(LIVE_FACTS)
    score_columns = ("transaction_hour", "amount_bucket", "velocity_1h", "risk_score")
    return facts.select("message_id", "time_s", "amount", *score_columns)


def stream_reporting_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's hourly report, restated for late-arriving messages."""
    warehouse = _run_until_caught_up(spark, data_dir, marts.maintain_report)
    return decimals_as_doubles(warehouse.read(marts.LIVE_REPORT))


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the scorecard, then return a score and explanation for every feed message."""
    warehouse = Warehouse.scratch(spark)
    model = scorecard.fit_scorecard(read_raw(spark, data_dir))
    scorecard.save(warehouse, scorecard.SCORECARD, model)
    feed = stream_table(spark, data_dir, "transaction_feed")
    marts.score_with_model(feed, warehouse).awaitTermination()
    return warehouse.read(marts.LIVE_SCORES).drop("batch")


def stream_fraud_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows whose fraud rate is at or above the threshold."""
    return _run_until_caught_up(spark, data_dir, monitors.alert_on_fraud_rate).read(
        monitors.OPEN_ALERTS
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's quality violation and redelivery counts per ten-minute window."""
    return _run_until_caught_up(spark, data_dir, monitors.monitor_quality).read(
        monitors.FEED_QUALITY
    )


def stream_late_rows(
    spark: SparkSession, data_dir: str, origin: datetime = DEFAULT_ORIGIN
) -> DataFrame:
    """Return on-time and late message totals for each hour."""
    job = partial(monitors.close_hours, origin=origin)
    return (
        _run_until_caught_up(spark, data_dir, job)
        .read(monitors.HOUR_CLOSINGS)
        .drop("last_batch")
    )


def stream_fraud_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the feed's fraud events into bursts, to report one incident instead of many alerts."""
    return _run_until_caught_up(spark, data_dir, monitors.track_bursts).read(
        monitors.FRAUD_BURSTS
    )


def stream_review_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews made within a day of their message, and whether they overturned its label."""
    warehouse = Warehouse.scratch(spark)
    feed = stream_table(spark, data_dir, "transaction_feed")
    reviews = stream_table(spark, data_dir, "label_reviews")
    verdicts.match_reviews(feed, reviews, warehouse).awaitTermination()
    return warehouse.read(verdicts.REVIEW_MATCHES).drop("batch")


def _run_until_caught_up(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, Warehouse], StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    job(stream_table(spark, data_dir, "transaction_feed"), warehouse).awaitTermination()
    return warehouse
