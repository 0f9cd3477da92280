"""Merge investigators' verdicts into stored transactions and measure label maturity over time."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import (
    DAY,
    elapsed_day,
    timestamp_literal,
    seconds_between,
)
from cardsieve.functions.measures import fraud_cases, fraud_volume, is_labelled
from cardsieve.operators.joins import lookup_join, where_in
from cardsieve.sources.journal import Journal
from cardsieve.sources.scratch import materialize, temporary_results
from cardsieve.sources.warehouse import Warehouse

LABELLED_MESSAGES = "silver.labelled_messages"
_PENDING_DAYS = "silver.labelled_messages_pending"

AGES_IN_DAYS = (0, 1, 2, 3, 7, 14)


def filter_conclusive_reviews(reviews_df: DataFrame) -> DataFrame:
    """Return reviews that have a message ID and a fraud or legitimate verdict."""
    return reviews_df.filter(F.col("message_id").isNotNull() & is_labelled("verdict"))


def review_precedence_struct(*extra_columns: str) -> Column:
    """Build a struct whose maximum is the latest review, with ties broken by review ID."""
    return F.struct("reviewed_at", "review_id", "verdict", *extra_columns)


def store_messages(warehouse: Warehouse, messages_df: DataFrame) -> None:
    """Append new messages with a null review, partitioned by send date.

    Existing messages keep their verdicts, so a late, repeated or interrupted call is safe.
    """
    _publish_pending_partitions(warehouse)
    review_type = "struct<reviewed_at:timestamp_ntz,review_id:bigint,verdict:smallint,remark:string>"
    incoming_df = messages_df.selectExpr(
        "message_id",
        "time_s",
        "amount",
        "class_label",
        f"CAST(NULL AS {review_type}) AS review",
        "CAST(sent_at AS DATE) AS sent_on",
    )
    warehouse.create_if_absent(LABELLED_MESSAGES, incoming_df.schema, ["sent_on"])
    existing_df = where_in(warehouse.read(LABELLED_MESSAGES), "sent_on", incoming_df)
    warehouse.append(
        LABELLED_MESSAGES,
        incoming_df.distinct().join(existing_df, "message_id", "left_anti"),
    )


def merge_reviews(warehouse: Warehouse, reviews_df: DataFrame) -> None:
    """Merge a batch of reviews, rewriting only the date partitions with changed messages.

    Each message stores its latest review, so an older verdict that arrives late is ignored. This
    makes the merge idempotent and independent of batch order.
    """
    _publish_pending_partitions(warehouse)
    with temporary_results():
        latest_review = F.max(review_precedence_struct("remark")).alias("new")
        latest_reviews_df = materialize(
            filter_conclusive_reviews(reviews_df)
            .groupBy("message_id")
            .agg(latest_review)
        )
        existing_df = warehouse.read(LABELLED_MESSAGES)
        changes_df = existing_df.join(latest_reviews_df, "message_id").filter(
            "review IS NULL OR new > review"
        )
        merged_df = (
            where_in(existing_df, "sent_on", changes_df)
            .join(latest_reviews_df, "message_id", "left")
            .withColumn("review", F.greatest("review", "new"))
        )
        warehouse.replace(_PENDING_DAYS, merged_df.drop("new"))
    _publish_pending_partitions(warehouse)


def get_current_labels(warehouse: Warehouse) -> DataFrame:
    """Return each stored message with its current label and the review that set it."""
    label_sql = "coalesce(review.verdict, class_label)"
    return warehouse.read(LABELLED_MESSAGES).selectExpr(
        "message_id",
        "time_s",
        "amount",
        "class_label",
        f"{label_sql} AS is_fraud",
        "review.review_id",
        "review.remark",
        f"{label_sql} IS DISTINCT FROM class_label AS changed",
    )


def batch_reviews_by_time(
    reviews_df: DataFrame, num_batches: int
) -> Iterator[DataFrame]:
    """Split a backlog of reviews into batches covering equal time intervals."""
    min_time, max_time = reviews_df.agg(
        F.min("reviewed_at"), F.max("reviewed_at")
    ).first()
    if min_time is None:
        return
    remaining_df = reviews_df
    for batch_number in range(1, num_batches):
        cutoff = timestamp_literal(
            min_time + (max_time - min_time) * batch_number / num_batches
        )
        yield remaining_df.filter(F.col("reviewed_at") < cutoff)
        remaining_df = reviews_df.filter(F.col("reviewed_at") >= cutoff)
    yield remaining_df


def fraud_by_age(
    messages_df: DataFrame,
    reviews_df: DataFrame,
    ages_in_days: Sequence[int] = AGES_IN_DAYS,
) -> DataFrame:
    """Compute daily fraud metrics as of each given number of days after a message was sent."""
    messages_df = materialize(messages_df)
    delay = seconds_between(F.col("sent_at"), F.col("reviewed_at"))
    verdicts_by_age = [
        F.max(F.when(delay <= age * DAY, review_precedence_struct()))["verdict"]
        for age in ages_in_days
    ]
    verdicts_df = (
        lookup_join(
            filter_conclusive_reviews(reviews_df),
            messages_df.select("message_id", "sent_at"),
            ["message_id"],
        )
        .groupBy("message_id")
        .agg(F.array(*verdicts_by_age).alias("verdicts"))
    )
    return (
        messages_df.join(verdicts_df, "message_id", "left")
        .select("*", F.posexplode(F.lit(list(ages_in_days))).alias("index", "age_days"))
        .withColumn(
            "class_label", F.coalesce(F.get("verdicts", "index"), "class_label")
        )
        .groupBy(elapsed_day(), "age_days")
        .agg(F.count_if(is_labelled()).alias("labelled"), fraud_cases(), fraud_volume())
        .withColumn(
            "fraud_rate_pct", F.try_divide(F.col("fraud_cases") * 100, "labelled")
        )
    )


def _publish_pending_partitions(warehouse: Warehouse) -> None:
    """Publish the staged date partitions, unless they have already been applied.

    A failed overwrite can lose partitions that were also the merge's input. Merged partitions are
    therefore staged separately first, so the next merge can complete an interrupted overwrite.
    """
    journal = Journal(warehouse, "merge_reviews")
    pending_snapshot = warehouse.current_snapshot(_PENDING_DAYS)
    if pending_snapshot and journal.find("applied") != {"snapshot": pending_snapshot}:
        pending_df = warehouse.spark.read.parquet(pending_snapshot)
        warehouse.overwrite_partitions(LABELLED_MESSAGES, pending_df, ["sent_on"])
        journal.record("applied", {"snapshot": pending_snapshot})
