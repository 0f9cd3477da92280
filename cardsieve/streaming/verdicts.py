"""Join the live feed with the stream of investigators' verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.clock import DAY, seconds_between
from cardsieve.operators.joins import lookup_join, union_all, where_in
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming.runtime import (
    append_batch_idempotent,
    deduplicate_across_batches,
    start,
)

REVIEW_MATCHES = "gold.review_matches"

_JOB = "match_reviews"
_SEEN_MESSAGES = "silver.matchable_messages"
_SEEN_REVIEWS = "silver.matchable_reviews"


def match_reviews(
    feed: DataFrame, reviews: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each review made within a day after its message, regardless of arrival order.

    A stream-stream join would send all reviews of a disputed message to one task and, without a
    watermark, keep both streams in state indefinitely. Instead, both sides are stored partitioned
    by date, and each batch reads only the partitions it can match, using a skew-aware join that
    splits hot keys.
    """
    keyed_reviews_df = reviews.filter("message_id IS NOT NULL")
    events_df = union_all(
        [
            feed.select("message_id", "sent_at", "amount", "class_label"),
            keyed_reviews_df.select(
                "review_id", "message_id", "reviewed_at", "verdict"
            ),
        ]
    )

    def read_candidate_partitions(
        relation: str, df: DataFrame, offset_days: int
    ) -> DataFrame:
        dates_df = df.selectExpr(
            f"explode(array(dated, date_add(dated, {offset_days}))) AS dated"
        )
        return where_in(warehouse.read(relation), "dated", dates_df)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages_df = batch_df.filter("review_id IS NULL").selectExpr(
            "message_id", "sent_at", "amount", "class_label", "date(sent_at) AS dated"
        )
        reviews_df = batch_df.filter("review_id IS NOT NULL").selectExpr(
            "review_id",
            "message_id",
            "reviewed_at",
            "verdict",
            "date(reviewed_at) AS dated",
        )
        new_messages_df = deduplicate_across_batches(
            warehouse, _JOB, messages_df, batch_id
        )
        new_reviews_df = deduplicate_across_batches(
            warehouse, _JOB, reviews_df, batch_id, "review_id", "reviewed_at"
        )
        append_batch_idempotent(
            warehouse, _SEEN_MESSAGES, new_messages_df, batch_id, by=["dated"]
        )
        append_batch_idempotent(
            warehouse, _SEEN_REVIEWS, new_reviews_df, batch_id, by=["dated"]
        )
        prior_reviews_df = read_candidate_partitions(
            _SEEN_REVIEWS, new_messages_df, 1
        ).filter(F.col("batch") < batch_id)
        match_dfs = [
            _matches(
                new_reviews_df,
                read_candidate_partitions(_SEEN_MESSAGES, new_reviews_df, -1),
            ),
            _matches(prior_reviews_df, new_messages_df),
        ]
        append_batch_idempotent(
            warehouse, REVIEW_MATCHES, union_all(match_dfs), batch_id
        )

    return start(_JOB, events_df, warehouse, write_batch, every)


def _matches(reviews_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    delay = seconds_between(F.col("sent_at"), F.col("reviewed_at"))
    overturned_expr = "(verdict IN (0, 1) AND int(class_label) = 1 - verdict) IS TRUE"
    return (
        lookup_join(reviews_df, messages_df, ["message_id"])
        .filter(delay.between(0, DAY))
        .select(
            "review_id",
            "message_id",
            delay.cast("double").alias("delay_seconds"),
            "amount",
            "class_label",
            "verdict",
            F.expr(overturned_expr).alias("overturned"),
        )
    )
