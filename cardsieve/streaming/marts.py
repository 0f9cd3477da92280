"""Streaming jobs that update the gold tables from the live feed and restate them for late data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsieve.learning import scorecard
from cardsieve.operators.hourly import (
    merge_summaries,
    report_from_summaries,
    summarise_hours,
)
from cardsieve.operators.velocity import SHORT_ORDER
from cardsieve.schema import KEY_FEATURES, VALUE_COLUMNS
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming.facts import merge_messages
from cardsieve.streaming.runtime import (
    append_batch_idempotent,
    merge_summaries_idempotent,
    start_message_stream,
)

LIVE_REPORT = "gold.live_reporting_mart"
LIVE_SCORES = "gold.live_model_scores"

_HOUR_SUMMARIES = "silver.live_hour_summaries"


def maintain_facts(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain one risk-scored row per message. Each batch rewrites only affected partitions."""
    write_batch = partial(merge_messages, warehouse)
    return start_message_stream(
        "maintain_facts", feed, VALUE_COLUMNS, warehouse, write_batch, every
    )


def maintain_report(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the hourly report from fixed-size summaries, without rereading earlier messages."""

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        batch_summaries = summarise_hours(messages)
        updated_summaries = merge_summaries_idempotent(
            warehouse, _HOUR_SUMMARIES, batch_summaries, batch_id, merge_summaries
        )
        warehouse.upsert(
            LIVE_REPORT, report_from_summaries(updated_summaries), "transaction_hour"
        )

    return start_message_stream(
        "maintain_report", feed, SHORT_ORDER, warehouse, write_batch, every
    )


def score_with_model(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each message's score and explanation, using the scorecard loaded at job start."""
    model = scorecard.load(warehouse, scorecard.SCORECARD)

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        append_batch_idempotent(
            warehouse, LIVE_SCORES, scorecard.explain_scores(messages, model), batch_id
        )

    return start_message_stream(
        "score_with_model", feed, KEY_FEATURES, warehouse, write_batch, every
    )
