"""Streaming ingestion of the live feed and landing CSV lines into the raw layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.faults import is_invalid
from cardsieve.functions.measures import is_fraud, total
from cardsieve.quality.quarantine import (
    get_invalid_rows,
    validate_lines,
    get_rejected_lines,
    get_valid_lines,
)
from cardsieve.schema import VALUE_COLUMNS
from cardsieve.sources.landing import Landing
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming.runtime import (
    add_up,
    append_batch_idempotent,
    merge_summaries_idempotent,
    start,
    start_message_stream,
)

FEED_MESSAGES = "raw.feed_messages"
FEED_QUARANTINE = "raw.feed_quarantine"
LANDED_ROWS = "raw.landed_rows"
LANDED_QUARANTINE = "raw.landed_quarantine"
LANDED_TOTALS = "raw.landed_totals"


def ingest_feed(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append valid messages to the raw layer and quarantine invalid ones, exactly once."""

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        timestamped = messages.withColumn("ingested_at", F.col("sent_at"))
        append_batch_idempotent(
            warehouse, FEED_MESSAGES, timestamped.filter(~is_invalid()), batch_id
        )
        append_batch_idempotent(
            warehouse, FEED_QUARANTINE, get_invalid_rows(timestamped), batch_id
        )

    return start_message_stream(
        "ingest_feed", feed, VALUE_COLUMNS, warehouse, write_batch, every
    )


def ingest_lines(
    landing: Landing, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Parse a stream of CSV lines using each file's header, and maintain per-file load totals.

    The file list is read when the job starts, so every file must be listed by then.
    """
    is_valid = F.col("reason").isNull()
    aggregates = {
        "loaded_rows": F.count_if(is_valid),
        "rejected_rows": F.count_if(~is_valid),
        "fraud_cases": F.count_if(is_valid & is_fraud()),
        "volume": total(F.when(is_valid, F.col("amount"))),
    }

    def write_batch(validated_lines: DataFrame, batch_id: int) -> None:
        append_batch_idempotent(
            warehouse, LANDED_ROWS, get_valid_lines(validated_lines), batch_id
        )
        append_batch_idempotent(
            warehouse, LANDED_QUARANTINE, get_rejected_lines(validated_lines), batch_id
        )
        batch_summaries = validated_lines.groupBy("file_id").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        merge_summaries_idempotent(
            warehouse, LANDED_TOTALS, batch_summaries, batch_id, add_up
        )

    return start("ingest_lines", validate_lines(landing), warehouse, write_batch, every)
