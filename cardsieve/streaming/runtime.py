"""Shared utilities for streaming jobs: deduplication, checkpointing and idempotent writes.

Spark replays an incomplete micro-batch with the same batch ID. Every job therefore writes by batch
ID or upserts final values, which makes replays idempotent. Job state is stored in warehouse
tables, so executors hold no state that grows with the feed.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.operators.joins import join_null_safe, where_in
from cardsieve.sources.scratch import cached, materialize, temporary_results
from cardsieve.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, int], None]


def start(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    write_batch: BatchWriter,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming job, or resume it from its checkpoint in the warehouse directory.

    ``write_batch`` receives each cached micro-batch and its batch ID. ``every`` is the trigger
    interval, such as ``"1 minute"``; by default the job processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _rebind_to_session(batch_df, warehouse.spark)
        ) as cached_df, temporary_results():
            write_batch(cached_df, batch_id)

    return (
        stream_df.writeStream.queryName(f"{warehouse.prefix}{name}")
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
        .start()
    )


def start_message_stream(
    name: str,
    feed_df: DataFrame,
    columns: Sequence[str],
    warehouse: Warehouse,
    write_batch: BatchWriter,
    every: str | None = None,
) -> StreamingQuery:
    """Start a job like :func:`start`, deduplicating messages across batches.

    ``write_batch`` receives ``message_id``, ``sent_at`` and the given ``columns``.
    """

    def write_deduplicated(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            deduplicate_across_batches(warehouse, name, batch_df, batch_id), batch_id
        )

    return start(
        name,
        feed_df.select("message_id", "sent_at", *columns),
        warehouse,
        write_deduplicated,
        every,
    )


def deduplicate_across_batches(
    warehouse: Warehouse,
    job_name: str,
    batch_df: DataFrame,
    batch_id: int,
    key_col: str = "message_id",
    time_col: str = "sent_at",
) -> DataFrame:
    """Return one row per key that the job has not seen in any earlier batch. Keys never expire.

    A redelivery is identical to its original, including ``time_col``. Seen keys are therefore
    partitioned by that date, and each batch reads only the partitions for its own dates.
    Duplicates within a batch are combined map-side before the shuffle.
    """
    seen_table = f"raw.{job_name}_{key_col}s"
    day = F.col(time_col).cast("date").alias("day")
    new_df = batch_df.distinct()
    if warehouse.exists(seen_table):
        seen_df = warehouse.read(seen_table).filter(F.col("batch") < batch_id)
        seen_df = where_in(seen_df, "day", batch_df.select(day))
        new_df = new_df.join(
            seen_df.join(batch_df, key_col, "left_semi"), key_col, "left_anti"
        )
    new_df = materialize(new_df)
    append_batch_idempotent(
        warehouse, seen_table, new_df.select(key_col, day), batch_id, by=["day"]
    )
    return new_df


def append_batch_idempotent(
    warehouse: Warehouse,
    relation: str,
    df: DataFrame,
    batch_id: int,
    by: Sequence[str] = (),
) -> None:
    """Append a micro-batch to a table. Replaying the batch overwrites its partitions."""
    batch_df = df.withColumn("batch", F.lit(batch_id).cast("long"))
    warehouse.overwrite_partitions(relation, batch_df, [*by, "batch"])


def merge_summaries_idempotent(
    warehouse: Warehouse,
    relation: str,
    updates_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge a micro-batch's summaries into the running summaries and return the changed rows.

    Summaries are keyed by their first column, and ``merge_fn`` aggregates them to one row per key.
    Each row records its ``last_batch``, which is used to detect replays and avoid double counting.
    """
    key_col = updates_df.columns[0]
    last_batch = F.lit(batch_id).cast("long").alias("last_batch")
    is_current_batch = F.col("last_batch") == batch_id
    warehouse.create_if_absent(relation, updates_df.select("*", last_batch).schema)
    target_df = warehouse.read(relation)
    if target_df.filter(is_current_batch).isEmpty():
        updates_df = materialize(updates_df)
        existing_df = join_null_safe(
            target_df, updates_df, [key_col], "left_semi"
        ).drop("last_batch")
        merged_df = merge_fn(existing_df.unionByName(updates_df))
        target_df = warehouse.upsert(
            relation, merged_df.select("*", last_batch), key_col
        )
    return target_df.filter(is_current_batch)


def add_up(
    summaries_df: DataFrame, **agg_overrides: Callable[[str], Column]
) -> DataFrame:
    """Group by the first column and sum the rest, unless a column has an aggregate override."""
    key_col, *measures = summaries_df.columns
    return summaries_df.groupBy(key_col).agg(
        *(agg_overrides.get(c, F.sum)(c).alias(c) for c in measures)
    )


def _rebind_to_session(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a batch to ``spark``, since the stream's cloned session has different settings."""
    view = f"batch_{uuid.uuid4().hex}"
    batch_df.createGlobalTempView(view)
    rebound_df = spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    spark.catalog.dropGlobalTempView(view)
    return rebound_df
