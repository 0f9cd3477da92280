"""Incremental maintenance of the live feed's risk-scored fact table.

The table is partitioned into 15-minute slots. A new message changes the velocity of later rows in
the same hour, so only the slots from each hour's earliest new message onward are rewritten.
Existing rows keep their relative order; components are read from the message log only to break
ties with a new message.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import HOUR, elapsed_hour, elapsed_periods
from cardsieve.functions.risk import DEFAULT_RULE, DEFAULT_TIERS
from cardsieve.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    lookup_join,
    union_all,
    where_in,
)
from cardsieve.operators.positions import with_row_number
from cardsieve.operators.velocity import SHORT_ORDER
from cardsieve.plans.incremental import BatchLog
from cardsieve.schema import COMPONENTS
from cardsieve.sources.journal import Journal
from cardsieve.sources.scratch import materialize
from cardsieve.sources.warehouse import Warehouse

LIVE_FACTS = "gold.live_fraud_mart"
SLOT_SECONDS = 900

_MESSAGE_LOG = "raw.message_log"
_REVISED_FACTS = "silver.live_fraud_mart_revised"
_HOUR_COLUMN = "transaction_hour"
_SLOTS_PER_HOUR = HOUR // SLOT_SECONDS
_FACTS_SCHEMA = (
    "message_id long, time_s double, amount double, class_label short, amount_bucket string,"
    " velocity_1h long, risk_score string, transaction_hour int, slot long"
)


def merge_messages(warehouse: Warehouse, messages: DataFrame, batch: int) -> None:
    """Insert a micro-batch of new messages and rescore the existing rows that it affects.

    The updated partitions are computed from the ones they overwrite, so they are staged first.
    Replaying the batch then only repeats the overwrite from the staging table.
    """
    warehouse.create_if_absent(LIVE_FACTS, _FACTS_SCHEMA, [_HOUR_COLUMN, "slot"])
    journal = Journal(warehouse, "live_facts")
    if journal.find("revised") != {"batch": batch}:
        message_log = BatchLog(warehouse, _MESSAGE_LOG)
        message_log.file(str(batch), messages)
        warehouse.replace(
            _REVISED_FACTS,
            rescore_affected_slots(warehouse.read(LIVE_FACTS), messages, message_log),
        )
        journal.record("revised", {"batch": batch})
    warehouse.overwrite_partitions(
        LIVE_FACTS, warehouse.read(_REVISED_FACTS), [_HOUR_COLUMN, "slot"]
    )


def rescore_affected_slots(
    facts: DataFrame, messages: DataFrame, message_log: BatchLog
) -> DataFrame:
    """Score all rows in the affected slots. The log must hold both new and existing messages."""
    new_rows = _with_hour_and_slot(messages)
    first_slots = materialize(
        new_rows.groupBy(_HOUR_COLUMN).agg(F.min("slot").alias("first"))
    )
    last_slot_sql = f"({_HOUR_COLUMN} + 1L) * {_SLOTS_PER_HOUR} - 1"
    affected_slots = first_slots.selectExpr(
        f"explode_outer(sequence(first, {last_slot_sql})) AS slot"
    )
    affected_rows = where_in(facts, "slot", affected_slots).selectExpr(
        *new_rows.columns, "velocity_1h AS old"
    )

    slot_counts = (
        where_in(facts, _HOUR_COLUMN, first_slots).groupBy(_HOUR_COLUMN, "slot").count()
    )
    preceding_slots = (
        slot_counts.join(first_slots, _HOUR_COLUMN)
        .filter("slot < first")
        .groupBy(_HOUR_COLUMN)
    )
    offsets = broadcast_if_small(preceding_slots.agg(F.sum("count").alias("ahead")))

    rows = materialize(
        with_tie_breaks(union_all([affected_rows, new_rows]), message_log)
    )
    order_by = [*SHORT_ORDER, "old", "components", "message_id"]
    return (
        join_null_safe(
            with_row_number(rows, _HOUR_COLUMN, order_by, "position"),
            offsets,
            [_HOUR_COLUMN],
            "left",
        )
        .selectExpr(*new_rows.columns, "zeroifnull(ahead) + position AS velocity_1h")
        .select(
            "*",
            DEFAULT_TIERS.of(),
            DEFAULT_RULE.level(F.col("velocity_1h"), F.col("amount")),
        )
    )


def with_tie_breaks(rows: DataFrame, message_log: BatchLog) -> DataFrame:
    """Replace the ``old`` velocity with ``components`` to break ties that involve a new row."""
    sort_key = F.struct(*SHORT_ORDER).alias("tie")
    ties = rows.groupBy(sort_key, "slot").agg(
        F.expr("count(*) > greatest(count(old), 1) AS tied")
    )
    ties = materialize(ties.filter("tied"))
    logged_messages = message_log.read(ties.select("slot"), SLOT_SECONDS)
    # Null components must sort last, so replace them with NaN, which sorts after every number.
    components = F.array(
        *(F.coalesce(name, F.lit(float("nan"))) for name in COMPONENTS)
    )
    tied_rows = lookup_join(
        logged_messages.select("*", sort_key), ties.select("tie"), ["tie"]
    )
    untied_rows = lookup_join(
        rows.select("*", sort_key), ties.select("tie", "tied"), ["tie"], "left"
    )
    untied_rows = untied_rows.filter("tied IS NULL").select(*rows.columns)
    return union_all(
        [untied_rows, _with_hour_and_slot(tied_rows, components.alias("components"))]
    )


def _with_hour_and_slot(messages: DataFrame, *extra_columns: Column) -> DataFrame:
    slot = elapsed_periods(SLOT_SECONDS).alias("slot")
    return messages.select(
        "message_id", *SHORT_ORDER, elapsed_hour(), slot, *extra_columns
    )
