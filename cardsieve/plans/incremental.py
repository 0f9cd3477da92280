"""Incremental updates to the gold tables between full refreshes.

A late-arriving transaction shifts the row number of every later one in its hour, so whole hours
are recomputed. Each batch is first written to a log. The affected hours are then rescored from the
log and the feature table, which holds the load that the gold tables were built from. No step reads
its own output, so an interrupted batch can be recovered by rerunning it.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import DAY, HOUR, elapsed_day, elapsed_hour
from cardsieve.functions.risk import DEFAULT_RULE, RiskRule
from cardsieve.operators.hourly import report_from_facts
from cardsieve.operators.joins import collect_if_small, union_all, where_in
from cardsieve.operators.periods import filter_by_periods
from cardsieve.operators.positions import with_row_number
from cardsieve.operators.velocity import SHORT_ORDER
from cardsieve.plans import models
from cardsieve.relations import FACTS, FEATURE_TABLE, REPORT
from cardsieve.schema import RAW_SCHEMA, STAGED_NAMES
from cardsieve.sources.scratch import materialize, temporary_results
from cardsieve.sources.tables import create_local_dataframe
from cardsieve.sources.warehouse import Warehouse

MERGED_TRANSACTIONS = "raw.merged_transactions"

_HOUR = "transaction_hour"


@dataclass(frozen=True)
class BatchLog:
    """Transactions partitioned by day and batch, and sorted by time for efficient range reads.

    Reads are scoped to the batches of the log's own ``generation``.
    """

    warehouse: Warehouse
    relation: str
    generation: int = 0

    def file(self, batch_id: str, df: DataFrame) -> DataFrame:
        """Write a batch, overwriting any earlier attempt, and return its stored rows."""
        batch_metadata = {
            "generation": F.lit(self.generation),
            "batch": F.lit(batch_id),
        }
        batch_df = df.select("*", elapsed_day()).withColumns(batch_metadata)
        partition_columns = ["generation", "elapsed_day", "batch"]
        sorted_df = batch_df.sortWithinPartitions(*partition_columns, "time_s")
        self.warehouse.overwrite_partitions(self.relation, sorted_df, partition_columns)
        return (
            self._filed()
            .filter(F.col("batch") == batch_id)
            .drop("elapsed_day", "batch")
        )

    def read(self, periods_df: DataFrame, period_seconds: int = HOUR) -> DataFrame:
        """Read rows from all batches for the elapsed periods in single-column ``periods_df``."""
        days_df = periods_df.toDF("period").selectExpr(
            f"floor(period / {DAY // period_seconds}) elapsed_day"
        )
        pruned_df = where_in(self._filed(), "elapsed_day", days_df)
        return filter_by_periods(pruned_df, periods_df, period_seconds).drop(
            "elapsed_day", "batch"
        )

    def _filed(self) -> DataFrame:
        generation_df = self.warehouse.read(self.relation).filter(
            F.col("generation") == self.generation
        )
        return generation_df.drop("generation")


def merge_batch(
    warehouse: Warehouse, batch_id: str, transactions_df: DataFrame
) -> None:
    """Merge a batch of raw rows into the existing fact table and hourly report.

    The first merge partitions the fact table by hour if the build did not, so each merge rewrites
    only the affected hours. The next full build starts from its own load, with a new log.
    """
    batch_log = BatchLog(
        warehouse, MERGED_TRANSACTIONS, generation=warehouse.split(FACTS, _HOUR)
    )
    batch_df = batch_log.file(batch_id, transactions_df.to(RAW_SCHEMA))
    with temporary_results():
        hours_df = _distinct_hours(batch_df)
        base_df = filter_by_periods(warehouse.read(FEATURE_TABLE), hours_df, 1, _HOUR)
        staged_df = base_df.select(*STAGED_NAMES.values()).unionByName(
            models.stage_raw_rows(batch_log.read(hours_df))
        )
        warehouse.overwrite_parts(
            FACTS, models.to_facts(models.add_features(staged_df)), _HOUR
        )
        rescored_df = where_in(warehouse.read_parts(FACTS, _HOUR), _HOUR, hours_df)
        # Materialize because the upsert reads its input twice: once for keys and once for rows.
        warehouse.upsert(REPORT, materialize(report_from_facts(rescored_df)), _HOUR)


def merge_feed(
    warehouse: Warehouse, feed_df: DataFrame, start_date: date = date.min
) -> None:
    """Deduplicate and merge feed messages, in one batch per send date from ``start_date`` on."""
    sent_on = F.col("sent_at").cast("date").alias("sent_on")
    days_df = feed_df.select(sent_on).distinct().orderBy("sent_on")
    for day in (day for (day,) in days_df.toLocalIterator() if day >= start_date):
        messages_df = (
            feed_df.filter(sent_on == day)
            .distinct()
            .withColumnRenamed("sent_at", "ingested_at")
        )
        merge_batch(warehouse, day.isoformat(), messages_df)


def count_risk_changes(
    published_df: DataFrame, late_df: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Count published rows whose velocity late arrivals shift, by hour and old and new risk level.

    When all sort columns tie, published rows keep their order and sort before late rows.
    """
    late_df = late_df.select(*SHORT_ORDER, elapsed_hour())
    affected_df = filter_by_periods(published_df, late_df.select(_HOUR), HOUR)
    before_df = with_row_number(
        affected_df.select(*SHORT_ORDER, elapsed_hour()), _HOUR, SHORT_ORDER, "old"
    )
    after_df = with_row_number(
        union_all([before_df, late_df]), _HOUR, [*SHORT_ORDER, "old"], "new"
    )
    old_velocity = F.col("old")
    new_velocity = F.col("new")
    amount = F.col("amount")
    return (
        after_df.filter(new_velocity > old_velocity)
        .groupBy(
            _HOUR,
            rule.level(old_velocity, amount).alias("old_risk"),
            rule.level(new_velocity, amount).alias("new_risk"),
        )
        .agg(
            F.count("*").alias("transactions"),
            F.max(new_velocity - old_velocity).alias("max_shift"),
        )
    )


def _distinct_hours(transactions_df: DataFrame) -> DataFrame:
    """Return the distinct hours, collected if few so filtering by them needs no scan or shuffle."""
    hours_df = transactions_df.select(elapsed_hour()).distinct()
    if (collected_hours := collect_if_small(hours_df)) is None:
        return materialize(hours_df)
    return create_local_dataframe(
        hours_df.sparkSession, zip(collected_hours), f"{_HOUR} int"
    ).coalesce(1)
