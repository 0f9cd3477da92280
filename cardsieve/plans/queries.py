"""Entry points for the warehouse jobs, run against a directory of input tables.

Jobs that write tables use their own temporary warehouse and return the stored result.
"""

from collections.abc import Iterator
from contextlib import suppress
from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.clock import elapsed_hour, timestamp_literal
from cardsieve.functions.faults import null_count
from cardsieve.functions.measures import decimals_as_doubles, total
from cardsieve.functions.risk import DEFAULT_TIERS
from cardsieve.operators.hourly import report_from_transactions
from cardsieve.operators.velocity import SHORT_ORDER, with_risk, with_velocity
from cardsieve.plans import extract_history, incremental, labels, migration, models
from cardsieve.relations import FACTS, FEATURE_TABLE, RAW, REPORT, STAGING
from cardsieve.schema import RAW_SCHEMA, VALUE_COLUMNS
from cardsieve.sources.scratch import scratch_path, stores_result, temporary_results
from cardsieve.sources.tables import (
    create_local_dataframe,
    read_messages,
    read_raw,
    read_table,
    table_path,
)
from cardsieve.sources.warehouse import Warehouse


def ingest_stamp(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Set ``ingested_at`` on all raw rows, defaulting to the latest extract's run time."""
    (latest_run_at,) = (
        read_table(spark, data_dir, "landing_files").agg(F.max("run_at")).first()
    )
    return read_raw(spark, data_dir).withColumn(
        "ingested_at", timestamp_literal(loaded_at or latest_run_at)
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table from the catalog by name."""
    return _warehouse_over_raw(spark, data_dir).read(RAW)


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view over the raw table and return its rows."""
    warehouse = _warehouse_over_raw(spark, data_dir)
    models.publish_staging(warehouse)
    return warehouse.read(STAGING)


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view over an empty raw table, then read a later load through it."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create_if_absent(RAW, RAW_SCHEMA)
    models.publish_staging(warehouse)
    warehouse.attach(RAW, table_path(data_dir, "raw_transactions"), RAW_SCHEMA)
    return warehouse.read(STAGING)


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged rows to a silver table that, unlike the view, later loads do not affect."""
    staged_df = models.stage_raw_rows(read_raw(spark, data_dir))
    return Warehouse.scratch(spark).replace("silver.staged_transactions", staged_df)


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's time and elapsed hour."""
    return read_raw(spark, data_dir).select("time_s", elapsed_hour())


def amount_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's amount and spend tier."""
    return read_raw(spark, data_dir).select("amount", DEFAULT_TIERS.of())


def velocity_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its velocity (row number within its hour)."""
    return with_velocity(read_raw(spark, data_dir))


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its velocity and risk level."""
    return with_risk(read_raw(spark, data_dir))


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver feature table: every transaction with its hour, tier and velocity."""
    warehouse = _warehouse_over_raw(spark, data_dir)
    models.publish_staging(warehouse)
    models.build_features(warehouse)
    return warehouse.read(FEATURE_TABLE)


def fraud_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold fact table: every transaction with its main PCA features and risk level."""
    return _warehouse_with_facts(spark, data_dir).read(FACTS)


def risk_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and fraud cases per risk level with a SQL query on the fact table."""
    fact_table_name = _warehouse_with_facts(spark, data_dir).name(FACTS)
    return spark.sql(
        "SELECT risk_score, count(*) AS transactions, sum(is_fraud) AS fraud_cases "
        f"FROM {fact_table_name} GROUP BY ALL ORDER BY risk_score"
    )


def reporting_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold hourly report: transaction counts, fraud rate, amounts and risk counts."""
    report_df = report_from_transactions(read_raw(spark, data_dir))
    return decimals_as_doubles(Warehouse.scratch(spark).replace(REPORT, report_df))


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four models from the raw table, and reconcile their totals."""
    warehouse = _warehouse_over_raw(spark, data_dir)
    models.build_all(warehouse)
    return models.reconcile_models(warehouse)


def warehouse_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, migrate it via an export, and reconcile source and target by day."""
    source = _built_warehouse(spark, data_dir)
    return migration.migrate(
        source, scratch_path(spark, "export"), Warehouse.scratch(spark)
    )


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold tables from the raw load, merge the feed by day, and return the report."""
    warehouse = _warehouse_over_raw(spark, data_dir)
    models.build_all(warehouse, facts_by_hour=True)
    incremental.merge_feed(warehouse, read_table(spark, data_dir, "transaction_feed"))
    return decimals_as_doubles(warehouse.read(REPORT))


@stores_result
def late_row_risk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes to published velocities and risk levels caused by late-arriving feed rows."""
    late_df = read_messages(spark, data_dir, *SHORT_ORDER)
    return incremental.count_risk_changes(read_raw(spark, data_dir), late_df)


def label_review_merge(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Store the feed messages, merge label reviews in batches, and return the current labels."""
    warehouse = Warehouse.scratch(spark)
    labels.store_messages(warehouse, read_table(spark, data_dir, "transaction_feed"))
    for batch_df in labels.batch_reviews_by_time(
        read_table(spark, data_dir, "label_reviews"), num_batches
    ):
        labels.merge_reviews(warehouse, batch_df)
    return labels.get_current_labels(warehouse)


@stores_result
def fraud_rate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fraud metrics by message age, using the label reviews available at each age."""
    messages_df = read_messages(spark, data_dir, "sent_at", *SHORT_ORDER)
    return labels.fraud_by_age(
        messages_df, read_table(spark, data_dir, "label_reviews")
    )


def _warehouse_over_raw(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.attach(RAW, table_path(data_dir, "raw_transactions"), RAW_SCHEMA)
    return warehouse


def _built_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(RAW, read_raw(spark, data_dir))
    models.build_all(warehouse)
    return warehouse


def _warehouse_with_facts(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    with temporary_results():
        features_df = models.add_features(
            models.stage_raw_rows(read_raw(spark, data_dir))
        )
        warehouse.replace(FACTS, models.to_facts(features_df))
    return warehouse
