"""Entry points for the data quality jobs, run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.measures import fraud_rate_pct
from cardsieve.operators.hourly import report_from_transactions
from cardsieve.quality import checks, declared, profiles, quarantine
from cardsieve.quality.checks import Check
from cardsieve.schema import FEATURES, VALUE_COLUMNS
from cardsieve.sources.scratch import materialize, stores_result
from cardsieve.sources.tables import read_messages, read_raw, read_table
from cardsieve.sources.warehouse import Warehouse


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each of the 31 raw value columns for nulls."""
    return _build_check_report(
        read_raw(spark, data_dir), *map(checks.not_null, VALUE_COLUMNS)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw table for labels other than 0 or 1."""
    return _build_check_report(
        read_raw(spark, data_dir), checks.accepted_values("class_label", (0, 1))
    )


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw table for negative amounts and times."""
    suite = (checks.in_range(column, minimum=0) for column in ("amount", "time_s"))
    return _build_check_report(read_raw(spark, data_dir), *suite)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicate hours in the hourly report and duplicate message IDs in the feed."""
    hour_check_df = _build_check_report(
        report_from_transactions(read_raw(spark, data_dir)),
        checks.unique("transaction_hour"),
    )
    feed_df = read_table(spark, data_dir, "transaction_feed")
    return hour_check_df.union(
        _build_check_report(feed_df, checks.unique("message_id"))
    )


def check_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fraud rate is below the threshold, and return a one-row check report."""
    return _build_check_report(
        read_raw(spark, data_dir), checks.fraud_rate_below("class_label")
    )


def overall_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load's fraud rate and check it against the threshold to detect a wrong file."""
    summary_df = read_raw(spark, data_dir).agg(
        F.count("*").alias("transactions"),
        F.count("class_label").alias("labelled"),
        fraud_rate_pct(),
    )
    breaches_threshold = F.col("fraud_rate_pct") >= checks.FRAUD_RATE_CEILING_PCT
    return summary_df.withColumn("passed", ~breaches_threshold.eqNullSafe(True))


def configured_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user-defined checks on the raw table and return their results."""
    return declared.run_rules(
        read_raw(spark, data_dir), read_table(spark, data_dir, "check_rules")
    )


def check_failure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the values that violate each user-defined check, for debugging."""
    rules_df = read_table(spark, data_dir, "check_rules")
    violations_df = declared.count_invalid_values(read_raw(spark, data_dir), rules_df)
    return Warehouse.scratch(spark).replace(declared.FAILURE_VALUES, violations_df)


@stores_result
def learned_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer range checks from the raw load and count the feed messages that violate each one."""
    rules_df = materialize(declared.suggest_ranges(read_raw(spark, data_dir)))
    results_df = declared.run_rules(read_messages(spark, data_dir, *FEATURES), rules_df)
    return rules_df.join(results_df, "check_id")


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw table into clean and quarantine tables, and return the quarantined rows."""
    warehouse = Warehouse.scratch(spark)
    quarantine.quarantine_rows(warehouse, read_raw(spark, data_dir))
    return warehouse.read(quarantine.QUARANTINED_ROWS)


def hourly_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each hour to locate invalid data within a load."""
    return profiles.build_hourly_scorecard(read_raw(spark, data_dir))


@stores_result
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every input column to help set check thresholds."""
    return profiles.profile_columns(read_raw(spark, data_dir))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates and overcounted amounts in the raw table, which has no primary key."""
    return profiles.find_duplicates(read_raw(spark, data_dir))


@stores_result
def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's daily distribution drift relative to the first day."""
    return profiles.population_stability(read_raw(spark, data_dir))


def _build_check_report(table: DataFrame, *suite: Check) -> DataFrame:
    return checks.evaluate(table, suite).drop("check_index")
