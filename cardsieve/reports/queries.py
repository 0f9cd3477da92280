"""Report entry points that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.clock import elapsed_hour
from cardsieve.functions.measures import decimals_as_doubles
from cardsieve.functions.risk import DEFAULT_TIERS
from cardsieve.operators.hourly import hourly_totals, report_from_transactions
from cardsieve.reports import risk, sketches, traffic
from cardsieve.sources.scratch import stores_result
from cardsieve.sources.tables import read_raw, read_table
from cardsieve.sources.warehouse import Warehouse


def hourly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per elapsed hour."""
    return _hourly_measure(spark, data_dir, "total_transactions")


def hourly_fraud_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the fraud labels per elapsed hour."""
    return _hourly_measure(spark, data_dir, "total_fraud_transactions")


def hourly_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate (mean label) per elapsed hour, as a percentage."""
    return _hourly_measure(spark, data_dir, "fraud_rate_pct")


def hourly_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average transaction amount per elapsed hour."""
    return _hourly_measure(spark, data_dir, "avg_transaction_amount")


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total transaction amount per elapsed hour."""
    return _hourly_measure(spark, data_dir, "total_transaction_volume")


def hourly_fraud_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total fraud amount per elapsed hour, or 0 for hours without fraud."""
    return _hourly_measure(spark, data_dir, "total_fraud_volume")


def hourly_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions at each risk level per elapsed hour."""
    report = report_from_transactions(read_raw(spark, data_dir))
    return report.select("transaction_hour", report.colRegex("`.*_risk_count`"))


def hourly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's transaction count, fraud count and fraud rate, sorted by hour."""
    series = traffic.fraud_rate_by(read_raw(spark, data_dir), elapsed_hour())
    return series.orderBy(F.asc_nulls_last("transaction_hour"))


def fraud_rate_by_hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate per elapsed hour and spend tier."""
    return traffic.fraud_rate_by(
        read_raw(spark, data_dir), elapsed_hour(), DEFAULT_TIERS.of()
    )


def first_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full hourly report for the ten earliest hours."""
    return decimals_as_doubles(traffic.earliest_hours(read_raw(spark, data_dir)))


@stores_result
def hourly_dense_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly rolling and cumulative fraud metrics, gap-filled to make outages visible."""
    return traffic.gap_filled_trend(read_raw(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud metrics by hour of day to show when fraud is most likely."""
    return traffic.profile_by_hour_of_day(read_raw(spark, data_dir))


@stores_result
def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly amount percentiles to complement the hourly report's mean."""
    return traffic.hourly_percentiles(read_raw(spark, data_dir))


@stores_result
def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes with traffic far above the prior hour's mean, e.g. attacks or batch postings."""
    return traffic.find_spikes(read_raw(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per risk level to estimate the investigation workload."""
    return risk.count_by_risk_level(read_raw(spark, data_dir))


def spend_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise transaction counts, fraud counts and amounts per spend tier."""
    return risk.tier_summary(read_raw(spark, data_dir))


def reporting_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by day, spend tier and risk level, including all subtotals."""
    return risk.rollup(read_raw(spark, data_dir))


def risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each transaction's risk reason code and return hourly totals per reason."""
    return risk.record_reasons(Warehouse.scratch(spark), read_raw(spark, data_dir))


@stores_result
def risk_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each candidate risk rule against the labelled transactions."""
    return risk.backtest(
        read_raw(spark, data_dir), read_table(spark, data_dir, "risk_rules")
    )


@stores_result
def amount_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the HIGH risk level at each candidate amount threshold."""
    return risk.threshold_curve(read_raw(spark, data_dir))


@stores_result
def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a seeded random sample of 100 transactions per risk level for compliance audits."""
    return risk.sample_by_risk_level(read_raw(spark, data_dir), seed=seed)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of the amount and each PCA component."""
    return sketches.daily_quantiles(read_raw(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly HyperLogLog sketches and merge them to estimate distinct counts per period."""
    hourly_sketches = sketches.build_hourly_sketches(read_raw(spark, data_dir))
    stored_sketches = Warehouse.scratch(spark).replace(
        sketches.HOURLY_SKETCHES, hourly_sketches
    )
    return sketches.estimate_distinct_by_period(stored_sketches)


def frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent fraudulent and legitimate amounts, such as card-testing charges."""
    return sketches.find_frequent_amounts(read_raw(spark, data_dir))


def _hourly_measure(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    totals = hourly_totals(read_raw(spark, data_dir))
    return decimals_as_doubles(totals.select("transaction_hour", measure))
