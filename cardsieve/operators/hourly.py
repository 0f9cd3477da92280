"""Hourly report metrics, computed from scored facts or from small mergeable summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import elapsed_hour
from cardsieve.functions.measures import is_fraud, money, rounded_mean, rounded_percent
from cardsieve.functions.risk import DEFAULT_RULE, RiskRule
from cardsieve.operators.joins import union_all
from cardsieve.operators.velocity import first_rows_per_hour


def hourly_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate the hourly counts, fraud rate and amounts, none of which depend on velocity."""
    totals_df = transactions.groupBy(elapsed_hour()).agg(
        *_hourly_aggregates("amount", "class_label")
    )
    return totals_df.select(*_total_columns())


def report_from_facts(facts: DataFrame) -> DataFrame:
    """Build the hourly report from fact table rows."""
    risk_level = F.col("risk_score")
    totals_df = facts.groupBy("transaction_hour").agg(
        *_hourly_aggregates("transaction_amount", "is_fraud"),
        F.count_if(risk_level == "HIGH").alias("high"),
        F.count_if(risk_level == "LOW").alias("low"),
    )
    return _build_report(totals_df, F.col("high"), F.col("low"))


def report_from_transactions(
    transactions: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Build the hourly report from raw rows, shuffling only sums and each hour's first rows."""
    return report_from_summaries(summarise_hours(transactions, rule), rule)


def summarise_hours(
    transactions: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Return one fixed-size row per hour: totals plus the first rows, where velocity matters."""
    totals_df = transactions.groupBy(elapsed_hour()).agg(
        *_hourly_aggregates("amount", "class_label"),
        F.count_if(F.col("amount") > rule.high_amount).alias("high_amounts"),
    )
    # The null flags make these structs sort nulls last, matching the ordering used for velocity.
    struct_sql = (
        "struct(time_s IS NULL AS no_time, time_s, amount IS NULL AS no_amount, amount)"
    )
    opening_df = first_rows_per_hour(transactions, rule.opening_size).selectExpr(
        "transaction_hour", f"array({struct_sql}) AS opening"
    )
    return merge_summaries(union_all([totals_df, opening_df]), rule)


def merge_summaries(summaries: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    """Merge partial summaries into a single summary per hour."""
    sum_cols = [
        name
        for name in summaries.columns
        if name not in ("transaction_hour", "opening")
    ]
    candidates = F.sort_array(F.flatten(F.collect_list("opening")))
    return summaries.groupBy("transaction_hour").agg(
        *(
            F.sum(name).cast(summaries.schema[name].dataType).alias(name)
            for name in sum_cols
        ),
        F.slice(candidates, 1, rule.opening_size).alias("opening"),
    )


def report_from_summaries(
    summaries: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Build one report row per hourly summary.

    A transaction after the ``opening`` rows is never LOW, and is HIGH iff its amount is high.
    """
    risk_levels = F.transform(
        "opening", lambda row, index: rule.level(index + 1, row["amount"])
    )

    def count_opening_rows(level: str) -> Column:
        return F.size(F.filter(risk_levels, lambda x: x == level)).cast("long")

    opening_high_amounts = F.size(
        F.filter("opening", lambda row: row["amount"] > rule.high_amount)
    )
    high_count = (
        F.col("high_amounts") - opening_high_amounts + count_opening_rows("HIGH")
    )
    return _build_report(summaries, high_count, count_opening_rows("LOW"))


def _hourly_aggregates(amount_col: str, label_col: str) -> list[Column]:
    return [
        F.count("*").alias("transactions"),
        F.count(label_col).alias("labels"),
        F.sum(label_col).alias("label_sum"),
        F.count(amount_col).alias("amounts"),
        F.sum(money(amount_col)).alias("volume"),
        F.sum(F.when(is_fraud(label_col), money(amount_col)).otherwise(0)).alias(
            "fraud_volume"
        ),
    ]


def _total_columns() -> list[Column]:
    return [
        F.col("transaction_hour"),
        F.col("transactions").alias("total_transactions"),
        F.col("label_sum").alias("total_fraud_transactions"),
        rounded_percent(F.col("label_sum"), F.col("labels")).alias("fraud_rate_pct"),
        rounded_mean(F.col("volume"), F.col("amounts")).alias("avg_transaction_amount"),
        F.round("volume", 2).alias("total_transaction_volume"),
        F.round("fraud_volume", 2).alias("total_fraud_volume"),
    ]


def _build_report(
    totals_df: DataFrame, high_count: Column, low_count: Column
) -> DataFrame:
    return totals_df.select(
        *_total_columns(),
        high_count.alias("high_risk_count"),
        (F.col("transactions") - high_count - low_count).alias("medium_risk_count"),
        low_count.alias("low_risk_count"),
    )
