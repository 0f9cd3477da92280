"""Data profiling for a load: column statistics, invalid rows, duplicates and feature drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import DAY, elapsed_day, elapsed_hour
from cardsieve.functions.faults import has_invalid_label, has_negative, has_null
from cardsieve.functions.measures import rounded_percent, total
from cardsieve.operators.distribution import value_counts, with_ranks
from cardsieve.operators.joins import broadcast_if_small
from cardsieve.quality.checks import FRAUD_RATE_CEILING_PCT
from cardsieve.schema import FEATURES, VALUE_COLUMNS
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import create_local_dataframe

_DRIFT_BINS = 10


def profile_columns(df: DataFrame, columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Compute exact counts, min, max, mean and standard deviation for each numeric column.

    The table is scanned once to build value counts. A second pass over those counts computes the
    variance from deviations around the mean, which avoids loss of precision.
    """
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    counts_df = materialize(value_counts(unpivoted_df, ["column_name"]))
    value, frequency = F.col("value"), F.col("rows")
    non_null_count = total(F.when(value.isNotNull(), frequency))
    means_df = counts_df.groupBy("column_name").agg(
        F.try_divide(F.sum(value * frequency), non_null_count).alias("mean_value")
    )
    variance = F.try_divide(
        F.sum(frequency * (value - F.col("mean_value")) ** 2), non_null_count - 1
    )
    profile_df = (
        counts_df.join(broadcast_if_small(means_df), "column_name")
        .groupBy("column_name")
        .agg(
            (F.sum(frequency) - non_null_count).alias("null_count"),
            non_null_count.alias("value_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max("mean_value").alias("mean_value"),
            F.sqrt(variance).alias("stddev_value"),
        )
    )
    column_names_df = create_local_dataframe(
        df.sparkSession, zip(columns), "column_name string"
    )
    full_profile_df = column_names_df.join(profile_df, "column_name", "left")
    return full_profile_df.fillna(0, ["null_count", "value_count", "distinct_count"])


def count_occurrences(transactions_df: DataFrame) -> DataFrame:
    """Count the rows for each distinct combination of the 31 value columns, as ``copies``."""
    return transactions_df.groupBy(*VALUE_COLUMNS).agg(F.count("*").alias("copies"))


def find_duplicates(transactions_df: DataFrame) -> DataFrame:
    """Return each duplicated transaction with the amount overcounted by its duplicates."""
    duplicates_df = count_occurrences(transactions_df).filter("copies > 1")
    return duplicates_df.withColumn(
        "surplus_amount", F.col("amount") * (F.col("copies") - 1)
    )


def build_hourly_scorecard(transactions_df: DataFrame) -> DataFrame:
    """Return violation counts, duplicate count, fraud rate and a pass flag for each hour."""
    occurrences = F.col("copies")
    label = F.col("class_label")
    violations = {
        "null_rows": has_null(),
        "negative_rows": has_negative(),
        "bad_label_rows": has_invalid_label(),
    }
    fraud_rate = rounded_percent(
        F.sum(label * occurrences), F.sum(F.when(label.isNotNull(), occurrences))
    )
    passed_sql = f"({' + '.join(violations)} = 0 AND fraud_rate_pct < {FRAUD_RATE_CEILING_PCT}) IS TRUE"
    return (
        count_occurrences(transactions_df)
        .groupBy(elapsed_hour())
        .agg(
            F.sum(occurrences).alias("row_count"),
            *(
                total(F.when(condition, occurrences)).alias(name)
                for name, condition in violations.items()
            ),
            F.sum(occurrences - 1).alias("surplus_copies"),
            fraud_rate.alias("fraud_rate_pct"),
        )
        .withColumn("passed", F.expr(passed_sql))
    )


def population_stability(
    transactions_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the daily population stability index (PSI) of each feature against day 0.

    Bin boundaries are the exact deciles of day 0. Each bin gets a pseudocount of 0.5 so that the
    logarithm is defined for empty bins.
    """

    def explode_features(filter_sql: str) -> DataFrame:
        # Use the feature index as the join key; joining on the name is several times slower.
        indexed_values = F.posexplode(F.array(*features)).alias("feature", "value")
        return (
            transactions_df.filter(filter_sql)
            .select(elapsed_day(), indexed_values)
            .filter("value IS NOT NULL")
        )

    deciles_df = _compute_deciles(explode_features(f"time_s >= 0 AND time_s < {DAY}"))
    when_clauses = " ".join(
        f"WHEN value <= cut_{k} THEN {k}" for k in range(1, _DRIFT_BINS)
    )
    proportions_sql = ", ".join(
        f"(sum(IF(bin = {k}, `count`, 0)) + 0.5D) / (sum(`count`) + {_DRIFT_BINS} * 0.5D)"
        for k in range(1, _DRIFT_BINS + 1)
    )
    daily_df = (
        explode_features("time_s >= 0")
        .join(broadcast_if_small(deciles_df), "feature")
        .groupBy(
            "feature",
            "elapsed_day",
            F.expr(f"CASE {when_clauses} ELSE {_DRIFT_BINS} END AS bin"),
        )
        .count()
        .groupBy("feature", "elapsed_day")
        .agg(
            F.sum("count").alias("value_count"),
            F.expr(f"array({proportions_sql}) AS shares"),
        )
    )
    baseline = F.first("shares").over(
        Window.partitionBy("feature").orderBy("elapsed_day")
    )
    psi_terms = F.zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * F.ln(actual / expected),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    feature_name = F.get(F.lit(list(features)), "feature")
    return (
        daily_df.withColumn("baseline", baseline)
        .filter("elapsed_day > 0")
        .select(
            feature_name.alias("feature"),
            "elapsed_day",
            "value_count",
            psi.alias("psi"),
        )
    )


def _compute_deciles(values_df: DataFrame) -> DataFrame:
    """Compute ``cut_k`` per feature: the smallest value with cumulative proportion >= k/10."""
    decile_exprs = (
        F.expr(
            f"min(IF({_DRIFT_BINS} * rows_so_far >= {k} * rows_in_all, value, NULL)) AS cut_{k}"
        )
        for k in range(1, _DRIFT_BINS)
    )
    return (
        with_ranks(value_counts(values_df, ["feature"]), ["feature"])
        .groupBy("feature")
        .agg(*decile_exprs)
    )
