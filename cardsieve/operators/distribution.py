"""Exact order statistics and rank metrics, computed from counts per distinct value.

Counting first uses map-side aggregation, so even a heavily skewed value is reduced to a single
row before sorting.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.measures import is_fraud
from cardsieve.operators.ordering import with_running_aggregates


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features into rows of ``id_cols``, ``feature`` and ``value``, dropping null values."""
    return df.unpivot(list(id_cols), list(features), "feature", "value").filter(
        "value IS NOT NULL"
    )


def value_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the ``rows`` for each group and distinct ``value``."""
    return df.groupBy(*group_cols, "value").agg(F.count("*").alias("rows"))


def label_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the same counts as :func:`value_counts`, plus the fraud count in ``frauds``."""
    return df.groupBy(*group_cols, "value").agg(
        F.count("*").alias("rows"), F.count_if(is_fraud()).alias("frauds")
    )


def with_ranks(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each value's maximum ascending rank (``rows_so_far``) and group size (``rows_in_all``)."""
    return with_running_aggregates(counts, group_cols, ["value"], ["rows"])


def percentiles(
    counts: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``value_count`` and a linearly interpolated value for each quantile."""
    group_size = F.max("rows_in_all")
    agg_exprs = []
    for name, quantile in quantiles.items():
        position = (F.col("rows_in_all") - 1) * quantile
        lower = F.min(F.when(F.col("rows_so_far") > F.floor(position), F.col("value")))
        upper = F.min(F.when(F.col("rows_so_far") > F.ceil(position), F.col("value")))
        weight = ((group_size - 1) * quantile) % 1
        interpolated = lower * (1 - weight) + upper * weight
        agg_exprs.append(F.least(F.greatest(interpolated, lower), upper).alias(name))
    return (
        with_ranks(counts, group_cols)
        .groupBy(*group_cols)
        .agg(group_size.alias("value_count"), *agg_exprs)
    )


def compute_separation_metrics(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Measure how well ``value`` separates the classes in each group of :func:`label_counts`.

    Returns each class's count and mean, plus ``auc`` and ``ks``. ``auc`` is the fraction of (fraud,
    legitimate) pairs in which the fraud has the larger value, with ties counting as half. ``ks`` is
    the Kolmogorov-Smirnov statistic, the maximum distance between the two empirical CDFs. Both are
    computed from ranks, without generating pairs.
    """
    class_counts = counts.selectExpr(
        *group_cols, "value", "frauds", "`rows` - frauds AS legits"
    )
    u_statistic = "sum(double(frauds) * (legits_so_far - legits / 2))"
    cdf_diff = "try_divide(frauds_so_far, frauds_in_all) - try_divide(legits_so_far, legits_in_all)"
    return (
        with_running_aggregates(
            class_counts, group_cols, ["value"], ["frauds", "legits"]
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(frauds) AS fraud_count"),
            F.expr("sum(legits) AS legit_count"),
            F.expr("try_divide(sum(frauds * value), sum(frauds)) AS fraud_mean"),
            F.expr("try_divide(sum(legits * value), sum(legits)) AS legit_mean"),
            F.expr(
                f"try_divide({u_statistic}, double(sum(frauds)) * sum(legits)) AS auc"
            ),
            F.expr(f"max(abs({cdf_diff})) AS ks"),
        )
    )
