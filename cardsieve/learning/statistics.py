"""Feature statistics: class separation, correlations, outliers and principal components."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.faults import has_null
from cardsieve.functions.measures import is_labelled, total
from cardsieve.operators.distribution import (
    unpivot_features,
    label_counts,
    percentiles,
    compute_separation_metrics,
)
from cardsieve.operators.joins import broadcast_if_small
from cardsieve.operators.moments import compute_pair_moments
from cardsieve.schema import COMPONENTS, FEATURES
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import create_local_dataframe

# Scale factor and standard cut-off for the Iglewicz-Hoaglin modified z-score.
_MAD_SCALE = 0.6745
_OUTLIER_THRESHOLD = 3.5


def compute_class_separation(
    transactions: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's exact AUC and Kolmogorov-Smirnov distance between the two classes."""
    values = unpivot_features(
        transactions.filter(is_labelled()), features, ["class_label"]
    )
    metrics = compute_separation_metrics(label_counts(values, ["feature"]), ["feature"])
    feature_names = create_local_dataframe(
        transactions.sparkSession, zip(features), "feature string"
    )
    return feature_names.join(metrics, "feature", "left").fillna(
        0, ["fraud_count", "legit_count"]
    )


def compute_correlations(
    transactions: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute pairwise Pearson correlations among the features and the valid labels."""
    columns = (*features, "class_label")
    cleaned = transactions.withColumn(
        "class_label", F.when(is_labelled(), F.col("class_label"))
    )
    moments = compute_pair_moments(cleaned, columns)
    matrix = np.where(moments.varies, moments.correlation(), None)
    pairs = [
        (columns[a], columns[b], int(moments.rows[a, b]), matrix[a, b])
        for a, b in combinations(range(len(columns)), 2)
    ]
    schema = "column_a string, column_b string, pair_count bigint, correlation double"
    return create_local_dataframe(transactions.sparkSession, pairs, schema)


def summarize_outliers(
    transactions: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's exact median, median absolute deviation (MAD) and outlier counts.

    The table is scanned once; all three are derived from the per-value counts.
    """

    def compute_median(value_counts: DataFrame, output_col: str) -> DataFrame:
        return broadcast_if_small(
            percentiles(value_counts, ["feature"], {output_col: 0.5}).drop(
                "value_count"
            )
        )

    values = unpivot_features(transactions, features, ["class_label"])
    value_counts = materialize(label_counts(values, ["feature"]))
    with_median = value_counts.join(
        compute_median(value_counts, "median_value"), "feature"
    )
    deviation = F.col("value") - F.col("median_value")
    is_outlier = _MAD_SCALE * F.abs(deviation) > _OUTLIER_THRESHOLD * F.col("mad")
    return (
        with_median.join(
            compute_median(with_median.withColumn("value", F.abs(deviation)), "mad"),
            "feature",
        )
        .groupBy("feature", "median_value", "mad")
        .agg(
            total(F.when(is_outlier & (deviation < 0), F.col("rows"))).alias(
                "low_outliers"
            ),
            total(F.when(is_outlier & (deviation > 0), F.col("rows"))).alias(
                "high_outliers"
            ),
            total(F.when(is_outlier, F.col("frauds"))).alias("fraud_outliers"),
        )
    )


def compute_principal_components(
    transactions: DataFrame, columns: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Return the covariance eigenvalues and eigenvectors of rows without nulls, largest first."""
    moments = compute_pair_moments(transactions.filter(~has_null(columns)), columns)
    components = []
    if moments.varies.any():
        eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance())
        eigenvalues = np.maximum(eigenvalues[::-1], 0)
        variance_ratios = eigenvalues / eigenvalues.sum()
        loadings = [v * np.sign(v[np.abs(v).argmax()]) for v in eigenvectors.T[::-1]]
        components = zip(
            range(1, len(columns) + 1),
            eigenvalues,
            variance_ratios,
            variance_ratios.cumsum(),
            loadings,
        )
    return create_local_dataframe(
        transactions.sparkSession,
        components,
        "component int, eigenvalue double, explained_share double, cumulative_share double, "
        "loadings array<double>",
    )
