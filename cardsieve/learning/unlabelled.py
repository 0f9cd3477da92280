"""Unsupervised models: anomaly scoring and behavioural segmentation."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardsieve.functions.faults import has_null
from cardsieve.functions.measures import fraud_cases
from cardsieve.operators.moments import compute_pair_moments
from cardsieve.schema import COMPONENTS
from cardsieve.session import defaults
from cardsieve.sources.scratch import materialize, temporary_results
from cardsieve.sources.tables import create_local_dataframe

# Variance floor for directions where the history is constant, relative to the largest variance.
_MIN_VARIANCE_RATIO = 1e-9

# K-means has converged when updating the centroids would cut the error by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.005

# MLlib caches about 300 bytes per transaction, several times its size on disk.
_MAX_ROWS_PER_TASK = 250_000
# A very high open cost stops Spark from packing multiple files into one task.
_ONE_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": "1t"}


def score_anomalies(
    messages: DataFrame, history: DataFrame, columns: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Score each complete message by its Mahalanobis distance from the complete history rows."""
    is_complete = ~has_null(columns)
    moments = compute_pair_moments(history.where(is_complete), columns)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance())
    min_variance = _MIN_VARIANCE_RATIO * eigenvalues.max() or 1.0
    mean = moments.mean.diagonal()
    whitening = eigenvectors / np.sqrt(np.maximum(eigenvalues, min_variance))

    @F.pandas_udf("double")
    def mahalanobis_distance(values: pd.DataFrame) -> pd.Series:
        # Unlike a BLAS product, einsum gives the same result regardless of a row's batch position.
        centred = np.ascontiguousarray(values.to_numpy()) - mean
        whitened = np.einsum("ij,jk->ik", centred, whitening)
        return pd.Series(np.nan_to_num(np.linalg.norm(whitened, axis=1)))

    score = F.when(is_complete, mahalanobis_distance(F.struct(*columns)))
    scored = messages.select(
        "message_id", is_complete.alias("complete"), score.alias("anomaly_score")
    )
    return scored.dropDuplicates(["message_id"])


def segment(
    transactions: DataFrame,
    segments: int = 8,
    starts: int = 2,
    columns: Sequence[str] = COMPONENTS,
) -> DataFrame:
    """Cluster the complete rows with k-means and return each centroid with exact statistics.

    The initial centroids come from the best of several MLlib runs. The pass that computes the
    statistics also fixes any unconverged centroids or empty clusters left by MLlib.
    """
    rows = transactions.where(~has_null(columns)).select(*columns, "class_label")
    clusters = []
    if not rows.isEmpty():
        clusters = _run_kmeans(
            rows, columns, _best_centres(rows, columns, segments, starts), segments
        )
    return create_local_dataframe(
        transactions.sparkSession,
        [
            (segment_id, centroid, stats.size, stats.fraud_cases, stats.error)
            for segment_id, (centroid, stats) in enumerate(clusters, start=1)
        ],
        "segment_id int, centre array<double>, transactions bigint, fraud_cases bigint, "
        "squared_error double",
    )


def _best_centres(
    rows: DataFrame, columns: Sequence[str], segments: int, starts: int
) -> list[np.ndarray]:
    """Return the centroids of the lowest-cost model out of ``starts`` MLlib k-means runs.

    If any partition has too many rows, the input is first rewritten as one bounded file per task.
    """

    def fit_centroids(points: DataFrame) -> list[np.ndarray]:
        vectors = points.select(array_to_vector(F.array(*columns)).alias("features"))
        # Unlike the block solver, the row solver handles fewer distinct points than centroids.
        estimator = KMeans(k=segments, tol=0.01, solver="row")
        models = (estimator.setSeed(seed).fit(vectors) for seed in range(starts))
        return list(
            min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
        )

    spark = rows.sparkSession
    partition_sizes = rows.groupBy(F.spark_partition_id()).count()
    if partition_sizes.where(F.col("count") > _MAX_ROWS_PER_TASK).isEmpty():
        return fit_centroids(rows)
    with temporary_results():
        with defaults(
            spark, {"spark.sql.files.maxRecordsPerFile": str(_MAX_ROWS_PER_TASK)}
        ):
            materialized = materialize(rows.select(*columns))
        with defaults(spark, _ONE_FILE_PER_TASK):
            return fit_centroids(materialized)


def _run_kmeans(
    rows: DataFrame, columns: Sequence[str], centroids: list[np.ndarray], k: int
) -> list[tuple[np.ndarray, Row]]:
    """Iterate until convergence or until the error stops falling; return centroids with stats."""
    error = np.inf
    while True:
        assigned = _assign_clusters(rows, columns, np.array(centroids))
        stats = sorted(_compute_cluster_stats(assigned, columns).collect())
        centroids = [centroids[row.segment] for row in stats]
        # Clip away rounding error so that the mean of identical points is exactly that point.
        means = [np.clip(row.avg, row.min, row.max) for row in stats]
        gain = sum(
            r.size * ((m - c) ** 2).sum() for r, m, c in zip(stats, means, centroids)
        )
        prev_error = error
        error = sum(row.error for row in stats)
        converged = gain <= _CONVERGENCE_TOLERANCE * error
        has_enough_clusters = len(stats) == k or error == 0
        if (converged and has_enough_clusters) or error >= prev_error:
            return list(zip(centroids, stats))
        if converged:
            means.append(
                np.array(assigned.orderBy(F.desc("error")).select(*columns).first())
            )
        centroids = means


def _assign_clusters(
    rows: DataFrame, columns: Sequence[str], centroids: np.ndarray
) -> DataFrame:
    """Add each row's nearest centroid and squared distance to it. Ties go to the lowest index."""

    @F.pandas_udf("segment long, error double")
    def find_nearest(values: pd.DataFrame) -> pd.DataFrame:
        points = values.to_numpy()
        errors = np.array(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        return pd.DataFrame(
            {"segment": errors.argmin(axis=0), "error": errors.min(axis=0)}
        )

    return rows.withColumn("nearest", find_nearest(F.struct(*columns))).select(
        "*", "nearest.*"
    )


def _compute_cluster_stats(assigned: DataFrame, columns: Sequence[str]) -> DataFrame:
    column_aggs = (
        F.expr(f"array({', '.join(f'{agg_func}({name})' for name in columns)})").alias(
            agg_func
        )
        for agg_func in ("avg", "min", "max")
    )
    return assigned.groupBy("segment").agg(
        F.count("*").alias("size"),
        fraud_cases(),
        F.sum("error").alias("error"),
        *column_aggs,
    )
