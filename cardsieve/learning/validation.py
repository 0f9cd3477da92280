"""Model validation: walk-forward testing, probability calibration and cut-off cost analysis."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from cardsieve.functions.clock import DAY, elapsed_day
from cardsieve.functions.faults import has_null
from cardsieve.functions.measures import (
    fraud_cases,
    fraud_volume,
    is_fraud,
    is_labelled,
    total,
)
from cardsieve.functions.risk import RISK_LEVELS
from cardsieve.learning.scorecard import Scorecard, explain_scores, fit_scorecard
from cardsieve.operators.distribution import (
    unpivot_features,
    label_counts,
    compute_separation_metrics,
)
from cardsieve.operators.joins import union_all
from cardsieve.operators.velocity import FULL_ORDER, weighted_risk_rows
from cardsieve.schema import KEY_FEATURES
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import create_local_dataframe


def validate_walk_forward(transactions: DataFrame, parallel_fits: int = 4) -> DataFrame:
    """Compute each day's AUC for a scorecard fitted only on earlier days and for the risk rule."""
    spark = transactions.sparkSession
    is_valid = (F.col("time_s") >= 0) & is_labelled() & ~has_null(KEY_FEATURES)
    test_day = elapsed_day().alias("test_day")
    valid_rows = transactions.filter(is_valid).select("*", test_day)
    folds = _build_folds(valid_rows)

    @inheritable_thread_target(spark)
    def fit_on_prior_days(day: int) -> Scorecard:
        return fit_scorecard(valid_rows.filter(F.col("time_s") < day * DAY))

    days = [day for day, *_ in folds]
    with ThreadPoolExecutor(parallel_fits) as pool:
        models = dict(zip(days, pool.map(fit_on_prior_days, days)))
    scores = [
        F.when(F.col("test_day") == day, model.log_odds())
        for day, model in models.items()
    ]
    model_scores = valid_rows.withColumn("value", F.coalesce(*scores, F.lit(0.0)))

    risk_rank = F.array_position(F.lit(list(RISK_LEVELS)), F.col("risk_score")).cast(
        "double"
    )
    rule_counts = (
        weighted_risk_rows(transactions, FULL_ORDER)
        .filter(is_valid)
        .groupBy(test_day, risk_rank.alias("value"))
        .agg(
            F.sum("weight").alias("rows"),
            total(F.when(is_fraud(), F.col("weight"))).alias("frauds"),
        )
    )
    counts_by_metric = {
        "model_auc": label_counts(model_scores, ["test_day"]),
        "rule_auc": rule_counts,
    }
    counts = union_all(
        df.withColumn("of", F.lit(name)) for name, df in counts_by_metric.items()
    )
    metrics = compute_separation_metrics(counts, ["test_day", "of"])
    aucs = metrics.groupBy("test_day").pivot("of", list(counts_by_metric)).max("auc")
    fold_schema = (
        "test_day int, training_rows bigint, test_rows bigint, test_frauds bigint"
    )
    return create_local_dataframe(spark, folds, fold_schema).join(aucs, "test_day")


def calibrate(
    transactions: DataFrame, features: Sequence[str] = ("v14", "v17")
) -> DataFrame:
    """Fit a non-increasing fraud probability over each feature's values by isotonic regression.

    The regression runs on counts per value. MLlib first pools them within range partitions, then
    merges only the endpoints of the pooled intervals.
    """
    values = unpivot_features(
        transactions.filter(is_labelled()), features, ["class_label"]
    )
    counts = materialize(label_counts(values, ["feature"])).selectExpr(
        "feature",
        "value AS feature_value",
        "`rows` AS transactions",
        "frauds AS fraud_cases",
        "frauds / `rows` AS fraud_share",
    )
    estimator = IsotonicRegression(
        featuresCol="feature_value",
        labelCol="fraud_share",
        weightCol="transactions",
        predictionCol="fraud_probability",
        isotonic=False,
    )
    per_feature = (counts.filter(F.col("feature") == name) for name in features)
    return union_all(estimator.fit(df).transform(df) for df in per_feature).drop(
        "fraud_share"
    )


def compute_cutoff_costs(
    messages: DataFrame, model: Scorecard | None, review_cost: float = 5
) -> DataFrame:
    """Compute the cost of reviewing all messages scored at or above each whole percent, 0 to 100.

    Each review costs ``review_cost`` and each missed fraud costs its amount. Only labelled messages
    are counted. Messages that cannot be scored are reviewed only at a cut-off of 0.
    """
    scored = explain_scores(
        messages.filter(is_labelled()), model, keep=("amount", "class_label")
    )
    percent = F.floor(F.zeroifnull("fraud_probability") * 100).alias("percent")
    bands = scored.groupBy(percent).agg(
        F.count("*").alias("rows"), fraud_cases(), fraud_volume()
    )
    is_reviewed = F.col("percent") >= F.col("cutoff_pct")
    return (
        bands.selectExpr("*", "explode(sequence(0, 100)) AS cutoff_pct")
        .groupBy("cutoff_pct")
        .agg(
            total(F.when(is_reviewed, F.col("rows"))).alias("reviews"),
            total(F.when(is_reviewed, F.col("fraud_cases"))).alias("frauds_caught"),
            total(F.when(~is_reviewed, F.col("fraud_volume"))).alias("missed_volume"),
        )
        .withColumn("cost", F.col("reviews") * review_cost + F.col("missed_volume"))
    )


def _build_folds(valid_rows: DataFrame) -> list[tuple[int, int, int, int]]:
    """Return ``(day, training rows, test rows, test frauds)`` for each walk-forward fold.

    A day forms a fold only if both classes occur on that day and in the data before it.
    """
    daily_counts = (
        valid_rows.groupBy("test_day")
        .agg(F.count("*"), fraud_cases())
        .orderBy("test_day")
    )
    folds, train_rows, train_frauds = [], 0, 0
    for day, test_rows, test_frauds in daily_counts.toLocalIterator():
        if 0 < test_frauds < test_rows and 0 < train_frauds < train_rows:
            folds.append((day, train_rows, test_rows, test_frauds))
        train_rows = train_rows + test_rows
        train_frauds = train_frauds + test_frauds
    return folds
