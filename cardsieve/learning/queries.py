"""Entry points that run the feature, statistics and model queries on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.learning import (
    forecast,
    rules,
    scorecard,
    signals,
    statistics,
    unlabelled,
    validation,
)
from cardsieve.learning.feature_store import (
    FeatureStore,
    build_feature_changelog,
    get_last_and_current_day,
)
from cardsieve.operators.velocity import SHORT_ORDER
from cardsieve.schema import KEY_FEATURES
from cardsieve.sources.scratch import materialize, stores_result, temporary_results
from cardsieve.sources.tables import read_messages, read_raw, read_table
from cardsieve.sources.warehouse import Warehouse


@stores_result
def rolling_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score risk from counts over a sliding one-hour window instead of a tumbling window."""
    return signals.rolling_risk(read_raw(spark, data_dir))


@stores_result
def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity and fraud signals for each message using only earlier events."""
    messages = read_messages(spark, data_dir, *SHORT_ORDER)
    return signals.compute_point_in_time_signals(messages, read_raw(spark, data_dir))


@stores_result
def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class separation per feature to validate the choice of key components."""
    return statistics.compute_class_separation(read_raw(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the components, the amount and the label."""
    return statistics.compute_correlations(read_raw(spark, data_dir))


@stores_result
def feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's outliers by robust z-score, and how many of them are fraud."""
    return statistics.summarize_outliers(read_raw(spark, data_dir))


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit PCA on the supplied components to check whether they are still uncorrelated."""
    return statistics.compute_principal_components(read_raw(spark, data_dir))


def fraud_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine fraud rows for frequent combinations of extreme components, as candidate rules."""
    return rules.mine_extreme_patterns(read_raw(spark, data_dir))


def greedy_rule_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a short list of threshold rules, each maximising gain on the rows still unmatched."""
    return rules.fit_greedy_rules(read_raw(spark, data_dir))


def fraud_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract interpretable if-then segments from a shallow decision tree."""
    return rules.fit_tree_segments(read_raw(spark, data_dir))


def fraud_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the logistic scorecard, and return its weights and scaling."""
    model = scorecard.fit_scorecard(read_raw(spark, data_dir))
    return scorecard.save(Warehouse.scratch(spark), scorecard.SCORECARD, model).drop(
        "position"
    )


def scorecard_cutoffs(
    spark: SparkSession, data_dir: str, review_cost: float = 5
) -> DataFrame:
    """Compute the cost of each scorecard probability cut-off on the feed, for threshold tuning."""
    model = scorecard.fit_scorecard(read_raw(spark, data_dir))
    messages = read_messages(spark, data_dir, *KEY_FEATURES, "class_label")
    return validation.compute_cutoff_costs(messages, model, review_cost)


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on all features, then score the feed with the saved model."""
    warehouse = Warehouse.scratch(spark)
    model = scorecard.fit_classifier(read_raw(spark, data_dir))
    scorecard.save(warehouse, scorecard.CLASSIFIER, model)
    return scorecard.classify(
        warehouse, read_table(spark, data_dir, "transaction_feed")
    )


@stores_result
def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the scorecard daily and compare it with the hand-written rule on the next day."""
    return validation.validate_walk_forward(read_raw(spark, data_dir))


@stores_result
def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the two strongest fraud signals into monotonic fraud probability lookup tables."""
    return validation.calibrate(read_raw(spark, data_dir))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each message to detect unlabelled fraud."""
    feed = read_table(spark, data_dir, "transaction_feed")
    return unlabelled.score_anomalies(feed, read_raw(spark, data_dir))


def transaction_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transactions into eight behavioural segments and report fraud in each."""
    return unlabelled.segment(read_raw(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's hourly counts alongside an out-of-sample forecast."""
    return forecast.forecast_last_day(read_raw(spark, data_dir))


def feature_store_publish(
    spark: SparkSession, data_dir: str, serving_day: int | None = None
) -> DataFrame:
    """Publish the price-point features for every day, and serve those that have not expired.

    ``serving_day`` defaults to the day after the current day inferred from the data; see
    ``get_last_and_current_day``.
    """
    store, current_day = _build_feature_store(spark, data_dir)
    return store.serve(current_day + 1 if serving_day is None else serving_day)


@stores_result
def feature_store_lookup(
    spark: SparkSession, data_dir: str, version: int = 2
) -> DataFrame:
    """Join each message to the features served for its amount on its event day."""
    store, _ = _build_feature_store(spark, data_dir)
    return store.as_served(read_messages(spark, data_dir, *SHORT_ORDER), version)


def _build_feature_store(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureStore, int]:
    """Backfill a feature store from the full changelog and return it with the current day."""
    store = FeatureStore(Warehouse.scratch(spark))
    messages = read_messages(spark, data_dir, "sent_at", *SHORT_ORDER)
    reviews = read_table(spark, data_dir, "label_reviews")
    with temporary_results():
        changelog = materialize(
            build_feature_changelog(read_raw(spark, data_dir), messages, reviews)
        )
        last_day, current_day = get_last_and_current_day(changelog)
        store.publish(changelog, current_day, last_day)
        store.publish(changelog, 0, current_day - 1)
    return store, current_day
