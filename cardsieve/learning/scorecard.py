"""An explainable logistic regression scorecard with one weight per standardised feature."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.faults import has_null
from cardsieve.functions.literals import sql_literal
from cardsieve.functions.measures import is_labelled
from cardsieve.learning.scaling import FeatureScale, compute_dataset_stats
from cardsieve.schema import FEATURES, KEY_FEATURES
from cardsieve.sources.tables import create_local_dataframe
from cardsieve.sources.warehouse import Warehouse

SCORECARD = "gold.fraud_scorecard"
CLASSIFIER = "gold.fraud_classifier"
CLASSIFIER_SCORES = "gold.fraud_probabilities"

# L2 regularisation: this value times the sum of squared weights is added to the mean log loss.
RIDGE_PENALTY = 0.0005

_INTERCEPT = "intercept"


@dataclass(frozen=True)
class Scorecard:
    """A fitted logistic regression model and its feature scaling statistics."""

    scales: tuple[FeatureScale, ...]
    weights: tuple[float, ...]
    intercept: float
    training_rows: int

    def contributions(self) -> Column:
        """Return each feature's contribution to the log odds of fraud; nulls contribute 0."""
        return F.expr(f"array({', '.join(self._terms())})")

    def log_odds(self) -> Column:
        """Return the intercept plus all feature contributions."""
        return F.expr(" + ".join([sql_literal(self.intercept), *self._terms()]))

    def probability(self) -> Column:
        """Return the predicted probability of fraud."""
        return 1 / (1 + F.exp(-self.log_odds()))

    def _terms(self) -> list[str]:
        return [
            f"{sql_literal(w)} * {s.standardised()}"
            for w, s in zip(self.weights, self.scales)
        ]


def fit_logistic(labelled: DataFrame, features: Sequence[str]) -> Scorecard | None:
    """Fit a ridge logistic regression to rows labelled 0 or 1. Return None unless both occur."""
    stats = compute_dataset_stats(labelled, features)
    if not stats.has_both_labels:
        return None
    scaled_features = F.expr(
        f"array({', '.join(scale.standardised() for scale in stats.scales)})"
    )
    training_data = labelled.select(
        array_to_vector(scaled_features).alias("features"),
        F.col("class_label").cast("double").alias("label"),
    )
    # Double regParam because MLlib halves the L2 penalty. The features are already standardised,
    # so MLlib must not rescale them.
    estimator = LogisticRegression(
        regParam=2 * RIDGE_PENALTY, standardization=False, tol=1e-5
    )
    model = estimator.fit(training_data)
    weights = tuple(model.coefficients.toArray().tolist())
    return Scorecard(stats.scales, weights, model.intercept, stats.rows)


def fit_scorecard(transactions: DataFrame) -> Scorecard | None:
    """Fit the interpretable model on the key features, excluding rows where any is null."""
    return fit_logistic(
        transactions.filter(is_labelled() & ~has_null(KEY_FEATURES)), KEY_FEATURES
    )


def fit_classifier(transactions: DataFrame) -> Scorecard | None:
    """Fit the most predictive model, using all features with mean imputation for nulls."""
    return fit_logistic(transactions.filter(is_labelled()), FEATURES)


def save(warehouse: Warehouse, table_name: str, model: Scorecard | None) -> DataFrame:
    """Write and return a table with one row per model term, empty if ``model`` is None."""
    terms = []
    if model:
        terms = [
            (s.feature, w, s.mean, s.stddev)
            for s, w in zip(model.scales, model.weights)
        ]
        terms.append((_INTERCEPT, model.intercept, None, None))
    model_table = create_local_dataframe(
        warehouse.spark,
        [(position, *term, model.training_rows) for position, term in enumerate(terms)],
        "position int, term string, weight double, feature_mean double, feature_stddev double, "
        "training_rows bigint",
    )
    return warehouse.replace(table_name, model_table)


def load(warehouse: Warehouse, table_name: str) -> Scorecard | None:
    """Load a model written by :func:`save`, or return None if the table is empty."""
    terms = sorted(warehouse.read(table_name).collect(), key=lambda term: term.position)
    if not terms:
        return None
    *feature_terms, intercept = terms
    return Scorecard(
        tuple(
            FeatureScale(term.term, term.feature_mean, term.feature_stddev)
            for term in feature_terms
        ),
        tuple(term.weight for term in feature_terms),
        intercept.weight,
        intercept.training_rows,
    )


def explain_scores(
    messages: DataFrame, model: Scorecard | None, keep: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Return each message's fraud probability, base score and feature contributions.

    If a model feature is null or there is no model, these are null and ``scored`` is false.
    """
    is_scorable = (
        ~has_null(scale.feature for scale in model.scales) if model else F.lit(False)
    )
    model = model or Scorecard((), (), 0.0, 0)
    return messages.select(
        *keep,
        is_scorable.alias("scored"),
        F.when(is_scorable, model.intercept).alias("base_score"),
        F.when(is_scorable, model.contributions().cast("array<double>")).alias(
            "contributions"
        ),
        F.when(is_scorable, model.probability()).alias("fraud_probability"),
    )


def classify(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Write each message's fraud probability from the saved classifier, or 0.5 with no model."""
    model = load(warehouse, CLASSIFIER)
    probability = model.probability() if model else F.lit(0.5)
    scores = messages.select(
        "message_id", probability.alias("fraud_probability"), "class_label"
    )
    return warehouse.replace(CLASSIFIER_SCORES, scores.distinct())
