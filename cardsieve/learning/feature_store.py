"""A feature store for price points: daily history for training, latest values for serving.

The data has no card or merchant ID to use as an entity key, but fraud reuses amounts, especially
during card testing, so features are keyed by the exact amount.

Features are point-in-time correct: each day uses only the messages sent and the verdicts given by
the end of that day. A backfill therefore reproduces the output of the original daily run.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import (
    DAY,
    DEFAULT_ORIGIN,
    elapsed_day,
    timestamp_literal,
    seconds_between,
)
from cardsieve.operators.joins import lookup_join, union_all
from cardsieve.plans.labels import filter_conclusive_reviews, review_precedence_struct
from cardsieve.sources.scratch import materialize
from cardsieve.sources.warehouse import Warehouse

OFFLINE_FEATURES = "silver.price_point_history"
SERVING_FEATURES = "gold.price_point_features"

FEATURE_NAMES = ("transactions", "labelled", "fraud_cases", "fraud_share")


@dataclass(frozen=True)
class FeatureVersion:
    """An immutable feature definition. Changing the definition requires a new version number.

    Values cover the last ``window_days`` days and may be served for ``ttl_days`` days. Without a
    window they are cumulative, so all late-arriving verdicts are included. Cumulative values are
    published only on days when a changelog entry for the amount takes effect.
    """

    number: int
    window_days: int | None
    ttl_days: int


VERSIONS = (
    FeatureVersion(1, window_days=1, ttl_days=3),
    FeatureVersion(2, window_days=7, ttl_days=2),
    FeatureVersion(3, window_days=None, ttl_days=90),
)


def build_feature_changelog(
    history: DataFrame,
    messages: DataFrame,
    reviews: DataFrame,
    origin: datetime = DEFAULT_ORIGIN,
) -> DataFrame:
    """Return count deltas by amount, event day (``elapsed_day``) and arrival day (``known_day``).

    A historical row is treated as known on its event day, and a message on the day it was sent.
    Verdicts are recorded as deltas, so summing over days gives the state at any point in time.
    """
    labels = messages.select("message_id", "sent_at", "time_s", "amount", "class_label")
    verdicts = (
        filter_conclusive_reviews(reviews)
        .groupBy(
            "message_id", _days_since_origin("reviewed_at", origin).alias("verdict_day")
        )
        .agg(F.max(review_precedence_struct())["verdict"].alias("verdict"))
        .join(labels, "message_id")
    )
    previous_verdict = F.lag("verdict").over(
        Window.partitionBy("message_id").orderBy("verdict_day")
    )
    sent_day = _days_since_origin("sent_at", origin)
    label = F.col("class_label")
    null_label = F.lit(None)
    entries = union_all(
        [
            _build_changelog_entries(history, elapsed_day(), 1, null_label, label),
            _build_changelog_entries(labels, sent_day, 1, null_label, label),
            _build_changelog_entries(
                verdicts,
                F.greatest("verdict_day", sent_day),
                0,
                F.coalesce(previous_verdict, label),
                F.col("verdict"),
            ),
        ]
    )
    return (
        entries.filter("amount IS NOT NULL AND elapsed_day >= 0")
        .groupBy("amount", "elapsed_day", "known_day")
        .agg(*(F.sum(name).alias(name) for name in FEATURE_NAMES[:-1]))
    )


def get_last_and_current_day(
    changelog: DataFrame, max_gap_days: int = 30
) -> tuple[int, int]:
    """Return the changelog's last effective day and the current day inferred from the data.

    The current day is the end of the active period containing the busiest day. Entries after a
    gap longer than ``max_gap_days`` are treated as clock errors and do not advance it.
    """
    counts_by_day = dict(changelog.groupBy(_effective_day()).count().collect()) or {
        0: 0
    }
    current_day = max(sorted(counts_by_day), key=counts_by_day.get)
    for day in sorted(counts_by_day):
        if current_day < day <= current_day + max_gap_days:
            current_day = day
    return max(counts_by_day), current_day


@dataclass(frozen=True)
class FeatureStore:
    """The offline feature history, partitioned by version and day, and its serving table."""

    warehouse: Warehouse
    versions: tuple[FeatureVersion, ...] = VERSIONS

    def publish(self, changelog: DataFrame, first_day: int, last_day: int) -> None:
        """Write feature snapshots for an inclusive day range, for daily runs and backfills."""
        snapshots = union_all(
            _snapshots(changelog, v, first_day, last_day) for v in self.versions
        )
        partition_cols = ["feature_version", "as_of_day"]
        self.warehouse.overwrite_partitions(
            OFFLINE_FEATURES,
            snapshots.hint("rebalance", *partition_cols),
            partition_cols,
        )

    def serve(self, today: int) -> DataFrame:
        """Replace the serving table with each amount's latest unexpired values before ``today``."""
        latest = self._valid_on_days(today, today).drop("valid_on")
        return self.warehouse.replace(SERVING_FEATURES, latest)

    def as_served(self, messages: DataFrame, version: int) -> DataFrame:
        """Join each message to the features served on its event day, or nulls if none were."""
        dated_messages = messages.withColumn("valid_on", elapsed_day())
        first_day, last_day = dated_messages.agg(
            F.min("valid_on"), F.max("valid_on")
        ).first()
        served_features = self._valid_on_days(first_day or 0, last_day or 0)
        served_features = served_features.filter(F.col("feature_version") == version)
        lookup = materialize(
            served_features.select("amount", "valid_on", "as_of_day", *FEATURE_NAMES)
        )
        joined = lookup_join(dated_messages, lookup, ["amount", "valid_on"], "left")
        return joined.select(*messages.columns, "as_of_day", *FEATURE_NAMES)

    def _valid_on_days(self, first_day: int, last_day: int) -> DataFrame:
        """Return the latest unexpired prior snapshot for each day, version and amount."""
        ttl_entries_sql = ", ".join(f"{v.number}, {v.ttl_days}" for v in self.versions)
        expiry = F.expr(f"as_of_day + map({ttl_entries_sql})[feature_version]")
        max_ttl_days = max(version.ttl_days for version in self.versions)
        day_bounds_sql = f"greatest(as_of_day + 1, {first_day}), least(expires_after_day, {last_day})"
        latest_snapshot = F.max(
            F.struct("as_of_day", "expires_after_day", *FEATURE_NAMES)
        )
        return (
            self.warehouse.read(OFFLINE_FEATURES)
            .filter(F.col("as_of_day").between(first_day - max_ttl_days, last_day - 1))
            .withColumn("expires_after_day", expiry)
            .filter(F.col("expires_after_day") >= first_day)
            .withColumn("valid_on", F.expr(f"explode(sequence({day_bounds_sql}))"))
            .groupBy("feature_version", "amount", "valid_on")
            .agg(latest_snapshot.alias("newest"))
            .select("feature_version", "amount", "valid_on", "newest.*")
        )


def _days_since_origin(timestamp_col: str, origin: datetime) -> Column:
    return F.floor(
        F.floor(seconds_between(timestamp_literal(origin), F.col(timestamp_col))) / DAY
    ).cast("int")


def _build_changelog_entries(
    df: DataFrame,
    known_day: Column,
    transaction_delta: int,
    old_label: Column,
    new_label: Column,
) -> DataFrame:
    def label_count_delta(*labels: int) -> Column:
        new_count, old_count = (
            F.when(x.isin(*labels), 1).otherwise(0) for x in (new_label, old_label)
        )
        return new_count - old_count

    return df.select(
        "amount",
        elapsed_day(),
        known_day.alias("known_day"),
        F.lit(transaction_delta).alias("transactions"),
        label_count_delta(0, 1).alias("labelled"),
        label_count_delta(1).alias("fraud_cases"),
    )


def _effective_day() -> Column:
    """Return the day an entry takes effect: the later of its event day and arrival day."""
    return F.greatest("elapsed_day", "known_day").alias("as_of_day")


def _snapshots(
    changelog: DataFrame, version: FeatureVersion, first_day: int, last_day: int
) -> DataFrame:
    count_cols = FEATURE_NAMES[:-1]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    if version.window_days is None:
        cumulative_window = Window.partitionBy("amount").orderBy("as_of_day")
        daily_deltas = changelog.groupBy("amount", _effective_day()).agg(*sum_exprs)
        totals = daily_deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in count_cols}
        )
    else:
        snapshot_days = F.sequence(
            "elapsed_day", F.col("elapsed_day") + version.window_days - 1
        )
        totals = (
            changelog.filter(
                F.col("elapsed_day").between(
                    first_day - version.window_days + 1, last_day
                )
            )
            .withColumn("as_of_day", F.explode(snapshot_days))
            .filter("as_of_day >= known_day")
            .groupBy("amount", "as_of_day")
            .agg(*sum_exprs)
        )
    return (
        totals.filter(F.col("as_of_day").between(first_day, last_day))
        .withColumn("fraud_share", F.try_divide("fraud_cases", "labelled"))
        .withColumn("feature_version", F.lit(version.number))
    )
