"""Tests for the feature store, review backlog and learned ranges against hand-computed results."""

from datetime import timedelta

from cardsieve.investigation.queries import review_backlog
from cardsieve.learning.feature_store import (
    OFFLINE_FEATURES,
    FeatureStore,
    build_feature_changelog,
)
from cardsieve.learning.queries import feature_store_lookup, feature_store_publish
from cardsieve.quality.queries import learned_range_checks
from tests.support import (
    ORIGIN,
    assert_same_rows,
    frame,
    message,
    transaction,
    write_tables,
)

DAY = 86400


def review(review_id, message_id, verdict, **offset):
    row = {"review_id": review_id, "message_id": message_id, "verdict": verdict}
    return row | {"reviewed_at": ORIGIN + timedelta(**offset)}


# Two 5-euro transactions on days 0 and 1; a review on day 15 relabels the second as fraud.
TABLES = {
    "raw_transactions": [transaction(10, 5.0)],
    "transaction_feed": [message(1, DAY, 5.0)],
    "label_reviews": [review(1, 1, 1, days=15)],
}


def test_late_verdict_is_served_despite_future_dated_rows(spark, tmp_path):
    expected_row = (3, 5.0, 15, 105, 2, 2, 1, 0.5)
    data_dir = write_tables(tmp_path / "a", **TABLES)
    assert feature_store_publish(spark, data_dir).collect() == [expected_row]

    raw_rows = [
        *TABLES["raw_transactions"],
        transaction(30 * DAY, 7.0),
        transaction(900 * DAY, 8.0),
    ]
    data_dir = write_tables(tmp_path / "b", **TABLES | {"raw_transactions": raw_rows})
    day_30_rows = [
        (n, 7.0, 30, end, 1, 1, 0, 0.0) for n, end in enumerate((33, 32, 120), 1)
    ]
    assert_same_rows(
        feature_store_publish(spark, data_dir).collect(), [expected_row, *day_30_rows]
    )


def test_backfill_is_point_in_time_correct_and_features_expire(spark, warehouse):
    changelog_df = build_feature_changelog(
        *(frame(spark, name, rows) for name, rows in TABLES.items())
    )
    store = FeatureStore(warehouse)
    for first_day, last_day in ((15, 15), (0, 14), (1, 1)):
        store.publish(changelog_df, first_day, last_day)
    history_df = warehouse.read(OFFLINE_FEATURES)
    assert_same_rows(
        history_df.select(
            "feature_version", "as_of_day", "transactions", "fraud_cases"
        ).collect(),
        [(1, 0, 1, 0), (1, 1, 1, 0), (3, 0, 1, 0), (3, 1, 2, 0), (3, 15, 2, 1)]
        + [(2, day, 2 - (day in (0, 7)), 0) for day in range(8)],
    )

    def get_as_of_days(day):
        return dict(store.serve(day).select("feature_version", "as_of_day").collect())

    assert get_as_of_days(0) == get_as_of_days(106) == {}
    assert get_as_of_days(4) == {1: 1, 2: 3, 3: 1}
    assert get_as_of_days(5) == {2: 4, 3: 1}
    assert (get_as_of_days(15), get_as_of_days(105)) == ({3: 1}, {3: 15})


def test_lookup_excludes_same_day_and_future_data(spark, tmp_path):
    feed = [message(n, n * DAY, 5.0) for n in range(4)]
    tables = {"transaction_feed": feed, "label_reviews": [review(1, 0, 1, days=2)]}
    features_df = feature_store_lookup(spark, write_tables(tmp_path, **tables))
    actual_df = features_df.select("message_id", "transactions", "fraud_cases")
    assert_same_rows(
        actual_df.collect(), [(0, None, None), (1, 1, 0), (2, 2, 0), (3, 3, 1)]
    )


def test_backlog_item_opens_on_message_and_closes_on_first_verdict(spark, tmp_path):
    feed = [message(n, n, 600.0 + n) for n in range(1, 14)]
    reviews = [
        review(1, 11, None, hours=1),
        review(2, 11, 0, hours=2),
        review(3, 11, 1, hours=5),
    ]
    reviews += [review(4, 12, 1, hours=-3), review(5, 1, 1, hours=2)]
    data_dir = write_tables(tmp_path, transaction_feed=feed, label_reviews=reviews)
    backlog_df = review_backlog(spark, data_dir)
    expected = [
        (ORIGIN, 3, 1, 2, 611.0 + 613.0),
        (ORIGIN + timedelta(hours=2), 0, 1, 1, 613.0),
    ]
    assert_same_rows(backlog_df.collect(), expected)


def test_learned_range_ignores_outlier_and_deduplicates_messages(spark, tmp_path):
    raw_rows = [transaction(amount=float(n)) for n in range(1000)] + [
        transaction(amount=1e9)
    ]
    feed = [
        message(n, amount=amount)
        for n, amount in enumerate([-498.0, 1498.0, 1498.5, None])
    ]
    data_dir = write_tables(
        tmp_path, raw_transactions=raw_rows, transaction_feed=feed * 2
    )
    failed_checks = learned_range_checks(spark, data_dir).filter("NOT passed").collect()
    assert_same_rows(
        failed_checks, [(29, "range", "amount", 1.0 - 499, 999.0 + 499, 1.0, False)]
    )
