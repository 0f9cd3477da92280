"""Test that incremental merges give the same tables regardless of batching, replays or failures."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cardsieve import cli
from cardsieve.functions.measures import decimals_as_doubles
from cardsieve.operators.velocity import SHORT_ORDER
from cardsieve.plans import incremental, labels, models, sql
from cardsieve.plans.queries import incremental_mart_refresh
from cardsieve.relations import FACTS, RAW, REPORT
from cardsieve.session import defaults
from cardsieve.sources.tables import read_messages, read_raw, read_table
from tests.support import (
    ORIGIN,
    Outage,
    assert_matches_sql,
    assert_same_rows,
    counting_rows,
    failing_after,
    frame,
    message,
    reopen_warehouse,
    transaction,
    write_tables,
)


def get_rewritten_partitions(files_before, files_after):
    """Return the names of the partition directories whose files changed."""
    return {path.split("/")[-2] for path in set(files_before) ^ set(files_after)}


def build(warehouse, raw_df):
    warehouse.replace(RAW, raw_df)
    models.build_all(warehouse)


def make_transactions_at(spark, times, amount=1.0):
    return frame(
        spark, "raw_transactions", (transaction(time, amount) for time in times)
    )


def test_incremental_batches_match_full_rebuild(spark, warehouse, awkward_dir):
    raw_df = read_raw(spark, awkward_dir)
    build(warehouse, raw_df.filter("v2 < -1"))
    first_df = raw_df.filter("v2 >= -1 AND v2 < 0")
    second_df = raw_df.filter("v2 >= 0")
    incremental.merge_batch(warehouse, "first", first_df)
    for write_count in (1, 2):
        with failing_after(warehouse, write_count), pytest.raises(Outage):
            incremental.merge_batch(warehouse, "second", second_df)
    warehouse = reopen_warehouse(warehouse)
    incremental.merge_batch(warehouse, "second", second_df)
    incremental.merge_batch(warehouse, "first", first_df)

    assert_matches_sql(warehouse.read(FACTS), sql.FACT_ROWS, awkward_dir)
    assert_matches_sql(
        decimals_as_doubles(warehouse.read(REPORT)), sql.HOURLY_REPORT, awkward_dir
    )


def test_merge_updates_marts_and_rebuild_resets_them(spark, warehouse, tmp_path):
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    data_dir = write_tables(tmp_path, transaction_feed=[message(1, 50, 900.0)] * 2)
    build(warehouse, make_transactions_at(spark, range(12)))
    assert cli.main(["merge", *warehouse_args, "--tables", data_dir]) == 0
    merged_df = warehouse.read(FACTS).filter("transaction_amount = 900")
    assert merged_df.select("velocity_1h", "risk_score").collect() == [(13, "HIGH")]
    assert warehouse.read(REPORT).first().total_transactions == 13

    build(warehouse, make_transactions_at(spark, range(3)))
    incremental.merge_batch(warehouse, "another", make_transactions_at(spark, [60]))
    assert warehouse.read(REPORT).first().total_transactions == 4
    assert cli.main(["merge-reviews", *warehouse_args, "--tables", data_dir]) == 0
    assert labels.get_current_labels(warehouse).count() == 1


def test_merge_rewrites_only_affected_hour_partitions(spark, warehouse):
    def merge(batch_id, *times):
        incremental.merge_batch(warehouse, batch_id, make_transactions_at(spark, times))
        return warehouse.read(FACTS).inputFiles()

    build(warehouse, make_transactions_at(spark, [7200]))
    assert get_rewritten_partitions(merge("a", 5, 3605, None), merge("b", 3600)) == {
        "part=1"
    }
    sparse_hours = range(1, 120, 2)
    files = merge("c"), merge("d", *(3600 * hour for hour in sparse_hours))
    assert get_rewritten_partitions(*files) == {f"part={hour}" for hour in sparse_hours}


def test_refresh_writes_initial_fact_table_once(spark, tmp_path):
    raw_rows = [transaction(time) for time in range(1000)]
    data_dir = write_tables(
        tmp_path, raw_transactions=raw_rows, transaction_feed=[message(1, 7200)]
    )
    with counting_rows(spark) as row_counts:
        incremental_mart_refresh(spark, data_dir)
    # Each transaction is written to both the feature table and the fact table.
    assert 2000 < row_counts["written"] < 2100


def test_build_by_hour_preserves_null_and_negative_times_and_resets_log(
    spark, warehouse
):
    warehouse.replace(RAW, make_transactions_at(spark, [None, None, -1, 5]))
    for batch_id in ("before", "after"):
        models.build_all(warehouse, facts_by_hour=True)
        warehouse = reopen_warehouse(warehouse)
        incremental.merge_batch(
            warehouse, batch_id, make_transactions_at(spark, [None, 5])
        )
    expected = [(None, 3), (-1, 1), (0, 2)]
    assert_same_rows(
        warehouse.read(FACTS).groupBy("transaction_hour").count().collect(), expected
    )
    assert_same_rows((row[:2] for row in warehouse.read(REPORT).collect()), expected)


def test_merge_reads_few_rows_outside_affected_hours(spark, warehouse):
    # Use small Parquet pages so each hour has its own pages, as it would in a large table.
    with defaults(spark, {"parquet.page.row.count.limit": "100"}):
        build(warehouse, make_transactions_at(spark, range(0, 30 * 3600, 18)))
    warehouse.split(FACTS, "transaction_hour")
    with counting_rows(spark) as row_counts:
        incremental.merge_batch(
            warehouse, "late", make_transactions_at(spark, [5, 29 * 3600, None])
        )
    # The 400 rows in the affected hours are read three times: to count, score and report.
    assert 3 * 400 < row_counts["read"] < 4 * 400
    assert warehouse.read(REPORT).agg(F.sum("total_transactions")).first()[0] == 6003


@pytest.mark.usefixtures("either_limits")
def test_merge_preserves_duplicates_and_edge_case_times(spark, warehouse):
    build(
        warehouse,
        make_transactions_at(spark, [float("nan"), -0.0, None, None, -1, 7200, 90_000]),
    )
    late_times = [1, 1, None, -3600, 3600, 7200, 10_800]
    incremental.merge_batch(
        warehouse, "late", make_transactions_at(spark, late_times, None)
    )
    incremental.merge_batch(warehouse, "empty", make_transactions_at(spark, []))
    expected = [(0, 4), (None, 3), (-1, 2), (1, 1), (2, 2), (3, 1), (25, 1)]
    velocities_df = warehouse.read(FACTS).groupBy("transaction_hour").max("velocity_1h")
    assert_same_rows(velocities_df.collect(), expected)
    assert_same_rows((row[:2] for row in warehouse.read(REPORT).collect()), expected)


def test_late_message_preserves_existing_rows_and_verdicts_in_partition(
    spark, warehouse
):
    labels.store_messages(
        warehouse, frame(spark, "transaction_feed", map(message, (1, 2)))
    )
    review = {"review_id": 1, "message_id": 2, "reviewed_at": ORIGIN, "verdict": 1}
    labels.merge_reviews(warehouse, frame(spark, "label_reviews", [review]))
    labels.store_messages(
        warehouse, frame(spark, "transaction_feed", map(message, (2, 3, 3)))
    )
    actual = labels.get_current_labels(warehouse).select("message_id", "is_fraud")
    assert sorted(actual.collect()) == [(1, 0), (2, 1), (3, 0)]


def test_review_merge_is_order_independent_and_idempotent(
    spark, warehouse, awkward_dir
):
    labels.store_messages(
        warehouse, read_messages(spark, awkward_dir, "sent_at", *SHORT_ORDER)
    )
    reviews_df = read_table(spark, awkward_dir, "label_reviews")
    oldest_df, middle_df, newest_df = labels.batch_reviews_by_time(reviews_df, 3)
    for batch_df in (
        newest_df,
        oldest_df.filter("verdict = 1"),
        middle_df,
        oldest_df,
        newest_df,
    ):
        labels.merge_reviews(warehouse, batch_df)
    assert_matches_sql(
        labels.get_current_labels(warehouse), sql.REVIEWED_LABELS, awkward_dir
    )


def test_next_merge_recovers_interrupted_merge(spark, warehouse, awkward_dir):
    labels.store_messages(
        warehouse, read_messages(spark, awkward_dir, "sent_at", *SHORT_ORDER)
    )
    first_df, second_df = labels.batch_reviews_by_time(
        read_table(spark, awkward_dir, "label_reviews"), 2
    )
    with failing_after(warehouse, 1), pytest.raises(Outage):
        labels.merge_reviews(warehouse, first_df)
    # Simulate the worst-case crash: old partitions are deleted before the new ones are committed.
    for file_uri in warehouse.read(labels.LABELLED_MESSAGES).inputFiles():
        Path(urlparse(file_uri).path).unlink()

    warehouse = reopen_warehouse(warehouse)
    labels.merge_reviews(warehouse, second_df)
    assert_matches_sql(
        labels.get_current_labels(warehouse), sql.REVIEWED_LABELS, awkward_dir
    )


def test_review_rewrites_only_message_date_partition(spark, warehouse):
    messages_df = frame(spark, "transaction_feed", [message(1, 0), message(2, 90000)])
    labels.store_messages(warehouse, messages_df)
    files_before = warehouse.read(labels.LABELLED_MESSAGES).inputFiles()
    review = {"review_id": 1, "message_id": 2, "reviewed_at": ORIGIN, "verdict": 1}
    labels.merge_reviews(warehouse, frame(spark, "label_reviews", [review]))
    files_after = warehouse.read(labels.LABELLED_MESSAGES).inputFiles()
    assert get_rewritten_partitions(files_before, files_after) == {"sent_on=2025-03-04"}
