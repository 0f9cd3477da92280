"""Test streaming jobs with out-of-order micro-batches, restarts and injected failures."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardsieve.functions.measures import decimals_as_doubles
from cardsieve.learning import scorecard
from cardsieve.schema import KEY_FEATURES
from cardsieve.sources.sql import DISTINCT_MESSAGES
from cardsieve.sources.tables import read_raw, read_table, stream_table
from cardsieve.streaming import facts, ingest, marts, monitors, queries, sql, verdicts
from tests.support import (
    arrow_table,
    assert_matches_sql,
    failing_after,
    message,
    read_pandas,
    reopen_warehouse,
    run_sql,
)

FEED = "transaction_feed"


@pytest.fixture
def rough_ride(spark, warehouse, awkward_dir, tmp_path):
    """Run a job on incrementally arriving files, failing the second batch between writes."""

    def run(job, *tables):
        def copy_part_files(part_index):
            for table in tables:
                (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
                relative_path = Path(f"{table}.parquet", f"part-{part_index}.parquet")
                shutil.copy(Path(awkward_dir, relative_path), tmp_path / relative_path)

        def process_available(target_warehouse):
            streams = (stream_table(spark, str(tmp_path), table, 1) for table in tables)
            job(*streams, target_warehouse).awaitTermination()

        copy_part_files(2)
        process_available(warehouse)
        copy_part_files(0)
        for write_count in (1, 2):
            expect_failure = pytest.raises(StreamingQueryException, match="Outage")
            with failing_after(warehouse, write_count), expect_failure:
                process_available(warehouse)
        copy_part_files(1)
        reopened_warehouse = reopen_warehouse(warehouse)
        process_available(reopened_warehouse)
        return reopened_warehouse

    return run


@pytest.fixture
def feed_in_steps(spark, warehouse, tmp_path):
    """Append messages to the feed, run a job, and return the sorted rows of an output table."""
    feed_dir = tmp_path / f"{FEED}.parquet"
    feed_dir.mkdir()

    def run_batch(job, relation, messages):
        batch_path = feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
        pq.write_table(arrow_table(FEED, messages), batch_path)
        job(stream_table(spark, str(tmp_path), FEED), warehouse).awaitTermination()
        return sorted(warehouse.read(relation).collect())

    return run_batch


def assert_table_matches_sql(warehouse, relation, statement, data_dir):
    columns = run_sql(statement, data_dir).schema.names
    actual_df = decimals_as_doubles(warehouse.read(relation)).select(columns)
    assert_matches_sql(actual_df, statement, data_dir)


@pytest.mark.parametrize(
    "job, relation, statement",
    [
        (marts.maintain_facts, facts.LIVE_FACTS, sql.SCORED_MESSAGES),
        (marts.maintain_report, marts.LIVE_REPORT, sql.FEED_REPORT),
        (monitors.alert_on_fraud_rate, monitors.OPEN_ALERTS, sql.ALERTING_WINDOWS),
        (monitors.monitor_quality, monitors.FEED_QUALITY, sql.FAULTS_BY_PERIOD),
        (monitors.track_bursts, monitors.FRAUD_BURSTS, sql.FRAUD_BURSTS),
    ],
    ids=["facts", "report", "alerts", "quality", "bursts"],
)
def test_streaming_output_matches_batch_query(
    rough_ride, awkward_dir, job, relation, statement
):
    assert_table_matches_sql(rough_ride(job, FEED), relation, statement, awkward_dir)


def test_messages_are_ingested_exactly_once_with_all_columns(rough_ride, awkward_dir):
    warehouse = rough_ride(ingest.ingest_feed, FEED)
    for name, relation in (
        ("raw", ingest.FEED_MESSAGES),
        ("quarantine", ingest.FEED_QUARANTINE),
    ):
        ids_sql = f"SELECT message_id FROM ({sql.MESSAGE_DESTINATIONS}) WHERE destination = '{name}'"
        expected_sql = f"FROM {DISTINCT_MESSAGES} WHERE message_id IN ({ids_sql})"
        assert_table_matches_sql(warehouse, relation, expected_sql, awkward_dir)


def test_late_messages_are_routed_to_late_table_exactly_once(rough_ride, awkward_dir):
    warehouse = rough_ride(monitors.close_hours, FEED)
    assert_table_matches_sql(
        warehouse, monitors.HOUR_CLOSINGS, sql.LATENESS_BY_HOUR, awkward_dir
    )
    late_ids = [
        row.message_id for row in warehouse.read(monitors.LATE_MESSAGES).collect()
    ]
    late_count = sum(
        row.late_count for row in warehouse.read(monitors.HOUR_CLOSINGS).collect()
    )
    assert len(late_ids) == len(set(late_ids)) == late_count > 0


@pytest.mark.usefixtures("either_limits")
def test_reviews_join_messages_regardless_of_arrival_order(rough_ride, awkward_dir):
    warehouse = rough_ride(verdicts.match_reviews, FEED, "label_reviews")
    assert_table_matches_sql(
        warehouse, verdicts.REVIEW_MATCHES, sql.REVIEWS_WITHIN_A_DAY, awkward_dir
    )


def test_scores_are_appended_once_and_match_model(
    spark, warehouse, rough_ride, awkward_dir
):
    model = scorecard.fit_scorecard(read_raw(spark, awkward_dir))
    scorecard.save(warehouse, scorecard.SCORECARD, model)
    scores_df = rough_ride(marts.score_with_model, FEED).read(marts.LIVE_SCORES)
    scores = scores_df.orderBy("message_id").toArrow().to_pandas()
    messages = read_pandas(awkward_dir, FEED).sort_values(
        "message_id", ignore_index=True
    )

    features = messages[list(KEY_FEATURES)]
    assert scores.message_id.equals(messages.message_id)
    assert scores.scored.equals(features.notna().all(axis=1))
    assert scores[~scores.scored].iloc[:, 2:5].isna().all(axis=None)
    means, stddevs = zip(*((scale.mean, scale.stddev) for scale in model.scales))
    contributions = (features.dropna().to_numpy() - means) / stddevs * model.weights
    assert np.allclose(np.stack(scores.contributions.dropna()), contributions)
    expected = 1 / (1 + np.exp(-model.intercept - contributions.sum(axis=1)))
    assert np.allclose(scores.fraud_probability.dropna(), expected)


def test_nothing_is_scored_without_a_model(spark, warehouse, feed_in_steps, empty_dir):
    scorecard.save(warehouse, scorecard.SCORECARD, None)
    rows = feed_in_steps(marts.score_with_model, marts.LIVE_SCORES, [message(1)])
    assert rows == [(1, False, None, None, None, 0)]
    assert queries.stream_model_scoring(spark, empty_dir).isEmpty()


def test_alert_is_cleared_when_fraud_rate_falls_below_threshold(feed_in_steps):
    def run_alert_batch(*messages):
        return feed_in_steps(
            monitors.alert_on_fraud_rate, monitors.OPEN_ALERTS, messages
        )

    open_alerts = run_alert_batch(
        message(0, class_label=1), *map(message, range(1, 20))
    )
    assert open_alerts == [(start, 20, 1, 5.0, 1.0) for start in range(-3300, 1, 300)]
    assert run_alert_batch(message(19)) == open_alerts
    assert run_alert_batch(message(20)) == []


def test_late_redeliveries_are_deduplicated_without_state_store(
    spark, warehouse, feed_in_steps
):
    streaming_queries = []

    def start_ingest(*args):
        streaming_queries.append(ingest.ingest_feed(*args))
        return streaming_queries[-1]

    first_message = message(1)
    next_year_message = message(2, 365 * 86400)
    for batch in ([first_message, first_message], [next_year_message], [first_message]):
        rows = feed_in_steps(start_ingest, ingest.FEED_MESSAGES, batch)
    assert [row.message_id for row in rows] == [1, 2]
    assert streaming_queries[-1].lastProgress["stateOperators"] == []
    assert "MapInArrow" not in streaming_queries[-1]._jsq.explainInternal(False)


def test_batch_rewrites_only_partitions_from_earliest_message_onward(
    warehouse, feed_in_steps
):
    event_times = [100, 1000, 1900, 2800, 3700, -5, None]

    def run_batch(*messages):
        rows = feed_in_steps(marts.maintain_facts, facts.LIVE_FACTS, messages)
        return rows, set(warehouse.read(facts.LIVE_FACTS).inputFiles())

    _, old_files = run_batch(*(message(n, time) for n, time in enumerate(event_times)))
    for n, (time, slots) in enumerate(
        {3000: [3], 1850: [2, 3], -2000: [-3, -1]}.items(), 7
    ):
        rows, new_files = run_batch(message(n, time))
        assert {path.split("/")[-2] for path in old_files ^ new_files} == {
            f"slot={s}" for s in slots
        }
        old_files = new_files
    assert [row.velocity_1h for row in rows] == [1, 2, 4, 5, 1, 2, 1, 6, 3, 1]

    with failing_after(warehouse, 4), pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        run_batch(message(10, 950))
    assert [row.velocity_1h for row in run_batch()[0]] == [
        1,
        3,
        5,
        6,
        1,
        2,
        1,
        7,
        4,
        1,
        2,
    ]


def test_components_are_fetched_only_to_break_ties_with_new_messages(
    feed_in_steps, monkeypatch
):
    fetched_ids = []
    with_tie_breaks = facts.with_tie_breaks

    def spy_with_tie_breaks(*args):
        df = with_tie_breaks(*args)
        fetched_ids.append(
            sorted(row.message_id for row in df.collect() if row.components)
        )
        return df

    monkeypatch.setattr(facts, "with_tie_breaks", spy_with_tie_breaks)
    first_batch = [
        message(1, 10, v9=None),
        message(2, 10),
        message(3, 20),
        message(4, 30),
    ]
    for messages in (first_batch, [message(5, 5), message(6, 20, v28=0.0)]):
        rows = feed_in_steps(marts.maintain_facts, facts.LIVE_FACTS, messages)
    assert fetched_ids == [[1, 2], [3, 6]]
    assert [row.velocity_1h for row in rows] == [3, 2, 5, 6, 1, 4]


@pytest.mark.usefixtures("tight_limits")
def test_velocity_is_recomputed_when_batch_affects_only_large_null_hour_group(
    feed_in_steps,
):
    for messages in (
        [message(n, None, n) for n in range(2, 61)],
        [message(1, None, 1)],
    ):
        rows = feed_in_steps(marts.maintain_facts, facts.LIVE_FACTS, messages)
    assert [row.velocity_1h for row in rows] == list(range(1, 61))


def test_late_fraud_event_merges_adjacent_bursts(feed_in_steps):
    def run_burst_batch(*event_times):
        fraud_messages = [
            message(int(time), time, class_label=1) for time in event_times
        ]
        return feed_in_steps(
            monitors.track_bursts, monitors.FRAUD_BURSTS, fraud_messages
        )

    assert len(run_burst_batch(10, 610, 910.5)) == 3
    assert run_burst_batch(310) == [(10, 610, 3, 3.0), (910.5, 910.5, 1, 1.0)]
