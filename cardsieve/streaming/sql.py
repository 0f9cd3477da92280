"""DuckDB reference queries that the tests compare with the final output of the streaming jobs."""

from cardsieve.operators.sql import (
    FRAUD_CASES,
    FRAUD_RATE,
    FRAUD_VOLUME,
    HOUR,
    hourly_report,
    scored,
)
from cardsieve.quality.sql import VALIDATED_LINES
from cardsieve.sources.sql import (
    ANY_NEGATIVE,
    ANY_NULL,
    INVALID_LABEL,
    DISTINCT_MESSAGES,
)

MESSAGE_DESTINATIONS = f"""
    SELECT message_id,
           CASE WHEN {ANY_NULL} OR {ANY_NEGATIVE} OR {INVALID_LABEL} THEN 'quarantine' ELSE 'raw' END
               AS destination,
           time_s, amount, class_label, sent_at AS ingested_at
    FROM {DISTINCT_MESSAGES}"""

LOAD_TOTALS = f"""
    SELECT file_id, count(*) - count(reason) AS loaded_rows, count(reason) AS rejected_rows,
           count(*) FILTER (reason IS NULL AND class_label = 1) AS fraud_cases,
           coalesce(sum(amount) FILTER (reason IS NULL), 0) AS volume
    FROM {VALIDATED_LINES} GROUP BY file_id"""

SCORED_MESSAGES = f"""
    SELECT message_id, time_s, amount, transaction_hour, amount_bucket, velocity_1h, risk_score
    FROM {scored(DISTINCT_MESSAGES, "message_id")}"""

FEED_REPORT = hourly_report(scored(DISTINCT_MESSAGES, "message_id"))

ALERTING_WINDOWS = f"""
    SELECT window_start_s, count(*) AS transactions, {FRAUD_CASES} AS fraud_cases,
           {FRAUD_RATE} AS fraud_rate_pct, {FRAUD_VOLUME} AS fraud_volume
    FROM (SELECT *, 300 * (CAST(floor(time_s / 300) AS BIGINT) - unnest(range(12)))
              AS window_start_s
          FROM {DISTINCT_MESSAGES} WHERE time_s >= 0 AND class_label IN (0, 1))
    GROUP BY window_start_s HAVING fraud_rate_pct >= 5"""

FAULTS_BY_PERIOD = f"""
    SELECT time_bucket(INTERVAL 10 MINUTE, sent_at) AS window_start,
           count(DISTINCT message_id) AS messages, count(*) - messages AS redeliveries,
           count(DISTINCT message_id) FILTER ({ANY_NULL}) AS null_messages,
           count(DISTINCT message_id) FILTER ({ANY_NEGATIVE}) AS negative_messages,
           count(DISTINCT message_id) FILTER ({INVALID_LABEL}) AS bad_label_messages,
           null_messages + negative_messages + bad_label_messages = 0 AS passed
    FROM transaction_feed GROUP BY 1"""

LATENESS_BY_HOUR = f"""
    SELECT {HOUR} AS transaction_hour, count(*) FILTER (overdue <= 0) AS on_time_count,
           count(*) FILTER (overdue > 0) AS late_count,
           coalesce(sum(amount) FILTER (overdue <= 0), 0) AS on_time_volume,
           coalesce(sum(amount) FILTER (overdue > 0), 0) AS late_volume,
           count(*) FILTER (overdue > 0 AND class_label = 1) AS late_fraud_cases,
           max(overdue) FILTER (overdue > 0) / 1e6 AS max_late_seconds
    FROM (SELECT *, epoch_us(sent_at)
              - epoch_us(TIMESTAMP '2025-03-03 01:10:00' + to_hours({HOUR})) AS overdue
          FROM {DISTINCT_MESSAGES} WHERE time_s >= 0)
    GROUP BY 1"""

FRAUD_BURSTS = f"""
    SELECT min(time_s) AS first_time_s, max(time_s) AS last_time_s, count(*) AS fraud_cases,
           {FRAUD_VOLUME} AS fraud_volume
    FROM (SELECT *, count(*) FILTER (pause > 300) OVER (ORDER BY time_s) AS burst
          FROM (SELECT *, time_s - lag(time_s) OVER (ORDER BY time_s) AS pause
                FROM {DISTINCT_MESSAGES} WHERE class_label = 1 AND time_s >= 0))
    GROUP BY burst"""

REVIEWS_WITHIN_A_DAY = f"""
    SELECT DISTINCT review_id, message_id,
           (epoch_us(reviewed_at) - epoch_us(sent_at)) / 1e6 AS delay_seconds, amount, class_label,
           verdict,
           coalesce(verdict = 0 AND class_label = 1 OR verdict = 1 AND class_label = 0, false)
               AS overturned
    FROM label_reviews JOIN {DISTINCT_MESSAGES} USING (message_id)
    WHERE reviewed_at BETWEEN sent_at AND sent_at + INTERVAL 24 HOUR"""
