"""What the feature queries return, stated plainly for DuckDB. The tests compare the two."""

from cardsieve.operators.sql import DAY, FRAUD_CASES, LABELLED_COUNT, RISK
from cardsieve.schema import FEATURES
from cardsieve.sources.sql import DISTINCT_MESSAGES

_FEATURE_VALUES = f"""(
    UNPIVOT (SELECT class_label, {", ".join(FEATURES)} FROM raw_transactions)
    ON {", ".join(FEATURES)} INTO NAME feature VALUE value)"""

ROLLING_RISK = f"""
    SELECT *, {RISK.format("rolling_count")} AS risk_score
    FROM (SELECT time_s, amount, class_label, CASE WHEN time_s IS NOT NULL THEN
              count(*) OVER (ORDER BY time_s) - count(*) OVER (
                  ORDER BY time_s RANGE BETWEEN UNBOUNDED PRECEDING AND 3600 PRECEDING)
              END AS rolling_count
          FROM raw_transactions)"""

POINT_IN_TIME_SIGNALS = f"""
    SELECT message_id, count(*) OVER ten_minutes AS count_10m, count(*) OVER one_hour AS count_1h,
           avg(amount) OVER one_hour AS mean_amount_1h,
           time_s - max(time_s) FILTER (class_label = 1) OVER ever AS seconds_since_fraud
    FROM (FROM raw_transactions UNION ALL BY NAME FROM {DISTINCT_MESSAGES}) WHERE time_s IS NOT NULL
    WINDOW ten_minutes AS (ORDER BY time_s RANGE 600 PRECEDING EXCLUDE GROUP),
           one_hour AS (ORDER BY time_s RANGE 3600 PRECEDING EXCLUDE GROUP),
           ever AS (ORDER BY time_s RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
    QUALIFY message_id IS NOT NULL"""

CLASS_SEPARATION = f"""
    WITH ranked AS (
        SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank,
               sum(class_label) OVER ascending / nullif(sum(class_label) OVER everything, 0)
               - sum(1 - class_label) OVER ascending
                   / nullif(sum(1 - class_label) OVER everything, 0) AS gap
        FROM {_FEATURE_VALUES} WHERE class_label IN (0, 1)
        WINDOW everything AS (PARTITION BY feature),
               ascending AS (PARTITION BY feature ORDER BY value))
    SELECT feature, {FRAUD_CASES} AS fraud_count, count(*) FILTER (class_label = 0) AS legit_count,
           avg(value) FILTER (class_label = 1) AS fraud_mean,
           avg(value) FILTER (class_label = 0) AS legit_mean,
           (avg(mean_rank) FILTER (class_label = 1) - (fraud_count + 1) / 2)
               / nullif(legit_count, 0) AS auc,
           max(abs(gap)) AS ks
    FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN ranked USING (feature)
    GROUP BY feature"""

ROBUST_OUTLIERS = f"""
    SELECT feature, median_value, mad,
           count(*) FILTER (extreme AND value < median_value) AS low_outliers,
           count(*) FILTER (extreme AND value > median_value) AS high_outliers,
           count(*) FILTER (extreme AND class_label = 1) AS fraud_outliers
    FROM (SELECT *, median(abs(value - median_value)) OVER (PARTITION BY feature) AS mad,
                 0.6745 * abs(value - median_value) > 3.5 * mad AS extreme
          FROM (SELECT *, median(value) OVER (PARTITION BY feature) AS median_value
                FROM {_FEATURE_VALUES}))
    GROUP BY 1, 2, 3"""

_PRICE_POINT_HISTORY = f"""
    WITH events AS (
        SELECT message_id, sent_at, amount, class_label, {DAY} AS elapsed_day
        FROM (FROM raw_transactions UNION ALL BY NAME FROM {DISTINCT_MESSAGES})
        WHERE time_s >= 0 AND amount IS NOT NULL),
    news AS (
        SELECT DISTINCT amount, elapsed_day, known_day, greatest(elapsed_day, known_day) AS day
        FROM (SELECT *, CAST(coalesce(CAST(greatest(sent_at, reviewed_at) AS DATE)
                                      - DATE '2025-03-03', elapsed_day) AS INTEGER) AS known_day
              FROM (FROM events UNION ALL BY NAME
                    FROM events JOIN label_reviews USING (message_id) WHERE verdict IN (0, 1)))),
    in_window AS (
        SELECT *, TIMESTAMP '2025-03-03' + to_days(as_of_day + 1) AS day_end
        FROM (SELECT *, 1 AS feature_version, 3 AS ttl, elapsed_day AS as_of_day FROM events
              UNION ALL
              SELECT *, 2, 2, CAST(elapsed_day + unnest(range(7)) AS INTEGER) FROM events
              UNION ALL
              SELECT events.*, 3, 90, day
              FROM events JOIN (SELECT DISTINCT amount, day FROM news) USING (amount)
              WHERE day >= elapsed_day)),
    history AS (
        SELECT feature_version, amount, as_of_day, as_of_day + ttl AS expires_after_day,
               count(*) AS transactions, {LABELLED_COUNT} AS labelled, {FRAUD_CASES} AS fraud_cases,
               fraud_cases / nullif(labelled, 0) AS fraud_share
        FROM (SELECT * REPLACE (coalesce((
                  SELECT last(verdict ORDER BY reviewed_at, review_id) FROM label_reviews AS r
                  WHERE r.message_id = e.message_id AND verdict IN (0, 1) AND reviewed_at < day_end
              ), class_label) AS class_label)
              FROM in_window AS e WHERE sent_at IS NULL OR sent_at < day_end)
        GROUP BY 1, 2, 3, 4)"""

SERVED_FEATURES = f"""{_PRICE_POINT_HISTORY},
    days AS (
        SELECT day, count(*) AS entries, lead(day) OVER (ORDER BY day) - day AS silence
        FROM news GROUP BY day)
    SELECT * FROM history
    WHERE (SELECT min(day) + 1 FROM days
           WHERE day >= (SELECT first(day ORDER BY entries DESC, day) FROM days)
               AND coalesce(silence > 30, true)) BETWEEN as_of_day + 1 AND expires_after_day
    QUALIFY as_of_day = max(as_of_day) OVER (PARTITION BY feature_version, amount)"""

FEATURES_AS_SERVED = f"""{_PRICE_POINT_HISTORY}
    SELECT message_id, time_s, m.amount, class_label, as_of_day, transactions, labelled,
           fraud_cases, fraud_share
    FROM {DISTINCT_MESSAGES} AS m LEFT JOIN history AS h ON h.amount = m.amount AND feature_version = 2
        AND {DAY} > as_of_day AND {DAY} <= expires_after_day
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY as_of_day DESC) = 1"""
