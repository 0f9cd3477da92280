"""What the investigators' queries return, stated plainly for DuckDB. The tests compare the two."""

from cardsieve.operators.sql import FRAUD_CASES, HOUR, SCORED_RAW
from cardsieve.schema import FEATURES
from cardsieve.sources.sql import DISTINCT_MESSAGES

_CHARGE_COLUMNS = ", ".join(FEATURES)

LARGEST_HIGH_RISK = f"""
    SELECT transaction_hour,
           CAST(row_number() OVER (PARTITION BY transaction_hour ORDER BY amount DESC, velocity_1h)
               AS INTEGER) AS queue_position,
           velocity_1h, time_s, amount, class_label, v14, v17
    FROM {SCORED_RAW} WHERE risk_score = 'HIGH' QUALIFY queue_position <= 20"""

OPEN_CASES = f"""
    WITH cases AS (
        SELECT amount, date_trunc('hour', sent_at) AS opens,
               (SELECT date_trunc('hour', min(greatest(reviewed_at, sent_at))) FROM label_reviews
                WHERE message_id = m.message_id AND verdict IN (0, 1)) AS closes
        FROM {DISTINCT_MESSAGES} AS m
        QUALIFY amount > 500 AND row_number() OVER (
            PARTITION BY {HOUR} ORDER BY time_s, amount, class_label, message_id) > 10)
    SELECT hour_start, count(*) FILTER (opens = hour_start) AS opened,
           count(*) FILTER (closes = hour_start) AS closed,
           count(*) FILTER (closes IS NULL OR closes > hour_start) AS open_cases,
           coalesce(sum(amount) FILTER (closes IS NULL OR closes > hour_start), 0) AS open_volume
    FROM (SELECT DISTINCT unnest([opens, closes]) AS hour_start FROM cases)
        JOIN cases ON opens <= hour_start
    GROUP BY hour_start"""

CHARGE_CHAINS = f"""
    SELECT amount, min(time_s) AS first_time_s, max(time_s) AS last_time_s, count(*) AS postings,
           {FRAUD_CASES} AS fraud_cases, amount * (count(*) - 1) AS surplus_amount
    FROM (SELECT *, count(*) FILTER (pause > 60) OVER (PARTITION BY {_CHARGE_COLUMNS} ORDER BY time_s)
              AS breaks
          FROM (SELECT *, time_s - lag(time_s) OVER (PARTITION BY {_CHARGE_COLUMNS} ORDER BY time_s)
                    AS pause
                FROM raw_transactions WHERE time_s IS NOT NULL AND amount > 0))
    GROUP BY {_CHARGE_COLUMNS}, breaks HAVING count(*) > 1"""
