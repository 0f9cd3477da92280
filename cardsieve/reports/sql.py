"""What the reports return, stated plainly for DuckDB. The tests compare the two."""

from cardsieve.operators.sql import (
    DAY,
    FRAUD_CASES,
    FRAUD_RATE,
    FRAUD_VOLUME,
    HOUR,
    HOURLY_REPORT,
    LABELLED_COUNT,
    SCORED_RAW,
    TIER,
)


def _hourly_report_query(columns: str) -> str:
    return f"SELECT transaction_hour, {columns} FROM ({HOURLY_REPORT}) ORDER BY transaction_hour"


TRANSACTIONS_BY_HOUR = _hourly_report_query("total_transactions")
FRAUDS_BY_HOUR = _hourly_report_query("total_fraud_transactions")
FRAUD_RATE_BY_HOUR = _hourly_report_query("fraud_rate_pct")
MEAN_AMOUNT_BY_HOUR = _hourly_report_query("avg_transaction_amount")
VOLUME_BY_HOUR = _hourly_report_query("total_transaction_volume")
FRAUD_VOLUME_BY_HOUR = _hourly_report_query("total_fraud_volume")
RISK_COUNTS_BY_HOUR = _hourly_report_query(
    "high_risk_count, medium_risk_count, low_risk_count"
)
FRAUD_TREND = _hourly_report_query(
    "total_transactions, total_fraud_transactions, fraud_rate_pct"
)

EARLIEST_HOURS = f"{HOURLY_REPORT} ORDER BY transaction_hour LIMIT 10"

FRAUD_RATE_BY_HOUR_AND_TIER = f"""
    SELECT {HOUR} AS transaction_hour, {TIER} AS amount_bucket, count(*) AS total_transactions,
           CAST(sum(class_label) AS BIGINT) AS total_fraud_transactions,
           {FRAUD_RATE} AS fraud_rate_pct
    FROM raw_transactions GROUP BY 1, 2"""

GAP_FILLED_TREND = f"""
    WITH timed AS (SELECT *, {HOUR} AS h FROM raw_transactions WHERE time_s >= 0),
    hours AS (
        SELECT h, count(time_s) AS transactions, {FRAUD_CASES} AS fraud_cases,
               {LABELLED_COUNT} AS labelled, {FRAUD_VOLUME} AS lost
        FROM (SELECT unnest(range(max(h) + 1)) AS h FROM timed) LEFT JOIN timed USING (h)
        GROUP BY h)
    SELECT CAST(h AS INTEGER) AS transaction_hour, transactions, fraud_cases,
           100 * sum(fraud_cases) OVER last_day / nullif(sum(labelled) OVER last_day, 0)
               AS fraud_rate_24h_pct,
           transactions - lag(transactions, 24) OVER (ORDER BY h) AS change_from_day_before,
           sum(lost) OVER (ORDER BY h) AS cumulative_fraud_volume
    FROM hours WINDOW last_day AS (ORDER BY h ROWS 23 PRECEDING)"""

HOUR_OF_DAY_PROFILE = f"""
    WITH timed AS (FROM raw_transactions WHERE time_s >= 0)
    SELECT {HOUR} % 24 AS hour_of_day, count(*) AS transactions,
           count(DISTINCT {DAY}) AS active_days, {FRAUD_CASES} AS fraud_cases,
           100 * fraud_cases / nullif({LABELLED_COUNT}, 0) AS fraud_rate_pct,
           fraud_rate_pct / (SELECT 100 * nullif({FRAUD_CASES}, 0) / {LABELLED_COUNT} FROM timed) AS lift,
           avg(amount) AS mean_amount
    FROM timed GROUP BY 1"""

AMOUNT_PERCENTILES = f"""
    SELECT {HOUR} AS transaction_hour, count(*) AS value_count,
           {", ".join(f"quantile_cont(amount, 0.{p}) AS p{p}" for p in (25, 50, 75, 95, 99))}
    FROM raw_transactions WHERE amount IS NOT NULL GROUP BY 1"""

SPIKING_MINUTES = f"""
    WITH timed AS (
        SELECT *, CAST(floor(time_s / 60) AS BIGINT) AS elapsed_minute,
               count(amount) OVER (PARTITION BY elapsed_minute, amount) AS same_amount
        FROM raw_transactions WHERE time_s >= 0)
    SELECT elapsed_minute, count(*) AS transactions,
           CAST(coalesce(sum(count(*)) OVER (
               ORDER BY elapsed_minute RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING), 0) AS BIGINT)
               AS previous_hour_transactions,
           {FRAUD_CASES} AS fraud_cases,
           first(amount ORDER BY same_amount DESC, amount) AS top_amount
    FROM timed GROUP BY elapsed_minute
    QUALIFY elapsed_minute >= 60 AND transactions >= 5
        AND 12 * transactions > previous_hour_transactions"""

RISK_LEVEL_COUNTS = (
    f"SELECT risk_score, count(*) AS transactions FROM {SCORED_RAW} GROUP BY 1"
)

TIER_SUMMARY = f"""
    SELECT {TIER} AS amount_bucket, count(*) AS transactions, {FRAUD_CASES} AS fraud_cases,
           min(amount) AS min_amount, max(amount) AS max_amount, sum(amount) AS volume,
           count(*) / sum(count(*)) OVER () AS share
    FROM raw_transactions GROUP BY 1"""

TOTALS_WITH_SUBTOTALS = f"""
    SELECT CAST(grouping(elapsed_day, amount_bucket, risk_score) AS INTEGER) AS rollup_level,
           elapsed_day, amount_bucket, risk_score, count(*) AS transactions,
           {FRAUD_CASES} AS fraud_cases, coalesce(sum(amount), 0) AS volume,
           {FRAUD_VOLUME} AS fraud_volume
    FROM (SELECT *, {DAY} AS elapsed_day FROM {SCORED_RAW})
    GROUP BY CUBE (elapsed_day, amount_bucket, risk_score) HAVING count(*) > 0"""

REASONS_BY_HOUR = f"""
    SELECT transaction_hour,
           CASE WHEN risk_score = 'HIGH' THEN 'high_both' WHEN risk_score = 'LOW' THEN 'none'
                WHEN velocity_1h <= 5 THEN 'amount_only' WHEN amount > 200 THEN 'medium_both'
                ELSE 'velocity_only' END AS reason,
           risk_score, count(*) AS transactions, {FRAUD_CASES} AS fraud_cases,
           coalesce(sum(amount), 0) AS volume
    FROM {SCORED_RAW} GROUP BY 1, 2, 3"""

RULE_BACKTEST = f"""
    WITH replayed AS (
        SELECT r.rule_id, amount, class_label,
               CASE WHEN velocity_1h > r.high_velocity AND amount > r.high_amount THEN 'HIGH'
                    WHEN velocity_1h > r.medium_velocity OR amount > r.medium_amount THEN 'MEDIUM'
                    ELSE 'LOW' END AS risk_score
        FROM (SELECT *, unnest((SELECT list(risk_rules) FROM risk_rules)) AS r
              FROM {SCORED_RAW} WHERE class_label IN (0, 1)))
    SELECT rule_id, risk_score, count(class_label) AS transactions, {FRAUD_CASES} AS fraud_cases,
           {FRAUD_VOLUME} AS fraud_volume, fraud_cases / nullif(transactions, 0) AS hit_rate,
           fraud_cases / (SELECT nullif({FRAUD_CASES}, 0) FROM raw_transactions) AS recall
    FROM (SELECT rule_id, unnest(['LOW', 'MEDIUM', 'HIGH']) AS risk_score FROM risk_rules)
        LEFT JOIN replayed USING (rule_id, risk_score)
    GROUP BY 1, 2"""

THRESHOLD_CURVE = f"""
    SELECT amount AS threshold, CAST(coalesce(sum(count(*)) OVER above, 0) AS BIGINT) AS flagged,
           CAST(coalesce(sum({FRAUD_CASES}) OVER above, 0) AS BIGINT) AS fraud_cases,
           fraud_cases / nullif(flagged, 0) AS hit_rate,
           fraud_cases / (SELECT nullif({FRAUD_CASES}, 0) FROM raw_transactions) AS recall
    FROM {SCORED_RAW} WHERE velocity_1h > 10 AND amount IS NOT NULL AND class_label IN (0, 1)
    GROUP BY amount
    WINDOW above AS (ORDER BY amount DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
