"""DuckDB reference SQL that the tests compare with the results of the warehouse queries."""

from cardsieve.operators.sql import (
    DAY,
    FRAUD_CASES,
    FRAUD_VOLUME,
    HOUR,
    HOURLY_REPORT,
    LABELLED_COUNT,
    RISK,
    SCORED_RAW,
    TIER,
    hourly_report,
    scored,
)
from cardsieve.quality.sql import (
    FILE_VERDICTS,
    FRAUD_RATE_CHECK,
    UNIQUE_HOUR_CHECK,
    violation_check_sql,
)
from cardsieve.schema import FEATURES, VALUE_COLUMNS
from cardsieve.sources.sql import (
    HEADERS,
    DISTINCT_MESSAGES,
    PARSED_LINES,
    VALUE_COLUMNS_SQL,
)

_TRANSACTION_KEY = f"[time_s, {', '.join(FEATURES)}]"
_STAGED_COLUMNS = (
    "time_s AS transaction_time_seconds, amount AS transaction_amount, class_label AS is_fraud, "
    + "".join(f"v{number} AS pca_feature_{number:02d}, " for number in range(1, 29))
    + "ingested_at"
)

EXTRACT_SIZES = f"""
    SELECT file_id, CAST(len(any_value(h.header)) AS INTEGER) AS column_count,
           count(line_id) AS row_count, count(*) FILTER (malformed) AS malformed_count,
           sum(amount) FILTER (NOT malformed) AS amount_sum
    FROM {HEADERS} AS h LEFT JOIN {PARSED_LINES} USING (file_id) GROUP BY file_id"""

CONFORMED_LINES = f"""
    SELECT line_id, file_id, time_s, {", ".join(FEATURES)},
           CASE WHEN class_label = floor(class_label) THEN try_cast(class_label AS SMALLINT) END
               AS class_label,
           run_at AS ingested_at
    FROM {PARSED_LINES} WHERE missing_columns = '' AND NOT malformed"""

_RUNS = f"""
    WITH loaded AS MATERIALIZED ({CONFORMED_LINES}),
    checked AS (
        SELECT file_id, run_at, verdict, fraud_rate_pct, count(line_id) AS n,
               CAST(n = 0 AS INTEGER)
               + {" + ".join(f"CAST(count({name}) < n AS INTEGER)" for name in VALUE_COLUMNS)}
               + CAST(coalesce(min(time_s), 0) < 0 AS INTEGER)
               + CAST(coalesce(min(amount), 0) < 0 AS INTEGER) AS failed
        FROM ({FILE_VERDICTS}) JOIN landing_files USING (file_id) LEFT JOIN loaded USING (file_id)
        GROUP BY 1, 2, 3, 4),
    runs AS MATERIALIZED (
        SELECT *, CASE WHEN verdict <> 'accepted' THEN verdict
                       WHEN failed > 0 THEN 'raw_checks_failed'
                       WHEN fraud_rate_pct >= 5 THEN 'model_checks_failed'
                       ELSE 'success' END AS outcome
        FROM checked)"""

_LAST_RUN = (
    "(SELECT file_id FROM runs WHERE {} ORDER BY run_at DESC, file_id DESC LIMIT 1)"
)
_IS_BUILT = "outcome IN ('success', 'model_checks_failed')"

LAST_ACCEPTED_LOAD = f"""{_RUNS}
    SELECT {VALUE_COLUMNS_SQL}, ingested_at FROM loaded
    WHERE file_id = {_LAST_RUN.format("verdict = 'accepted'")}"""

ROWS_LOADED = (
    f"{_RUNS} SELECT file_id, n AS rows_loaded FROM runs WHERE verdict = 'accepted'"
)

REFRESH_OUTCOMES = f"""{_RUNS},
    built AS (
        SELECT file_id, count(DISTINCT {HOUR}) AS report_hours,
               count(*) FILTER (velocity > 10 AND amount > 500) AS high_risk_count
        FROM (SELECT *, row_number() OVER (PARTITION BY file_id, {HOUR} ORDER BY time_s, amount)
                  AS velocity
              FROM loaded JOIN runs USING (file_id) WHERE {_IS_BUILT})
        GROUP BY file_id)
    SELECT file_id, outcome, CASE WHEN verdict = 'accepted' THEN n END AS rows_loaded,
           CASE WHEN verdict = 'accepted' THEN failed END AS failed_raw_checks,
           report_hours, high_risk_count
    FROM runs LEFT JOIN built USING (file_id)"""

LAST_BUILT_REPORT = f"""{_RUNS},
    latest AS (SELECT * FROM loaded WHERE file_id = {_LAST_RUN.format(_IS_BUILT)})
    SELECT *, {_LAST_RUN.format(_IS_BUILT)} AS file_id FROM ({hourly_report(scored("latest"))})"""

RAW_ROWS = "SELECT * FROM raw_transactions"

RESTAMPED_ROWS = f"""
    SELECT {VALUE_COLUMNS_SQL}, (SELECT max(run_at) FROM landing_files) AS ingested_at FROM raw_transactions"""

STAGED_ROWS = f"SELECT {_STAGED_COLUMNS} FROM raw_transactions"

ELAPSED_HOURS = f"SELECT time_s, {HOUR} AS transaction_hour FROM raw_transactions"

SPEND_TIERS = f"SELECT amount, {TIER} AS amount_bucket FROM raw_transactions"

VELOCITIES = f"SELECT time_s, amount, class_label, transaction_hour, velocity_1h FROM {SCORED_RAW}"

RISK_LEVELS = (
    f"SELECT *, {RISK.format('velocity_1h')} AS risk_score FROM ({VELOCITIES})"
)

FEATURE_ROWS = f"SELECT {_STAGED_COLUMNS}, transaction_hour, amount_bucket, velocity_1h FROM {SCORED_RAW}"

FACT_ROWS = f"""
    SELECT time_s AS transaction_time_seconds, transaction_hour, amount AS transaction_amount,
           amount_bucket, velocity_1h, class_label AS is_fraud,
           {"".join(f"v{n} AS pca_feature_{n:02d}, " for n in (1, 2, 3, 4, 5, 14, 17))}
           risk_score, ingested_at
    FROM {SCORED_RAW}"""

FRAUD_BY_RISK_LEVEL = f"""
    SELECT risk_score, count(*) AS transactions, CAST(sum(class_label) AS BIGINT) AS fraud_cases
    FROM {SCORED_RAW} GROUP BY risk_score ORDER BY risk_score"""

MODEL_TOTALS = f"""
    SELECT unnest(['silver.stg_transactions', 'silver.int_fraud_features', 'gold.fraud_mart'])
               AS relation_name,
           unnest(['view', 'table', 'table']) AS kind, unnest([32, 35, 15]) AS column_count,
           count(*) AS row_count, count(*) AS transactions,
           CAST(coalesce(sum(class_label), 0) AS BIGINT) AS fraud_cases,
           coalesce(sum(amount), 0) AS volume
    FROM raw_transactions
    UNION ALL
    SELECT 'gold.reporting_mart', 'table', 10, count(*),
           CAST(coalesce(sum(total_transactions), 0) AS BIGINT),
           CAST(coalesce(sum(total_fraud_transactions), 0) AS BIGINT),
           coalesce(sum(total_transaction_volume), 0)
    FROM ({HOURLY_REPORT})"""

_SHARED_COLUMNS = ("transaction_time_seconds", "transaction_amount", "is_fraud")
_NOT_NULL_COLUMNS = {
    "stg_transactions": (*_SHARED_COLUMNS, "ingested_at"),
    "int_fraud_features": (
        *_SHARED_COLUMNS,
        "transaction_hour",
        "amount_bucket",
        "velocity_1h",
    ),
    "fraud_mart": (*_SHARED_COLUMNS, "ingested_at", "risk_score"),
    "reporting_mart": ("transaction_hour", "total_transactions", "fraud_rate_pct"),
}
_ACCEPTED_VALUES = (
    ("stg_transactions", "is_fraud", (0, 1)),
    ("int_fraud_features", "is_fraud", (0, 1)),
    ("int_fraud_features", "amount_bucket", ("micro", "small", "medium", "large")),
    ("fraud_mart", "is_fraud", (0, 1)),
    ("fraud_mart", "risk_score", ("HIGH", "MEDIUM", "LOW")),
)
_MODEL_CHECKS = (
    *(
        (t, violation_check_sql("not_null", c, f"{c} IS NULL", t))
        for t in _NOT_NULL_COLUMNS
        for c in _NOT_NULL_COLUMNS[t]
    ),
    *(
        (t, violation_check_sql("accepted_values", c, f"{c} NOT IN {accepted}", t))
        for t, c, accepted in _ACCEPTED_VALUES
    ),
    ("reporting_mart", UNIQUE_HOUR_CHECK),
    (
        "int_fraud_features",
        f"FROM ({FRAUD_RATE_CHECK}) SELECT * REPLACE 'is_fraud' AS column_name",
    ),
)

MODEL_CHECKS = f"""
    WITH stg_transactions AS ({STAGED_ROWS}), int_fraud_features AS ({FEATURE_ROWS}),
         fraud_mart AS ({FACT_ROWS}), reporting_mart AS ({HOURLY_REPORT})
    """ + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, * FROM ({c})" for t, c in _MODEL_CHECKS
)

RAW_TOTALS_BY_HOUR = f"""
    SELECT {HOUR} AS transaction_hour, count(*) AS row_count,
           CAST(sum(class_label) AS BIGINT) AS label_sum, sum(amount) AS amount_sum,
           32 * count(*) - count(ingested_at) - {" - ".join(f"count({c})" for c in VALUE_COLUMNS)}
               AS null_cells
    FROM raw_transactions GROUP BY 1"""

REPORT_WITH_FEED = hourly_report(
    scored(
        f"(FROM raw_transactions UNION ALL SELECT {VALUE_COLUMNS_SQL}, sent_at FROM {DISTINCT_MESSAGES})"
    )
)

LATE_ARRIVAL_RISK_CHANGES = f"""
    SELECT {HOUR} AS transaction_hour, {RISK.format("was")} AS old_risk,
           {RISK.format("becomes")} AS new_risk, count(*) AS transactions,
           max(becomes - was) AS max_shift
    FROM (SELECT *, row_number() OVER (
              PARTITION BY {HOUR} ORDER BY time_s, amount, class_label, was) AS becomes
          FROM (SELECT time_s, amount, class_label, velocity_1h AS was FROM {SCORED_RAW}
                UNION ALL SELECT time_s, amount, class_label, NULL FROM {DISTINCT_MESSAGES}))
    WHERE becomes <> was GROUP BY 1, 2, 3"""

EXTRACT_CHANGES = f"""{_RUNS},
    pairs AS (
        SELECT file_id, lag(file_id) OVER (ORDER BY run_at, file_id) AS previous_file_id
        FROM runs WHERE verdict = 'accepted' QUALIFY previous_file_id IS NOT NULL),
    compared AS (
        SELECT p.file_id, previous_file_id,
               count(*) FILTER (l.file_id = previous_file_id) AS a,
               count(*) FILTER (l.file_id = p.file_id) AS b,
               max(class_label) FILTER (l.file_id = previous_file_id)
                   <> max(class_label) FILTER (l.file_id = p.file_id) AS differs
        FROM pairs AS p LEFT JOIN loaded AS l ON l.file_id IN (p.file_id, previous_file_id)
        GROUP BY 1, 2, {_TRANSACTION_KEY})
    SELECT file_id, previous_file_id, CAST(sum(least(a, b)) AS BIGINT) AS kept_rows,
           CAST(sum(greatest(b - a, 0)) AS BIGINT) AS added_rows,
           CAST(sum(greatest(a - b, 0)) AS BIGINT) AS removed_rows,
           count(*) FILTER (differs) AS relabelled
    FROM compared GROUP BY 1, 2"""

LABEL_PERIODS = f"""{_RUNS},
    turns AS (
        SELECT file_id, run_at, row_number() OVER by_run AS turn,
               lead(run_at) OVER by_run AS next_run_at
        FROM runs WHERE outcome = 'success' WINDOW by_run AS (ORDER BY run_at, file_id)),
    held AS (
        SELECT {_TRANSACTION_KEY} AS charge, time_s, amount, turn, run_at, next_run_at,
               min(line_id) AS line_id, max(class_label) AS is_fraud
        FROM loaded JOIN turns USING (file_id) GROUP BY ALL)
    SELECT first(line_id ORDER BY turn) AS first_line_id, time_s, amount, is_fraud,
           min(run_at) AS valid_from, last(next_run_at ORDER BY turn) AS valid_to
    FROM (SELECT *, turn - row_number() OVER (PARTITION BY charge, is_fraud ORDER BY turn) AS spell
          FROM held)
    GROUP BY charge, time_s, amount, is_fraud, spell"""

REVIEWED_LABELS = f"""
    SELECT message_id, time_s, amount, class_label, coalesce(verdict, class_label) AS is_fraud,
           review_id, remark, is_fraud IS DISTINCT FROM class_label AS changed
    FROM {DISTINCT_MESSAGES} LEFT JOIN (FROM label_reviews WHERE verdict IN (0, 1)) USING (message_id)
    QUALIFY row_number() OVER (
        PARTITION BY message_id ORDER BY reviewed_at DESC, review_id DESC) = 1"""

FRAUD_BY_AGE = f"""
    SELECT {DAY} AS elapsed_day, age_days, {LABELLED_COUNT} AS labelled, {FRAUD_CASES} AS fraud_cases,
           {FRAUD_VOLUME} AS fraud_volume, 100 * fraud_cases / nullif(labelled, 0) AS fraud_rate_pct
    FROM (SELECT time_s, amount, age_days, coalesce(verdict, class_label) AS class_label
          FROM (SELECT *, unnest([0, 1, 2, 3, 7, 14]) AS age_days FROM {DISTINCT_MESSAGES}) AS m
              LEFT JOIN label_reviews AS r ON r.message_id = m.message_id AND verdict IN (0, 1)
                  AND reviewed_at <= sent_at + to_hours(24 * age_days)
          QUALIFY row_number() OVER (
              PARTITION BY m.message_id, age_days ORDER BY reviewed_at DESC, review_id DESC) = 1)
    GROUP BY 1, 2"""

DATABASE_CHECKS = f"""{_RUNS},
    counted AS (
        SELECT file_id, count(line_id) AS n,
               [{", ".join(f"count(line_id) - count({name})" for name in VALUE_COLUMNS)}] AS nulls,
               [count(*) FILTER (class_label NOT IN (0, 1)), count(*) FILTER (amount < 0),
                count(*) FILTER (time_s < 0)] AS offences
        FROM runs LEFT JOIN loaded USING (file_id) WHERE verdict = 'accepted' GROUP BY file_id)
    SELECT *, (observed = 0) <> (check_name = 'row_count') AS passed,
           bool_and(passed) OVER (PARTITION BY file_id) AS suite_passed
    FROM (SELECT file_id,
                 unnest({["row_count", *["not_null"] * 31, "accepted_values", "range", "range"]})
                     AS check_name,
                 unnest({["*", *VALUE_COLUMNS, "class_label", "amount", "time_s"]}) AS column_name,
                 CAST(unnest([n] || nulls || offences) AS DOUBLE) AS observed
          FROM counted)"""

_MIGRATED = (
    ("raw.transactions", RAW_ROWS, "time_s / 86400", "amount"),
    *(
        (relation, query, "transaction_time_seconds / 86400", "transaction_amount")
        for relation, query in (
            ("silver.stg_transactions", STAGED_ROWS),
            ("silver.int_fraud_features", FEATURE_ROWS),
            ("gold.fraud_mart", FACT_ROWS),
        )
    ),
    (
        "gold.reporting_mart",
        HOURLY_REPORT,
        "transaction_hour / 24",
        "total_transaction_volume",
    ),
)

MIGRATED_DAYS = " UNION ALL ".join(f"""
    SELECT '{relation}' AS relation_name, CAST(floor({day_sql}) AS INTEGER) AS elapsed_day,
           count(*) AS source_rows, count(*) AS target_rows,
           CAST(sum(len(cells) - list_count(cells)) AS BIGINT) AS null_cells,
           coalesce(sum({amount_column}), 0) AS volume, CAST(0 AS BIGINT) AS mismatched_rows
    FROM (SELECT *, json_extract_string(to_json(stored), '$.*') AS cells FROM ({query}) AS stored)
    GROUP BY 2""" for relation, query, day_sql, amount_column in _MIGRATED)
