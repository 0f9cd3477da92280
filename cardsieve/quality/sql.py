"""What the quality queries return, stated plainly for DuckDB. The tests compare the two."""

from cardsieve.operators.sql import (
    DAY,
    FRAUD_RATE,
    HOUR,
    HOURLY_REPORT,
    rounded_ratio_sql,
)
from cardsieve.schema import COMPONENTS, FEATURES, VALUE_COLUMNS
from cardsieve.sources.sql import (
    ANY_NEGATIVE,
    ANY_NULL,
    INVALID_LABEL,
    HEADERS,
    IS_MISSING,
    DISTINCT_MESSAGES,
    PARSED_LINES,
    VALUE_COLUMNS_SQL,
)

_UNPIVOTED_VALUES = f"""(
    SELECT unnest({list(VALUE_COLUMNS)}) AS column_name, unnest([{VALUE_COLUMNS_SQL}]) AS value
    FROM raw_transactions)"""


def violation_check_sql(
    name: str, column: str, condition: str, table: str = "raw_transactions"
) -> str:
    """The report row of a check that counts the rows meeting a condition."""
    return f"""
        SELECT '{name}' AS check_name, '{column}' AS column_name,
               CAST(count(*) AS DOUBLE) AS observed, count(*) = 0 AS passed
        FROM {table} WHERE {condition}"""


FILE_VERDICTS = f"""
    WITH lines AS {PARSED_LINES},
    unreadable AS (SELECT file_id, count(*) AS n FROM lines WHERE malformed GROUP BY file_id),
    readable AS (
        SELECT file_id, count(*) FILTER (class_label IS NULL OR {INVALID_LABEL}) AS bad,
               sum({" + ".join(f"CAST({name} IS NULL AS INT)" for name in VALUE_COLUMNS)}) AS gaps,
               {rounded_ratio_sql("1e8 * sum(class_label)", "1000000 * count(class_label)", 4)} AS rate
        FROM lines WHERE NOT malformed GROUP BY file_id)
    SELECT file_id, missing_columns,
           CASE WHEN missing_columns = '' THEN coalesce(n, 0) END AS malformed_lines,
           CASE WHEN missing_columns = '' THEN coalesce(bad, 0) END AS bad_labels,
           CASE WHEN missing_columns = '' THEN CAST(coalesce(gaps, 0) AS BIGINT) END AS null_cells,
           CASE WHEN missing_columns = '' THEN rate END AS fraud_rate_pct,
           CASE WHEN missing_columns <> '' THEN 'missing_columns' WHEN n > 0 THEN 'malformed'
                WHEN bad > 0 THEN 'bad_label' ELSE 'accepted' END AS verdict
    FROM {HEADERS} LEFT JOIN unreadable USING (file_id) LEFT JOIN readable USING (file_id)"""

MISSING_COLUMNS = f"""
    SELECT file_id, missing_columns, count(line_id) AS line_count, missing_columns = '' AS passed
    FROM {HEADERS} LEFT JOIN landing_lines USING (file_id) GROUP BY file_id, missing_columns"""

MISSING_VALUE_COUNTS = f"""
    SELECT file_id, CAST(i AS INTEGER) AS column_position, header[i] AS column_name,
           count(*) AS null_count
    FROM (SELECT *, generate_subscripts(header, 1) AS i FROM {PARSED_LINES} WHERE NOT malformed)
    WHERE {IS_MISSING.format("fields[i]")} GROUP BY ALL"""

ROW_COUNT_CHECK = """
    SELECT 'row_count' AS check_name, '*' AS column_name, CAST(count(*) AS DOUBLE) AS observed,
           count(*) BETWEEN 280000 AND 290000 AS passed
    FROM raw_transactions"""

NULL_CHECKS = " UNION ALL ".join(
    violation_check_sql("not_null", c, f"{c} IS NULL") for c in VALUE_COLUMNS
)

LABEL_CHECK = violation_check_sql("accepted_values", "class_label", INVALID_LABEL)

RANGE_CHECKS = " UNION ALL ".join(
    violation_check_sql("range", c, f"{c} < 0") for c in ("amount", "time_s")
)

UNIQUE_HOUR_CHECK = violation_check_sql(
    "unique",
    "transaction_hour",
    "n > 1",
    f"(SELECT count(transaction_hour) AS n FROM ({HOURLY_REPORT}) GROUP BY transaction_hour)",
)

UNIQUENESS_CHECKS = f"{UNIQUE_HOUR_CHECK} UNION ALL " + violation_check_sql(
    "unique",
    "message_id",
    "n > 1",
    "(SELECT count(*) AS n FROM transaction_feed GROUP BY message_id)",
)

OVERALL_FRAUD_RATE = f"""
    SELECT count(*) AS transactions, count(class_label) AS labelled, {FRAUD_RATE} AS fraud_rate_pct,
           coalesce(fraud_rate_pct < 5, true) AS passed
    FROM raw_transactions"""

FRAUD_RATE_CHECK = f"""
    SELECT 'fraud_rate' AS check_name, 'class_label' AS column_name, fraud_rate_pct AS observed,
           passed
    FROM ({OVERALL_FRAUD_RATE})"""

RAW_CHECKS = f"""
    SELECT *, bool_and(passed) OVER () AS suite_passed
    FROM ({" UNION ALL ".join((ROW_COUNT_CHECK, NULL_CHECKS, LABEL_CHECK, RANGE_CHECKS))})"""

INVALID_VALUE_COUNTS = f"""
    SELECT check_id, value AS bad_value, n AS row_count
    FROM check_rules JOIN (SELECT column_name, value, count(*) AS n FROM {_UNPIVOTED_VALUES} GROUP BY ALL)
        ON column_name = target_column
    WHERE value IS NOT NULL AND CASE check_name
        WHEN 'range' THEN value < min_value OR value > max_value
        WHEN 'accepted_values' THEN NOT coalesce(list_contains(accepted, value), false)
        WHEN 'unique' THEN n > 1 END"""

DECLARED_CHECKS = f"""
    WITH offences AS (
        SELECT check_id, count(*) AS bad_values, sum(row_count) AS bad_rows
        FROM ({INVALID_VALUE_COUNTS}) GROUP BY check_id),
    gaps AS (
        SELECT column_name AS target_column, count(*) AS null_rows
        FROM {_UNPIVOTED_VALUES} WHERE value IS NULL GROUP BY ALL)
    SELECT check_id,
           CAST(CASE WHEN check_name = 'row_count' THEN all_rows
                WHEN target_column IN {VALUE_COLUMNS} THEN CASE
                    WHEN check_name = 'not_null' THEN coalesce(null_rows, 0)
                    WHEN check_name = 'unique' THEN coalesce(bad_values, 0)
                    WHEN check_name IN ('range', 'accepted_values') THEN coalesce(bad_rows, 0) END
                END AS DOUBLE) AS observed,
           CASE WHEN check_name = 'row_count'
                THEN observed BETWEEN coalesce(min_value, 0) AND coalesce(max_value, observed)
                ELSE coalesce(observed = 0, false) END AS passed
    FROM (SELECT *, (SELECT count(*) FROM raw_transactions) AS all_rows FROM check_rules)
        LEFT JOIN offences USING (check_id) LEFT JOIN gaps USING (target_column)"""

SUGGESTED_RANGES = f"""
    WITH usual AS (
        SELECT column_name, quantile_cont(value, 0.001) AS low, quantile_cont(value, 0.999) AS high
        FROM {_UNPIVOTED_VALUES} WHERE value IS NOT NULL AND column_name IN {FEATURES} GROUP BY column_name),
    sent AS (UNPIVOT {DISTINCT_MESSAGES} ON {", ".join(FEATURES)} INTO NAME column_name VALUE value)
    SELECT CAST(list_position({list(FEATURES)}, column_name) AS BIGINT) AS check_id,
           'range' AS check_name, column_name AS target_column,
           low - (high - low) / 2 AS min_value, high + (high - low) / 2 AS max_value,
           CAST(count(*) FILTER (value < low - (high - low) / 2 OR value > high + (high - low) / 2)
               AS DOUBLE) AS observed,
           observed = 0 AS passed
    FROM usual LEFT JOIN sent USING (column_name) GROUP BY column_name, low, high"""

INVALID_ROWS = f"""
    SELECT *, concat_ws(',',
        CASE WHEN time_s IS NULL THEN 'null_time' WHEN time_s < 0 THEN 'negative_time' END,
        CASE WHEN {" + ".join(COMPONENTS)} IS NULL THEN 'null_feature' END,
        CASE WHEN amount IS NULL THEN 'null_amount' WHEN amount < 0 THEN 'negative_amount' END,
        CASE WHEN class_label IS NULL THEN 'null_label' WHEN {INVALID_LABEL} THEN 'bad_label' END
    ) AS reasons
    FROM raw_transactions WHERE reasons <> ''"""

VALIDATED_LINES = f"""(
    SELECT *, CASE WHEN run_at IS NULL THEN 'unknown_file'
                   WHEN missing_columns <> '' THEN 'missing_columns'
                   WHEN malformed THEN 'malformed'
                   WHEN class_label IS NULL OR {INVALID_LABEL} THEN 'bad_label'
                   WHEN {ANY_NULL} THEN 'null_value'
                   WHEN {ANY_NEGATIVE} THEN 'negative_value' END AS reason
    FROM {PARSED_LINES})"""

REJECTED_LINES = f"""
    SELECT line_id, file_id, reason, line_text FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"""

HOURLY_QUALITY_SCORECARD = f"""
    SELECT {HOUR} AS transaction_hour, count(*) AS row_count,
           count(*) FILTER ({ANY_NULL}) AS null_rows,
           count(*) FILTER ({ANY_NEGATIVE}) AS negative_rows,
           count(*) FILTER ({INVALID_LABEL}) AS bad_label_rows,
           count(*) - count(DISTINCT [{VALUE_COLUMNS_SQL}]) AS surplus_copies,
           {FRAUD_RATE} AS fraud_rate_pct,
           coalesce(null_rows + negative_rows + bad_label_rows = 0 AND fraud_rate_pct < 5, false)
               AS passed
    FROM raw_transactions GROUP BY 1"""

COLUMN_STATISTICS = f"""
    SELECT column_name, count(cell.column_name) - count(value) AS null_count,
           count(value) AS value_count, count(DISTINCT value) AS distinct_count,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
           stddev_samp(value) AS stddev_value
    FROM (SELECT unnest({list(VALUE_COLUMNS)}) AS column_name)
        LEFT JOIN {_UNPIVOTED_VALUES} AS cell USING (column_name)
    GROUP BY 1"""

DUPLICATE_ROWS = f"""
    SELECT {VALUE_COLUMNS_SQL}, count(*) AS copies, amount * (count(*) - 1) AS surplus_amount
    FROM raw_transactions GROUP BY {VALUE_COLUMNS_SQL} HAVING count(*) > 1"""

POPULATION_STABILITY = f"""
    WITH observed AS (
        UNPIVOT (SELECT {DAY} AS elapsed_day, {", ".join(FEATURES)}
                 FROM raw_transactions WHERE time_s >= 0)
        ON {", ".join(FEATURES)} INTO NAME feature VALUE value),
    deciles AS (
        SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
        FROM (SELECT feature, list(value ORDER BY value) AS sorted
              FROM observed WHERE elapsed_day = 0 GROUP BY feature)),
    binned AS (
        SELECT feature, elapsed_day, len([c FOR c IN cuts IF c < value]) AS own, count(*) AS n
        FROM observed JOIN deciles USING (feature) GROUP BY 1, 2, 3),
    shares AS (
        SELECT feature, elapsed_day, bin, CAST(sum(n) AS BIGINT) AS value_count,
               (coalesce(sum(n) FILTER (own = bin), 0) + 0.5) / (sum(n) + 5) AS p
        FROM (SELECT *, unnest(range(10)) AS bin FROM binned) GROUP BY 1, 2, 3)
    SELECT feature, later.elapsed_day, later.value_count,
           sum((later.p - base.p) * ln(later.p / base.p)) AS psi
    FROM shares AS later JOIN shares AS base USING (feature, bin)
    WHERE base.elapsed_day = 0 AND later.elapsed_day > 0 GROUP BY ALL"""
