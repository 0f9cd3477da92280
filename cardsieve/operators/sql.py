"""DuckDB SQL for velocity, risk and the hourly report, using a window partitioned by hour."""

from cardsieve.schema import COMPONENTS

HOUR = "CAST(floor(time_s / 3600) AS INTEGER)"
DAY = "CAST(floor(time_s / 86400) AS INTEGER)"
TIER = """CASE WHEN amount < 10 THEN 'micro' WHEN amount < 100 THEN 'small'
    WHEN amount < 1000 THEN 'medium' ELSE 'large' END"""
RISK = """CASE WHEN {0} > 10 AND amount > 500 THEN 'HIGH'
    WHEN {0} > 5 OR amount > 200 THEN 'MEDIUM' ELSE 'LOW' END"""

FRAUD_CASES = "count(*) FILTER (class_label = 1)"
LABELLED_COUNT = "count(*) FILTER (class_label IN (0, 1))"
FRAUD_VOLUME = "coalesce(sum(amount) FILTER (class_label = 1), 0)"


def rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for an integer ratio, rounded exactly to ``scale`` places, half away from zero."""
    doubled_numerator = f"2 * {10**scale} * abs(CAST({numerator} AS HUGEINT))"
    rounded_magnitude = (
        f"({doubled_numerator} + {denominator}) // nullif(2 * {denominator}, 0)"
    )
    return f"sign({numerator}) * ({rounded_magnitude}) / {10**scale}"


def scored(relation: str, final_tiebreaker: str = "ingested_at") -> str:
    """Return a subquery that adds hour, spend tier, velocity and risk level to a relation."""
    order_by = ", ".join(
        ("time_s", "amount", "class_label", *COMPONENTS, final_tiebreaker)
    )
    return f"""(
        SELECT *, {RISK.format("velocity_1h")} AS risk_score
        FROM (SELECT *, {HOUR} AS transaction_hour, {TIER} AS amount_bucket,
                     row_number() OVER (PARTITION BY {HOUR} ORDER BY {order_by}) AS velocity_1h
              FROM {relation}))"""


FRAUD_RATE = rounded_ratio_sql("100 * sum(class_label)", "count(class_label)", 4)
SCORED_RAW = scored("raw_transactions")


def hourly_report(scored_relation: str) -> str:
    """Return the query that aggregates scored rows into the hourly report."""
    amount_micros = "CAST(CAST(amount AS DECIMAL(24, 6)) * 1000000 AS HUGEINT)"
    fraud_volume_micros = (
        f"sum(CASE WHEN class_label = 1 THEN {amount_micros} ELSE 0 END)"
    )
    return f"""
        SELECT transaction_hour, count(*) AS total_transactions,
               CAST(sum(class_label) AS BIGINT) AS total_fraud_transactions,
               {FRAUD_RATE} AS fraud_rate_pct,
               {rounded_ratio_sql(f"sum({amount_micros})", "1000000 * count(amount)", 2)}
                   AS avg_transaction_amount,
               {rounded_ratio_sql(f"sum({amount_micros})", "1000000", 2)} AS total_transaction_volume,
               {rounded_ratio_sql(fraud_volume_micros, "1000000", 2)} AS total_fraud_volume,
               count(*) FILTER (risk_score = 'HIGH') AS high_risk_count,
               count(*) FILTER (risk_score = 'MEDIUM') AS medium_risk_count,
               count(*) FILTER (risk_score = 'LOW') AS low_risk_count
        FROM {scored_relation} GROUP BY transaction_hour"""


HOURLY_REPORT = hourly_report(SCORED_RAW)
