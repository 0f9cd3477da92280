"""Velocity: a transaction's 1-based row number within its hour.

Transactions have no primary key and timestamps often tie, so the remaining columns break ties.
This keeps velocities, and the risk levels derived from them, deterministic across runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import elapsed_hour
from cardsieve.functions.risk import DEFAULT_RULE, RiskRule
from cardsieve.operators.ordering import ascending, top_n_per_group
from cardsieve.operators.positions import with_row_number
from cardsieve.schema import COMPONENTS

# Rows that tie on these columns differ only in their components. This sort key is therefore enough
# for outputs without component columns, and shuffles three columns instead of 32.
SHORT_ORDER = ("time_s", "amount", "class_label")
FULL_ORDER = (*SHORT_ORDER, *COMPONENTS, "ingested_at")


def with_velocity(
    transactions_df: DataFrame, order_by: Sequence[str] = SHORT_ORDER
) -> DataFrame:
    """Return the ``order_by`` columns plus ``transaction_hour`` and ``velocity_1h``."""
    df = transactions_df.select(*order_by, elapsed_hour())
    return with_row_number(df, "transaction_hour", order_by, "velocity_1h")


def with_risk(
    transactions_df: DataFrame,
    order_by: Sequence[str] = SHORT_ORDER,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the output of :func:`with_velocity` plus ``risk_score``."""
    risk_level = rule.level(F.col("velocity_1h"), F.col("amount"))
    return with_velocity(transactions_df, order_by).select("*", risk_level)


def first_rows_per_hour(
    transactions_df: DataFrame, limit: int, order_by: Sequence[str] = SHORT_ORDER
) -> DataFrame:
    """Return the first ``limit`` transactions of each hour, with their velocity."""
    df = transactions_df.select(*order_by, elapsed_hour())
    return top_n_per_group(
        df, ["transaction_hour"], ascending(order_by), limit, "velocity_1h"
    )


def weighted_risk_rows(
    transactions_df: DataFrame,
    order_by: Sequence[str] = SHORT_ORDER,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """Return weighted rows for computing sums by risk level without ranking the whole table.

    After the first ``rule.opening_size`` rows of an hour, velocity exceeds every threshold and its
    exact value is irrelevant. Each transaction is therefore emitted with that saturated velocity
    and ``weight`` 1. The first rows of each hour are then retracted (weight -1) and re-emitted
    with their actual velocity (weight 1).
    """
    df = transactions_df.select(*order_by, elapsed_hour())
    saturated_velocity = rule.opening_size + 1
    baseline_df = df.selectExpr(
        "*", f"{saturated_velocity} AS velocity_1h", "1 AS weight"
    )
    corrections_df = first_rows_per_hour(
        transactions_df, rule.opening_size, order_by
    ).selectExpr(
        *df.columns,
        f"stack(2, {saturated_velocity}, -1, velocity_1h, 1) AS (velocity_1h, weight)",
    )
    risk_level = rule.level(F.col("velocity_1h"), F.col("amount"))
    return baseline_df.unionByName(corrections_df).select("*", risk_level)
