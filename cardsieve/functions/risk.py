"""Spend tiers and explainable, rule-based risk scoring."""

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.literals import sql_literal, sql_name

RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")


@dataclass(frozen=True)
class SpendTiers:
    """Labelled amount buckets, defined by ascending, exclusive upper bounds.

    Null amounts and amounts at or above the last bound get the last label.
    """

    bounds: tuple[float, ...] = (10, 100, 1000)
    labels: tuple[str, ...] = ("micro", "small", "medium", "large")

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.bounds) + 1 or list(self.bounds) != sorted(
            self.bounds
        ):
            raise ValueError(
                "tiers need ascending bounds and one more label than bounds"
            )

    def of(self, amount_col: str = "amount") -> Column:
        """Return the spend tier for an amount column."""
        return F.expr(self._case(amount_col)).alias("amount_bucket")

    def register(self, spark: SparkSession, name: str = "amount_bucket") -> None:
        """Register the rule as a temporary SQL function. Spark inlines it, adding no overhead."""
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {sql_name(name)}(amount DOUBLE) "
            f"RETURNS STRING RETURN {self._case('amount')}"
        )

    def _case(self, amount_col: str) -> str:
        branches = " ".join(
            f"WHEN {sql_name(amount_col)} < {sql_literal(bound)} THEN {sql_literal(label)}"
            for bound, label in zip(self.bounds, self.labels)
        )
        return f"CASE {branches} ELSE {sql_literal(self.labels[-1])} END"


@dataclass(frozen=True)
class RiskRule:
    """Scores HIGH above both high thresholds, MEDIUM above either medium one, otherwise LOW.

    A null velocity or amount never exceeds a threshold.
    """

    high_velocity: int | Column = 10
    high_amount: float | Column = 500
    medium_velocity: int | Column = 5
    medium_amount: float | Column = 200

    @property
    def opening_size(self) -> int:
        """The number of initial rows per hour after which the level depends only on the amount."""
        return max(self.high_velocity, self.medium_velocity, 1)

    def level(self, velocity: Column, amount: Column) -> Column:
        """Return the risk level of a transaction."""
        exceeds_both_high, exceeds_velocity, exceeds_amount = self._conditions(
            velocity, amount
        )
        level = (
            F.when(exceeds_both_high, "HIGH")
            .when(exceeds_velocity | exceeds_amount, "MEDIUM")
            .otherwise("LOW")
        )
        return level.alias("risk_score")

    def reason(self, velocity: Column, amount: Column) -> Column:
        """Return the reason code for a transaction's risk level."""
        exceeds_both_high, exceeds_velocity, exceeds_amount = self._conditions(
            velocity, amount
        )
        return (
            F.when(exceeds_both_high, "high_both")
            .when(exceeds_velocity & exceeds_amount, "medium_both")
            .when(exceeds_velocity, "velocity_only")
            .when(exceeds_amount, "amount_only")
            .otherwise("none")
            .alias("reason")
        )

    def _conditions(
        self, velocity: Column, amount: Column
    ) -> tuple[Column, Column, Column]:
        exceeds_both_high = (velocity > self.high_velocity) & (
            amount > self.high_amount
        )
        return (
            exceeds_both_high,
            velocity > self.medium_velocity,
            amount > self.medium_amount,
        )


DEFAULT_TIERS = SpendTiers()
DEFAULT_RULE = RiskRule()
