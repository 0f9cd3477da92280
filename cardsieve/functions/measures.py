"""Label predicates and the amount and fraud aggregates shared by the reports."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def is_fraud(label_col: str = "class_label") -> Column:
    """Return true for a transaction labelled as fraud."""
    return F.col(label_col) == 1


def is_labelled(label_col: str = "class_label") -> Column:
    """Return true for a valid label, 0 or 1."""
    return F.col(label_col).isin(0, 1)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def fraud_cases() -> Column:
    """Count the transactions labelled as fraud."""
    return F.count_if(is_fraud()).alias("fraud_cases")


def fraud_volume() -> Column:
    """Sum the amounts of transactions labelled as fraud."""
    return total(F.when(is_fraud(), F.col("amount"))).alias("fraud_volume")


def money(amount_col: str = "amount") -> Column:
    """Cast the amount to decimal(38,6) so that totals do not depend on summation order."""
    return F.col(amount_col).cast("decimal(38,6)")


def high_precision_money(amount: Column) -> Column:
    """Cast the amount to decimal(38,15), for totals that are later subtracted from each other."""
    return amount.cast("decimal(38,15)")


def rounded_mean(volume: Column, count: Column) -> Column:
    """Divide an exact sum of :func:`money` by a count, rounding HALF_UP to two decimal places."""
    # Truncate the quotient to three decimal places first to avoid double rounding: Spark's
    # division also rounds.
    divisible_volume = volume - F.try_mod(volume, count * F.lit(Decimal("0.001")))
    return F.round(F.try_divide(divisible_volume, count), 2)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, rounded HALF_UP to four decimal places."""
    return F.round(F.try_divide(numerator * 100, denominator), 4)


def fraud_rate_pct(label_col: str = "class_label") -> Column:
    """Return the mean of the non-null labels as a rounded percentage; null if there are none."""
    return rounded_percent(F.sum(label_col), F.count(label_col)).alias("fraud_rate_pct")


def decimals_as_doubles(rows: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for consumers that expect floating point."""
    decimal_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
