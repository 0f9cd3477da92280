"""Row-level validation of transactions. Every predicate is true or false, never null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.schema import COMPONENTS, VALUE_COLUMNS


def has_null(columns: Iterable[str] = VALUE_COLUMNS) -> Column:
    """Return true when any of the columns is null."""
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def null_count(columns: Iterable[str] = VALUE_COLUMNS) -> Column:
    """Count how many of the columns are null in each row."""
    return F.expr(" + ".join(f"int({name} IS NULL)" for name in columns))


def has_negative(columns: Iterable[str] = ("time_s", "amount")) -> Column:
    """Return true when any of the columns is negative."""
    return F.expr(" OR ".join(f"({name} < 0) IS TRUE" for name in columns))


def has_invalid_label() -> Column:
    """Return true for a non-null label other than 0 or 1."""
    return F.expr("(class_label NOT IN (0, 1)) IS TRUE")


def is_invalid() -> Column:
    """Return true for a transaction that would fail any row-level raw check."""
    return has_null() | has_negative() | has_invalid_label()


def failure_reasons() -> Column:
    """Return a transaction's failed checks as a comma-separated string; empty if it is valid."""
    conditions = {
        "null_time": has_null(["time_s"]),
        "negative_time": has_negative(["time_s"]),
        "null_feature": has_null(COMPONENTS),
        "null_amount": has_null(["amount"]),
        "negative_amount": has_negative(["amount"]),
        "null_label": has_null(["class_label"]),
        "bad_label": has_invalid_label(),
    }
    return F.concat_ws(
        ",", *(F.when(failed, reason) for reason, failed in conditions.items())
    )
