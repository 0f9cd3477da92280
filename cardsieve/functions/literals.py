"""Quoting and escaping of Python values and column names for Spark SQL."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

Scalar = str | int | float | date | datetime | None

# Spark substitutes ${name} even inside string literals, so escape the dollar sign too.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def sql_literal(value: Scalar) -> str:
    """Format a value as a SQL literal. A datetime becomes a TIMESTAMP_NTZ in UTC."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case float():
            return f"double('{float(value)!r}')"
        case datetime():
            naive_utc = (
                value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
            )
            return f"TIMESTAMP_NTZ '{naive_utc.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for {value!r}")


def sql_name(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def is_one_of(expression: str, values: Sequence[Scalar]) -> str:
    """Build a SQL IN predicate that also matches null if ``values`` contains None."""
    in_list = ", ".join(sql_literal(value) for value in values if value is not None)
    conditions = [f"{expression} IN ({in_list})" if in_list else "false"]
    if None in values:
        conditions.append(f"{expression} IS NULL")
    return f"({' OR '.join(conditions)})"
