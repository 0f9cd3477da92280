"""Declarative data quality checks, evaluated in a single table scan per suite.

The exception is ``unique``, which needs a separate aggregation grouped by its column.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from cardsieve.functions.literals import Scalar, sql_literal, sql_name
from cardsieve.operators.joins import union_all

FRAUD_RATE_CEILING_PCT = 5


@dataclass(frozen=True)
class Check:
    """An assertion about a table, expressed in SQL.

    ``measure`` is an aggregate expression, and ``passes`` is a predicate that references its result
    as ``{observed}``. ``offends`` is a predicate that selects violating rows. If ``per_value`` is
    set, the aggregate runs over the column's distinct values and their ``count`` instead of rows.
    """

    name: str
    column: str | None
    measure: str
    passes: str = "{observed} = 0"
    offends: str = "false"
    per_value: bool = False


def row_count(minimum: float | None = None, maximum: float | None = None) -> Check:
    """Check that the row count is within the optional, inclusive bounds."""
    return Check(
        "row_count",
        "*",
        "count(*)",
        f"NOT {_out_of_range_sql('{observed}', minimum, maximum)}",
    )


def not_null(column: str) -> Check:
    """Check that the column contains no nulls."""
    return _no_violations_check("not_null", column, f"{sql_name(column)} IS NULL")


def accepted_values(column: str, accepted: Iterable[Scalar]) -> Check:
    """Check that every value is in ``accepted``. Nulls pass; use ``not_null`` to reject them."""
    accepted_sql = ", ".join(
        sql_literal(value) for value in accepted if value is not None
    )
    violation_sql = f"NOT IN ({accepted_sql})" if accepted_sql else "IS NOT NULL"
    return _no_violations_check(
        "accepted_values", column, f"{sql_name(column)} {violation_sql}"
    )


def in_range(
    column: str, minimum: float | None = None, maximum: float | None = None
) -> Check:
    """Check that every value is within the optional, inclusive bounds. Nulls pass."""
    return _no_violations_check(
        "range", column, _out_of_range_sql(sql_name(column), minimum, maximum)
    )


def unique(column: str) -> Check:
    """Check that non-null values are unique. The metric counts duplicated values, not rows."""
    not_null_sql = f"{sql_name(column)} IS NOT NULL"
    duplicate_count_sql = f"count_if({not_null_sql} AND `count` > 1)"
    return Check(
        "unique", column, duplicate_count_sql, offends=not_null_sql, per_value=True
    )


def fraud_rate_below(column: str, ceiling_pct: float = FRAUD_RATE_CEILING_PCT) -> Check:
    """Check that the rounded fraud rate is below ``ceiling_pct``.

    A rate at or above this threshold indicates a wrong input file rather than a real fraud spike.
    """
    label_sql = sql_name(column)
    rate_sql = f"round(try_divide(100 * sum({label_sql}), count({label_sql})), 4)"
    return Check(
        "fraud_rate", column, rate_sql, f"({{observed}} >= {ceiling_pct}) IS NOT TRUE"
    )


def evaluate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate all checks without stopping on failure, and return one row per check.

    The columns are ``check_index``, ``check_name``, ``column_name``, ``observed`` and ``passed``.
    """
    checks_by_group_column: dict[str | None, dict[int, Check]] = {}
    for index, check in enumerate(checks):
        checks_by_group_column.setdefault(
            check.column if check.per_value else None, {}
        )[index] = check
    return union_all(
        _build_report_rows(
            df if column is None else df.groupBy(column).count(), indexed_checks
        )
        for column, indexed_checks in checks_by_group_column.items()
    )


@dataclass(frozen=True)
class CheckResult:
    """The result of a single check."""

    table_name: str
    check_name: str
    column_name: str
    observed: float | None
    passed: bool


@dataclass(frozen=True)
class CheckReport:
    """The results of a check suite, collected to the driver so a job can act on them."""

    results: tuple[CheckResult, ...]

    @classmethod
    def collect(cls, report: DataFrame) -> Self:
        """Collect a suite's report DataFrame, which has one row per check."""
        results_df = report.select(
            "table_name", "check_name", "column_name", "observed", "passed"
        )
        return cls(tuple(CheckResult(*row) for row in results_df.collect()))

    @property
    def failures(self) -> list[CheckResult]:
        """The results of the failed checks."""
        return [result for result in self.results if not result.passed]

    def require_passed(self) -> Self:
        """Raise :class:`ChecksFailed` unless every check passed."""
        if self.failures:
            raise ChecksFailed(self)
        return self


class ChecksFailed(Exception):
    """Raised when any check in a suite fails. ``report`` holds all of the suite's results."""

    def __init__(self, report: CheckReport) -> None:
        details = "; ".join(
            f"{failure.check_name} on {failure.table_name}.{failure.column_name} "
            f"observed {failure.observed}"
            for failure in report.failures
        )
        summary = f"{len(report.failures)} of {len(report.results)}"
        super().__init__(f"{summary} checks failed: {details}")
        self.report = report


def _no_violations_check(name: str, column: str, violation_sql: str) -> Check:
    return Check(name, column, f"count_if({violation_sql})", offends=violation_sql)


def _out_of_range_sql(
    value_sql: str, minimum: float | None, maximum: float | None
) -> str:
    return f"(({value_sql} < {sql_literal(minimum)} OR {value_sql} > {sql_literal(maximum)}) IS TRUE)"


def _build_report_rows(df: DataFrame, checks: dict[int, Check]) -> DataFrame:
    metrics_df = df.selectExpr(
        *(
            f"double({check.measure}) AS observed_{index}"
            for index, check in checks.items()
        )
    )
    stack_args = ", ".join(
        f"{index}, {sql_literal(check.name)}, string({sql_literal(check.column)}), "
        f"observed_{index}, {check.passes.format(observed=f'observed_{index}')}"
        for index, check in checks.items()
    )
    return metrics_df.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (check_index, check_name, column_name, observed, passed)"
    )
