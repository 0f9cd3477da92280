"""User-defined checks, configured in a rules table instead of in code."""

from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cardsieve.functions.literals import sql_name
from cardsieve.operators.distribution import unpivot_features, percentiles, value_counts
from cardsieve.operators.joins import union_all
from cardsieve.quality import checks
from cardsieve.quality.checks import Check
from cardsieve.schema import FEATURES, VALUE_COLUMNS
from cardsieve.sources.tables import create_local_dataframe

FAILURE_VALUES = "silver.check_failure_values"

# Each rule adds expressions to the query plan, so cap the rules per scan to limit plan size.
_RULES_PER_SCAN = 90


def compile_rule(rule: Row) -> Check:
    """Compile a rule into a check. An invalid rule always fails, with a null observed value."""
    column = rule.target_column
    match rule.check_name, column in VALUE_COLUMNS:
        case "row_count", _:
            return checks.row_count(rule.min_value, rule.max_value)
        case "not_null", True:
            return checks.not_null(column)
        case "range", True:
            return checks.in_range(column, rule.min_value, rule.max_value)
        case "accepted_values", True:
            return checks.accepted_values(column, rule.accepted or ())
        case "unique", True:
            return checks.unique(column)
    return Check(rule.check_name, None, measure="max(NULL)", passes="false")


def run_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Evaluate each rule and return its ``check_id``, ``observed`` value and ``passed`` flag."""
    report_dfs = [
        checks.evaluate(df, list(suite.values())).select(
            _check_id(suite), "observed", "passed"
        )
        for suite in _compile_suites(rules_df)
    ]
    empty_df = create_local_dataframe(
        df.sparkSession, [], "check_id bigint, observed double, passed boolean"
    )
    return union_all([empty_df, *report_dfs])


def count_invalid_values(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Count the rows for each value that violates a rule. Nulls are ignored."""
    schema = "check_id bigint, bad_value double, row_count bigint"
    empty_df = create_local_dataframe(df.sparkSession, [], schema)
    value_rules_df = rules_df.filter(
        F.col("check_name").isin("range", "accepted_values", "unique")
        & F.col("target_column").isin(*VALUE_COLUMNS)
    )
    return union_all(
        [
            empty_df,
            *(
                _count_suite_violations(df, suite)
                for suite in _compile_suites(value_rules_df)
            ),
        ]
    )


def suggest_ranges(
    df: DataFrame,
    columns: Sequence[str] = FEATURES,
    tail_fraction: float = 0.001,
    margin: float = 0.5,
) -> DataFrame:
    """Suggest a range rule for each column with non-null values, as rows for the rules table.

    The range excludes ``tail_fraction`` of the values at each end to limit the effect of outliers,
    and is then widened on both sides by ``margin`` times its width.
    """
    counts_df = value_counts(unpivot_features(df, columns), ["feature"])
    padding = (F.col("high") - F.col("low")) * margin
    return percentiles(
        counts_df, ["feature"], {"low": tail_fraction, "high": 1 - tail_fraction}
    ).select(
        F.array_position(F.lit(list(columns)), F.col("feature")).alias("check_id"),
        F.lit("range").alias("check_name"),
        F.col("feature").alias("target_column"),
        (F.col("low") - padding).alias("min_value"),
        (F.col("high") + padding).alias("max_value"),
    )


def _compile_suites(rules_df: DataFrame) -> Iterator[dict[int, Check]]:
    for batch in batched(rules_df.toLocalIterator(), _RULES_PER_SCAN):
        yield {rule.check_id: compile_rule(rule) for rule in batch}


def _count_suite_violations(df: DataFrame, suite: dict[int, Check]) -> DataFrame:
    candidate_exprs = (
        f"IF({c.offends}, double({sql_name(c.column)}), NULL)" for c in suite.values()
    )
    min_row_counts = F.lit([2 if check.per_value else 1 for check in suite.values()])
    return (
        df.selectExpr(
            f"posexplode(array({', '.join(candidate_exprs)})) AS (check_index, bad_value)"
        )
        .filter("bad_value IS NOT NULL")
        .groupBy("check_index", "bad_value")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") >= F.get(min_row_counts, "check_index"))
        .select(_check_id(suite), "bad_value", "row_count")
    )


def _check_id(suite: dict[int, Check]) -> Column:
    return F.get(F.lit(list(suite)), "check_index").cast("long").alias("check_id")
