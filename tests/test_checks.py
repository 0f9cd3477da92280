"""Tests for passing and failing cases of each data quality check."""

import pytest
from cardsieve.quality import checks, declared
from cardsieve.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, frame, transaction


def outcome(df, check):
    return tuple(checks.evaluate(df, [check]).select("observed", "passed").first())


@pytest.mark.parametrize(
    "check, values, expected",
    [
        (checks.not_null("x"), [1, None, None], (2, False)),
        (checks.not_null("x"), [], (0, True)),
        (checks.accepted_values("x", [0, 1]), [0, 1, None], (0, True)),
        (checks.accepted_values("x", [0, 1]), [2, 2, 0.5], (3, False)),
        (checks.in_range("x", minimum=0), [0, -0.0, None, 1e300], (0, True)),
        (checks.in_range("x", 0, 1), [-0.01, 1, 1.01], (2, False)),
        (checks.unique("x"), [1, 2, None, None], (0, True)),
        (checks.unique("x"), [1, 1, 1, 2], (1, False)),
        (checks.fraud_rate_below("x"), [1] + [0] * 19, (5, False)),
        (checks.fraud_rate_below("x"), [1] + [0] * 20, (4.7619, True)),
        (checks.fraud_rate_below("x"), [None], (None, True)),
    ],
)
def test_check_reports_observed_value_and_status(spark, check, values, expected):
    assert (
        outcome(create_local_dataframe(spark, zip(values), "x double"), check)
        == expected
    )


def test_fraud_rate_is_rounded_before_threshold_comparison(spark):
    below_threshold_df = spark.range(2_000_000).selectExpr("int(id < 99999) AS x")
    assert outcome(below_threshold_df, checks.fraud_rate_below("x")) == (5, False)


def test_accepted_values_is_case_sensitive_and_handles_special_characters(spark):
    df = create_local_dataframe(
        spark, [("HIGH",), ("high",), ("it's",)], "`risk level` string"
    )
    assert outcome(df, checks.accepted_values("risk level", ["HIGH", "it's"])) == (
        1,
        False,
    )


def test_evaluates_declared_rules_across_multiple_scans(spark):
    raw_df = frame(spark, "raw_transactions", [transaction(amount=100)])
    rule = {"check_name": "range", "target_column": "amount"}
    rules_df = frame(
        spark, "check_rules", [dict(rule, check_id=n, max_value=n) for n in range(200)]
    )
    results = declared.run_rules(raw_df, rules_df).collect()
    assert_same_rows(results, [(n, n < 100, n >= 100) for n in range(200)])
    invalid_counts = declared.count_invalid_values(raw_df, rules_df).collect()
    assert_same_rows(invalid_counts, [(n, 100, 1) for n in range(100)])
