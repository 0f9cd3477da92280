"""Test business rules against hand-calculated results on both sides of every threshold."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardsieve.functions.measures import decimals_as_doubles, rounded_mean
from cardsieve.functions.risk import RiskRule, SpendTiers
from cardsieve.operators.hourly import (
    merge_summaries,
    report_from_facts,
    report_from_summaries,
    report_from_transactions,
    summarise_hours,
)
from cardsieve.plans import models
from cardsieve.plans.queries import risk_breakdown
from cardsieve.relations import FACTS, RAW, REPORT, STAGING
from cardsieve.reports.queries import first_hours, hourly_fraud_trend
from cardsieve.reports.risk import count_by_risk_level
from cardsieve.sources.tables import read_raw
from tests.support import assert_same_rows, frame, transaction

# time, amount, label -> hour, tier, velocity, risk
BOUNDARY_ROWS = [
    (0, 0.00, 0, 0, "micro", 1, "LOW"),
    (1, 9.99, 0, 0, "micro", 2, "LOW"),
    (2, 200.00, 0, 0, "medium", 3, "LOW"),
    (3, 200.01, 0, 0, "medium", 4, "MEDIUM"),
    (4, 10.00, 0, 0, "small", 5, "LOW"),
    (5, 99.99, 0, 0, "small", 6, "MEDIUM"),
    (6, 100.00, 1, 0, "medium", 7, "MEDIUM"),
    (7, 999.99, 0, 0, "medium", 8, "MEDIUM"),
    (8, 1.00, 0, 0, "micro", 9, "MEDIUM"),
    (9, 1000.00, 0, 0, "large", 10, "MEDIUM"),
    (10, 500.01, 1, 0, "medium", 11, "HIGH"),
    (3599, 500.00, 0, 0, "medium", 12, "MEDIUM"),
    (3600, 1.00, 0, 1, "micro", 1, "LOW"),
    (3600, 1.01, 0, 1, "micro", 2, "LOW"),
    (90000, 2500.00, 1, 25, "large", 1, "MEDIUM"),
    (-1, -0.01, 0, -1, "micro", 1, "LOW"),
    (None, None, None, None, "large", 1, "LOW"),
    (None, None, None, None, "large", 2, "LOW"),
]

BOUNDARY_REPORT = [
    (0, 12, 2, 16.6667, 301.75, 3620.99, 600.01, 1, 7, 4),
    (1, 2, 0, 0.0, 1.01, 2.01, 0.0, 0, 0, 2),
    (25, 1, 1, 100.0, 2500.0, 2500.0, 2500.0, 0, 1, 0),
    (-1, 1, 0, 0.0, -0.01, -0.01, 0.0, 0, 0, 1),
    (None, 2, None, None, None, None, 0.0, 0, 0, 2),
]


@pytest.fixture
def boundary_rows(spark):
    rows = [transaction(*row[:3]) for row in reversed(BOUNDARY_ROWS)]
    return frame(spark, "raw_transactions", rows)


@pytest.mark.usefixtures("either_limits")
def test_models_handle_boundary_values(warehouse, boundary_rows):
    warehouse.replace(RAW, boundary_rows)
    models.build_all(warehouse)

    facts_df = warehouse.read(FACTS)
    input_cols = ("transaction_time_seconds", "transaction_amount", "is_fraud")
    scores_df = facts_df.select(
        *input_cols, "transaction_hour", "amount_bucket", "velocity_1h", "risk_score"
    )
    assert_same_rows(scores_df.collect(), BOUNDARY_ROWS)
    assert facts_df.select(facts_df.colRegex("`pca.*`")).distinct().collect() == [
        (1, 2, 3, 4, 5, 14, 17)
    ]
    assert_same_rows(
        decimals_as_doubles(warehouse.read(REPORT)).collect(), BOUNDARY_REPORT
    )


def test_report_from_raw_transactions(boundary_rows):
    report_df = decimals_as_doubles(report_from_transactions(boundary_rows))
    assert_same_rows(report_df.collect(), BOUNDARY_REPORT)


def test_amounts_are_exact_and_round_half_away_from_zero(spark):
    rows = [transaction(0, -1.0), transaction(1, -1.01), *[transaction(3600, 0.1)] * 3]
    report_df = report_from_transactions(frame(spark, "raw_transactions", rows))
    amounts_df = report_df.select("avg_transaction_amount", "total_transaction_volume")
    assert sorted(amounts_df.collect()) == [
        (Decimal("-1.01"), Decimal("-2.01")),
        (Decimal("0.10"), Decimal("0.30")),
    ]


@pytest.mark.parametrize(
    "volume, mean",
    [
        ("1004999999999.99", "1.00"),
        ("1005000000000", "1.01"),
        ("-1004999999999.99", "-1.00"),
    ],
)
def test_mean_avoids_double_rounding_for_large_counts(spark, volume, mean):
    mean_col = rounded_mean(F.lit(volume).cast("decimal(38,6)"), F.lit(10**12))
    assert spark.range(1).select(mean_col).first()[0] == Decimal(mean)


@pytest.mark.parametrize(
    "rule", [RiskRule(3, 100, 7, 900), RiskRule(0, 0, 0, 0), RiskRule(40, 9, 2, 200)]
)
def test_optimised_aggregates_match_row_level_scoring(spark, awkward_dir, rule):
    raw_df = read_raw(spark, awkward_dir)
    facts_df = models.to_facts(models.add_features(models.stage_raw_rows(raw_df)), rule)
    summaries = [
        summarise_hours(raw_df.filter(predicate), rule)
        for predicate in ("v2 < 0", "v2 >= 0")
    ]
    merged_df = merge_summaries(summaries[0].unionByName(summaries[1]), rule)

    expected = report_from_facts(facts_df).collect()
    assert_same_rows(report_from_summaries(merged_df, rule).collect(), expected)
    risk_counts_df = facts_df.groupBy("risk_score").count()
    assert_same_rows(
        count_by_risk_level(raw_df, rule).collect(), risk_counts_df.collect()
    )


def test_new_load_updates_staging_immediately_and_tables_on_rebuild(
    warehouse, boundary_rows
):
    warehouse.replace(RAW, boundary_rows)
    models.build_all(warehouse)
    warehouse.replace(RAW, boundary_rows.filter("class_label = 1"))
    assert (warehouse.read(STAGING).count(), warehouse.read(FACTS).count()) == (3, 18)

    models.build_all(warehouse)
    first_totals = models.reconcile_models(warehouse).collect()
    models.build_all(warehouse)
    assert models.reconcile_models(warehouse).collect() == first_totals
    assert {(row.transactions, row.fraud_cases) for row in first_totals} == {(3, 3)}


def test_custom_tiers_match_in_sql_and_python(spark, boundary_rows):
    tiers = SpendTiers((0.5,), ("it's free", "paid"))
    tiers.register(spark, "price_class")
    actual = boundary_rows.select(
        tiers.of("time_s"), F.expr("price_class(time_s)")
    ).distinct()
    assert sorted(actual.collect()) == [("it's free", "it's free"), ("paid", "paid")]


@pytest.mark.parametrize(
    "bounds, labels", [((1, 2), ("a", "b")), ((2, 1), ("a", "b", "c"))]
)
def test_inconsistent_tiers_are_rejected(bounds, labels):
    with pytest.raises(ValueError, match="ascending bounds"):
        SpendTiers(bounds, labels)


def test_reports_are_sorted(spark, awkward_dir):
    hours = [
        row.transaction_hour for row in hourly_fraud_trend(spark, awkward_dir).collect()
    ]
    assert hours == [*sorted(hours[:-1]), None]
    assert [
        row.transaction_hour for row in first_hours(spark, awkward_dir).collect()
    ] == hours[:10]
    levels = [row.risk_score for row in risk_breakdown(spark, awkward_dir).collect()]
    assert levels == ["HIGH", "LOW", "MEDIUM"]
