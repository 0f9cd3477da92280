"""Tests that sketches and samples stay within their error bounds relative to exact results."""

import numpy as np
import pytest

from cardsieve.plans.sql import RISK_LEVELS
from cardsieve.reports import queries
from cardsieve.reports.risk import backtest, sample_by_risk_level
from cardsieve.schema import FEATURES, VALUE_COLUMNS
from cardsieve.sources.tables import read_raw
from tests.support import frame, read_pandas, run_sql, transaction, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    raw_pdf = read_pandas(data_dir, "raw_transactions")
    values_by_group = {
        (feature, None if np.isnan(day) else day): group[feature].dropna().to_numpy()
        for day, group in raw_pdf.groupby(raw_pdf.time_s // 86400, dropna=False)
        for feature in FEATURES
        if group[feature].count()
    }
    actual = queries.approx_feature_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in actual}) == len(actual) == 5 * len(values_by_group)
    for feature, day, percentile, count, estimate in actual:
        values = values_by_group[feature, day]
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.005) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.005) * count - 1


def test_approx_distinct_counts_by_hour_day_and_overall(spark, data_dir):
    raw_pdf = read_pandas(data_dir, "raw_transactions").dropna(subset="time_s")[
        list(VALUE_COLUMNS)
    ]
    periods = {
        "hour": raw_pdf.time_s // 3600,
        "day": raw_pdf.time_s // 86400,
        "all": raw_pdf.time_s * 0,
    }
    groups = {
        (grain, n): group
        for grain, index in periods.items()
        for n, group in raw_pdf.groupby(index)
    }
    actual = queries.approx_distinct_rollup(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for grain, index, count, distinct_amounts, distinct_transactions in actual:
        group = groups[grain, index]
        assert count == len(group)
        assert distinct_amounts == pytest.approx(
            group.amount.nunique(), rel=0.05, abs=2
        )
        assert distinct_transactions == pytest.approx(
            len(group.drop_duplicates()), rel=0.05, abs=2
        )


def test_rows_with_nulls_in_different_columns_are_distinct(spark, tmp_path):
    ones = dict.fromkeys(FEATURES, 1.0)
    rows = [transaction(**ones | {name: None}) for name in FEATURES]
    rollup_df = queries.approx_distinct_rollup(
        spark, write_tables(tmp_path, raw_transactions=rows)
    )
    assert {row.distinct_transactions for row in rollup_df.collect()} == {29}


def test_frequent_amounts_are_within_error_bounds(spark, data_dir):
    raw_pdf = read_pandas(data_dir, "raw_transactions")
    actual = queries.frequent_amounts(spark, data_dir).collect()
    assert {row.class_label for row in actual} <= {0, 1}
    for label in (0, 1):
        counts = raw_pdf[raw_pdf.class_label == label].amount.value_counts()
        total, reported = counts.sum(), [
            row for row in actual if row.class_label == label
        ]
        assert set(counts[counts >= 0.005 * total].index) <= {
            row.amount for row in reported
        }
        for row in reported:
            assert row.class_rows == total and counts[row.amount] >= 0.004 * total
            assert abs(row.estimated_count - counts[row.amount]) <= 0.001 * total


@pytest.mark.usefixtures("either_limits")
def test_audit_sample_contains_source_rows_distributed_over_time(spark, data_dir):
    select_list = (
        "risk_score, transaction_hour, velocity_1h, time_s, amount, class_label"
    )
    scored = run_sql(
        f"SELECT {select_list} FROM ({RISK_LEVELS}) ORDER BY 2, 3", data_dir
    )
    rows = list(zip(*scored.to_pydict().values()))
    actual = queries.audit_sample(spark, data_dir).collect()
    for level in ("LOW", "MEDIUM", "HIGH"):
        population = [row[1:] for row in rows if row[0] == level]
        sample = [row for row in actual if row.risk_score == level]
        indices = {population.index(row[3:]) for row in sample}
        assert len(indices) == min(100, len(population))
        assert sorted(row.sample_position for row in sample) == list(
            range(1, len(indices) + 1)
        )
        assert all(row.level_rows == len(population) for row in sample)
        if len(population) >= 1000:
            assert 28 <= sum(index < len(population) / 2 for index in indices) <= 72


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    raw_df = read_raw(spark, awkward_dir)
    baseline = set(sample_by_risk_level(raw_df, seed=4).collect())
    assert (
        set(sample_by_risk_level(raw_df.repartition(5, "v3"), seed=4).collect())
        == baseline
    )
    assert set(sample_by_risk_level(raw_df, seed=5).collect()) != baseline


def test_backtest_evaluates_rules_across_multiple_grids(spark):
    raw_df = frame(
        spark, "raw_transactions", [transaction(n, n) for n in range(1, 251)]
    )
    rule_columns = (
        "rule_id",
        "high_velocity",
        "high_amount",
        "medium_velocity",
        "medium_amount",
    )
    rules_df = frame(
        spark, "risk_rules", [dict.fromkeys(rule_columns, n) for n in range(250)]
    )
    high_risk_df = (
        backtest(raw_df, rules_df)
        .where("risk_score = 'HIGH'")
        .select("rule_id", "transactions")
    )
    assert sorted(high_risk_df.collect()) == [(n, 250 - n) for n in range(250)]


def test_backtest_returns_all_risk_levels_when_no_rows_are_labelled(spark):
    raw_df = frame(spark, "raw_transactions", [transaction(class_label=None)])
    rule_columns = (
        "rule_id",
        "high_velocity",
        "high_amount",
        "medium_velocity",
        "medium_amount",
    )
    actual = backtest(
        raw_df, frame(spark, "risk_rules", [dict.fromkeys(rule_columns, 1)])
    ).collect()
    assert sorted(actual) == [
        (1, level, 0, 0, 0, None, None) for level in ("HIGH", "LOW", "MEDIUM")
    ]
