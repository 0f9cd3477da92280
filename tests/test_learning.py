"""Validate statistics and models against NumPy reference implementations and held-out messages."""

from collections import Counter
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from cardsieve.learning import queries, scorecard, unlabelled
from cardsieve.operators.sql import SCORED_RAW
from cardsieve.schema import COMPONENTS, FEATURES, KEY_COMPONENTS, KEY_FEATURES
from cardsieve.sources.tables import read_raw
from tests.support import (
    assert_same_rows,
    auc,
    message,
    read_pandas,
    reopen_warehouse,
    run_sql,
    transaction,
    write_tables,
)

FEATURE_COLUMNS = list(KEY_FEATURES)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def raw(data_dir):
    return read_pandas(data_dir, "raw_transactions")


@pytest.fixture
def labelled(raw):
    return raw[raw.class_label.isin([0, 1])]


def newton_fit(train_pdf):
    """Fit the scorecard's L2-regularised logistic regression using Newton's method.

    Return the optimal weights (intercept last) and a function that computes log-odds.
    """
    means = train_pdf[FEATURE_COLUMNS].mean()
    stddevs = train_pdf[FEATURE_COLUMNS].std(ddof=0)

    def build_design_matrix(pdf):
        return np.c_[(pdf[FEATURE_COLUMNS] - means) / stddevs, np.ones(len(pdf))]

    x = build_design_matrix(train_pdf)
    y = train_pdf.class_label.to_numpy(dtype=float)
    weights, ridge = np.zeros(9), np.diag([0.001] * 8 + [0])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) / len(y) + ridge @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(y) + ridge, gradient)
    return weights, lambda pdf: (build_design_matrix(pdf) * weights).sum(axis=1)


def test_correlations_match_pandas(spark, data_dir, raw):
    values = raw[list(FEATURES)].assign(
        class_label=raw.class_label[raw.class_label.isin([0, 1])]
    )
    expected = []
    for a, b in combinations(values, 2):
        pairs = values[[a, b]].dropna()
        has_variance = (pairs.nunique() > 1).all()
        expected.append(
            (a, b, len(pairs), float(pairs[a].corr(pairs[b])) if has_variance else None)
        )
    assert_same_rows(queries.feature_correlation(spark, data_dir).collect(), expected)


def test_correlation_handles_large_offset_and_pairwise_constant_column(spark, tmp_path):
    rows = [transaction(v1=1e12 + n, v2=-n, v3=0.1, v4=n) for n in range(30)]
    rows.append(transaction(v1=None, v3=5.0, v4=None))
    actual = queries.feature_correlation(
        spark, write_tables(tmp_path, 3, raw_transactions=rows)
    )
    pairs = {row[:2]: row[2:] for row in actual.collect()}
    assert pairs["v1", "v2"] == (30, pytest.approx(-1))
    assert pairs["v3", "v4"] == (30, None)


def test_principal_components_match_eigendecomposition(spark, data_dir, raw):
    covariance = raw[list(COMPONENTS)].dropna().cov().to_numpy()
    actual = (
        queries.principal_components(spark, data_dir).orderBy("component").toPandas()
    )
    axes = np.stack(actual.loadings)
    variances = actual.eigenvalue.to_numpy()
    assert np.allclose(variances, np.linalg.eigvalsh(covariance)[::-1])
    assert np.allclose(axes @ axes.T, np.eye(28))
    assert np.allclose(axes @ covariance, variances[:, None] * axes)
    assert np.allclose(actual.explained_share, variances / variances.sum())
    assert np.allclose(actual.cumulative_share, actual.explained_share.cumsum())


def test_fraud_patterns_match_brute_force(spark, data_dir, labelled):
    values = labelled[list(COMPONENTS)]
    z_scores = (values - values.mean()) / values.std(ddof=0) * (values.nunique() > 1)
    total_counts, fraud_counts = Counter(), Counter()
    for row, label in zip(z_scores.to_numpy(), labelled.class_label):
        items = [
            f"{v}_{'low' if z < 0 else 'high'}"
            for v, z in zip(COMPONENTS, row)
            if abs(z) > 2
        ]
        patterns = [
            ",".join(itemset)
            for size in (1, 2, 3)
            for itemset in combinations(items, size)
        ]
        total_counts.update(patterns)
        fraud_counts.update(patterns * int(label))
    expected = [
        (
            pattern,
            count,
            total_counts[pattern],
            count / total_counts[pattern] / labelled.class_label.mean(),
        )
        for pattern, count in fraud_counts.items()
        if count >= 2 and 20 * count >= labelled.class_label.sum()
    ]
    assert expected
    assert_same_rows(queries.fraud_patterns(spark, data_dir).collect(), expected)


def test_greedy_rules_match_reference(spark, data_dir, labelled):
    def matches(feature, direction, threshold):
        return (np.less if direction == "below" else np.greater)(
            labelled[feature], threshold
        )

    def evaluate_rule(rule):
        labels = labelled.class_label[matches(*rule)]
        true_positives = int((labels == 1).sum())
        false_positives = int((labels == 0).sum())
        return true_positives, false_positives, 10 * true_positives - false_positives

    expected = []
    for position in range(1, 9):
        rules = product(KEY_COMPONENTS, ("below", "above"), range(-10, 11))
        best_rule = max(rules, key=lambda rule: evaluate_rule(rule)[2])
        if evaluate_rule(best_rule)[2] <= 0:
            break
        expected.append((position, *best_rule, *evaluate_rule(best_rule)))
        labelled = labelled[~matches(*best_rule)]
    assert_same_rows(queries.greedy_rule_list(spark, data_dir).collect(), expected)


def test_tree_leaves_partition_rows_and_rank_fraud(spark, data_dir, labelled):
    rows = labelled.dropna(subset=FEATURE_COLUMNS)
    fraud_share = pd.Series(np.nan, rows.index)
    for leaf in queries.fraud_tree_rules(spark, data_dir).collect():
        leaf_rows = rows
        for feature, operator, threshold in leaf.conditions:
            leaf_rows = leaf_rows[
                (leaf_rows[feature] <= threshold) == (operator == "le")
            ]
        assert len(leaf.conditions) <= 4 and fraud_share[leaf_rows.index].isna().all()
        assert (leaf.transactions, leaf.fraud_cases) == (
            len(leaf_rows),
            leaf_rows.class_label.sum(),
        )
        fraud_share[leaf_rows.index] = leaf.fraud_share
    assert fraud_share.notna().all() and auc(fraud_share, rows.class_label) >= 0.85


def test_scorecard_matches_newton_solution(spark, data_dir, labelled):
    rows = labelled.dropna(subset=FEATURE_COLUMNS)
    actual = queries.fraud_scorecard(spark, data_dir).toPandas().set_index("term")
    assert np.allclose(
        actual.weight[[*FEATURE_COLUMNS, "intercept"]], newton_fit(rows)[0], atol=0.002
    )
    assert np.allclose(
        actual.feature_mean[FEATURE_COLUMNS], rows[FEATURE_COLUMNS].mean()
    )
    assert np.allclose(
        actual.feature_stddev[FEATURE_COLUMNS], rows[FEATURE_COLUMNS].std(ddof=0)
    )
    assert list(actual.training_rows) == [len(rows)] * 9


def test_cutoff_costs_match_reference(spark, data_dir):
    model = scorecard.fit_scorecard(read_raw(spark, data_dir))
    messages = read_pandas(data_dir, "transaction_feed").query("class_label in (0, 1)")
    terms = ((messages[s.feature] - s.mean) / s.stddev for s in model.scales)
    log_odds = model.intercept + sum(
        weight * term for weight, term in zip(model.weights, terms)
    )
    score_pct = (100 / (1 + np.exp(-log_odds))).fillna(0)
    is_fraud = messages.class_label == 1
    expected = []
    for cutoff in range(101):
        flagged = score_pct >= cutoff
        loss = messages.amount[is_fraud & ~flagged].sum()
        expected.append(
            (
                cutoff,
                flagged.sum(),
                (is_fraud & flagged).sum(),
                loss,
                5 * flagged.sum() + loss,
            )
        )
    assert_same_rows(queries.scorecard_cutoffs(spark, data_dir).collect(), expected)


def test_saved_model_round_trips_and_ignores_constant_feature(
    spark, warehouse, awkward_dir
):
    model = scorecard.fit_classifier(read_raw(spark, awkward_dir))
    scorecard.save(warehouse, scorecard.CLASSIFIER, model)
    assert scorecard.load(reopen_warehouse(warehouse), scorecard.CLASSIFIER) == model
    constant_index = FEATURES.index("v27")
    assert (model.scales[constant_index].stddev, model.weights[constant_index]) == (
        0,
        0,
    )


def test_classifier_ranks_unseen_fraud(spark, data_dir):
    actual = queries.fraud_classifier(spark, data_dir).toArrow().to_pandas()
    assert sorted(actual.message_id) == sorted(
        read_pandas(data_dir, "transaction_feed").message_id
    )
    assert actual.fraud_probability.between(0, 1).all()
    assert auc(actual.fraud_probability, actual.class_label) >= 0.85


def test_walk_forward_validation_matches_reference(spark, data_dir):
    rows = run_sql(
        f"FROM {SCORED_RAW} WHERE time_s >= 0 AND class_label IN (0, 1)", data_dir
    )
    rows = rows.to_pandas().dropna(subset=FEATURE_COLUMNS)
    expected = []
    for day, test in rows.groupby(rows.time_s // 86400):
        train = rows[rows.time_s < day * 86400]
        if train.class_label.nunique() == test.class_label.nunique() == 2:
            model_auc = auc(newton_fit(train)[1](test), test.class_label)
            rule_auc = auc(
                test.risk_score.map(["LOW", "MEDIUM", "HIGH"].index), test.class_label
            )
            counts = (len(train), len(test), test.class_label.sum())
            aucs = (pytest.approx(model_auc, abs=0.002), pytest.approx(rule_auc))
            expected.append((day, *counts, *aucs))
    actual = queries.walk_forward_validation(spark, data_dir).collect()
    assert expected and sorted(map(tuple, actual)) == expected


@pytest.mark.usefixtures("either_limits")
def test_calibration_matches_isotonic_regression(spark, data_dir, labelled):
    expected = []
    for feature in ("v14", "v17"):
        counts = labelled.groupby(feature).class_label.agg(["size", "sum"])
        pools = []
        for n_rows, n_frauds in counts.to_numpy():
            pool = np.array([n_frauds, n_rows, 1])
            while pools and pools[-1][0] / pools[-1][1] < pool[0] / pool[1]:
                pool += pools.pop()
            pools.append(pool)
        fitted = [
            n_frauds / n_rows
            for n_frauds, n_rows, width in pools
            for _ in range(int(width))
        ]
        expected += [
            (feature, *row, float(p)) for row, p in zip(counts.itertuples(), fitted)
        ]
    assert_same_rows(queries.risk_calibration(spark, data_dir).collect(), expected)


def test_anomaly_scores_match_mahalanobis_distance_and_rank_fraud(spark, sample_dir):
    history = read_pandas(sample_dir, "raw_transactions")[list(COMPONENTS)].dropna()
    messages = (
        read_pandas(sample_dir, "transaction_feed").set_index("message_id").sort_index()
    )
    actual = queries.anomaly_scores(spark, sample_dir).orderBy("message_id").toPandas()
    centred = (messages[list(COMPONENTS)] - history.mean()).to_numpy()
    expected = np.sqrt((centred @ np.linalg.inv(history.cov()) * centred).sum(axis=1))
    complete = ~np.isnan(expected)
    assert list(actual.message_id) == list(messages.index) and list(
        actual.complete
    ) == list(complete)
    assert np.allclose(actual.anomaly_score, expected, equal_nan=True)
    assert auc(actual.anomaly_score[complete], messages.class_label[complete]) >= 0.8


def test_segments_converge_with_correct_metrics_and_near_reference_error(
    spark, data_dir, raw
):
    rows = raw.dropna(subset=list(COMPONENTS))
    points = rows[list(COMPONENTS)].to_numpy()

    def assign_clusters(centroids):
        errors = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return errors.argmin(axis=1), errors.min(axis=1)

    def compute_centroids(clusters):
        return np.array(
            [points[clusters == index].mean(axis=0) for index in np.unique(clusters)]
        )

    def compute_kmeans_cost(seed):
        centroids = np.random.default_rng(seed).choice(points, 8, replace=False)
        for _ in range(20):
            centroids = compute_centroids(assign_clusters(centroids)[0])
        return assign_clusters(centroids)[1].sum()

    actual = (
        queries.transaction_segments(spark, data_dir).orderBy("segment_id").toPandas()
    )
    clusters, errors = assign_clusters(np.stack(actual.centre))
    assert list(actual.segment_id) == list(range(1, 9))
    assert list(actual.transactions) == list(np.bincount(clusters))
    assert list(actual.fraud_cases) == list(
        np.bincount(clusters, rows.class_label == 1)
    )
    assert np.allclose(actual.squared_error, np.bincount(clusters, errors))
    assert (
        (points - compute_centroids(clusters)[clusters]) ** 2
    ).sum() > 0.99 * errors.sum()
    assert errors.sum() <= 1.1 * min(map(compute_kmeans_cost, range(10)))


def test_fewer_distinct_points_than_segments(spark, tmp_path):
    rows = [transaction(v1=0.1 * (n % 3)) for n in range(21)]
    actual = queries.transaction_segments(
        spark, write_tables(tmp_path, 3, raw_transactions=rows)
    )
    assert [(row.transactions, row.squared_error) for row in actual.collect()] == [
        (7, 0)
    ] * 3


def test_segments_recover_from_poor_centroids_and_empty_clusters(
    spark, tmp_path, monkeypatch
):
    distant_centroids = [np.full(28, 1000.0 * n) for n in range(8)]
    monkeypatch.setattr(unlabelled, "_best_centres", lambda *_: distant_centroids)
    rows = [transaction(v1=10.0 * (n % 8), v2=n // 8) for n in range(16)]
    actual = queries.transaction_segments(
        spark, write_tables(tmp_path, raw_transactions=rows)
    )
    assert [(row.transactions, row.squared_error) for row in actual.collect()] == [
        (2, 0.5)
    ] * 8


def test_kmeans_partition_size_is_bounded(spark, monkeypatch):
    original_fit, sizes = unlabelled.KMeans.fit, []

    def fit_and_record_partition_sizes(estimator, vectors_df):
        sizes.extend(
            vectors_df.selectExpr("spark_partition_id()").toPandas().value_counts()
        )
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(unlabelled.KMeans, "fit", fit_and_record_partition_sizes)
    df = spark.range(0, 600_000, 1, 1).selectExpr(
        "double(id % 2) AS v1", "0 AS class_label"
    )
    actual = unlabelled.segment(df, segments=2, starts=1, columns=["v1"]).collect()
    assert sorted(row[1:] for row in actual) == [
        ([0.0], 300_000, 0, 0),
        ([1.0], 300_000, 0, 0),
    ]
    assert sum(sizes) == 600_000 and max(sizes) <= 250_000


def test_forecast_is_no_worse_than_seasonal_mean_baseline(spark, sample_dir):
    times = read_pandas(sample_dir, "raw_transactions").time_s
    counts = np.bincount((times[times >= 0] // 3600).astype(int))
    result = (
        queries.volume_forecast(spark, sample_dir)
        .orderBy("transaction_hour")
        .toPandas()
    )
    baseline = [
        counts[hour % 24 : hour : 24].mean() for hour in result.transaction_hour
    ]
    assert list(result.actual) == list(counts[-24:])
    assert (result.forecast - result.actual).abs().mean() <= (
        baseline - result.actual
    ).abs().mean()


def test_forecast_ignores_held_out_day_and_requires_three_days(spark, tmp_path):
    def run_forecast(name, hours):
        rows = [transaction(3600.0 * hour) for hour in hours]
        result = queries.volume_forecast(
            spark, write_tables(tmp_path / name, raw_transactions=rows)
        )
        return sorted(result.select("transaction_hour", "forecast").collect())

    baseline = run_forecast("quiet", [0, 0, 25, 71])
    assert len(baseline) == 24 and baseline == run_forecast(
        "busy", [0, 0, 25, *range(48, 72), 48, 48]
    )
    assert run_forecast("short", [0, 70]) == []


def test_single_class_training_data_with_zero_variance(spark, tmp_path):
    feed = [message(1), message(2, v1=9.0), message(3, v9=None)]
    data_dir = write_tables(
        tmp_path, raw_transactions=[transaction()] * 3, transaction_feed=feed
    )
    for query in (
        queries.fraud_scorecard,
        queries.principal_components,
        queries.fraud_patterns,
    ):
        assert query(spark, data_dir).isEmpty()
    assert queries.fraud_tree_rules(spark, data_dir).collect() == [(1, [], 3, 0, 0.0)]
    predictions = queries.fraud_classifier(spark, data_dir).collect()
    assert [row.fraud_probability for row in predictions] == [0.5] * 3
    scores = queries.anomaly_scores(spark, data_dir).collect()
    assert sorted(scores) == [(1, True, 0.0), (2, True, 8.0), (3, False, None)]


@pytest.mark.parametrize(
    "query",
    [
        queries.principal_components,
        queries.fraud_patterns,
        queries.greedy_rule_list,
        queries.fraud_tree_rules,
        queries.fraud_scorecard,
        queries.scorecard_cutoffs,
        queries.fraud_classifier,
        queries.walk_forward_validation,
        queries.risk_calibration,
        queries.anomaly_scores,
        queries.transaction_segments,
        queries.volume_forecast,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
