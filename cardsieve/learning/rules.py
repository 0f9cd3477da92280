"""Interpretable rules learned from the data, intended to replace the hand-written rule."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cardsieve.functions.faults import has_null
from cardsieve.functions.literals import sql_literal
from cardsieve.functions.measures import fraud_cases, is_fraud, is_labelled
from cardsieve.learning.scaling import FeatureScale, compute_dataset_stats
from cardsieve.operators.distribution import unpivot_features
from cardsieve.schema import COMPONENTS, KEY_COMPONENTS, KEY_FEATURES
from cardsieve.sources.scratch import materialize, scratch_path, temporary_results
from cardsieve.sources.tables import create_local_dataframe

_THRESHOLDS = range(-10, 11)


class ThresholdRule(NamedTuple):
    """A strict threshold on one feature, with its match counts and gain at selection time."""

    feature: str
    direction: str
    threshold: int
    fraud_cases: int
    false_alarms: int
    gain: int


def mine_extreme_patterns(
    transactions: DataFrame,
    z_threshold: float = 2,
    min_support_pct: int = 5,
    max_size: int = 3,
) -> DataFrame:
    """Return itemsets of extreme components that are frequent in fraud rows, with their lift.

    Each row's extremes are encoded as a bitmask with two bits per component, so rows with the same
    mask are aggregated before subsets are generated. Items below the minimum support among fraud
    rows cannot be in any frequent itemset and are masked out first.
    """
    labelled = transactions.filter(is_labelled())
    stats = compute_dataset_stats(labelled, COMPONENTS)
    item_names = [f"{name}_{side}" for name in COMPONENTS for side in ("low", "high")]
    mask_sql = " + ".join(
        _extreme_bit_sql(s, 2 * i, z_threshold) for i, s in enumerate(stats.scales)
    )
    min_fraud_count = max(2, -(-min_support_pct * stats.frauds // 100))
    fraud_masks = labelled.filter(is_fraud()).select(F.expr(mask_sql).alias("extremes"))
    item_counts = (
        fraud_masks.select(F.explode(_bit_positions("extremes")).alias("bit"))
        .groupBy("bit")
        .count()
    )
    frequent_mask = sum(
        1 << bit for bit, count in item_counts.collect() if count >= min_fraud_count
    )
    mask_counts = labelled.groupBy(
        F.expr(f"({mask_sql}) & {frequent_mask}L").alias("extremes")
    ).agg(F.count_if(is_fraud()).alias("frauds"), F.count("*").alias("total"))

    pattern = F.transform(
        _bit_positions("subset"), lambda bit: F.get(F.lit(item_names), bit)
    )
    precision = F.col("fraud_rows") / F.col("all_rows")
    return (
        _explode_subsets(mask_counts, "extremes", max_size)
        .groupBy("subset")
        .agg(F.sum("frauds").alias("fraud_rows"), F.sum("total").alias("all_rows"))
        .filter(F.col("fraud_rows") >= min_fraud_count)
        .select(
            F.array_join(pattern, ",").alias("pattern"),
            "fraud_rows",
            "all_rows",
            F.try_divide(precision * stats.rows, F.lit(stats.frauds)).alias("lift"),
        )
    )


def fit_greedy_rules(
    transactions: DataFrame,
    max_rules: int = 8,
    fraud_weight: int = 10,
    features: Sequence[str] = KEY_COMPONENTS,
) -> DataFrame:
    """Fit an ordered list of threshold rules, each maximising gain on the rows still unmatched.

    A rule gains ``fraud_weight`` per fraud and loses 1 per false positive. The table is scanned
    once, binning each value relative to the integer thresholds. The bin index is floor plus
    ceiling: twice the threshold for a value equal to one, and odd for a value between two.
    """
    min_bin = 2 * _THRESHOLDS[0] - 1
    max_bin = 2 * _THRESHOLDS[-1] + 1
    bin_exprs = [
        F.expr(
            f"CASE WHEN {name} < {_THRESHOLDS[0]} THEN {min_bin} WHEN {name} > {_THRESHOLDS[-1]} "
            f"THEN {max_bin} ELSE floor({name}) + ceil({name}) END AS {name}"
        )
        for name in features
    ]
    grouped_by_bin = transactions.filter(is_labelled()).groupBy(*bin_exprs)
    selected_rules: list[ThresholdRule] = []
    with temporary_results():
        unmatched = materialize(
            grouped_by_bin.agg(fraud_cases(), F.count_if(~is_fraud()).alias("legit"))
        )
        while len(selected_rules) < max_rules:
            values = unpivot_features(unmatched, features, ["fraud_cases", "legit"])
            histogram = (
                values.groupBy("feature", "value").sum("fraud_cases", "legit").collect()
            )
            best_rule = max(
                _generate_candidate_rules(histogram, features, fraud_weight),
                key=lambda rule: rule.gain,
            )
            if best_rule.gain <= 0:
                break
            selected_rules.append(best_rule)
            operator = "<" if best_rule.direction == "below" else ">"
            unmatched = unmatched.filter(
                f"({best_rule.feature} {operator} {2 * best_rule.threshold}) IS NOT TRUE"
            )
    return create_local_dataframe(
        transactions.sparkSession,
        [(position, *rule) for position, rule in enumerate(selected_rules, start=1)],
        "rule_position int, feature string, direction string, threshold int, fraud_cases bigint, "
        "false_alarms bigint, gain bigint",
    )


def fit_tree_segments(
    transactions: DataFrame, max_depth: int = 4, features: Sequence[str] = KEY_FEATURES
) -> DataFrame:
    """Fit a shallow decision tree and return each leaf's conditions and exact counts.

    Both classes get equal total weight, since the rare fraud rows would otherwise barely affect
    the splits. A regression tree is used because a classifier would merge leaves that predict the
    same class with different fraud rates.
    """
    spark = transactions.sparkSession
    complete_rows = transactions.filter(is_labelled() & ~has_null(features))
    stats = compute_dataset_stats(complete_rows)
    paths = [[]]
    if stats.has_both_labels:
        fraud_weight = (stats.rows - stats.frauds) / stats.frauds
        training_data = complete_rows.select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col("class_label").cast("double").alias("label"),
            F.when(is_fraud(), fraud_weight).otherwise(1.0).alias("weight"),
        )
        estimator = DecisionTreeRegressor(
            maxDepth=max_depth, maxBins=64, weightCol="weight", seed=0
        )
        model_dir = scratch_path(spark, "tree")
        estimator.fit(training_data).save(model_dir)
        nodes = {
            node.id: node for node in spark.read.parquet(f"{model_dir}/data").collect()
        }
        paths = list(_iter_leaf_paths(nodes, 0, features))

    when_clauses = " ".join(
        f"WHEN {_path_to_predicate(path)} THEN {leaf_id}"
        for leaf_id, path in enumerate(paths, start=1)
    )
    leaves = create_local_dataframe(
        spark,
        enumerate(paths, start=1),
        "leaf_id int, conditions array<struct<feature:string,side:string,threshold:double>>",
    )
    counts = complete_rows.groupBy(F.expr(f"CASE {when_clauses} END AS leaf_id")).agg(
        F.count("*").alias("transactions"), fraud_cases()
    )
    fraud_share = F.col("fraud_cases") / F.col("transactions")
    return leaves.join(counts, "leaf_id").withColumn("fraud_share", fraud_share)


def _extreme_bit_sql(scale: FeatureScale, low_bit: int, z_threshold: float) -> str:
    z_score_sql = scale.standardised()
    return (
        f"CASE WHEN {z_score_sql} < {-z_threshold} THEN {1 << low_bit}L "
        f"WHEN {z_score_sql} > {z_threshold} THEN {2 << low_bit}L ELSE 0L END"
    )


def _bit_positions(mask_col: str) -> Column:
    return F.expr(f"filter(sequence(0, 62), bit -> getbit({mask_col}, bit) = 1)")


def _explode_subsets(df: DataFrame, mask_col: str, max_size: int) -> DataFrame:
    """Explode each mask into one row per ``subset`` of 1 to ``max_size`` bits, built low to high."""
    df = df.withColumns(
        {"bits": _bit_positions(mask_col), "subset": F.lit(0).cast("long")}
    )
    for size in range(max_size):
        higher_bits_sql = f"filter(bits, bit -> bit_count(subset) = {size} AND shiftleft(1L, bit) > subset)"
        supersets_sql = (
            f"transform({higher_bits_sql}, bit -> subset + shiftleft(1L, bit))"
        )
        df = df.withColumn(
            "subset", F.expr(f"explode(array_append({supersets_sql}, subset))")
        )
    return df.filter("subset > 0")


def _generate_candidate_rules(
    histogram: Sequence[Row], features: Sequence[str], fraud_weight: int
) -> Iterator[ThresholdRule]:
    """Yield every candidate rule with its match counts and gain, in tie-breaking order."""
    directions = (("below", -1), ("above", 1))
    for feature, (direction, sign), threshold in product(
        features, directions, _THRESHOLDS
    ):
        matched_counts = [
            (fraud_count, legit_count)
            for name, bin_index, fraud_count, legit_count in histogram
            if name == feature and sign * (bin_index - 2 * threshold) > 0
        ]
        true_positives, false_positives = map(sum, zip((0, 0), *matched_counts))
        gain = fraud_weight * true_positives - false_positives
        yield ThresholdRule(
            feature, direction, threshold, true_positives, false_positives, gain
        )


def _iter_leaf_paths(
    nodes: Mapping[int, Row], node_id: int, features: Sequence[str]
) -> Iterator[list[tuple[str, str, float]]]:
    """Yield the split conditions on the path from a node to each leaf below it."""
    node = nodes[node_id]
    if node.leftChild < 0:
        yield []
        return
    feature = features[node.split.featureIndex]
    threshold = node.split.leftCategoriesOrThreshold[0]
    for side, child_id in (("le", node.leftChild), ("gt", node.rightChild)):
        for subpath in _iter_leaf_paths(nodes, child_id, features):
            yield [(feature, side, threshold), *subpath]


def _path_to_predicate(path: Sequence[tuple[str, str, float]]) -> str:
    conditions = (
        f"{name} {'<=' if side == 'le' else '>'} {sql_literal(threshold)}"
        for name, side, threshold in path
    )
    return " AND ".join(["true", *conditions])
