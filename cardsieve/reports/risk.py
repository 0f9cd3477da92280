"""Risk rule reports: level distributions, reason codes, backtests and audit samples."""

from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import elapsed_day
from cardsieve.functions.literals import sql_literal
from cardsieve.functions.measures import (
    decimals_as_doubles,
    high_precision_money,
    fraud_cases,
    fraud_volume,
    is_fraud,
    is_labelled,
    total,
)
from cardsieve.functions.risk import (
    DEFAULT_RULE,
    DEFAULT_TIERS,
    RISK_LEVELS,
    RiskRule,
    SpendTiers,
)
from cardsieve.operators.joins import union_all
from cardsieve.operators.ordering import (
    top_n_per_group,
    with_global_aggregates,
    with_running_aggregates,
)
from cardsieve.operators.velocity import (
    SHORT_ORDER,
    weighted_risk_rows,
    with_risk,
    with_velocity,
)
from cardsieve.sources.scratch import temporary_results
from cardsieve.sources.tables import create_local_dataframe
from cardsieve.sources.warehouse import Warehouse

RISK_AUDIT = "gold.risk_audit"

# Rules per backtest batch. A batch shares a threshold grid of at most (2 * rules + 1) ** 2 cells.
_RULES_PER_GRID = 100
_THRESHOLDS = ("high_velocity", "high_amount", "medium_velocity", "medium_amount")


def count_by_risk_level(
    transactions: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Count transactions per risk level, omitting empty levels."""
    by_level = weighted_risk_rows(transactions, rule=rule).groupBy("risk_score")
    return by_level.agg(F.sum("weight").alias("transactions")).filter(
        "transactions > 0"
    )


def tier_summary(
    transactions: DataFrame, tiers: SpendTiers = DEFAULT_TIERS
) -> DataFrame:
    """Summarise counts, fraud and amounts per spend tier, using the analyst-facing SQL function."""
    spark = transactions.sparkSession
    tiers.register(spark)
    summary = spark.sql(
        """
        SELECT amount_bucket, count(*) AS transactions, count_if(class_label = 1) AS fraud_cases,
               min(amount) AS min_amount, max(amount) AS max_amount, sum(amount) AS volume
        FROM (SELECT amount_bucket(amount) AS amount_bucket, amount, class_label FROM {rows})
        GROUP BY amount_bucket
        """,
        rows=transactions,
    )
    return with_global_aggregates(summary, all_rows=F.sum("transactions")).selectExpr(
        *summary.columns, "transactions / all_rows AS share"
    )


def rollup(transactions: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    """Aggregate by day, spend tier and risk level, including all subtotals.

    Transactions are pre-aggregated because the cube replicates each input row per grouping set.
    """
    dimensions = ("elapsed_day", "amount_bucket", "risk_score")
    measures = ("transactions", "fraud_cases", "volume", "fraud_volume")
    weighted_amount = high_precision_money(F.col("amount") * F.col("weight"))
    return (
        weighted_risk_rows(transactions, rule=rule)
        .groupBy(elapsed_day(), DEFAULT_TIERS.of(), "risk_score")
        .agg(
            F.sum("weight").alias("transactions"),
            total(F.when(is_fraud(), F.col("weight"))).alias("fraud_cases"),
            total(weighted_amount).alias("volume"),
            total(F.when(is_fraud(), weighted_amount)).alias("fraud_volume"),
        )
        .filter("transactions > 0")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("rollup_level", *dimensions, *measures)
        .transform(decimals_as_doubles)
    )


def record_reasons(
    warehouse: Warehouse, transactions: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Overwrite the audit table with each transaction's reason code and return hourly totals."""
    with temporary_results():
        reason = rule.reason(F.col("velocity_1h"), F.col("amount"))
        scored = with_risk(transactions, rule=rule).select("*", reason)
        audit = warehouse.replace(RISK_AUDIT, scored)
    return audit.groupBy("transaction_hour", "reason", "risk_score").agg(
        F.count("*").alias("transactions"),
        fraud_cases(),
        total("amount").alias("volume"),
    )


def backtest(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute totals, precision and recall per rule and risk level on labelled transactions."""
    labelled = with_velocity(transactions).filter(is_labelled())
    empty_result = create_local_dataframe(
        rules.sparkSession,
        [],
        "rule_id bigint, risk_score string, transactions bigint, fraud_cases bigint, "
        "fraud_volume double",
    )
    batches = batched(rules.toLocalIterator(), _RULES_PER_GRID)
    total_fraud_cases = F.sum("fraud_cases").over(Window.partitionBy("rule_id"))
    return union_all(
        [empty_result, *(_backtest_rule_batch(labelled, batch) for batch in batches)]
    ).select(
        "*",
        F.try_divide("fraud_cases", "transactions").alias("hit_rate"),
        F.try_divide("fraud_cases", total_fraud_cases).alias("recall"),
    )


def threshold_curve(
    transactions: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Compute precision and recall of the HIGH risk level at each candidate amount threshold."""
    total_fraud_cases = transactions.filter(is_fraud()).count()
    candidates = (
        weighted_risk_rows(transactions, rule=rule)
        .filter((F.col("velocity_1h") > rule.high_velocity) & is_labelled())
        .groupBy(F.col("amount").alias("threshold"))
        .agg(
            F.sum("weight").alias("rows"),
            total(F.when(is_fraud(), F.col("weight"))).alias("frauds"),
        )
        .filter("threshold IS NOT NULL AND `rows` > 0")
    )
    flagged_counts = with_running_aggregates(
        candidates, [], ["threshold"], ["rows", "frauds"]
    ).selectExpr(
        "threshold",
        "rows_in_all - rows_so_far AS flagged",
        "frauds_in_all - frauds_so_far AS fraud_cases",
    )
    return flagged_counts.select(
        "*",
        F.try_divide("fraud_cases", "flagged").alias("hit_rate"),
        F.try_divide("fraud_cases", F.lit(total_fraud_cases)).alias("recall"),
    )


def sample_by_risk_level(
    transactions: DataFrame,
    sample_size: int = 100,
    seed: int = 0,
    rule: RiskRule = DEFAULT_RULE,
) -> DataFrame:
    """Return a stratified random sample of up to ``sample_size`` transactions per risk level.

    Hour and velocity form a unique key, even for duplicate rows, so sorting by their hash gives
    the same sample for a given seed regardless of input order or partitioning.
    """
    key_columns = ("transaction_hour", "velocity_1h")
    sort_keys = [F.xxhash64(F.lit(seed), *key_columns), *key_columns]
    scored = with_risk(transactions, rule=rule)
    level_counts = count_by_risk_level(transactions, rule).withColumnRenamed(
        "transactions", "level_rows"
    )
    return (
        top_n_per_group(
            scored, ["risk_score"], sort_keys, sample_size, "sample_position"
        )
        .join(
            F.broadcast(level_counts), "risk_score"
        )  # Safe to broadcast: one row per level
        .select(
            "risk_score", "sample_position", "level_rows", *key_columns, *SHORT_ORDER
        )
    )


def _backtest_rule_batch(labelled: DataFrame, rules: Sequence[Row]) -> DataFrame:
    """Pre-aggregate rows into velocity and amount buckets, then evaluate each rule per bucket."""
    velocities = {
        rule[name] for rule in rules for name in ("high_velocity", "medium_velocity")
    }
    amounts = {
        rule[name] for rule in rules for name in ("high_amount", "medium_amount")
    }
    buckets = labelled.groupBy(
        _threshold_bucket("velocity_1h", velocities),
        _threshold_bucket("amount", amounts),
    ).agg(
        F.max("velocity_1h").alias("velocity_1h"),
        F.max("amount").alias("amount"),
        F.count("*").alias("transactions"),
        fraud_cases(),
        fraud_volume(),
    )
    fields = ("rule_id", *_THRESHOLDS)
    rule_structs = ", ".join(
        f"struct({', '.join(f'{sql_literal(rule[name])} AS {name}' for name in fields)})"
        for rule in rules
    )
    level = RiskRule(*map(F.col, _THRESHOLDS)).level(
        F.col("velocity_1h"), F.col("amount")
    )
    # An empty bucket ensures every rule reports all risk levels, even with no labelled rows.
    empty_bucket = create_local_dataframe(
        labelled.sparkSession, [(0,)], "transactions bigint"
    )
    return (
        union_all([buckets, empty_bucket])
        .selectExpr("*", f"inline(array({rule_structs}))")
        .withColumn("risk_score", F.explode(F.lit(list(RISK_LEVELS))))
        .groupBy("rule_id", "risk_score")
        .agg(
            *(
                total(F.when(level == F.col("risk_score"), F.col(name))).alias(name)
                for name in ("transactions", "fraud_cases", "fraud_volume")
            )
        )
    )


def _threshold_bucket(column: str, thresholds: Iterable[float]) -> Column:
    """Bucket by number of thresholds exceeded, so values in a bucket are scored identically."""
    indicators = (
        f"IF({column} > {sql_literal(threshold)}, 1, 0)" for threshold in thresholds
    )
    return F.expr(" + ".join(indicators)).alias(f"{column}_band")
