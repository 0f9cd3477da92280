"""The four models: a staging view, the feature table, the fact table and the hourly report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.clock import elapsed_hour
from cardsieve.functions.measures import total
from cardsieve.functions.risk import DEFAULT_RULE, DEFAULT_TIERS, RiskRule, SpendTiers
from cardsieve.operators.hourly import report_from_facts
from cardsieve.operators.joins import union_all
from cardsieve.operators.positions import with_row_number
from cardsieve.operators.velocity import FULL_ORDER
from cardsieve.relations import FACTS, FEATURE_TABLE, RAW, REPORT, STAGING
from cardsieve.schema import KEY_COMPONENTS, STAGED_NAMES
from cardsieve.sources.scratch import temporary_results
from cardsieve.sources.warehouse import Warehouse

_STAGED_COLUMNS = [f"{raw} AS {staged}" for raw, staged in STAGED_NAMES.items()]


def stage_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Rename raw columns to their staging names without changing values or dropping rows."""
    return raw_df.selectExpr(*_STAGED_COLUMNS)


def add_features(staged_df: DataFrame, tiers: SpendTiers = DEFAULT_TIERS) -> DataFrame:
    """Add elapsed hour, spend tier and velocity to staged rows."""
    enriched_df = staged_df.select(
        "*", elapsed_hour("transaction_time_seconds"), tiers.of("transaction_amount")
    )
    order_by = [STAGED_NAMES[name] for name in FULL_ORDER]
    return with_row_number(enriched_df, "transaction_hour", order_by, "velocity_1h")


def to_facts(features_df: DataFrame, rule: RiskRule = DEFAULT_RULE) -> DataFrame:
    """Select the fact columns used by investigators and add each transaction's risk level."""
    return features_df.select(
        "transaction_time_seconds",
        "transaction_hour",
        "transaction_amount",
        "amount_bucket",
        "velocity_1h",
        "is_fraud",
        *(STAGED_NAMES[name] for name in KEY_COMPONENTS),
        rule.level(F.col("velocity_1h"), F.col("transaction_amount")),
        "ingested_at",
    )


def publish_staging(warehouse: Warehouse) -> None:
    """Publish the staging view, which always reflects the current raw table."""
    query = f"SELECT {', '.join(_STAGED_COLUMNS)} FROM {warehouse.name(RAW)}"
    warehouse.publish_view(STAGING, query)


def restore_staging(warehouse: Warehouse) -> None:
    """Recreate the staging view if the session catalog has the raw table but not the view."""
    if warehouse.exists(RAW) and not warehouse.exists(STAGING):
        publish_staging(warehouse)


def staging_mirrors_raw(warehouse: Warehouse) -> bool:
    """Check whether the staging view only renames raw columns, so that one scan covers both."""
    raw_df = warehouse.read(RAW)
    staging_df = warehouse.read(STAGING)
    return set(raw_df.columns) == set(STAGED_NAMES) and staging_df.sameSemantics(
        stage_raw_rows(raw_df)
    )


def open_warehouse(spark: SparkSession, root: str, prefix: str = "") -> Warehouse:
    """Open a warehouse and register its tables, staging view and tier function for use in SQL."""
    warehouse = Warehouse.open(spark, root, prefix)
    restore_staging(warehouse)
    DEFAULT_TIERS.register(spark)
    return warehouse


def build_features(warehouse: Warehouse) -> None:
    """Rebuild the feature table. This is the only step that shuffles transactions."""
    with temporary_results():
        warehouse.replace(FEATURE_TABLE, add_features(warehouse.read(STAGING)))


def build_facts(warehouse: Warehouse, by_hour: bool = False) -> None:
    """Rebuild the fact table from the feature table, partitioned by hour if ``by_hour`` is set."""
    facts_df = to_facts(warehouse.read(FEATURE_TABLE))
    if by_hour:
        warehouse.replace_split(FACTS, facts_df, "transaction_hour")
    else:
        warehouse.replace(FACTS, facts_df)


def build_report(warehouse: Warehouse) -> None:
    """Rebuild the hourly report from the fact table."""
    warehouse.replace(REPORT, report_from_facts(warehouse.read(FACTS)))


BUILD_ORDER = {
    STAGING: publish_staging,
    FEATURE_TABLE: build_features,
    FACTS: build_facts,
    REPORT: build_report,
}


def build_all(warehouse: Warehouse, facts_by_hour: bool = False) -> None:
    """Rebuild every model from the raw table in dependency order.

    Set ``facts_by_hour`` if incremental merges will follow, so the first merge does not have to
    rewrite the whole fact table.
    """
    steps = BUILD_ORDER | {FACTS: partial(build_facts, by_hour=facts_by_hour)}
    for build in steps.values():
        build(warehouse)


def reconcile_models(warehouse: Warehouse) -> DataFrame:
    """Return each stored model's shape and totals. No model drops rows, so totals should match."""
    return union_all(
        _compute_model_totals(warehouse, relation) for relation in BUILD_ORDER
    )


def _compute_model_totals(warehouse: Warehouse, relation: str) -> DataFrame:
    df = warehouse.read(relation)
    is_view = (
        warehouse.spark.catalog.getTable(warehouse.name(relation)).tableType == "VIEW"
    )
    count_column, fraud_column, volume_column = (
        ("total_transactions", "total_fraud_transactions", "total_transaction_volume")
        if relation == REPORT
        else (F.lit(1), "is_fraud", "transaction_amount")
    )
    return df.agg(
        F.lit(relation).alias("relation_name"),
        F.lit("view" if is_view else "table").alias("kind"),
        F.lit(len(df.columns)).alias("column_count"),
        F.count("*").alias("row_count"),
        total(count_column).alias("transactions"),
        total(fraud_column).alias("fraud_cases"),
        total(volume_column).cast("double").alias("volume"),
    )
