"""Built-in investigation queries that run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.investigation import leads, lookalikes
from cardsieve.operators.velocity import SHORT_ORDER
from cardsieve.schema import KEY_COMPONENTS, KEY_FEATURES
from cardsieve.sources.scratch import stores_result
from cardsieve.sources.tables import read_messages, read_raw, read_table


@stores_result
def investigation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest HIGH-risk transactions per hour."""
    return leads.largest_high_risk(read_raw(spark, data_dir))


@stores_result
def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of HIGH-risk cases opened, closed and still open."""
    messages_df = read_messages(spark, data_dir, "sent_at", *SHORT_ORDER)
    return leads.open_cases(messages_df, read_table(spark, data_dir, "label_reviews"))


@stores_result
def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical charges posted in quick succession, suggesting double billing or a replay."""
    return leads.charge_chains(read_raw(spark, data_dir))


@stores_result
def similar_known_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three confirmed frauds most similar to each feed message."""
    messages_df = read_messages(spark, data_dir, *KEY_COMPONENTS)
    return lookalikes.find_nearest_frauds(messages_df, read_raw(spark, data_dir))


@stores_result
def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of similar messages that contain a known fraud."""
    messages_df = read_messages(spark, data_dir, "time_s", *KEY_FEATURES, "class_label")
    members_df = lookalikes.find_ring_members(messages_df)
    return members_df.select(
        "message_id", "ring_id", "ring_size", "ring_frauds", "ring_volume"
    )


@stores_result
def suspicion_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely missed frauds: messages connected to a confirmed one in the similarity graph."""
    messages_df = read_messages(spark, data_dir, "time_s", *KEY_FEATURES, "class_label")
    return lookalikes.find_suspects(messages_df)
