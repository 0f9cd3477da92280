"""Similarity-based leads. There is no card id, so similar principal components act as a proxy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.faults import has_null
from cardsieve.functions.measures import is_fraud, total
from cardsieve.operators.hops import hops_from_sources
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.neighbours import nearest_neighbours
from cardsieve.operators.proximity import find_proximity_components
from cardsieve.operators.reach import Reach
from cardsieve.schema import KEY_COMPONENTS
from cardsieve.sources.scratch import materialize

# Two messages are similar when each of these columns differs by no more than its tolerance.
SIMILARITY_TOLERANCES = {"time_s": 600.0, **dict.fromkeys(KEY_COMPONENTS, 0.0625)}


def find_nearest_frauds(
    messages_df: DataFrame, history_df: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` confirmed frauds nearest to each message, measured on the key components."""
    is_complete = ~has_null(KEY_COMPONENTS)
    frauds_df = history_df.filter(is_fraud() & is_complete).selectExpr(
        *KEY_COMPONENTS, "time_s AS fraud_time_s", "amount AS fraud_amount"
    )
    return nearest_neighbours(
        messages_df.filter(is_complete), "message_id", frauds_df, KEY_COMPONENTS, k
    )


def find_ring_members(
    messages_df: DataFrame, tolerances: Reach = SIMILARITY_TOLERANCES
) -> DataFrame:
    """Return the messages in fraud rings, with their ring's id, size, fraud count and volume.

    A ring is a connected component of two or more similar messages with at least one fraud.
    """
    members_df = materialize(
        find_proximity_components(
            messages_df.filter(~has_null(tolerances)), "message_id", tolerances
        )
    )
    component_stats_df = members_df.groupBy("component").agg(
        F.min("message_id").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.count_if(is_fraud()).alias("ring_frauds"),
        total("amount").alias("ring_volume"),
    )
    rings_df = materialize(component_stats_df.filter("ring_frauds > 0"))
    return lookup_join(members_df, rings_df, ["component"]).drop("component")


def find_suspects(
    messages_df: DataFrame, tolerances: Reach = SIMILARITY_TOLERANCES
) -> DataFrame:
    """Return ring members not labelled as fraud, with their hop count to the nearest fraud."""
    members_df = find_ring_members(messages_df, tolerances).withColumns(
        {
            "component": F.col("ring_id"),
            "component_size": F.col("ring_size"),
            "is_source": is_fraud().eqNullSafe(True),
        }
    )
    hops_df = hops_from_sources(
        members_df.filter("ring_frauds < ring_size"), "message_id", tolerances
    )
    return hops_df.join(members_df.select("message_id", "amount"), "message_id")
