"""Transaction-level leads: the investigation queue, review backlog and repeated charges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import elapsed_hour, elapsed_periods
from cardsieve.functions.measures import high_precision_money, fraud_cases
from cardsieve.functions.risk import DEFAULT_RULE, RiskRule
from cardsieve.operators.joins import broadcast_if_small, join_null_safe, lookup_join
from cardsieve.operators.ordering import (
    ascending,
    top_n_per_group,
    with_running_aggregates,
)
from cardsieve.operators.velocity import FULL_ORDER, SHORT_ORDER, with_risk
from cardsieve.plans.labels import filter_conclusive_reviews
from cardsieve.schema import FEATURES
from cardsieve.sources.scratch import materialize

_HOUR = "transaction_hour"


def largest_high_risk(
    transactions_df: DataFrame, top_n: int = 20, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Return the ``top_n`` largest HIGH-risk transactions per hour, with their velocities.

    Only an hour's first ``rule.opening_size`` rows can exceed the high amount threshold without
    being HIGH, so that many extra candidates suffice. A candidate's velocity is derived from the
    row counts of the gaps before it, which avoids sorting, shuffling or fanning out the table.
    """
    with_hour_df = transactions_df.select("*", elapsed_hour())
    high_amount_df = with_hour_df.filter(F.col("amount") > rule.high_amount)
    largest_first = [F.desc("amount"), *ascending(FULL_ORDER)]
    output_cols = (*SHORT_ORDER, "v14", "v17")
    max_candidates = top_n + rule.opening_size
    candidates_df = materialize(
        top_n_per_group(
            high_amount_df, [_HOUR], largest_first, max_candidates, "place"
        ).select(_HOUR, "place", *output_cols)
    )

    hour_window = Window.partitionBy(_HOUR).orderBy("time_s", "amount", "place")
    tie_rank = F.row_number().over(
        Window.partitionBy(_HOUR, "time_s", "amount").orderBy("place")
    )
    high_risk_df = (
        candidates_df.withColumn("gap", F.row_number().over(hour_window) - 1)
        .transform(
            join_null_safe,
            _count_rows_per_gap(with_hour_df, candidates_df, max_candidates),
            [_HOUR, "gap"],
            "left",
        )
        .withColumn(
            "velocity_1h", F.zeroifnull(F.sum("count").over(hour_window)) + tie_rank
        )
        .filter(F.col("velocity_1h") > rule.high_velocity)
    )
    queue_df = top_n_per_group(
        high_risk_df, [_HOUR], ["place"], top_n, "queue_position"
    )
    return queue_df.select(_HOUR, "queue_position", "velocity_1h", *output_cols)


def open_cases(
    messages_df: DataFrame, reviews_df: DataFrame, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Return the HIGH-risk review backlog at the end of each clock hour with case activity.

    A case opens when its message is sent and closes with its first conclusive verdict.
    """
    scored_df = with_risk(
        materialize(messages_df), (*SHORT_ORDER, "message_id", "sent_at"), rule
    )
    verdicts_df = (
        filter_conclusive_reviews(reviews_df)
        .groupBy("message_id")
        .agg(F.min("reviewed_at").alias("decided_at"))
    )
    closed_at = "IF(decided_at < sent_at, sent_at, decided_at)"
    hourly_deltas_df = (
        scored_df.filter("risk_score = 'HIGH'")
        .join(verdicts_df, "message_id", "left")
        .selectExpr(
            "amount", f"stack(2, sent_at, 1, {closed_at}, -1) AS (changed_at, step)"
        )
        .groupBy(F.window("changed_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count_if(F.col("step") > 0).alias("opened"),
            F.count_if(F.col("step") < 0).alias("closed"),
            F.sum("step").alias("cases"),
            F.sum(high_precision_money(F.col("amount") * F.col("step"))).alias(
                "volume"
            ),
        )
    )
    return with_running_aggregates(
        hourly_deltas_df, [], ["hour_start"], ["cases", "volume"]
    ).selectExpr(
        "hour_start",
        "opened",
        "closed",
        "cases_so_far AS open_cases",
        "double(volume_so_far) AS open_volume",
    )


def charge_chains(transactions_df: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Sessionize repeated charges into chains with at most ``gap_seconds`` between postings.

    Most charges occur once and are filtered out by counting feature hashes; the rest are compared
    on all features. Postings in the same ``gap_seconds`` time slot always share a chain and are
    pre-aggregated, so the window sees at most one row per charge and slot, even for hot keys.
    """
    postings_df = transactions_df.filter("time_s IS NOT NULL AND amount > 0")
    hashed_df = postings_df.withColumn("hash", F.xxhash64(*FEATURES))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    slots_df = (
        lookup_join(hashed_df, duplicate_hashes_df, ["hash"])
        .groupBy(*FEATURES, elapsed_periods(gap_seconds).alias("slot"))
        .agg(
            F.min("time_s").alias("first_time_s"),
            F.max("time_s").alias("last_time_s"),
            F.count("*").alias("postings"),
            fraud_cases(),
        )
    )
    charge_window = Window.partitionBy(*FEATURES).orderBy("slot")
    continues_chain = (
        F.col("first_time_s") - F.lag("last_time_s").over(charge_window) <= gap_seconds
    )
    # A second window reuses the first one's shuffle; a groupBy would need another.
    chain_window = Window.partitionBy(*FEATURES, "chain")
    return (
        slots_df.withColumn("opens", ~continues_chain.eqNullSafe(True))
        .withColumn("chain", F.count_if("opens").over(charge_window))
        .select(
            "opens",
            "amount",
            "first_time_s",
            F.max("last_time_s").over(chain_window).alias("last_time_s"),
            F.sum("postings").over(chain_window).alias("postings"),
            F.sum("fraud_cases").over(chain_window).alias("fraud_cases"),
        )
        .filter("opens AND postings > 1")
        .drop("opens")
        .withColumn("surplus_amount", F.col("amount") * (F.col("postings") - 1))
    )


def _count_rows_per_gap(
    df: DataFrame, candidates_df: DataFrame, max_candidates: int
) -> DataFrame:
    """Return the ``count`` of rows in each ``gap`` between an hour's time-ordered candidates.

    Gap 0 precedes the first candidate. Each row is assigned a gap by binary search over its
    hour's boundaries, of which there are at most ``max_candidates``.
    """
    sorted_boundaries = F.sort_array(F.collect_list(F.struct("time_s", "amount")))
    boundaries_df = broadcast_if_small(
        candidates_df.groupBy(_HOUR).agg(sorted_boundaries.alias("marks"))
    )
    time, amount = F.col("time_s"), F.col("amount")
    assigned_df = join_null_safe(
        df.select(_HOUR, time, amount, F.lit(0).alias("gap")), boundaries_df, [_HOUR]
    )
    for bit in reversed(range(max_candidates.bit_length())):
        probe_gap = F.col("gap") + (1 << bit)
        boundary = F.get("marks", probe_gap - 1)
        is_before = (time < boundary.time_s) | (
            time.eqNullSafe(boundary.time_s) & (amount < boundary.amount)
        )
        gap = F.when(boundary.isNull() | is_before, F.col("gap")).otherwise(probe_gap)
        assigned_df = assigned_df.withColumn("gap", gap)
    return assigned_df.groupBy(_HOUR, "gap").count()
