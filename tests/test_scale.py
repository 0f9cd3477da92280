"""Test scalability properties: balanced partitions, minimal shuffles and pruned scans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardsieve.operators.hourly import report_from_transactions
from cardsieve.operators.joins import broadcast_if_small, cogroup_in_tiles, lookup_join
from cardsieve.operators.ordering import ascending, with_running_aggregates
from cardsieve.operators.periods import filter_by_periods
from cardsieve.operators.positions import with_row_number
from cardsieve.plans import models
from cardsieve.plans.incremental import BatchLog, count_risk_changes
from cardsieve.reports.traffic import earliest_hours, find_spikes
from cardsieve.session import MAX_BROADCAST_ROWS, MAX_TASK_ROWS, defaults
from cardsieve.sources.tables import read_raw
from tests.support import assert_same_rows

ROW_COUNT = 24_000


def get_physical_plan(df):
    with defaults(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = (
        df.select("*", F.spark_partition_id().alias("partition")).toPandas().partition
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture
def numbers(spark):
    return spark.range(0, ROW_COUNT, numPartitions=16)


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize(
    "time, tie",
    [
        ("IF(id % 3 = 0, 50 + id / 24000, id % 997)", "id"),
        ("IF(id % 3 = 0, 50.5, id % 997)", "id"),
        ("IF(id % 3 = 0, NULL, id % 997)", "nullif(id % 7, 0)"),
        ("CASE id % 6 WHEN 0 THEN 0D WHEN 3 THEN -0D ELSE id % 997 - 500 END", "-id"),
        ("IF(id % 3 = 0, 50.5, id % 997)", "0"),
        ("7", "0"),
        ("double(NULL)", "id"),
        ("IF(id % 500 = 0, id, NULL)", "id % 7"),
    ],
    ids=[
        "hot group",
        "hot value",
        "hot null",
        "both zeros",
        "hot copies",
        "only copies",
        "only nulls",
        "nearly only nulls",
    ],
)
def test_row_numbers_are_exact_and_partitions_balanced_under_skew(numbers, time, tie):
    df = numbers.selectExpr(
        f"double({time}) AS t", f"{tie} AS tie", f"floor({time}) AS g"
    )
    numbered_df = with_row_number(df, "g", ["t", "tie"], "n")
    expected_col = F.row_number().over(
        Window.partitionBy("g").orderBy(*ascending(["t", "tie"]))
    )
    assert_same_rows(numbered_df.collect(), df.withColumn("n", expected_col).collect())
    assert max_partition_fraction(numbered_df) < 0.3


@pytest.mark.usefixtures("tight_limits")
def test_global_running_total_avoids_single_partition(spark, numbers):
    spark.conf.set(MAX_BROADCAST_ROWS, "8")
    totals_df = with_running_aggregates(
        numbers.selectExpr("id", "id AS x"), [], ["id"], ["x"], ["id"]
    )
    is_correct = f"x_so_far = id * (id + 1) / 2 AND id_so_far = id AND x_in_all = {sum(range(ROW_COUNT))}"
    assert totals_df.where(is_correct).count() == ROW_COUNT
    assert (
        "SinglePartition" not in get_physical_plan(totals_df)
        and max_partition_fraction(totals_df) < 0.3
    )


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("hot_key", ["5", "NULL"])
def test_lookup_join_distributes_hot_key_across_partitions(spark, numbers, hot_key):
    df = numbers.selectExpr("id", f"IF(id % 3 = 0, {hot_key}, id) AS k")
    lookup_df = spark.range(ROW_COUNT // 2).selectExpr("id AS k", "-id AS found")
    joined_df = lookup_join(df, lookup_df, ["k"], "left")
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "k", "left").collect())
    assert (
        "Broadcast" not in get_physical_plan(joined_df)
        and max_partition_fraction(joined_df) < 0.3
    )


@pytest.mark.usefixtures("tight_limits")
def test_broadcasts_only_tables_within_size_limit(spark, numbers):
    assert "Broadcast" in get_physical_plan(
        numbers.join(broadcast_if_small(spark.range(4)), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        numbers.join(broadcast_if_small(spark.range(5)), "id")
    )
    wide_df = spark.range(4).selectExpr("id", "repeat(string(id), 20000000) AS text")
    assert "Broadcast" not in get_physical_plan(lookup_join(numbers, wide_df, ["id"]))


@pytest.mark.usefixtures("tight_limits")
def test_cogroup_tiles_are_bounded_and_cover_each_row_pair_once(spark):
    def count_tile_rows(left_pdf, right_pdf):
        return left_pdf.head(1)[[]].assign(lefts=len(left_pdf), rights=len(right_pdf))

    left_df, right_df = (
        spark.range(n_rows).withColumn("k", F.lit(1)) for n_rows in (300, 100)
    )
    tiles = cogroup_in_tiles(
        left_df, right_df, "k", count_tile_rows, "lefts long, rights long"
    ).collect()
    assert (
        sum(left_count * right_count for left_count, right_count in tiles) == 300 * 100
    )
    assert max(map(max, tiles)) < 50


def test_models_shuffle_transactions_once(spark, sample_dir):
    spark.conf.set(MAX_TASK_ROWS, "25")
    try:
        facts_df = models.to_facts(
            models.add_features(models.stage_raw_rows(read_raw(spark, sample_dir)))
        )
    finally:
        spark.conf.unset(MAX_TASK_ROWS)
    plan = get_physical_plan(facts_df)
    assert (
        len(re.findall(r"\bExchange", plan))
        == plan.count("raw_transactions.parquet")
        == 1
    )


def test_report_reads_three_columns_and_shuffles_only_summaries(spark, sample_dir):
    plan = get_physical_plan(report_from_transactions(read_raw(spark, sample_dir)))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "v1" not in plan and "Join" not in plan


def test_batch_log_read_prunes_partitions_and_pushes_down_time_filter(
    spark, warehouse, sample_dir
):
    log = BatchLog(warehouse, "raw.log")
    log.file("initial", read_raw(spark, sample_dir))
    plan = get_physical_plan(log.read(spark.range(27, 29)))
    assert re.search(r"PartitionFilters: .*elapsed_day#\d+ = 1", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(time_s,97200", plan)


@pytest.mark.parametrize(
    "report",
    [
        earliest_hours,
        find_spikes,
        lambda df: count_risk_changes(df, df.where("time_s < 7200")),
    ],
    ids=["first hours", "spikes", "risk changes"],
)
def test_time_filters_are_pushed_down_to_scan(spark, sample_dir, report):
    scans = re.findall(
        r"FileScan parquet \[time_s.*",
        get_physical_plan(report(read_raw(spark, sample_dir))),
    )
    assert scans and all(
        re.search(r"PushedFilters: .*LessThan\(time_s", scan) for scan in scans
    )


@pytest.mark.usefixtures("either_limits")
def test_filter_by_non_contiguous_periods_returns_only_matching_rows(spark, numbers):
    df = numbers.selectExpr("nullif(id * 3D - 600, 33) AS time_s")
    minutes_df = spark.range(-4, 900, 7).selectExpr("nullif(id, 3)")
    predicate = "time_s IS NULL OR pmod(floor(time_s / 60), 7) = 3 AND time_s < 54000"
    expected = df.where(f"({predicate}) AND NOT floor(time_s / 60) <=> 3")
    assert_same_rows(
        filter_by_periods(df, minutes_df, 60).collect(), expected.collect()
    )
