"""Tests for warehouse tables, temporary storage, the job journal and SQL literals."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cardsieve.functions.literals import sql_literal
from cardsieve.sources.journal import Journal
from cardsieve.sources.scratch import materialize, stores_result, temporary_results
from cardsieve.sources.tables import create_local_dataframe
from cardsieve.sources.warehouse import Warehouse
from tests.support import LOADED_AT, reopen_warehouse

TABLE = "gold.numbers"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "n int, k int")


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(TABLE, spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "IF(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(TABLE, failing_df)
    assert (
        warehouse.read(TABLE).count()
        == reopen_warehouse(warehouse).read(TABLE).count()
        == 3
    )
    assert warehouse.replace(TABLE, spark.range(5)).count() == 5


def test_replace_can_change_schema_and_read_from_target_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "Ada's warehouse 100%"), "odd_folder_")
    warehouse.replace(TABLE, spark.range(1))
    warehouse.replace(TABLE, spark.range(2))
    result_df = warehouse.replace(
        TABLE, warehouse.read(TABLE).withColumn("twice", F.col("id") * 2)
    )
    assert sorted(result_df.collect()) == [(0, 0), (1, 2)]
    assert (
        Warehouse.open(spark, warehouse.root, warehouse.prefix).read(TABLE).count() == 2
    )


def test_open_rejects_prefix_used_by_another_warehouse(spark, warehouse, tmp_path):
    warehouse.replace(TABLE, spark.range(1))
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse.open(spark, str(tmp_path), warehouse.prefix)


def test_job_expires_only_its_own_old_snapshots(spark, warehouse):
    warehouse.replace(TABLE, spark.range(1))
    reopened_warehouse = reopen_warehouse(warehouse)
    for row_count in range(2, 7):
        reopened_warehouse.replace(TABLE, spark.range(row_count))
    table_dir = Path(urlparse(warehouse.root).path, "gold", "numbers")
    assert sorted(path.name[-1] for path in table_dir.glob("snapshot-*")) == [
        "1",
        "4",
        "5",
        "6",
    ]
    assert [path[-1] for path in reopened_warehouse.superseded_snapshots()] == [
        "1",
        "4",
        "5",
    ]


def test_published_snapshot_is_not_superseded_by_an_unpublished_one(spark, warehouse):
    warehouse.replace(TABLE, spark.range(1))
    reopen_warehouse(warehouse).replace(TABLE, spark.range(2))
    assert warehouse.superseded_snapshots() == []


def test_replace_preserves_attached_external_files(spark, warehouse, tmp_path):
    spark.range(4).write.parquet(str(tmp_path / "given"))
    warehouse.attach(TABLE, str(tmp_path / "given"), spark.range(0).schema)
    for _ in range(5):
        warehouse.replace(TABLE, spark.range(1).toDF("other"))
    assert spark.read.parquet(str(tmp_path / "given")).count() == 4


def test_attach_does_not_overwrite_managed_table(spark, warehouse):
    warehouse.replace("gold.other", spark.range(1))
    spark.range(4).write.saveAsTable(warehouse.name(TABLE))
    with pytest.raises(ValueError, match="managed table"):
        warehouse.attach(
            TABLE, warehouse.current_snapshot("gold.other"), spark.range(0).schema
        )
    assert warehouse.read(TABLE).count() == 4


def test_overwrite_partitions_replaces_only_partitions_in_input(warehouse, pairs):
    warehouse.overwrite_partitions(TABLE, pairs((1, 1), (2, 2), (3, None)), ["k"])
    warehouse = reopen_warehouse(warehouse)
    for _ in range(2):
        warehouse.overwrite_partitions(TABLE, pairs((4, None), (5, 2), (6, -6)), ["k"])
    warehouse.overwrite_partitions(TABLE, pairs(), ["k"])
    assert sorted(warehouse.read(TABLE).collect()) == [
        (1, 1),
        (4, None),
        (5, 2),
        (6, -6),
    ]


def test_upsert_updates_inserts_and_deletes(warehouse, pairs):
    warehouse.upsert(TABLE, pairs((1, 1), (2, 2), (3, None)), "k")
    result_df = warehouse.upsert(
        TABLE, pairs((4, None), (0, 2), (5, 5)), "k", keep=F.col("n") > 0
    )
    assert sorted(result_df.collect()) == [(1, 1), (4, None), (5, 5)]


def test_replace_rejects_unknown_layer(spark, warehouse):
    with pytest.raises(ValueError, match="raw, silver, gold"):
        warehouse.replace("platinum.numbers", spark.range(1))


def test_truncated_journal_entry_is_treated_as_incomplete(warehouse):
    journal = Journal(warehouse, "job")
    journal.record("whole", {"rows": 3})
    Path(urlparse(warehouse.root).path, "journal/job/torn.json").write_text('{"ro')
    assert [journal.find(step) for step in ("whole", "torn", "absent")] == [
        {"rows": 3},
        None,
        None,
    ]


def test_temporary_results_are_stored_in_checkpoint_dir_until_cleanup(spark):
    retained_df = materialize(spark.range(3))
    with temporary_results():
        path, *_ = materialize(spark.range(3)).inputFiles()
        assert Path(urlparse(path).path).exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(path).path).is_relative_to(urlparse(checkpoint_dir).path)
    assert not Path(urlparse(path).path).exists() and retained_df.count() == 3


def test_stores_result_deletes_intermediates_and_keeps_output(spark):
    paths = []

    @stores_result
    def duplicate_rows():
        numbers_df = materialize(spark.range(3))
        paths.append(numbers_df.inputFiles()[0])
        return numbers_df.union(numbers_df)

    with temporary_results():
        paths.append((result_df := duplicate_rows()).inputFiles()[0])
        assert result_df.count() == 6
        assert [Path(urlparse(path).path).exists() for path in paths] == [False, True]
    assert not Path(urlparse(paths[1]).path).exists()


@pytest.mark.parametrize(
    "value",
    [
        "it's \\n ${env:HOME}",
        -(2**63),
        5e-324,
        float("-inf"),
        LOADED_AT,
        LOADED_AT.date(),
    ],
)
def test_sql_literal_round_trips(spark, value):
    assert spark.sql(f"SELECT {sql_literal(value)}").first()[0] == value
