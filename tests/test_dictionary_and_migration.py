"""Tests for data dictionary metadata (column comments and defaults) and warehouse migration."""

import json
import re
from datetime import UTC, datetime, timedelta

import pytest

from cardsieve import cli
from cardsieve.plans import migration, models
from cardsieve.relations import RAW, REPORT, STAGING
from cardsieve.schema import STAGED_NAMES
from cardsieve.session import defaults
from cardsieve.sources import files
from cardsieve.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    counting_rows,
    frame,
    reopen_warehouse,
    transaction,
)


@pytest.fixture(scope="module")
def source(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        RAW, frame(spark, "raw_transactions", map(transaction, [5, 5, 90_000, None]))
    )
    models.build_all(warehouse)
    return warehouse


def build_warehouse(spark, rows):
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(RAW, frame(spark, "raw_transactions", rows))
    models.build_all(warehouse)
    return warehouse


def test_column_comments_and_default_persist_after_reload_and_restart(spark, warehouse):
    for _ in range(2):
        warehouse.replace(RAW, frame(spark, "raw_transactions", [transaction()]))
    for name in (warehouse.name(RAW), reopen_warehouse(warehouse).name(RAW)):
        comments = {
            row.col_name: row.comment for row in spark.sql(f"DESCRIBE {name}").collect()
        }
        assert "euros" in comments["amount"]
        spark.sql(f"INSERT INTO {name} (time_s) VALUES (1)")
        spark.sql(f"INSERT INTO {name} (time_s, ingested_at) VALUES (2, NULL)")
    timestamps = [
        row.ingested_at for row in spark.table(name).orderBy("time_s").collect()
    ]
    now = datetime.now(UTC).replace(tzinfo=None)
    assert all(
        abs(now - timestamp) < timedelta(minutes=5) for timestamp in timestamps[1:3]
    )
    assert timestamps[1] != timestamps[2] and timestamps[3:] == [None, None]


def test_migration_is_idempotent_and_detects_mismatched_rows(
    source, warehouse, tmp_path
):
    initial_snapshots = list(map(source.current_snapshot, migration.TABLES))
    command = [
        "migrate",
        str(tmp_path),
        warehouse.root,
        "--target-prefix",
        warehouse.prefix,
    ]
    command += ["--warehouse", source.root, "--prefix", source.prefix]
    assert cli.main(command) == cli.main(command) == 0
    assert list(map(source.current_snapshot, migration.TABLES)) == initial_snapshots

    def restore_with_row_loss(path, target):
        target.replace(RAW, target.read(RAW).distinct())

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(migration, "restore", restore_with_row_loss)
        assert cli.main(command) == 1
    mismatches = (
        migration.compare(source, warehouse).filter("mismatched_rows > 0").collect()
    )
    assert sorted(mismatches) == [
        (RAW, 0, 2, 1, 0, 1.0, 1),
        (STAGING, 0, 2, 1, 0, 1.0, 1),
    ]


def test_comparison_does_not_shuffle_full_rows(source):
    plan = (
        migration.compare(source, source)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    shuffles = re.findall(r"Exchange hashpartitioning.*", plan)
    assert shuffles and not any(
        re.search(r"\bv1#|pca_feature", keys) for keys in shuffles
    )


def test_identical_warehouses_are_scanned_once_and_shuffle_only_daily_aggregates(spark):
    warehouse = build_warehouse(spark, map(transaction, range(1000)))
    with counting_rows(spark) as row_counts:
        daily_results = migration.compare(warehouse, warehouse).collect()
    assert [row.target_rows for row in daily_results] == [1000, 1000, 1000, 1000, 1]
    assert 6000 < row_counts["read"] < 6100 and row_counts["shuffled"] < 100


def test_redefined_staging_view_is_compared_independently(source):
    target = reopen_warehouse(source)
    select_list = ", ".join(f"{raw} AS {alias}" for raw, alias in STAGED_NAMES.items())
    target.publish_view(
        STAGING,
        f"SELECT {select_list} FROM {target.name(RAW)} WHERE time_s IS NOT NULL",
    )
    mismatches = (
        migration.compare(source, target).filter("mismatched_rows > 0").collect()
    )
    assert mismatches == [(STAGING, None, 1, 0, 0, 0.0, 1)]


@pytest.mark.usefixtures("either_limits")
def test_reconciles_duplicates_and_nulls_one_to_one_when_totals_match(spark):
    def create_daily_df(*v1_values):
        times = [None, *range(0, 5 * 86_400, 86_400)]
        rows = [transaction(time, None, v1=v1) for time in times for v1 in v1_values]
        return frame(spark, "raw_transactions", rows + [transaction(-1, 3.0)] * 2)

    actual_df = migration._reconcile_relation(
        RAW, create_daily_df(1, 1, 1, 2), create_daily_df(1, 2, 2, 2)
    )
    assert_same_rows(
        actual_df.drop("relation_name").collect(),
        [
            (None, 4, 4, 8, 0.0, 4),
            (-1, 2, 2, 0, 6.0, 0),
            *((d, 4, 4, 4, 0.0, 4) for d in range(5)),
        ],
    )


def test_rows_match_only_if_all_columns_are_equal(spark):
    format_timestamp = "TIMESTAMP_NTZ'2024-01-01 00:00:00.00000{}'".format
    nan = "double('NaN')"
    pairs = [
        (f"0D, {nan}, NULL, '', NULL", f"-0D, {nan}, NULL, '', NULL"),
        ("1D, NULL, '', '', NULL", "NULL, 1D, '', '', NULL"),
        ("0.3D, 0D, '', '', NULL", "0.1D + 0.2D, 0D, '', '', NULL"),
        ("0D, 0D, 'a,b', 'c', NULL", "0D, 0D, 'a', 'b,c', NULL"),
        ("0D, 0D, 'null', '', NULL", "0D, 0D, NULL, '', NULL"),
        (
            f"0D, 0D, '', '', {format_timestamp(1)}",
            f"0D, 0D, '', '', {format_timestamp(2)}",
        ),
    ]

    def create_daily_df(rows):
        values = ", ".join(
            f"({day * 86_400}D, 2D, {row})" for day, row in enumerate(rows)
        )
        return spark.sql(
            f"VALUES {values} AS t(time_s, amount, v1, v2, a, b, ingested_at)"
        )

    before, after = zip(*pairs)
    actual_df = migration._reconcile_relation(
        RAW, create_daily_df([*before, before[0]]), create_daily_df(after)
    )
    assert sorted(row[1:] for row in actual_df.collect()) == [
        (0, 1, 1, 2, 2.0, 0),
        *(
            (day, 1, 1, nulls, 2.0, 2)
            for day, nulls in enumerate([2, 1, 1, 2, 0], start=1)
        ),
        (6, 1, 0, 0, 0.0, 1),
    ]


@pytest.mark.parametrize(
    "entry, value", [("rows", 9), ("schema", "struct<>"), ("files", {})]
)
def test_restore_rejects_export_with_manifest_mismatch(
    source, warehouse, tmp_path, entry, value
):
    migration.export(source, str(tmp_path))
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    manifest[REPORT][entry] = value
    files.write_text(
        source.spark, str(tmp_path / "manifest.json"), json.dumps(manifest)
    )
    with pytest.raises(migration.MigrationFailed, match="manifest"):
        migration.restore(str(tmp_path), warehouse)
    assert not warehouse.exists(RAW)
