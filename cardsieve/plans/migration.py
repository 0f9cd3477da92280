"""Migrate a warehouse to other storage through a self-contained export and reconcile the result.

An export is a folder of Parquet tables and a manifest of their schemas, files and row counts. The
manifest is written last, so the previous export remains valid if a new one is interrupted.
"""

import json
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.clock import DAY, HOURS_PER_DAY
from cardsieve.functions.faults import has_null, null_count
from cardsieve.functions.literals import sql_name
from cardsieve.functions.measures import total
from cardsieve.operators.joins import union_all, where_in
from cardsieve.plans.models import publish_staging, staging_mirrors_raw
from cardsieve.relations import FACTS, FEATURE_TABLE, RAW, REPORT, STAGING
from cardsieve.sources import files
from cardsieve.sources.scratch import materialize, stores_result
from cardsieve.sources.warehouse import Warehouse

TABLES = (RAW, FEATURE_TABLE, FACTS, REPORT)

# Per relation: (time column, time units per day, amount column).
_STAGED_RECONCILIATION_COLUMNS = ("transaction_time_seconds", DAY, "transaction_amount")
_RECONCILIATION_COLUMNS = {
    RAW: ("time_s", DAY, "amount"),
    **dict.fromkeys((STAGING, FEATURE_TABLE, FACTS), _STAGED_RECONCILIATION_COLUMNS),
    REPORT: ("transaction_hour", HOURS_PER_DAY, "total_transaction_volume"),
}

# With SHA-256 truncated to this length, two different rows collide with probability 2**-128.
_DIGEST_BYTES = 16
# Types for which a plain string cast is unsafe: -0.0 equals 0.0, local times can be ambiguous,
# and strings can contain the comma delimiter.
_CANONICAL_SQL_BY_TYPE = {
    "double": "{} + 0D",
    "float": "{} + 0D",
    "timestamp": "unix_micros({})",
    "string": "hex({})",
    "binary": "hex({})",
}


class MigrationFailed(Exception):
    """Raised when an export does not match its manifest or restored rows differ from the source."""


def migrate(source: Warehouse, export_path: str, target: Warehouse) -> DataFrame:
    """Export, restore and compare; return the comparison, or raise if any row differs."""
    export(source, export_path)
    restore(export_path, target)
    comparison_df = stores_result(compare)(source, target)
    if mismatch_count := comparison_df.agg(total("mismatched_rows")).first()[0]:
        raise MigrationFailed(
            f"{mismatch_count} rows differ between {source.root} and {target.root}"
        )
    return comparison_df


def export(source: Warehouse, path: str) -> None:
    """Write the four tables and their manifest, preserving the data files of earlier exports."""
    manifest, run_id = {}, uuid.uuid4().hex
    for relation in TABLES:
        df = source.read(relation)
        folder = f"{run_id}/{relation}"
        write_metrics = Observation()
        df.observe(write_metrics, F.count("*").alias("rows")).write.parquet(
            f"{path}/{folder}"
        )
        manifest[relation] = {
            "folder": folder,
            "files": files.get_file_sizes(source.spark, f"{path}/{folder}"),
            "schema": df.schema.simpleString(),
            "rows": write_metrics.get["rows"],
        }
    files.write_text(
        source.spark, f"{path}/manifest.json", json.dumps(manifest, indent=1)
    )


def restore(path: str, target: Warehouse) -> None:
    """Validate all exported tables against the manifest, then replace the target's tables."""
    manifest = json.loads(files.read_text(target.spark, f"{path}/manifest.json"))
    if missing_tables := set(TABLES) - set(manifest):
        raise MigrationFailed(
            f"the manifest of {path} lacks {', '.join(sorted(missing_tables))}"
        )
    verified_dfs = [
        _read_verified_export(target.spark, path, manifest[relation])
        for relation in TABLES
    ]
    for relation, df in zip(TABLES, verified_dfs):
        target.replace(relation, df)
    publish_staging(target)


def compare(source: Warehouse, target: Warehouse) -> DataFrame:
    """Return both row counts, target totals and mismatch counts per relation and elapsed day."""
    comparisons = {
        name: _reconcile_relation(name, source.read(name), target.read(name))
        for name in TABLES
    }
    if staging_mirrors_raw(source) and staging_mirrors_raw(target):
        comparisons[STAGING] = comparisons[RAW].withColumn(
            "relation_name", F.lit(STAGING)
        )
    else:
        comparisons[STAGING] = _reconcile_relation(
            STAGING, source.read(STAGING), target.read(STAGING)
        )
    return union_all(comparisons[name] for name in _RECONCILIATION_COLUMNS)


def _read_verified_export(spark: SparkSession, path: str, entry: dict) -> DataFrame:
    folder = f"{path}/{entry['folder']}"
    if files.get_file_sizes(spark, folder) != entry["files"]:
        raise MigrationFailed(f"{folder} does not hold the files of the manifest")
    df = spark.read.parquet(folder)
    if (df.schema.simpleString(), df.count()) != (entry["schema"], entry["rows"]):
        raise MigrationFailed(
            f"{folder} does not hold the columns and rows of the manifest"
        )
    return df


def _reconcile_relation(
    relation: str, source: DataFrame, target: DataFrame
) -> DataFrame:
    """Compute daily totals and compare checksums in a single scan of each side.

    Only days with a checksum mismatch are rescanned to count their unmatched rows.
    """
    time_column, units_per_day, amount_column = _RECONCILIATION_COLUMNS[relation]
    day = F.floor(F.col(time_column) / units_per_day).cast("int").alias("elapsed_day")
    combined_df = source.withColumn("side", F.lit(-1)).unionByName(
        target.withColumn("side", F.lit(1))
    )
    is_target = F.col("side") == 1
    target_nulls = F.when(
        is_target & has_null(source.columns), null_count(source.columns)
    ).alias("nulls")
    hashed_df = combined_df.select(
        day,
        _row_digest(combined_df.drop("side")).alias("digest"),
        "side",
        target_nulls,
        amount_column,
    )
    totals_df = hashed_df.groupBy("elapsed_day").agg(
        F.count_if(~is_target).alias("source_rows"),
        F.count_if(is_target).alias("target_rows"),
        total("nulls").alias("null_cells"),
        total(F.when(is_target, F.col(amount_column))).cast("double").alias("volume"),
        F.lit(0).cast("long").alias("mismatched_rows"),
        _checksum_mismatch().alias("differs"),
    )
    mismatch_metrics = Observation()
    daily_df = materialize(
        totals_df.observe(mismatch_metrics, F.count_if("differs").alias("days"))
    )
    if mismatch_metrics.get["days"]:
        daily_df = union_all(
            [
                daily_df,
                _count_unmatched_rows(
                    where_in(hashed_df, "elapsed_day", daily_df.filter("differs"))
                ),
            ]
        )
    measure_columns = totals_df.drop("elapsed_day", "differs").columns
    return (
        daily_df.groupBy("elapsed_day")
        .agg(*(total(name).alias(name) for name in measure_columns))
        .select(F.lit(relation).alias("relation_name"), "*")
    )


def _checksum_mismatch() -> Column:
    """Return an aggregate that is true if the two sides differ in row count or exact digest sums.

    Different multisets of rows are as unlikely to have equal sums as two different rows are to
    have the same digest. A sum that overflows is inconclusive and treated as a mismatch.
    """
    # CRC-32 is bijective on four-byte inputs, so it converts them to an integer losslessly.
    digest_words = (
        F.crc32(F.substring("digest", start, 4)) for start in range(1, _DIGEST_BYTES, 4)
    )
    deltas = [
        F.sum("side"),
        *(F.try_sum(F.col("side") * word) for word in digest_words),
    ]
    return reduce(or_, (~delta.eqNullSafe(0) for delta in deltas))


def _count_unmatched_rows(rows: DataFrame) -> DataFrame:
    """Count unmatched rows by digest. Partial aggregation shuffles duplicates once per task."""
    unmatched_count = F.abs(F.sum("side")).alias("mismatched_rows")
    return (
        rows.groupBy("elapsed_day", "digest")
        .agg(unmatched_count)
        .filter("mismatched_rows > 0")
    )


def _row_digest(rows: DataFrame) -> Column:
    """Return a truncated SHA-256 digest of an unambiguous serialization of each row's values."""
    canonical_exprs = (
        _CANONICAL_SQL_BY_TYPE.get(dtype, "{}").format(sql_name(name))
        for name, dtype in rows.dtypes
    )
    serialized_columns = (
        F.expr(f"coalesce(string({expr}), 'null')") for expr in canonical_exprs
    )
    return F.unhex(F.sha2(F.concat_ws(",", *serialized_columns), 256)).substr(
        1, _DIGEST_BYTES
    )
