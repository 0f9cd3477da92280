"""Streaming exact deduplication of a directory of Parquet files, using only DataFrame operations.

Texts are duplicates if they are identical after removing ASCII whitespace. RocksDB state, which
never expires, maps each digest to the id and location (file and row) of the first document seen
with it. A later document with that digest is a candidate duplicate, and both texts are re-read from
their locations and compared byte for byte; no document is dropped on a digest match alone. Each
micro-batch adds its documents to a ledger, from which :func:`get_duplicate_groups` selects the
document to keep in each group.

Texts are shuffled only for digest matches, and then only once per task and distinct text.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.literals import sql_name
from cardsieve.operators.joins import lookup_join, salted_join, where_in
from cardsieve.session import defaults
from cardsieve.sources import files
from cardsieve.sources.scratch import (
    materialize,
    stores_result,
    temporary_path,
    temporary_results,
)

WHITE_SPACE = " \t\n\v\f\r"

_SOURCE_SCHEMA = "doc_id long, text string"
_LOCATION_COLUMNS = ["file", "row"]
# ``variant`` is empty if the normalized text matches the digest's first document; on a hash
# collision it holds that text.
_LEDGER_SCHEMA = (
    "doc_id long, digest string, variant string, code_points int, file string, row long"
)

# Streaming state grows with the data, so keep it on disk with a single memory limit per executor.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


def remove_whitespace(text: Column | str) -> Column:
    """Normalize text for comparison by removing ASCII whitespace. Null is treated as empty."""
    non_null_text = F.coalesce(text, F.lit(""))
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, non_null_text
    )


def start_deduplication(
    spark: SparkSession,
    source: str,
    output_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int = 10_000,
    digest: Callable[[Column], Column] = sha256,
) -> StreamingQuery:
    """Start or resume the stream over the Parquet files at ``source`` (``doc_id``, ``text``).

    ``output_dir`` holds the state and the ledger, and must be accessible to every executor. The
    stream runs every ``trigger_interval``; by default it processes the available files and stops. A
    replayed batch overwrites its own ledger partition. Source files must not change after arrival.
    """
    # A streaming source must be a directory or a glob; the braces turn a single file into a glob.
    parent, separator, name = source.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(_SOURCE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    new_docs = _with_source_location(
        reader.parquet(f"{parent}{separator}{{{name}}}")
    ).select(
        "doc_id",
        digest(remove_whitespace("text")).alias("digest"),
        F.zeroifnull(F.length("text")).alias("code_points"),
        *_LOCATION_COLUMNS,
    )
    state = (
        new_docs.withColumn("seen_at", F.current_timestamp())
        .groupBy("digest")
        .agg(F.min(F.struct("seen_at", *_LOCATION_COLUMNS, "doc_id")).alias("first"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_results():
            batch.write.parquet(path := temporary_path(spark, "arrivals"))
            staged = spark.read.schema(batch.schema).parquet(path)
            entries = _build_ledger_entries(
                staged,
                _with_source_location(
                    spark.read.schema(_SOURCE_SCHEMA).parquet(source)
                ),
            )
            entries.withColumn("batch", F.lit(batch_id)).write.partitionBy(
                "batch"
            ).options(partitionOverwriteMode="dynamic").parquet(
                f"{output_dir}/ledger", mode="overwrite"
            )

    files.make_folder(spark, f"{output_dir}/ledger")
    with defaults(spark, _ROCKSDB_STATE_CONF):
        return (
            new_docs.unionByName(state, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{output_dir}/state")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(write_batch)
            .start()
        )


def get_duplicate_groups(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return every document processed by the stream in ``output_dir``, with its duplicate group.

    The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and the location.
    Each group keeps the row with the most code points. Ties are broken by smallest id (nulls last),
    then by location, so exactly one of several identical rows is kept. Null, empty and
    whitespace-only texts form one group.
    """
    ledger = spark.read.schema(_LEDGER_SCHEMA).parquet(f"{output_dir}/ledger")
    sort_key = F.struct(
        -F.col("code_points"), F.isnull("doc_id"), "doc_id", *_LOCATION_COLUMNS
    )
    groups = ledger.groupBy("digest", "variant").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("size")
    )
    groups = materialize(groups.filter("size > 1"))
    return salted_join(ledger, groups, ["digest", "variant"], "left").selectExpr(
        "doc_id",
        "IF(best IS NULL, doc_id, best.doc_id) AS keep_id",
        "coalesce(size, 1L) AS group_size",
        "best IS NULL OR best.file = file AND best.row = row AS kept",
        "digest",
        *_LOCATION_COLUMNS,
    )


@stores_result
def deduplicate_files(spark: SparkSession, source: str) -> DataFrame:
    """Run a one-off stream over the files in ``source`` and return :func:`get_duplicate_groups`.

    Texts of any length are compared in full. Other columns are ignored, and empty input produces
    empty output.
    """
    output_dir = temporary_path(spark, "deduplication")
    start_deduplication(spark, source, output_dir).awaitTermination()
    return get_duplicate_groups(spark, output_dir)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate rows by the rules of :func:`get_duplicate_groups`, preserving all columns."""
    spark = documents.sparkSession
    other_columns = [name for name in documents.columns if name != "text"]
    staging_input = documents.select(
        F.col("doc_id").cast("long"),
        "text",
        F.struct(*map(sql_name, other_columns)).alias("others"),
    )
    staging_input.write.parquet(
        source := temporary_path(spark, "documents"), compression="zstd"
    )
    duplicates = (
        deduplicate_files(spark, source)
        .filter("NOT kept")
        .select(*_LOCATION_COLUMNS, "kept")
    )
    staged = _with_source_location(
        spark.read.schema(staging_input.schema).parquet(source)
    )
    deduplicated = lookup_join(staged, duplicates, _LOCATION_COLUMNS, "left").filter(
        "kept IS NULL"
    )
    return deduplicated.select("text", "others.*").select(
        *map(sql_name, documents.columns)
    )


def _with_source_location(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index AS row"
    )


def _build_ledger_entries(batch: DataFrame, source_docs: DataFrame) -> DataFrame:
    """Build ledger entries from a micro-batch of new documents and their digests' state rows."""
    new_docs = batch.filter("first IS NULL").drop("first")
    state = batch.filter("first IS NOT NULL").select("digest", "first")
    candidates = salted_join(new_docs, state, ["digest"]).filter(
        "file <> first.file OR row <> first.row"
    )
    stack_expr = "stack(2, file, row, false, first.file, first.row, true) AS (file, row, is_first)"
    locations = materialize(candidates.selectExpr("digest", stack_expr).distinct())

    texts = lookup_join(
        where_in(source_docs, "file", locations), locations, _LOCATION_COLUMNS
    ).withColumn("variant", F.concat(F.lit("="), remove_whitespace("text")))
    variants = texts.groupBy("digest", "variant").agg(
        F.max("is_first").alias("confirmed")
    )
    collisions = materialize(variants.filter("NOT confirmed"))
    if collisions.isEmpty():
        return new_docs.withColumn("variant", F.lit(""))
    colliding_docs = lookup_join(texts, collisions, ["digest", "variant"]).select(
        *_LOCATION_COLUMNS, "variant"
    )
    return new_docs.join(colliding_docs, _LOCATION_COLUMNS, "left").fillna(
        {"variant": ""}
    )
