"""Readers for a directory of input tables, each stored as ``<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cardsieve.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transactions, which are unvalidated and have no primary key."""
    return read_table(spark, data_dir, "raw_transactions")


def read_messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated feed messages, selecting ``message_id`` and the given columns.

    Redeliveries are exact duplicates, so only the selected columns need to be shuffled.
    """
    return (
        read_table(spark, data_dir, "transaction_feed")
        .select("message_id", *columns)
        .distinct()
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that processes each new Parquet file once."""
    # A streaming source must be a directory or a glob; the braces turn a single file into a glob.
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, that needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
