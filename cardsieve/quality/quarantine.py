"""Quarantine invalid rows and lines so valid data can load without waiting for a new extract.

Invalid records are sparse, so they are rebalanced to avoid writing a small file per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.faults import failure_reasons, is_invalid
from cardsieve.quality.preload import rejection_reason
from cardsieve.schema import VALUE_COLUMNS
from cardsieve.sources.extracts import conform
from cardsieve.sources.landing import Landing
from cardsieve.sources.scratch import cached
from cardsieve.sources.warehouse import Warehouse

CLEAN_ROWS = "silver.clean_transactions"
QUARANTINED_ROWS = "silver.quarantined_transactions"
LOADED_LINES = "raw.loaded_lines"
REJECTED_LINES = "raw.rejected_lines"


def quarantine_rows(warehouse: Warehouse, transactions_df: DataFrame) -> None:
    """Overwrite the clean and quarantine tables, writing each input row to exactly one of them."""
    warehouse.replace(CLEAN_ROWS, transactions_df.filter(~is_invalid()))
    warehouse.replace(QUARANTINED_ROWS, get_invalid_rows(transactions_df))


def quarantine_lines(warehouse: Warehouse, landing: Landing) -> None:
    """Overwrite the loaded and rejected line tables, parsing each line only once."""
    with cached(validate_lines(landing)) as validated_df:
        warehouse.replace(LOADED_LINES, get_valid_lines(validated_df))
        warehouse.replace(REJECTED_LINES, get_rejected_lines(validated_df))


def get_invalid_rows(transactions_df: DataFrame) -> DataFrame:
    """Return the invalid rows with all of their failure ``reasons``."""
    return (
        transactions_df.filter(is_invalid())
        .withColumn("reasons", failure_reasons())
        .hint("rebalance")
    )


def validate_lines(landing: Landing) -> DataFrame:
    """Parse and validate non-blank lines, including the reason and raw text for rejected ones."""
    validated_df = landing.parsed_lines(keep_unlisted=True).select(
        "*", rejection_reason()
    )
    return validated_df.selectExpr(
        "line_id",
        "file_id",
        "run_at",
        "malformed",
        *VALUE_COLUMNS,
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
    )


def get_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines, cast to the raw schema and timestamped with their file's run time."""
    return conform(
        validated_df.filter("reason IS NULL"), F.col("run_at"), ("line_id", "file_id")
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and first rejection reason."""
    rejected_df = validated_df.filter("reason IS NOT NULL")
    return rejected_df.select("line_id", "file_id", "reason", "line_text").hint(
        "rebalance"
    )
