"""History that full refreshes overwrite: diffs between extracts and label validity periods.

Extracts have no primary key, so a transaction is identified by its time, components and amount.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cardsieve.functions.clock import timestamp_literal
from cardsieve.functions.measures import total
from cardsieve.operators.joins import broadcast_if_small, union_all
from cardsieve.operators.positions import with_row_number
from cardsieve.quality.checks import FRAUD_RATE_CEILING_PCT
from cardsieve.quality.preload import judge_files
from cardsieve.schema import FEATURES, VALUE_COLUMNS
from cardsieve.sources.journal import FILENAME_TIME_FORMAT, Journal
from cardsieve.sources.landing import Landing
from cardsieve.sources.scratch import materialize, temporary_results
from cardsieve.sources.warehouse import Warehouse

OPEN_VERSIONS = "silver.open_label_versions"
CLOSED_VERSIONS = "silver.closed_label_versions"
LABEL_HISTORY = "silver.label_history"

_KEY_COLUMNS = ("time_s", *FEATURES)
_VERSION_SCHEMA = ", ".join(
    [
        *(f"{name} double" for name in _KEY_COLUMNS),
        "first_line_id bigint",
        "is_fraud smallint",
    ]
    + ["valid_from timestamp_ntz"]
)


@dataclass(frozen=True)
class ParsedExtracts:
    """All landed lines, parsed and materialized, with each file's pre-load validation result."""

    lines: DataFrame
    verdicts: DataFrame

    @classmethod
    def of(cls, landing: Landing) -> Self:
        """Parse and validate every extract in a landing zone."""
        parsed_df = landing.parsed_lines().select(
            "line_id", "file_id", "malformed", *VALUE_COLUMNS
        )
        lines_df = materialize(parsed_df)
        return cls(lines_df, judge_files(landing.headers(), lines_df))

    def accepted(self) -> DataFrame:
        """Return the files accepted for loading into the raw table."""
        return self.verdicts.filter("verdict = 'accepted'")

    def successful(self) -> Iterator[Row]:
        """Return ``file_id`` and ``run_at`` for files passing all refresh checks, in run order."""
        valid_df = self.accepted().filter(
            "row_count > 0 AND null_cells = 0 AND negative_lines = 0 "
            f"AND fraud_rate_pct < {FRAUD_RATE_CEILING_PCT}"
        )
        return (
            valid_df.select("file_id", "run_at")
            .orderBy("run_at", "file_id")
            .toLocalIterator()
        )


def diff_extracts(extracts: ParsedExtracts) -> DataFrame:
    """Count rows kept, added, removed and relabelled between consecutive accepted extracts.

    All extracts are compared in one pass. Duplicates are aggregated first, so each transaction's
    window partition has at most one row per extract.
    """
    accepted_df = extracts.accepted().selectExpr(
        "file_id",
        "run_at",
        "row_count",
        "0 AS series",
        "double(unix_date(date(run_at))) AS day",
    )
    file_order_df = with_row_number(
        materialize(accepted_df), "series", ["day", "run_at", "file_id"], "turn"
    )
    file_order_df = broadcast_if_small(
        file_order_df.select("file_id", "row_count", "turn")
    )
    key_counts_df = (
        extracts.lines.join(file_order_df, "file_id")
        .groupBy(*_KEY_COLUMNS, "turn")
        .agg(F.count("*").alias("copies"), F.max("class_label").alias("label"))
    )
    previous_state = F.lag(F.struct("turn", "copies", "label"))
    retained_counts_df = (
        key_counts_df.withColumn(
            "before",
            previous_state.over(Window.partitionBy(*_KEY_COLUMNS).orderBy("turn")),
        )
        .filter("before.turn = turn - 1")
        .groupBy("turn")
        .agg(
            total(F.least("copies", "before.copies")).alias("kept_rows"),
            F.count_if(F.col("label") != F.col("before.label")).alias("relabelled"),
        )
    )
    previous_files_df = file_order_df.selectExpr(
        "file_id AS previous_file_id", "row_count AS previous_rows", "turn + 1 AS turn"
    )
    return (
        file_order_df.join(previous_files_df, "turn")
        .join(retained_counts_df, "turn", "left")
        .fillna(0, ["kept_rows", "relabelled"])
        .selectExpr(
            "file_id",
            "previous_file_id",
            "kept_rows",
            "row_count - kept_rows AS added_rows",
            "previous_rows - kept_rows AS removed_rows",
            "relabelled",
        )
    )


class LabelHistory:
    """SCD Type 2 history of each transaction's label across extracts, exposed as a single view.

    Closed versions are immutable and partitioned by the extract that closed them. A merge rewrites
    only the open versions, whose count is bounded by the size of one extract.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._journal = Journal(warehouse, "label_history")
        closed_schema = f"{_VERSION_SCHEMA}, valid_to timestamp_ntz, closed_by bigint"
        warehouse.create_if_absent(OPEN_VERSIONS, _VERSION_SCHEMA)
        warehouse.create_if_absent(CLOSED_VERSIONS, closed_schema, ["closed_by"])
        warehouse.publish_view(
            LABEL_HISTORY,
            f"SELECT * EXCEPT (closed_by) FROM {warehouse.name(CLOSED_VERSIONS)} "
            f"UNION ALL SELECT *, NULL FROM {warehouse.name(OPEN_VERSIONS)}",
        )

    def read(self) -> DataFrame:
        """Return all versions; ``valid_to`` is null for open versions."""
        return self.warehouse.read(LABEL_HISTORY)

    def merge(self, file_id: int, run_at: datetime, lines_df: DataFrame) -> None:
        """Merge an extract's parsed lines, unless it or a later extract is already merged."""
        if any(
            merged_extract >= (run_at, file_id) for merged_extract in self._merged()
        ):
            return
        with temporary_results():
            matched_df = materialize(self._match(lines_df))
            is_unchanged = F.col("is_fraud").eqNullSafe(F.col("label_now"))
            version_columns = [*_KEY_COLUMNS, "first_line_id", "is_fraud", "valid_from"]
            closed_df = matched_df.filter(
                F.col("is_fraud").isNotNull() & ~is_unchanged
            ).select(
                *version_columns,
                timestamp_literal(run_at).alias("valid_to"),
                F.lit(file_id).alias("closed_by"),
            )
            open_df = matched_df.filter("label_now IS NOT NULL").select(
                *_KEY_COLUMNS,
                F.when(is_unchanged, F.col("first_line_id")).otherwise(
                    F.col("line_now")
                ),
                "label_now",
                F.when(is_unchanged, F.col("valid_from")).otherwise(
                    timestamp_literal(run_at)
                ),
            )
            # Write closed versions first: a retry can recompute them until open ones are replaced.
            self.warehouse.overwrite_partitions(
                CLOSED_VERSIONS, closed_df, ["closed_by"]
            )
            self.warehouse.replace(OPEN_VERSIONS, open_df.toDF(*version_columns))
        self._journal.record(f"{run_at:{FILENAME_TIME_FORMAT}}_{file_id}", {})

    def _merged(self) -> Iterator[tuple[datetime, int]]:
        for step in self._journal.steps():
            run_at, file_id = step.split("_")
            yield datetime.strptime(run_at, FILENAME_TIME_FORMAT), int(file_id)

    def _match(self, lines_df: DataFrame) -> DataFrame:
        """Match each transaction's open version to its state in the extract, in one aggregation."""
        combined_df = union_all([self.warehouse.read(OPEN_VERSIONS), lines_df])
        return combined_df.groupBy(*_KEY_COLUMNS).agg(
            *(
                F.max(name).alias(name)
                for name in ("first_line_id", "is_fraud", "valid_from")
            ),
            F.min("line_id").alias("line_now"),
            F.max("class_label").cast("smallint").alias("label_now"),
        )
