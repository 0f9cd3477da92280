"""Helpers for building small tables and for comparing results."""

import itertools
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cardsieve.schema import COMPONENTS, CSV_NAMES, TABLE_SCHEMAS, VALUE_COLUMNS
from cardsieve.sources.warehouse import Warehouse

ORIGIN = datetime(2025, 3, 3)
LOADED_AT = datetime(2025, 3, 10, 0, 15)
HEADER = ",".join(CSV_NAMES[name] for name in VALUE_COLUMNS)


def transaction(time_s=0.0, amount=1.0, class_label=0, **others) -> dict:
    """Build a raw transaction. Component ``vN`` defaults to N to expose column mapping errors."""
    components = {name: float(name[1:]) for name in COMPONENTS}
    values = {"time_s": time_s, "amount": amount, "class_label": class_label}
    return components | values | {"ingested_at": LOADED_AT} | others


def message(message_id, time_s=0.0, amount=1.0, class_label=0, **others) -> dict:
    """Build a feed message whose ``sent_at`` defaults to the event time."""
    sent_at = ORIGIN + timedelta(seconds=time_s or 0)
    row = transaction(
        time_s, amount, class_label, message_id=message_id, sent_at=sent_at
    )
    return row | others


def csv_line(*args, **others) -> str:
    """Build a CSV line matching ``HEADER`` from the arguments of :func:`transaction`."""
    row = transaction(*args, **others)
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in VALUE_COLUMNS
    )


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the schema of the named input table."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, parts: int = 1, **tables: list[Mapping]) -> str:
    """Write each input table as ``parts`` Parquet files. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(parts):
            part_table = arrow_table(name, tables.get(name, [])[part::parts])
            pq.write_table(
                part_table, folder / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(folder)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse under a fresh catalog prefix to simulate a process restart."""
    return Warehouse.open(warehouse.spark, warehouse.root, f"again_{uuid.uuid4().hex}_")


class Outage(Exception):
    """A failure that a test injects."""


@contextmanager
def failing_after(warehouse: Warehouse, num_writes: int) -> Iterator[None]:
    """Raise :class:`Outage` right after ``num_writes`` warehouse writes have committed."""
    write_counter = itertools.count(1)

    def inject_failure(write: Callable) -> Callable:
        def write_then_fail(*args):
            result = write(*args)
            if next(write_counter) == num_writes:
                raise Outage
            return result

        return write_then_fail

    with pytest.MonkeyPatch.context() as patch:
        for method in ("replace", "overwrite_partitions", "overwrite_parts"):
            patch.setattr(warehouse, method, inject_failure(getattr(warehouse, method)))
        yield


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read``, ``shuffled`` and ``written`` by Spark jobs in the block.

    The yielded counter is populated when the block exits.
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    row_counts = Counter()
    sc.addJobTag(tag)
    try:
        yield row_counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        # Spark evicts skipped stages from the status store early, so they may be missing.
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            row_counts["read"] += stage.inputRecords()
            row_counts["shuffled"] += stage.shuffleWriteRecords()
            row_counts["written"] += stage.outputRecords()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob).create_view(name)
        return connection.sql(query).to_arrow_table()


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read an input table into pandas, deduplicating redelivered feed messages."""
    distinct = "DISTINCT" if table_name == "transaction_feed" else ""
    return run_sql(f"SELECT {distinct} * FROM {table_name}", data_dir).to_pandas()


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB query result, ignoring row order."""
    actual = actual_df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert all(
            _is_close(a, b) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Compute ROC AUC by brute force over all (fraud, legitimate) pairs."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1, None] - scores[labels == 0]
    return float(np.mean((score_diffs > 0) + 0.5 * (score_diffs == 0)))


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row: tuple) -> list:
    rounded = (float(f"{round(v, 8):.8g}") if isinstance(v, float) else v for v in row)
    return [(value is None, 0 if value is None else value) for value in rounded]
