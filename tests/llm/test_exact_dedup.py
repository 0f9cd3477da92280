"""Test streaming deduplication against reference results, across restarts and hash collisions."""

from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardsieve.llm import queries, sql
from cardsieve.llm.exact_dedup import (
    get_duplicate_groups,
    drop_exact_duplicates,
    sha256,
    start_deduplication,
)
from tests.llm.support import LONG_TEXT, documents, create_documents_df
from tests.support import assert_same_rows

BATCHES = [
    [(10, "a b"), (11, "ab"), (12, "cd"), (13, None), (14, "é")],
    [(5, "b a"), (6, " a b"), (7, "c d"), (8, "\n"), (9, "a\u00a0b")],
    [(1, "ab"), (2, "c\td"), (3, "ba"), (4, "wxyz")],
]


def colliding(text):
    return (F.length(text) % 2).cast("string")


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalized_text = "".join(
            char for char in text or "" if char not in " \t\n\v\f\r"
        )
        groups[normalized_text].append((-len(text or ""), doc_id))
    return [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    ]


@pytest.mark.parametrize("digest", [sha256, colliding])
def test_stream_keeps_state_across_restarts_and_compares_bytes(
    spark, tmp_path, digest, request
):
    if digest is colliding:
        request.getfixturevalue("tight_limits")
    source_dir = tmp_path / "arriving here"
    dedup_dir = str(tmp_path / "dedup")
    seen_rows = []
    source_dir.mkdir()
    for batch_id, rows in enumerate(BATCHES):
        ids, texts = zip(*rows)
        pq.write_table(
            pa.table({"doc_id": ids, "text": texts}),
            source_dir / f"{9 - batch_id}.parquet",
        )
        query = start_deduplication(spark, str(source_dir), dedup_dir, digest=digest)
        query.awaitTermination()
        seen_rows += rows
        actual_df = get_duplicate_groups(spark, dedup_dir).select(
            "doc_id", "keep_id", "group_size", "kept"
        )
        assert_same_rows(actual_df.collect(), expected_groups(seen_rows))
        if batch_id == 1:  # Simulate a crash just before the batch is committed.
            for commit_file in Path(dedup_dir, "state", "commits").glob("*1*"):
                commit_file.unlink()

    (progress,) = query.lastProgress["stateOperators"]
    assert any(name.startswith("rocksdb") for name in progress["customMetrics"])
    plan = query._jsq.explainInternal(False)
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "EventTimeWatermark")
    )
    state_rows = (
        spark.read.format("statestore")
        .load(f"{dedup_dir}/state")
        .select("value.*")
        .collect()
    )
    first_occurrences = {
        (entry.doc_id, Path(entry.file).name, entry.row) for (entry,) in state_rows
    }
    assert {(10, "9.parquet", 0), (14, "9.parquet", 4)} <= first_occurrences


def test_long_texts_are_compared_in_full(spark):
    texts = [LONG_TEXT + "a", LONG_TEXT + "b", LONG_TEXT + " a"]
    actual = drop_exact_duplicates(documents(spark, texts)).select("doc_id").collect()
    assert_same_rows(actual, [(1,), (2,)])


@pytest.mark.usefixtures("tight_limits")
def test_large_duplicate_group_keeps_one_row_and_null_ids_sort_last(spark):
    rows = [(n, "same" if n % 3 else f"text {n}") for n in range(600)] + [
        (None, "same")
    ]
    actual = drop_exact_duplicates(create_documents_df(spark, rows)).collect()
    assert_same_rows(actual, [*rows[:600:3], (1, "same")])
