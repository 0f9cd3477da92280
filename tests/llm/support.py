"""Small test corpora and reference implementations of several operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.tables import CORPUS_SCHEMAS
from cardsieve.sources.tables import create_local_dataframe
from tests.support import assert_same_rows

# All text here is synthetic test data built from nonsense syllables.
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zé".split()
WORDS = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", "n", "s")]

# Synthetic test texts that are deliberately malformed or unusual.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "Two  words ",
    "\nÉCOLE École straße İstanbul ǅ",
    "no\u00a0break\u2003em\u3000wide\x85next\x1cfile \u00a0 \u2003",
    "日本語のテキスト。😀 𝔘nicode e\u0301 \U0010ffff",
    "nul\x00 inside <|endoftext|>  <|endoftext|>x <s> it's   they'll\n\n 12345 ",
    "a" * 700 + " " * 45 + "=" * 130,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    _metadata _salt assessment batch best cell component component_id copies count digest draw file
    fingerprint first fitting host ids kept key label node others own path place range row rule
    score spans variant verdict a.b
""".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate deterministic random text for a seed, with Zipf-distributed word frequencies."""
    weights = [1 / rank for rank in range(1, len(WORDS) + 1)]
    return " ".join(random.Random(seed).choices(WORDS, weights, k=num_words))


LONG_TEXT = generate_text(0, 900_000)


def documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts)).repartition(num_partitions)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names are likely to collide with an operator's internal columns."""
    return df.select(
        "*", *(F.lit("in the way").alias(name) for name in CONFLICTING_COLUMNS)
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as a list of tuples."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def tokenize_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lowercase_table))


def connected_component_ids(ids: Sequence[int], adjacency: np.ndarray) -> list[int]:
    """Return the minimum ID in each node's connected component, given an adjacency matrix."""
    min_ids = np.array(ids)
    while (
        (
            neighbor_min_ids := np.where(adjacency, min_ids, min_ids[:, None]).min(
                1, initial=2**62
            )
        )
        < min_ids
    ).any():
        min_ids = np.minimum(min_ids, neighbor_min_ids)
    return min_ids.tolist()


def assert_matches_corpus_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result's columns and rows match a DuckDB query over the corpus tables."""
    with duckdb.connect() as connection:
        for table_name in CORPUS_SCHEMAS:
            connection.register(
                table_name, pq.read_table(Path(data_dir, f"{table_name}.parquet"))
            )
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
