"""From a raw corpus to packed training data: filter, deduplicate, mask secrets and pack.

    python corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage is materialized as
Parquet before the next reads it, so losing an executor only reruns tasks of the current stage.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm import queries
from cardsieve.llm.exact_dedup import drop_exact_duplicates
from cardsieve.llm.quality import drop_low_quality
from cardsieve.llm.secret_scan import mask_secrets
from cardsieve.llm.simhash import drop_near_duplicates
from cardsieve.llm.tables import read_corpus
from cardsieve.session import session_builder
from cardsieve.sources.scratch import stores_result, temporary_results

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_sound(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality by the model for the corpus in ``sf_dir``.

    Classification uses only the full text, treating null as empty, so duplicate rows get the same
    result. Ties are kept, and nothing is dropped if there are no labels. All columns are
    preserved; empty input gives empty output.
    """
    model = queries.corpus_quality_model(spark, sf_dir)
    return drop_low_quality(docs_df, model, queries.SOUND_BUT_TOXIC)


def keep_one_copy(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on full text, ignoring whitespace. Keep the longest text, then the lowest ID.

    Identical rows are reduced to one, and all null or blank texts form a single group. All columns
    are preserved; empty input gives empty output.
    """
    return drop_exact_duplicates(docs_df)


def keep_one_near_copy(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each connected component of full-text SimHash near-duplicates.

    Identical rows are reduced to one, and all null or blank texts form a single group. Null IDs
    sort last. All columns are preserved; empty input gives empty output.
    """
    return drop_near_duplicates(
        docs_df, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def hide_secrets(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each document's full text and update ``n_chars`` to the new length.

    All rows are kept, including duplicates, and null text stays null. All other columns are
    preserved; empty input gives empty output.
    """
    masked_df = mask_secrets(docs_df, queries.fit_corpus_scanner(docs_df))
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Split texts into pieces that fill training sequences, keeping similar documents adjacent.

    Every row, including duplicates, is packed without truncation. Null or empty text produces only
    the end token ID. Other columns are ignored; empty input gives empty output.
    """
    return queries.pack_training_documents(docs_df)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_sound),
    ("exact_dedup", keep_one_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces."""
    return _run_stages(STAGES, spark, sf_dir)


@stores_result
def _run_stages(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Run the stages recursively, releasing each stage's input once its output is materialized."""
    *upstream_stages, (_, stage) = stages
    if not upstream_stages:
        return stage(spark, read_corpus(spark, sf_dir, "documents"), sf_dir)
    return stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    with temporary_results():
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
