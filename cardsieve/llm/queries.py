"""Run the corpus operators with production settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.embedding_dedup import near_copy_vectors
from cardsieve.llm.exact_dedup import deduplicate_files
from cardsieve.llm.packing import pack_documents
from cardsieve.llm.piece_codec import decode_pieces, encode_pieces
from cardsieve.llm.piece_model import PieceModel
from cardsieve.llm.quality import QualityModel, fit_quality, grade_documents
from cardsieve.llm.secret_samples import (
    extract_corpus_samples,
    generate_synthetic_samples,
)
from cardsieve.llm.secret_scan import (
    PATTERNS,
    RANDOM,
    SecretScanner,
    find_secrets,
    fit_scanner,
)
from cardsieve.llm.simhash import near_copy_groups
from cardsieve.llm.suffix_tree import fit_suffix_tree, score_documents
from cardsieve.llm.tables import read_corpus
from cardsieve.llm.text import select_id_and_text
from cardsieve.llm.token_ids import TextEncoder, get_tokenizer_path
from cardsieve.llm.toxicity import fit_toxicity, score_toxicity
from cardsieve.llm.url_filter import ALLOW, BLOCK, classify_urls
from cardsieve.sources.scratch import stores_result, temporary_results
from cardsieve.sources.tables import create_local_dataframe, table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048
PIECE_MODEL = "piece_bpe_32k.model"
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIN_COSINE = 0.95
MIN_TOXIC_SCORE = 0.3

# Ordinal grades derived from the quality and toxic labels.
JUNK, SOUND_BUT_TOXIC, SOUND = 0, 1, 2

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
# Advertising, adult, gambling and spam sites, blocked when no URL rule matches.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def hilbert_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    return pack_training_documents(read_corpus(spark, data_dir, "documents")).drop(
        "ids"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of pattern-matched spans."""
    documents = read_corpus(spark, data_dir, "documents")

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    pattern_spans = F.filter("spans", lambda span: span.kind != RANDOM)
    return find_secrets(documents, fit_corpus_scanner(documents)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_spans(RANDOM).alias(f"n_{RANDOM}"),
    )


@stores_result
def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on 80% of the corpus."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    tree = fit_suffix_tree(documents.filter(~held_out))
    return score_documents(documents, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, with the matching rule or blocked domain."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    domains = create_local_dataframe(spark, zip(BLOCKED_DOMAINS), "domain string")
    return classify_urls(read_corpus(spark, data_dir, "pages"), rules, domains)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and flag the document to keep."""
    return deduplicate_files(spark, table_path(data_dir, "documents")).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity(documents, labels.selectExpr("doc_id", "toxic AS label"))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_TOXIC_SCORE).cast("int").alias("predicted"),
        "log_ratio",
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = PieceModel.load(get_tokenizer_path(PIECE_MODEL))
    documents = select_id_and_text(read_corpus(spark, data_dir, "documents"))
    encoded = encode_pieces(
        documents.withColumn("text_sha256", F.sha2("text", 256)), model
    )
    return decode_pieces(encoded, model).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_ids",
        "sha2(text, 256) AS decoded_sha256",
        "sha2(text, 256) = text_sha256 AS round_trip",
    )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster."""
    return near_copy_vectors(read_corpus(spark, data_dir, "embeddings"), MIN_COSINE)


def simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    documents = read_corpus(spark, data_dir, "documents")
    return near_copy_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
        "coalesce(doc_id = component_id, false) AS kept",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of not being junk, and ``kept`` flag."""
    documents = read_corpus(spark, data_dir, "documents")
    return grade_documents(
        documents, corpus_quality_model(spark, data_dir), SOUND_BUT_TOXIC
    )


def corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on corpus labels mapped to ``JUNK``, ``SOUND_BUT_TOXIC`` or ``SOUND``."""
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when((F.col("quality") == 1) & (F.col("toxic") == 1), SOUND_BUT_TOXIC)
        .when(F.col("quality") == 1, SOUND)
    )
    ratings = read_corpus(spark, data_dir, "labels").select(
        "doc_id", grade.alias("label")
    )
    return fit_quality(read_corpus(spark, data_dir, "documents"), ratings)


def fit_corpus_scanner(documents: DataFrame) -> SecretScanner:
    """Fit a secret scanner on synthetic samples of common formats and samples of the documents."""
    with temporary_results():
        samples = generate_synthetic_samples(documents.sparkSession).union(
            extract_corpus_samples(documents)
        )
        return fit_scanner(samples)


def pack_training_documents(documents: DataFrame) -> DataFrame:
    """Pack documents for training and return each piece's position, checksum and token ids."""
    encoder = TextEncoder.load(get_tokenizer_path(PACKING_TOKENIZER))
    return pack_documents(documents, encoder, END_ID, SEQUENCE_LENGTH).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by CRC32 of ``doc_id``, so other tools can reproduce the split.

    Rows with a null ``doc_id`` belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
