"""Labelled training samples for the secret scanner, for corpora that have no labels."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.training import SampleLimits, training_sample
from cardsieve.sources.tables import create_local_dataframe

# Character sets commonly used in keys and tokens.
_KEY_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Words that are common in the names of variables, settings, files and web pages.
_NAME_WORDS = """
    abstract access account adapter add address analysis api application archive args array async
    attribute auth background backup base batch binary block blog body buffer build button byte
    cache callback category change channel check child class client close code column command
    component config connection content context control copy count create current custom data
    database debug default delete device directory display document download dynamic element empty
    enable engine entry error event exception execute export expression factory field file filter
    find first flag font format frame function get global graph group handler hash header height
    helper home html http id image import index info init input instance internal invalid item java
    job join json key label layout length level library limit line link list load local lock log
    manager map max message method min model module name network new next node null number object
    of offset open option order output package page param parse password path pixel plugin policy
    process product project property provider proxy public query queue range read record remove
    report request resource response result row run schema search security select server service
    session set setting size socket source sql src start state status storage stream string style
    support switch system table task template test text thread time to token type unique unknown
    update url user util value version view warning web width window with work write xml year zone
""".split()


def generate_synthetic_samples(
    spark: SparkSession, per_class: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate random keys and synthetic identifiers, with columns ``sample`` and ``is_random``."""
    rng = random.Random(seed)
    keys = (
        "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 48)))
        for _ in range(per_class)
    )
    rows = [(key, True) for key in keys] + [
        (_generate_identifier(rng), False) for _ in range(per_class)
    ]
    return create_local_dataframe(spark, rows, "sample string, is_random boolean")


def extract_corpus_samples(
    documents: DataFrame,
    per_class: int = 5000,
    limits: SampleLimits = SampleLimits(5000, 16 << 20),
) -> DataFrame:
    """Extract up to ``per_class`` distinct strings of each class from a sample of the corpus.

    Hex strings and access keys are labelled random, and long words non-random, so that the scanner
    learns the character patterns of the languages in the corpus.
    """
    texts_df = training_sample(documents, limits)

    def extract_labelled(pattern: str, is_random: bool) -> DataFrame:
        matches = F.explode(
            F.regexp_extract_all("text", F.lit(rf"\b(?:{pattern})\b"), 0)
        )
        distinct_df = texts_df.select(matches.alias("sample")).distinct()
        sampled_df = distinct_df.orderBy(F.xxhash64("sample")).limit(per_class)
        return sampled_df.withColumn("is_random", F.lit(is_random))

    keys_df = extract_labelled("[0-9a-f]{16,128}|AKIA[A-Z0-9]{14,128}", True)
    return keys_df.union(extract_labelled("[A-Za-z][a-z]{7,40}|[A-Z]{8,40}", False))


def _generate_identifier(rng: random.Random) -> str:
    words = rng.choices(_NAME_WORDS, k=rng.randint(2, 5))
    if rng.random() < 0.25:
        date = (
            f"{rng.randint(1990, 2039)}-{rng.randint(1, 12):02}-{rng.randint(1, 31):02}"
        )
        number = rng.choice(
            [date, date[:4], 2 ** rng.randint(0, 10), f"v{rng.randint(1, 9)}"]
        )
        words.insert(rng.randint(1, len(words)), str(number))
    pascal = "".join(map(str.title, words))
    joined = rng.choice("__--/=").join(words)
    if rng.random() < 0.02:
        return rng.choice("-=_+/0xX") * 12
    camel = pascal[0].lower() + pascal[1:]
    return rng.choice([pascal, camel, joined, joined, joined.upper(), joined.title()])
