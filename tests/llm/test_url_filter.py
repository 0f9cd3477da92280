"""Tests for URL rule matching and Bloom filter cascade membership."""

import random

from pyspark.sql import functions as F

from cardsieve.llm import queries, sql
from cardsieve.llm.bloom_cascade import build_cascade, digest
from cardsieve.llm.url_filter import classify_urls
from cardsieve.sources.tables import create_local_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows

RULES = "host string, path string, verdict string"
PAGES = "page_id long, url string"


def test_cascade_is_compact_and_exact_on_its_universe(spark):
    universe_df = spark.range(200_000).selectExpr("id", "string(id) AS key")
    cascade = build_cascade(
        spark.range(0, 300_000, 7).selectExpr("string(id) AS key"), universe_df
    )
    probes = universe_df.select("id", digest(F.col("key")).alias("digest")).toArrow()
    is_member = cascade.contains(probes["digest"].combine_chunks())
    assert (is_member == (probes["id"].to_numpy() % 7 == 0)).all()
    assert len(cascade.levels) >= 3
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 300_000 / 7


def test_applies_longest_matching_rule_across_cascades(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        labels = rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4))
        return ".".join(labels), "".join(
            rng.choices(["/x", "/y", "/"], k=rng.randint(0, 3))
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(90)
    ]
    pages = [generate_host_and_path() for _ in range(1500)]
    expected = []
    for page_id, (host, path) in enumerate(pages):
        matching_rules = [
            (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
            for rule_host, prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected.append((page_id, host, path, rule, verdict, None))

    pages_df = create_local_dataframe(
        spark, enumerate(f"http://{host}{path}" for host, path in pages), PAGES
    )
    for keys_per_cascade in (1000, 40):
        actual_df = classify_urls(
            pages_df,
            create_local_dataframe(spark, rules, RULES),
            None,
            keys_per_cascade,
        )
        assert_same_rows(actual_df.collect(), expected)


def test_handles_ties_nulls_duplicates_and_conflicting_columns(spark):
    rules = [
        ("A.b", "/", "allow"),
        ("a.b", "/", "block"),
        ("c", None, "block"),
        ("", "", "block"),
    ]
    rows = [
        (1, "x://a.b/"),
        (1, "x://a.b/"),
        (None, "x://c/"),
        (2, None),
        (3, "x://e.d"),
    ]
    pages_df = with_conflicting_columns(create_local_dataframe(spark, rows, PAGES))
    domains_df = create_local_dataframe(
        spark, [("D",), (None,), ("b",)], "domain string"
    )
    assert_same_rows(
        classify_urls(
            pages_df, create_local_dataframe(spark, rules, RULES), domains_df
        ).collect(),
        [(1, "a.b", "/", "a.b/", "block", None)] * 2
        + [(None, "c", "/", None, "allow", None), (2, "", "", None, "allow", None)]
        + [(3, "e.d", "", None, "block", "d")],
    )
    result_without_rules = classify_urls(
        pages_df, create_local_dataframe(spark, [], RULES)
    ).collect()
    assert [row.verdict for row in result_without_rules] == ["allow"] * 5
