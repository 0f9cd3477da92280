"""Allow or block URLs using host and path rules and a domain blocklist, without a join.

Each rule is encoded as a key, and each URL generates a few candidate keys in priority order. The
candidate keys of the whole corpus form the universe of a Bloom filter cascade, so membership tests
on them are exact. The first matching key determines the verdict.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.bloom_cascade import Cascade, build_cascade, digest
from cardsieve.llm.text import spread
from cardsieve.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    keys_per_cascade: int = 5_000_000,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict`` and ``domain`` per row.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a
    prefix of the ``url`` path. The longest rule takes precedence; ties prefer the longer host, then
    block. If no rule matches, a host is blocked if it equals or is a subdomain of a ``domain`` in
    ``blocked_domains``, and allowed otherwise. Rules and domains containing nulls are ignored.

    A null URL, or one without ``://``, has an empty host and path and is allowed. URLs may be of
    any length. All rows are preserved, including duplicates and rows with a null id. Other columns
    are ignored, and empty input produces empty output. ``pages`` is read more than once and must
    not change between reads.

    Each cascade is sent to every executor, so it is capped at roughly ``keys_per_cascade`` keys
    (60 MB by default). Larger rule sets are sharded into cascades that are applied sequentially.
    """
    all_rules = _combine_rules(rules, blocked_domains)
    n_rules, max_labels, path_lengths = all_rules.agg(
        F.count("*"),
        F.max(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
    ).first()
    all_rules = all_rules.select(
        _build_rule_key(*map(F.col, ("verdict", "host", "path"))).alias("key")
    )

    url = F.coalesce("url", F.lit(""))
    parsed = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
        F.lit(None).cast("int").alias("best"),
    ).withColumn("fitting", _candidate_rules(max_labels or 0, sorted(path_lengths)))
    keys = F.transform(
        "fitting", lambda rule: _build_rule_key(rule.verdict, rule.host, rule.path)
    )
    universe = parsed.select(F.explode(keys).alias("key"))

    n_shards = -(-n_rules // keys_per_cascade)
    for shard_id in range(n_shards):
        shard = all_rules.filter(F.pmod(F.hash("key"), F.lit(n_shards)) == shard_id)
        first_match = _first_match_position(
            build_cascade(shard, universe), F.transform(keys, digest)
        )
        parsed = materialize(parsed) if shard_id else parsed
        parsed = parsed.withColumn("best", F.least("best", first_match))

    best_match = F.get("fitting", F.col("best"))
    return parsed.select(
        "page_id",
        "host",
        "path",
        F.concat(best_match.host, best_match.path).alias("rule"),
        F.coalesce(best_match.verdict, F.lit(ALLOW)).alias("verdict"),
        F.when(best_match.path.isNull(), best_match.host).alias("domain"),
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _LETTERS.upper(), _LETTERS)


def _build_rule_key(verdict: Column, host: Column, path: Column) -> Column:
    """Build a key delimited by ``#``, which never occurs in a host or path.

    A blocked domain has a null path, which produces a different key from an empty path.
    """
    return F.concat_ws("#", verdict, host, path)


def _combine_rules(rules: DataFrame, blocked_domains: DataFrame | None) -> DataFrame:
    all_rules = rules.select("host", "path", "verdict").dropna()
    if blocked_domains is not None:
        domains = blocked_domains.select("domain").dropna()
        all_rules = all_rules.union(domains.select("domain", F.lit(None), F.lit(BLOCK)))
    return all_rules.withColumn("host", _ascii_lower(F.col("host"))).filter(
        "host <> ''"
    )


def _candidate_rules(max_labels: int, path_lengths: list[int]) -> Column:
    """Generate the rules that could match ``host`` and ``path``, in priority order.

    Host suffixes are limited to ``max_labels`` labels, and path prefixes to ``path_lengths``.
    """
    labels = F.split("host", r"\.")
    counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(max_labels, 1))))
    hosts = F.transform(
        counts, lambda count: F.array_join(F.slice(labels, -count, count), ".")
    )
    lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"), lambda n: n <= F.length("path")
    )
    paths = F.transform(lengths, lambda length: F.left("path", length))

    def build_rule(host: Column, path: Column, verdict: str) -> Column:
        return F.struct(
            (F.length(host) + F.length(path)).alias("length"),
            F.length(host).alias("host_length"),
            F.lit(verdict).alias("verdict"),
            host.alias("host"),
            path.alias("path"),
        )

    def build_host_rules(host: Column) -> Column:
        rules = F.transform(
            paths,
            lambda p: F.array(build_rule(host, p, ALLOW), build_rule(host, p, BLOCK)),
        )
        return F.array_append(
            F.flatten(rules), build_rule(host, F.lit(None).cast("string"), BLOCK)
        )

    return F.sort_array(F.flatten(F.transform(hosts, build_host_rules)), asc=False)


def _first_match_position(cascade: Cascade, digests: Column) -> Column:
    """Return the index of each array's first digest found in the cascade, or null if none is."""

    @F.arrow_udf("int")
    def find_first_match(digest_lists: pa.Array) -> pa.Array:
        lengths = digest_lists.value_lengths().to_numpy()
        row_idx, position = spread(lengths)
        is_match = cascade.contains(digest_lists.flatten())
        first_match = lengths.copy()
        np.minimum.at(first_match, row_idx[is_match], position[is_match])
        return pa.array(first_match, mask=first_match == lengths)

    return find_first_match(digests)
