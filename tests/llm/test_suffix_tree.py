"""Tests for the distributed suffix tree against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from cardsieve.llm import queries, suffix_tree
from cardsieve.llm.suffix_tree import fit_suffix_tree, score_documents
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_documents_df,
    tokenize_words,
)
from tests.support import assert_same_rows

END_TOKEN = " "


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth, min_support, min_divergence):
        self.max_depth = max_depth
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.counts[context[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.counts.items()
        }
        retained_contexts = [
            context
            for context, total in self.totals.items()
            if context and total >= min_support * self.totals[()]
            if self.divergence(context) >= min_divergence
        ]
        self.states = {
            (),
            *(c[start:] for c in retained_contexts for start in range(len(c))),
        }

    def events(self, text):
        tokens = (END_TOKEN, *tokenize_words(text), END_TOKEN)
        return [
            (tokens[max(n - self.max_depth, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def probability(self, context, token, left_out=0):
        counts = self.counts[context]
        total = self.totals[context]
        if not context:
            return (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
        backoff_count = len(counts) * self.probability(context[1:], token)
        return (counts[token] - left_out + backoff_count) / (
            total - left_out + len(counts)
        )

    def divergence(self, context):
        ratios = (
            self.probability(context, token, left_out=1)
            / self.probability(context[1:], token)
            for token in self.counts[context].elements()
        )
        return (sum(map(math.log, ratios)) - math.log1p(self.totals[()])) / self.totals[
            context
        ]

    def score(self, text):
        log_prob = 0
        for context, token in self.events(text):
            while context not in self.states:
                context = context[1:]
            log_prob += math.log10(self.probability(context, token))
        return log_prob


def with_phrases(seed):
    """Generate text containing a four-word phrase whose last word depends on its first."""
    phrase = ["red in the sky", "blue in the sea"][seed % 2]
    return f"{generate_text(seed, 10)} {phrase} {generate_text(1000 + seed, 10)}"


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize(
    "settings", [(3, 0.002, 0.1), (2, 1e-9, -9.0)], ids=["pruned", "full"]
)
def test_scores_match_reference_tree(spark, settings):
    train_texts = [*map(with_phrases, range(1, 120)), *EDGE_CASE_TEXTS]
    eval_texts = [
        *map(with_phrases, range(110, 140)),
        *EDGE_CASE_TEXTS,
        "never seen before",
    ]
    reference = ReferenceSuffixTree(train_texts, *settings)
    tree = fit_suffix_tree(documents(spark, train_texts), *settings)
    assert tree.count_contexts() == len(reference.states)
    for local_entries in (0, 100, 10**6):
        scores_df = score_documents(documents(spark, eval_texts), tree, local_entries)
        expected = enumerate(map(reference.score, eval_texts))
        assert_same_rows(scores_df.select("doc_id", "score").collect(), expected)


def test_long_context_is_retained_only_if_predictive(spark):
    train_texts = list(map(with_phrases, range(1, 120)))
    reference = ReferenceSuffixTree(train_texts, 3, 0.002, 0.1)
    assert {("red", "in", "the"), ("blue", "in", "the")} <= reference.states
    assert len(reference.states) < len(reference.counts) / 50
    for state in reference.states:
        vocabulary = [*reference.counts[()], "unknown"]
        assert sum(
            reference.probability(state, token) for token in vocabulary
        ) == pytest.approx(1)

    tree = fit_suffix_tree(documents(spark, train_texts), 3, 0.002, 0.1)
    eval_df = documents(spark, ["red in the sky", "red in the sea"])
    seen, unseen = sorted(score_documents(eval_df, tree).collect())
    assert seen.score > unseen.score + 1


def test_rare_predictive_context_is_retained_in_large_corpus(spark):
    train_texts = [LONG_TEXT, *["red in the sky", "blue in the sea"] * 4]
    tree = fit_suffix_tree(documents(spark, train_texts))
    eval_df = documents(spark, ["in the", "the in"])
    seen, unseen = sorted(score_documents(eval_df, tree).collect())
    assert seen.base_score == pytest.approx(unseen.base_score)
    assert seen.score > unseen.score + 3


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize(
    ("hot_share", "local_entries", "min_divergence"),
    [(2.0, 0, 0.1), (0.02, 100, 0.1), (0.004, 10**6, 0.1), (0.02, 0, -9.0)],
)
def test_model_is_independent_of_hot_key_and_local_entry_limits(
    spark, monkeypatch, hot_share, local_entries, min_divergence
):
    monkeypatch.setattr(suffix_tree, "_BUCKET_RECORDS", 200)
    train_texts = [
        *map(with_phrases, [*range(1, 120), *range(1, 30), *range(1, 20)]),
        *EDGE_CASE_TEXTS,
    ]
    eval_texts = [
        *map(with_phrases, range(10, 140, 3)),
        *EDGE_CASE_TEXTS,
        "never seen before",
    ]
    reference = ReferenceSuffixTree(train_texts, 3, 0, min_divergence)
    train_df = documents(spark, train_texts)
    tree = fit_suffix_tree(train_df, 3, 0, min_divergence, hot_share, local_entries)
    assert len(tree.hot.keys) < tree.count_contexts() == len(reference.states)
    scores_df = score_documents(documents(spark, eval_texts), tree, local_entries)
    assert_same_rows(
        scores_df.select("doc_id", "score").collect(),
        enumerate(map(reference.score, eval_texts)),
    )


def test_each_scoring_join_materializes_one_row_per_document(spark, monkeypatch):
    texts = list(map(with_phrases, range(1, 60)))
    docs_df = documents(spark, texts)
    reference = ReferenceSuffixTree(texts, 3, 0, 0.1)
    tree = fit_suffix_tree(docs_df, hot_share=0.02)
    materialize = suffix_tree.materialize
    row_counts = []

    def materialize_spy(*args):
        result_df = materialize(*args)
        if "vocabulary" not in result_df.columns:
            row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(suffix_tree, "materialize", materialize_spy)
    monkeypatch.setattr(suffix_tree, "_BUCKET_RECORDS", 50)
    scores_df = score_documents(docs_df, tree, local_entries=0)
    assert set(row_counts) == {len(texts)}
    assert_same_rows(
        scores_df.select("doc_id", "score").collect(),
        enumerate(map(reference.score, texts)),
    )


def test_model_entries_are_packed_into_few_rows(spark):
    texts = list(map(with_phrases, range(1, 120)))
    reference = ReferenceSuffixTree(texts, 2, 0, -99.0)
    tree = fit_suffix_tree(documents(spark, texts), 2, 0, -99.0, hot_share=0.02)
    escape_count = len(reference.states) - len(tree.hot.keys)
    entry_count = escape_count + sum(
        len(reference.counts[state]) for state in reference.states
    )
    assert tree.gains.count() < entry_count / 10
    assert sum(row.entries for row in tree.gains.collect()) == entry_count


def test_long_text_is_not_truncated(spark):
    docs_df = documents(spark, [LONG_TEXT])
    tree = fit_suffix_tree(docs_df, max_depth=1)
    (row,) = score_documents(docs_df, tree).collect()
    assert row.n_tokens == row.n_known == tree.train_tokens == 900_001


def test_documents_with_duplicate_ids_are_scored_separately(spark):
    texts = list(map(with_phrases, range(1, 7)))
    ids = [5, 5, 5, None, None, 6]
    docs_df = create_documents_df(spark, zip(ids, texts))
    reference = ReferenceSuffixTree(texts, 2, 0.002, 0.1)
    scores_df = score_documents(
        docs_df, fit_suffix_tree(docs_df, 2, 0.002, 0.1), local_entries=10
    )
    assert_same_rows(
        scores_df.select("doc_id", "score").collect(),
        zip(ids, map(reference.score, texts)),
    )
