"""Tests for the toxicity model: holdout accuracy and Kneser-Ney probabilities."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from cardsieve.llm import queries
from cardsieve.llm.toxicity import KneserNey, fit_toxicity, score_toxicity
from cardsieve.sources.tables import create_local_dataframe
from tests.llm.support import LONG_TEXT, documents, generate_text

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic insults. The last one is toxic only as a phrase, not as individual words.
INSULTS = ["grimblet", "snorkwit", "blatherskunk", "soggy turnip"]


def text_of(seed):
    """Generate a text that is toxic when the seed is a multiple of five."""
    rng = random.Random(seed)
    words = generate_text(seed).split()
    extra_terms = (
        [rng.choice(INSULTS)] * 2 if seed % 5 == 0 else rng.choices(["soggy", "turnip"])
    )
    for term in extra_terms:
        words.insert(rng.randrange(len(words)), term)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 1),
    ]
    docs_df = documents(spark, map(text_of, range(600)))
    return fit_toxicity(docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA))


def score_texts(spark, model, texts):
    return [
        row.score
        for row in sorted(score_toxicity(documents(spark, texts), model).collect())
    ]


def test_classifies_holdout_texts_including_toxic_phrases(spark, model):
    scores = score_texts(spark, model, map(text_of, range(1000, 1400)))
    assert [score >= 0.3 for score in scores] == [n % 5 == 0 for n in range(400)]


def test_classifies_holdout_texts_in_low_resource_language(spark):
    # The language and its insults are synthetic. Each insult appears in five training texts.
    def generate_foreign_text(seed):
        words = [f"{word}ix" for word in generate_text(seed, 20).split()]
        if seed % 5 == 0:
            words.insert(10, ["zorblax", "quibnog", "frumdle"][seed % 3])
        return " ".join(words)

    docs_df = documents(
        spark, [*map(text_of, range(600)), *map(generate_foreign_text, range(600, 675))]
    )
    labels_df = create_local_dataframe(
        spark, [(n, int(n % 5 == 0)) for n in range(675)], LABELS_SCHEMA
    )
    bilingual_model = fit_toxicity(docs_df, labels_df)
    for text_factory in (text_of, generate_foreign_text):
        scores = score_texts(
            spark, bilingual_model, map(text_factory, range(1000, 1150))
        )
        assert [score >= 0.3 for score in scores] == [n % 5 == 0 for n in range(150)]


def test_score_is_invariant_to_case_punctuation_and_length(spark, model):
    base_text = f"{generate_text(7, 20)} grimblet {generate_text(8, 20)} "
    texts = [base_text, base_text.replace("grimblet", "“GRIMBLET!!”"), base_text * 500]
    scores = score_texts(spark, model, texts)
    assert scores[0] > 0.3 and scores == pytest.approx([scores[0]] * 3)


def test_long_text_is_not_truncated(spark, model):
    clean_score, toxic_score = score_texts(
        spark, model, [LONG_TEXT, LONG_TEXT + " baba grimblet baba" * 30_000]
    )
    assert clean_score < 0.3 < toxic_score


def test_probabilities_are_interpolated_kneser_ney():
    bigram_counts = pd.Series({0 * 3 + 0: 5, 0 * 3 + 1: 1, 1 * 3 + 0: 2})
    probs = (
        KneserNey.of(bigram_counts, 2, np.full(3, 1 / 3))
        .probabilities(np.arange(9))
        .reshape(3, 3)
    )
    continuation = np.array([1.25 + 0.5, 0.25 + 0.5, 0.5]) / 3
    assert probs[0] == pytest.approx(
        (np.array([4.25, 0.25, 0]) + 1.5 * continuation) / 6
    )
    assert probs[2] == pytest.approx(continuation)
    assert probs.sum(axis=1) == pytest.approx(1)


def test_class_models_are_normalized_and_share_base_distribution(model):
    vocab_size = len(model.vocabulary) + 1
    assert (model.toxic.base == model.ordinary.base).all()
    for class_model in (model.toxic, model.ordinary):
        probs = class_model.probabilities(np.arange(vocab_size**3)).reshape(
            -1, vocab_size
        )
        assert probs.min() > 0 and probs.sum(axis=1) == pytest.approx(1)
