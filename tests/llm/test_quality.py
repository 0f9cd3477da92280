"""Tests for the ordinal quality model: holdout accuracy, gradients and training sample limits."""

import random

import numpy as np
import pytest

from cardsieve.llm import queries
from cardsieve.llm.quality import (
    cumulative_link_loss,
    drop_low_quality,
    fit_quality,
    grade_documents,
)
from cardsieve.llm.tables import read_corpus
from cardsieve.llm.training import SampleLimits, training_sample
from cardsieve.sources.tables import create_local_dataframe
from tests.llm.support import LONG_TEXT, documents, generate_text
from tests.support import assert_same_rows

RATINGS_SCHEMA = "doc_id long, label double"
NOISE_BY_GRADE = {1: 0.9, 2: 0.45, 3: 0.12, 5: 0.0}


def graded_text(seed):
    """Return a synthetic text and its grade. Lower grades have more injected noise."""
    rng = random.Random(f"noise {seed}")
    grade = list(NOISE_BY_GRADE)[seed % 4]
    words = generate_text(seed, 150).split()
    return (
        " ".join(w + "###" * (rng.random() < NOISE_BY_GRADE[grade]) for w in words),
        grade,
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = zip(*map(graded_text, range(600)))
    ratings = [*enumerate(grades), (None, 9), (0, None), (1, float("nan"))]
    return fit_quality(
        documents(spark, texts), create_local_dataframe(spark, ratings, RATINGS_SCHEMA)
    )


def test_holdout_accuracy_on_sample_corpus(spark, sample_dir):
    labels_df, docs_df = (
        read_corpus(spark, sample_dir, name) for name in ("labels", "documents")
    )
    ratings_df = labels_df.withColumnRenamed("quality", "label")
    fitted_model = fit_quality(docs_df, ratings_df.filter("doc_id % 3 > 0"))
    holdout_df = grade_documents(docs_df, fitted_model, 1).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    assert np.mean([row.kept == row.quality for row in holdout_df.collect()]) > 0.97


def test_predicts_holdout_grades_and_filters_by_min_grade(spark, model):
    assert list(model.grades) == [1, 2, 3, 5] and (np.diff(model.thresholds) > 0).all()
    texts, grades = zip(*map(graded_text, range(1000, 1200)))
    holdout_df = documents(spark, texts)
    for min_grade in (2, 4):
        rows = sorted(grade_documents(holdout_df, model, min_grade).collect())
        assert (
            np.abs(np.array([row.expected_grade for row in rows]) - grades).mean()
            < 0.15
        )
        assert (
            np.mean([row.kept == (g >= min_grade) for row, g in zip(rows, grades)])
            > 0.97
        )
        retained_ids = (
            drop_low_quality(holdout_df, model, min_grade).select("doc_id").collect()
        )
        assert_same_rows(retained_ids, [row[:1] for row in rows if row.kept])


def test_loss_matches_reference_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    ranks = rng.integers(4, size=30)
    params = np.append(rng.normal(0, 2, 30), [-1, 0.2, 2])

    def reference_loss(params):
        cdf = 1 / (1 + np.exp(params[:30, None] - params[30:]))
        return -np.log(np.diff(cdf, prepend=0, append=1)[np.arange(30), ranks]).sum()

    loss, *gradients = cumulative_link_loss(params[:30], params[30:], ranks)
    numeric_grad = [
        (reference_loss(params + h) - reference_loss(params - h)) / 2e-6
        for h in np.eye(33) * 1e-6
    ]
    assert loss == pytest.approx(reference_loss(params))
    assert np.concatenate(gradients) == pytest.approx(numeric_grad, abs=1e-5)


def test_long_text_is_not_truncated(spark, model):
    texts = [LONG_TEXT, LONG_TEXT + LONG_TEXT.replace(" ", "### ")]
    rows = sorted(grade_documents(documents(spark, texts), model, 4).collect())
    assert [row.kept for row in rows] == [True, False]


def test_training_sample_respects_limits_and_deduplicates(spark):
    docs_df = documents(spark, [f"{n:010}" for n in range(100)] + ["too long" * 500])
    assert training_sample(docs_df, SampleLimits(documents=30)).count() == 30
    assert training_sample(docs_df, SampleLimits(text_bytes=205)).count() == 20
    assert training_sample(documents(spark, ["same"] * 9), SampleLimits()).count() == 1
