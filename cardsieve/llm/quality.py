"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A linear model over hashed text features gives each text a latent score, and ordered thresholds map
that score to grades: ``P(grade >= k) = sigmoid(score - threshold_k)`` (McCullagh, "Regression
models for ordinal data", 1980). Documents are filtered on this tail probability.

Each word contributes three features: its lowercase form, its word shape, and the distance to its
previous occurrence. Feature values are square roots of frequencies, to normalise for text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.text import (
    SLICE_BYTES,
    Columns,
    Words,
    lengths_to_offsets,
    get_bytes_and_offsets,
    combine_hashes,
    to_binary_array,
    hash_strings,
    map_slices,
    iter_slices,
    spread,
    sanitize_text,
)
from cardsieve.llm.training import (
    SampleLimits,
    minimise_lbfgs,
    sigmoid,
    training_sample,
)
from cardsieve.sources.scratch import temporary_results

_DOCUMENTS_PER_BLOCK = 2000

# Map uppercase letters to "A", lowercase letters and non-ASCII bytes to "a", and digits to "0".
_BYTE_TO_SHAPE = np.arange(256, dtype=np.uint8)
_BYTE_TO_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_TO_SHAPE[ord("a") : ord("z") + 1] = _BYTE_TO_SHAPE[128:] = ord("a")
_BYTE_TO_SHAPE[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """The ascending ``grades`` seen in training, the ``thresholds`` between them, and weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        text_idx, feature_idx, values = hashed_features(texts, len(self.weights))
        scores = np.bincount(text_idx, values * self.weights[feature_idx], len(texts))
        tail_probs = sigmoid(scores[:, None] - _pad_with_infinity(self.thresholds))
        return -np.diff(tail_probs, axis=1)


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    num_features: int = 1 << 18,
    l2_penalty: float = 0.01,
    max_iter: int = 150,
    limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Fit a model on documents with a numeric ``label`` in ``ratings``, where higher is better.

    Features for a sample within ``limits`` are collected to the driver. Training minimises the
    summed negative log-likelihood plus ``l2_penalty`` times half the sum of squared weights.
    """

    def extract_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        text_idx, feature_idx, values = hashed_features(batch["text"], num_features)
        offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
        yield {
            "doc_id": batch["doc_id"],
            "grade": batch["label"],
            "features": pa.ListArray.from_arrays(offsets, feature_idx.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
        }

    schema = "doc_id long, grade double, features array<int>, values array<float>"
    ratings = ratings.selectExpr("doc_id", "nanvl(double(label), NULL) AS label")
    with temporary_results():
        sample = map_slices(
            training_sample(documents, limits, ratings), extract_features, schema
        )
        model = _fit(
            sample.toArrow().sort_by("doc_id"), num_features, l2_penalty, max_iter
        )
    pa.default_memory_pool().release_unused()
    return model


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and a ``kept`` flag for each row.

    ``tail_probability`` is ``P(grade >= min_grade)``; ``kept`` is true when it is at least
    ``min_probability``. Texts are never truncated. Null or blank text has no features, so its grade
    depends only on the thresholds. A model fitted on no ratings predicts a null grade and keeps
    every row. All rows are returned, including duplicates and rows with a null ``doc_id``. Other
    columns are ignored, and empty input produces no rows.
    """
    graded = documents.select(
        "doc_id", _predict_quality(model, min_grade).alias("assessment")
    )
    is_kept = F.col("assessment.tail_probability") >= min_probability
    return graded.select("doc_id", "assessment.*", is_kept.alias("kept"))


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows :func:`grade_documents` keeps, with all columns and without a shuffle."""
    return documents.filter(
        _predict_quality(model, min_grade).tail_probability >= min_probability
    )


def cumulative_link_loss(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``ranks`` and its score and threshold gradients."""
    cutpoints = _pad_with_infinity(thresholds)
    lower_margin = scores - cutpoints[ranks]
    upper_margin = cutpoints[ranks + 1] - scores
    width = np.diff(cutpoints)[ranks]
    width_factor = -np.expm1(-width)
    loss = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(width_factor)
    )
    lower_term = sigmoid(-lower_margin)
    upper_term = sigmoid(-upper_margin)
    width_term = np.exp(-width) / width_factor
    cutpoint_grad = np.bincount(ranks, lower_term + width_term, len(cutpoints))
    cutpoint_grad -= np.bincount(ranks + 1, upper_term + width_term, len(cutpoints))
    return loss.sum(), upper_term - lower_term, cutpoint_grad[1:-1]


def hashed_features(
    texts: pa.Array, num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse text-by-feature matrix as COO (rows, columns, values), sorted by row."""
    words = Words.of(texts)
    text_idx, _ = spread(words.per_text)
    feature_groups = (
        (hash_strings(pc.utf8_lower(words.vocabulary)), words.index),
        (_shape_hashes(words.vocabulary), words.index),
        (np.arange(64, dtype=np.uint64), _recency_buckets(words.index, text_idx)),
    )
    flat_idx = [
        text_idx * num_features
        + (combine_hashes(hashes, group_id) % num_features).astype(np.int64)[hash_idx]
        for group_id, (hashes, hash_idx) in enumerate(feature_groups, 1)
    ]
    flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
    text_idx, feature_idx = np.divmod(flat_idx, num_features)
    return text_idx, feature_idx, np.sqrt(counts / words.per_text[text_idx])


def _fit(
    sample: pa.Table, num_features: int, l2_penalty: float, max_iter: int
) -> QualityModel:
    """Fit with L-BFGS, accumulating the loss in batches to avoid sample-sized temporary arrays."""
    grades, counts = np.unique(sample["grade"].to_numpy(), return_counts=True)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.zeros(num_features))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        thresholds = params[num_features:]
        if (np.diff(thresholds) <= 0).any():
            return np.inf, params
        total_loss = l2_penalty / 2 * (weights**2).sum()
        gradient = np.append(l2_penalty * weights, np.zeros(len(thresholds)))
        for batch in sample.to_batches(_DOCUMENTS_PER_BLOCK):
            sizes = batch["features"].value_lengths().to_numpy()
            feature_idx = batch["features"].flatten().to_numpy().astype(np.intp)
            values = batch["values"].flatten().to_numpy()
            scores = np.zeros(len(batch))
            starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
            scores[sizes > 0] = np.add.reduceat(
                weights.take(feature_idx) * values, starts
            )
            ranks = grades.searchsorted(batch["grade"].to_numpy())
            loss, score_grad, threshold_grad = cumulative_link_loss(
                scores, thresholds, ranks
            )
            gradient += np.bincount(
                feature_idx, np.repeat(score_grad, sizes) * values, len(params)
            )
            gradient[num_features:] += threshold_grad
            total_loss += loss
        return total_loss / len(sample), gradient / len(sample)

    cdf = np.cumsum(counts)[:-1] / len(sample)
    fitted_params = minimise_lbfgs(
        objective, np.append(np.zeros(num_features), np.log(cdf / (1 - cdf))), max_iter
    )
    return QualityModel(
        grades, fitted_params[num_features:], fitted_params[:num_features]
    )


def _predict_quality(model: QualityModel, min_grade: float) -> Column:
    @F.arrow_udf("expected_grade double, tail_probability double")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = [
            model.grade_probabilities(texts[a:b])
            for a, b in iter_slices(texts, SLICE_BYTES)
        ]
        probs = np.concatenate(chunks)
        tail_probs = np.minimum(probs[:, model.grades >= min_grade].sum(axis=1), 1)
        names = ["expected_grade", "tail_probability"]
        return pa.StructArray.from_arrays(
            [(probs * model.grades).sum(axis=1), tail_probs], names
        )

    if not len(model.grades):
        return F.expr("struct(double(NULL) AS expected_grade, 1D AS tail_probability)")
    return predict(sanitize_text())


def _pad_with_infinity(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _shape_hashes(words: pa.Array) -> np.ndarray:
    """Hash word shapes, collapsing character class runs: "Hello!!" and "Café!" both give "Aa!"."""
    data, offsets = get_bytes_and_offsets(words)
    char_classes = _BYTE_TO_SHAPE[data]
    is_run_start = char_classes != np.roll(char_classes, 1)
    is_run_start[offsets[:-1]] = True
    shapes = to_binary_array(
        char_classes[is_run_start], lengths_to_offsets(is_run_start)[offsets]
    ).dictionary_encode()
    return hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]


def _recency_buckets(vocab_idx: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its prior occurrence in the text, or 0."""
    sorted_keys = np.sort(
        (vocab_idx.astype(np.int64) << 32) + np.arange(len(vocab_idx))
    )
    word_ids, positions = np.divmod(sorted_keys, 1 << 32)
    is_repeat = (word_ids[1:] == word_ids[:-1]) & (
        text_idx[positions[1:]] == text_idx[positions[:-1]]
    )
    recency = np.zeros(len(vocab_idx), np.int64)
    recency[positions[1:][is_repeat]] = np.frexp(np.diff(positions)[is_repeat])[1]
    return recency
