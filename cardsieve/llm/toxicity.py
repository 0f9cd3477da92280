"""Toxicity scoring with two word-level Kneser-Ney models, trained on toxic and non-toxic texts.

A logistic calibration converts each text's per-word log-likelihood ratio into a probability.

Independently fitted models would differ by chance on every rare word, and in a long text that noise
would outweigh the few discriminative words. The classes therefore share parameters wherever the
data cannot distinguish them. Words without evidence of toxicity map to one out-of-vocabulary
symbol, within which both models have the same distribution, and both back off to the same
continuation counts, computed over all training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.text import (
    Columns,
    Words,
    combine_hashes,
    select_id_and_text,
    map_slices,
    spread,
)
from cardsieve.llm.training import (
    SampleLimits,
    minimise_lbfgs,
    sigmoid,
    training_sample,
)
from cardsieve.sources.scratch import temporary_results

DISCOUNT = 0.75
_MIN_TOXIC_TEXTS = 3
# The largest frequency ratio attributable to toxic texts being longer or skewed to one language.
_HARMLESS_FACTOR = 2
_CALIBRATION_ONE_IN = 4


@dataclass(frozen=True)
class KneserNey:
    """An interpolated Kneser-Ney model. N-grams are encoded as integers in radix ``len(base)``.

    ``levels`` holds the n-gram counts from unigrams upwards: raw counts at the highest order and
    continuation counts at lower orders. ``base`` is the distribution that unigrams back off to.
    """

    levels: list[pd.Series]
    base: np.ndarray

    @classmethod
    def of(cls, counts: pd.Series, order: int, base: np.ndarray) -> "KneserNey":
        levels = [counts]
        for lower_order in reversed(range(1, order)):
            levels.insert(
                0, (levels[0].index % len(base) ** lower_order).value_counts()
            )
        return cls(levels, base)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol given its context."""
        n_symbols = len(self.base)
        probs = self.base[ngrams % n_symbols]
        for order, counts in enumerate(self.levels, 1):
            suffixes = ngrams % n_symbols**order
            contexts = counts.groupby(counts.index // n_symbols).agg(["sum", "size"])
            total, n_distinct = (
                contexts.reindex(suffixes // n_symbols, fill_value=0).to_numpy().T
            )
            discounted = np.maximum(
                counts.reindex(suffixes, fill_value=0).to_numpy() - DISCOUNT, 0
            )
            interpolated = (discounted + DISCOUNT * n_distinct * probs) / np.maximum(
                total, 1
            )
            probs = np.where(total > 0, interpolated, probs)
        return probs


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of word hashes, a language model per class and the calibration parameters."""

    vocabulary: pd.Index
    toxic: KneserNey
    ordinary: KneserNey
    slope: float = 1.0
    intercept: float = 0.0


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    order: int = 3,
    limits: SampleLimits = SampleLimits(40_000, 128 << 20),
) -> ToxicityModel:
    """Fit a model on documents whose ``label`` is 1 (toxic) or 0, sampled within ``limits``.

    The limits also cap the model's size. Calibration uses a held-out quarter of the sample, scored
    by models trained on the rest. If there are no toxic examples, every text scores zero.
    """
    with temporary_results():
        sample = training_sample(documents, limits, labels.where("label IN (0, 1)"))
        model = _fit_models(sample, order)
        if model.toxic.levels[-1].empty:
            return replace(model, intercept=-np.inf)
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_ONE_IN)) == 0
        calibration_model = _fit_models(sample.where(~is_holdout), order)
        scores = score_toxicity(sample.where(is_holdout), calibration_model)
        holdout = (
            scores.join(sample, "doc_id")
            .where("n_words > 0")
            .select("log_ratio", "label")
        )
        log_ratios, y_true = (
            column.to_numpy() for column in holdout.toArrow().sort_by("log_ratio")
        )
    slope, intercept = _fit_platt_scaling(log_ratios, y_true == 1)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, per-word ``log_ratio`` and ``score`` in [0, 1].

    Scores depend only on the text, which is never truncated, ignoring case and punctuation. Null
    texts and texts without words score zero, and identical texts get identical scores. All rows are
    preserved, including duplicates and rows with a null id. Other columns are ignored, and empty
    input produces empty output.
    """

    def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ngrams, doc_idx, n_words = _extract_ngrams(
            batch["text"], model.vocabulary, len(model.toxic.levels)
        )
        codes, uniques = pd.factorize(ngrams)
        ratios = model.toxic.probabilities(uniques) / model.ordinary.probabilities(
            uniques
        )
        log_ratio = np.bincount(
            doc_idx, np.log(ratios)[codes], len(batch)
        ) / np.maximum(n_words, 1)
        yield {
            "doc_id": batch["doc_id"],
            "n_words": n_words,
            "log_ratio": log_ratio,
            "score": sigmoid(
                model.slope * _log_scale_ratios(log_ratio) + model.intercept
            )
            * (n_words > 0),
        }

    schema = "doc_id long, n_words long, log_ratio double, score double"
    return map_slices(select_id_and_text(documents), score_batch, schema)


def _normalize_and_tokenize(texts: pa.Array) -> Words:
    return Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )


def _extract_ngrams(
    texts: pa.Array, vocabulary: pd.Index, order: int
) -> tuple[np.ndarray, ...]:
    """Return the n-gram ending at each word, its document index, and the word count per document.

    Symbol 0 represents both out-of-vocabulary words and padding at the start of a document.
    """
    words = _normalize_and_tokenize(texts)
    symbols = vocabulary.get_indexer(words.hashes()) + 1
    doc_idx, position = spread(words.per_text)
    ngrams = np.zeros(len(symbols), np.int64)
    for lag in reversed(range(order)):
        ngrams = ngrams * (len(vocabulary) + 1) + np.roll(symbols, lag) * (
            position >= lag
        )
    return ngrams, doc_idx, words.per_text


def _fit_models(sample: DataFrame, order: int) -> ToxicityModel:
    vocabulary = _select_discriminative_words(sample)
    n_symbols = len(vocabulary) + 1
    if n_symbols**order >= 1 << 63:
        raise ValueError(f"order {order} is too high for {n_symbols} symbols")

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        ngrams, doc_idx, _ = _extract_ngrams(batch["text"], vocabulary, order)
        codes, uniques = pd.factorize(ngrams)
        n_toxic = np.bincount(codes, batch["label"].to_numpy()[doc_idx]).astype(
            np.int64
        )
        yield {
            "gram": uniques,
            "toxic": n_toxic,
            "ordinary": np.bincount(codes) - n_toxic,
        }

    counts = map_slices(sample, count_ngrams, "gram long, toxic long, ordinary long")
    counts = (
        counts.groupBy("gram")
        .sum("toxic", "ordinary")
        .toArrow()
        .to_pandas()
        .set_index("gram")
    )
    pooled = KneserNey.of(counts.sum(axis=1), order, np.full(n_symbols, 1 / n_symbols))
    backoff = replace(pooled, levels=pooled.levels[:1]).probabilities(
        np.arange(n_symbols)
    )
    toxic, non_toxic = (
        KneserNey.of(col[col > 0], order, backoff) for _, col in counts.items()
    )
    return ToxicityModel(vocabulary, toxic, non_toxic)


def _select_discriminative_words(sample: DataFrame) -> pd.Index:
    """Select words that are strongly overrepresented in toxic texts, as unigrams or in bigrams.

    Uses a G-test on document frequencies, with a threshold corrected for multiple comparisons.
    A bigram is selected only if neither of its words is significant as a unigram.

    Rare words, such as those in a language with few labels, lack the support to establish so large
    an effect. They are kept if their observed frequency ratio exceeds ``_HARMLESS_FACTOR`` and is
    significantly greater than one.
    """
    toxic = _ngram_document_counts(sample.where("label = 1")).where(
        F.col("texts") >= _MIN_TOXIC_TEXTS
    )
    candidates = toxic.toArrow().to_pandas().set_index("key")
    non_toxic = (
        _ngram_document_counts(sample.where("label = 0"), candidates.index)
        .toArrow()
        .to_pandas()
    )
    non_toxic = non_toxic.set_index("key").texts.reindex(candidates.index, fill_value=0)
    class_sizes = dict(sample.groupBy("label").count().collect())
    if candidates.empty or len(class_sizes) < 2:
        return pd.Index([], np.uint64)

    observed = np.array([non_toxic, candidates.texts])
    strict_scores = _toxicity_g_score(
        observed, np.array([class_sizes[0], _HARMLESS_FACTOR * class_sizes[1]])
    )
    significant = candidates[strict_scores > np.log(len(candidates))]
    unigrams = significant.second[significant.before == 0]
    bigrams = significant[
        ~significant.before.isin(unigrams) & ~significant.second.isin(unigrams)
    ]
    scores = _toxicity_g_score(observed, np.array([class_sizes[0], class_sizes[1]]))
    is_unigram = candidates.before == 0
    relaxed_unigrams = candidates.second[
        is_unigram & (strict_scores > 0) & (scores > np.log(is_unigram.sum()))
    ]
    word_hashes = np.concatenate(
        [unigrams, relaxed_unigrams, bigrams.before, bigrams.second]
    )
    return pd.Index(np.unique(word_hashes).view(np.uint64))


def _toxicity_g_score(observed: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Return half the G statistic, or zero unless the toxic count exceeds its expected value."""
    expected = np.outer(exposure / exposure.sum(), observed.sum(axis=0))
    scores = (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    return np.where(observed[1] > expected[1], scores, 0)


def _ngram_document_counts(
    documents: DataFrame, candidate_keys: pd.Index | None = None
) -> DataFrame:
    """Return the document frequency (``texts``) of each bigram and unigram (``before`` = 0)."""

    def extract_distinct_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = _normalize_and_tokenize(batch["text"])
        hashes, (doc_idx, pos) = words.hashes(), spread(words.per_text)
        unigrams = (np.zeros_like(hashes), pos >= 0)
        bigrams = (np.roll(hashes, 1), pos > 0)
        for prev_hashes, mask in (unigrams, bigrams):
            keys = combine_hashes(prev_hashes, hashes)
            if candidate_keys is not None:
                mask &= candidate_keys.get_indexer(keys.view(np.int64)) >= 0
            mask[mask] = ~pd.Index(
                combine_hashes(keys[mask], doc_idx[mask].astype(np.uint64))
            ).duplicated()
            columns = {"key": keys, "before": prev_hashes, "second": hashes}
            yield {
                name: values[mask].view(np.int64) for name, values in columns.items()
            }

    ngrams = map_slices(
        documents.select("text"),
        extract_distinct_ngrams,
        "key long, before long, second long",
    )
    return ngrams.groupBy("key", "before", "second").agg(F.count("*").alias("texts"))


def _log_scale_ratios(log_ratios: np.ndarray) -> np.ndarray:
    """Log-scale ratios beyond 0.01 nats so short toxic outliers do not flatten the calibration."""
    return np.arcsinh(100 * log_ratios)


def _fit_platt_scaling(
    log_ratios: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, using smoothed targets to keep them finite."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    features = np.column_stack(
        [_log_scale_ratios(log_ratios), np.ones(len(log_ratios))]
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params
        loss = (np.logaddexp(0, logits) - targets * logits).sum()
        return loss, (sigmoid(logits) - targets) @ features

    slope, intercept = minimise_lbfgs(objective, np.array([1.0, 0.0]), steps=100)
    return float(slope), float(intercept)
