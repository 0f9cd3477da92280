"""Shared classifier training utilities: size-limited sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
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
from cardsieve.sources.scratch import materialize, stores_result

_SHINGLE_WORDS = 5
_MINHASH_SIZE = 8


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes for a training sample."""

    documents: int = 20_000
    text_bytes: int = 64 << 20


@stores_result
def training_sample(
    documents: DataFrame, limits: SampleLimits, labels: DataFrame | None = None
) -> DataFrame:
    """Sample whole documents, ordered by a hash of their id, until a limit is reached.

    If ``labels`` (``doc_id``, ``label``) is given, only labelled documents are sampled and the
    result includes each document's highest ``label``. Label rows with a null id or label are
    ignored. Exact and near duplicates are removed within each label so they cannot skew training.
    """
    sampled = documents.select("doc_id").dropna().distinct()
    if labels is not None:
        valid_labels = labels.select("doc_id", "label").dropna()
        sampled = (
            valid_labels.groupBy("doc_id")
            .agg(F.max("label").alias("label"))
            .join(sampled, "doc_id")
        )
    sampled = (
        sampled.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(limits.documents)
    )
    texts = select_id_and_text(documents).filter(
        F.octet_length("text") <= limits.text_bytes
    )
    texts = materialize(texts.join(F.broadcast(sampled), "doc_id"))

    sizes = sorted(texts.groupBy("draw").agg(F.sum(F.octet_length("text"))).collect())
    cutoff = np.searchsorted(
        np.cumsum([size for _, size in sizes]), limits.text_bytes, "right"
    )
    if cutoff < len(sizes):
        texts = texts.filter(F.col("draw") < sizes[cutoff].draw)
    deduped_ids = _get_deduplicated_ids(texts, [] if labels is None else ["label"])
    return (
        texts.join(deduped_ids, "doc_id", "left_semi")
        .drop("draw")
        .dropDuplicates(["doc_id"])
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -values))


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS from the initial ``params``. ``objective`` returns a smooth loss and gradient."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=10)
    for _ in range(steps):
        step = -_inverse_hessian_times(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        if loss - trial[0] < 1e-6 * loss:
            break
        if (curvature := _dot(step, grad_delta := trial[1] - gradient)) > 0:
            history.append((step, grad_delta, curvature))
        params, (loss, gradient) = params + step, trial
    return params


def _inverse_hessian_times(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_dot(step, vector) / curvature)
        vector = vector - alphas[-1] * grad_delta
    if history:
        _, grad_delta, curvature = history[-1]
        vector = vector * (curvature / _dot(grad_delta, grad_delta))
    for step, grad_delta, curvature in history:
        vector = vector + (alphas.pop() - _dot(grad_delta, vector) / curvature) * step
    return vector


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads stall on hosts busy with Spark tasks."""
    return np.einsum("i,i", left, right)


def _get_deduplicated_ids(texts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return the ids that remain after MinHash deduplication within each group.

    A document is kept if it has the lowest id for more than half of the hashes in its signature.
    """
    key_cols = [*group_cols, "doc_id"]

    def compute_signatures(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = Words.of(batch["text"])
        hashes, (_, position) = words.hashes(), spread(words.per_text)
        shingles = hashes
        for lag in range(1, _SHINGLE_WORDS):
            shingles = combine_hashes(
                shingles, np.roll(hashes, lag) * (position >= lag)
            )
        doc_shingles = np.split(shingles.view(np.int64), np.cumsum(words.per_text)[:-1])
        signatures = [
            np.unique(doc)[:_MINHASH_SIZE] if len(doc) else [0] for doc in doc_shingles
        ]
        yield {name: batch[name] for name in key_cols} | {"marks": signatures}

    schema = texts.selectExpr(*key_cols, "CAST(NULL AS array<long>) AS marks").schema
    return (
        map_slices(texts, compute_signatures, schema)
        .select(
            *key_cols, F.size("marks").alias("size"), F.explode("marks").alias("mark")
        )
        .groupBy(*group_cols, "mark")
        .agg(F.min("doc_id").alias("doc_id"), F.min_by("size", "doc_id").alias("size"))
        .groupBy("doc_id", "size")
        .count()
        .filter("2 * count > size")
    )
