"""Detect and mask credentials using regex patterns and a randomness score.

Two character-level Markov models are trained on labelled samples, one on random strings and one on
ordinary identifiers. Every long run of key characters is a candidate, and is reported as ``random``
if its log-likelihood ratio favours the first model. This catches key formats that no pattern
covers. Scanning needs no shuffle, and Python regexes run only on texts that contain a match.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.text import (
    SLICE_BYTES,
    Columns,
    get_bytes_and_offsets,
    map_slices,
    iter_slices,
    spread,
    sanitize_text,
)

# Maps each kind to (regex, minimum length of its last group). Shorter matches are discarded and
# their text is not rescanned. Entry order breaks ties between spans with the same start.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]{16,})", 16),
}
RANDOM = "random"
KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_=-"

# Symbol 0 is used for start-of-string padding and for any byte outside KEY_CHARACTERS.
_NUM_SYMBOLS = len(KEY_CHARACTERS) + 1
_BYTE_TO_SYMBOL = np.array([KEY_CHARACTERS.find(chr(byte)) + 1 for byte in range(256)])
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretScanner:
    """A fitted scanner holding the two models' ``log_ratios``, with one axis per n-gram position.

    A candidate has at least ``min_length`` key characters. It is classified as random if its
    log-likelihood ratio reaches ``min_evidence`` nats in total and ``min_rate`` per character.
    """

    log_ratios: np.ndarray
    min_length: int = 16
    min_evidence: float = 12.0
    min_rate: float = 0.4

    def evidence(self, strings: pa.Array) -> np.ndarray:
        """Return each string's log-likelihood ratio of random versus non-random."""
        transitions, string_indices = _encode_transitions(
            strings, self.log_ratios.ndim - 1
        )
        return np.bincount(
            string_indices, self.log_ratios.ravel()[transitions], len(strings)
        )

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's (kind, start, end) spans in code points, ordered by start, then kind."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, (pattern, min_group_length) in PATTERNS.items():
            for row, match in _iter_matches(texts, pattern):
                if len(match[match.lastindex]) >= min_group_length:
                    spans_by_row[row].append((kind, *match.span()))

        candidates = list(
            _iter_matches(texts, f"[{KEY_CHARACTERS}]{{{self.min_length},}}")
        )
        ratios = self.evidence(
            pa.array([match[0] for _, match in candidates], pa.string())
        )
        for (row, match), ratio in zip(candidates, ratios):
            if ratio >= max(self.min_evidence, self.min_rate * len(match[0])):
                spans_by_row[row].append((RANDOM, *match.span()))
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def fit_scanner(
    samples: DataFrame, order: int = 1, backoff: float = 0.15
) -> SecretScanner:
    """Train both models on the ``sample`` and ``is_random`` columns, ignoring rows with nulls.

    Each character is conditioned on the previous ``order`` characters. Every order is interpolated
    with the next lower one using weight ``backoff``, and the lowest with the uniform distribution.
    Only transition counts are collected to the driver, at most ``68 ** (order + 1)`` per class.
    With no samples, the scanner relies on the regex patterns alone.
    """

    def count_transitions(batch: pa.RecordBatch) -> Iterator[Columns]:
        transitions, string_indices = _encode_transitions(batch["text"], order)
        transitions += batch["class"].to_numpy()[string_indices] * _NUM_SYMBOLS ** (
            order + 1
        )
        cells, counts = np.unique(transitions, return_counts=True)
        yield {"cell": cells, "count": counts}

    labelled_df = samples.selectExpr(
        "sample AS text", "bigint(is_random) AS class"
    ).dropna()
    totals_df = (
        map_slices(labelled_df, count_transitions, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    cells, sums = (column.to_numpy() for column in totals_df.toArrow())
    counts = np.zeros([2] + [_NUM_SYMBOLS] * (order + 1))
    counts.ravel()[cells] = sums
    return SecretScanner(
        np.log(
            _smooth_with_backoff(counts[1], backoff)
            / _smooth_with_backoff(counts[0], backoff)
        )
    )


def find_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    A span covers a full match, in zero-based code points with an exclusive end. Spans of the same
    kind never overlap; spans of different kinds may. Texts are scanned without truncation, and null
    or empty texts have no spans. All rows are returned, including duplicates and null ids. Other
    columns are ignored, and empty input produces empty output.
    """

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_scan_in_slices(scanner, texts), pa.list_(_SPAN_TYPE))

    return documents.select("doc_id", find_spans(sanitize_text()).alias("spans"))


def mask_secrets(
    documents: DataFrame, scanner: SecretScanner, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping spans.

    All rows and columns are preserved. Texts without spans, including nulls, are left unchanged.
    """

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, _scan_in_slices(scanner, texts))
        masked = (
            _mask_spans(text.as_py(), spans, mask) if spans else None
            for text, spans in scanned
        )
        return pa.array(masked, pa.string())

    return documents.withColumn("text", F.coalesce(mask_texts(sanitize_text()), "text"))


def _scan_in_slices(scanner: SecretScanner, texts: pa.Array) -> Iterator[list[Span]]:
    for start, end in iter_slices(texts, SLICE_BYTES):
        yield from scanner.spans(texts[start:end])


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])


def _encode_transitions(strings: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded ``order + 1``-gram ending at each character, and its string's index."""
    data, offsets = get_bytes_and_offsets(strings)
    symbols, (string_indices, positions) = _BYTE_TO_SYMBOL[data], spread(
        np.diff(offsets)
    )
    transitions = np.zeros(len(data), np.int64)
    for lag in reversed(range(order + 1)):
        transitions = transitions * _NUM_SYMBOLS + np.roll(symbols, lag) * (
            positions >= lag
        )
    return transitions, string_indices


def _smooth_with_backoff(counts: np.ndarray, backoff: float) -> np.ndarray:
    """Return next-character probabilities along the last axis; unseen contexts back off fully."""
    lower_probs = (
        _smooth_with_backoff(counts.sum(axis=0), backoff)
        if counts.ndim > 1
        else 1 / _NUM_SYMBOLS
    )
    totals = counts.sum(axis=-1, keepdims=True)
    return (1 - backoff) * (counts + lower_probs) / (totals + 1) + backoff * lower_probs
