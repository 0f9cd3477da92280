"""Single-pass means, covariances and correlations for many columns.

Hundreds of ``corr`` aggregates would overwhelm code generation. Each task instead reduces its
Arrow batches to a few small matrices, which are tree-aggregated with the pairwise update of
Chan, Golub and LeVeque (1979) to stay numerically stable when values have large offsets.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.session import shuffle_partitions


class PairMoments(NamedTuple):
    """Pairwise moments; entry ``[i, j]`` describes column i over rows where i and j are present."""

    rows: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Compute the moments of a batch of rows, treating NaN as missing."""
        present = ~np.isnan(values)
        col_means = np.nansum(values, axis=0) / np.maximum(present.sum(axis=0), 1)
        deviations = np.where(present, values - col_means, 0.0)
        mask = present.astype(float)
        counts, sums = mask.T @ mask, deviations.T @ mask
        mean_shift = sums / np.maximum(counts, 1)

        is_complete = present.all(axis=1)
        complete = values[is_complete]
        partial = values[~is_complete]
        partial_mask = present[~is_complete]

        def compute_extrema(ufunc: np.ufunc, initial: float) -> np.ndarray:
            partial_extrema = [
                ufunc.reduce(partial[m], axis=0, initial=initial)
                for m in partial_mask.T
            ]
            return ufunc(
                ufunc.reduce(complete, axis=0, initial=initial),
                np.array(partial_extrema),
            ).T

        return cls(
            counts,
            col_means[:, None] + mean_shift,
            (deviations**2).T @ mask - sums * mean_shift,
            deviations.T @ deviations - sums * mean_shift.T,
            compute_extrema(np.fmin, np.inf),
            compute_extrema(np.fmax, -np.inf),
        )

    def merged(self, other: Self) -> Self:
        """Return the combined moments of both sets of rows."""
        counts = self.rows + other.rows
        weight = other.rows / np.maximum(counts, 1)
        delta = other.mean - self.mean
        return type(self)(
            counts,
            self.mean + delta * weight,
            self.squares + other.squares + delta * delta * self.rows * weight,
            self.products + other.products + delta * delta.T * self.rows * weight,
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
        )

    @property
    def varies(self) -> np.ndarray:
        """Whether both columns of each pair are non-constant, checked exactly using min and max."""
        return (self.lowest < self.highest) & (self.lowest < self.highest).T

    def covariance(self) -> np.ndarray:
        """Return the sample covariance matrix, with 0 where either column is constant."""
        return np.where(self.varies, self.products / np.maximum(self.rows - 1, 1), 0.0)

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where either column is constant."""
        norms = np.sqrt(np.where(self.varies, self.squares, np.nan))
        return np.clip(self.products / (norms * norms.T), -1, 1)


def compute_pair_moments(df: DataFrame, columns: Sequence[str]) -> PairMoments:
    """Compute the moments of every column pair over the rows where both values are present."""
    num_cols = len(columns)
    empty = PairMoments.of(np.empty((0, num_cols)))

    def merge_to_batch(partials: Iterator[PairMoments]) -> Iterator[pa.RecordBatch]:
        total = reduce(PairMoments.merged, partials, empty)
        yield pa.record_batch({"moments": [np.array(total).tobytes()]})

    def deserialize(data: bytes) -> PairMoments:
        return PairMoments(*np.frombuffer(data).reshape(-1, num_cols, num_cols))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_to_batch(
            PairMoments.of(b.to_tensor(null_to_nan=True).to_numpy()) for b in batches
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_to_batch(
            deserialize(data) for b in batches for data in b["moments"].to_pylist()
        )

    num_reducers = math.isqrt(shuffle_partitions(df.sparkSession))
    partials_df = (
        df.selectExpr(*(f"double({name})" for name in columns))
        .mapInArrow(aggregate_partition, "moments binary")
        .repartition(num_reducers)
        .mapInArrow(merge_partials, "moments binary")
    )
    return reduce(
        PairMoments.merged,
        (deserialize(row.moments) for row in partials_df.collect()),
        empty,
    )
