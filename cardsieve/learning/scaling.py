"""Feature means and standard deviations for standardising model inputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardsieve.functions.literals import sql_literal


@dataclass(frozen=True)
class FeatureScale:
    """A feature's mean and population standard deviation; the latter is exactly 0 if constant."""

    feature: str
    mean: float
    stddev: float

    def standardised(self) -> str:
        """Return SQL for the z-score, which is 0 for a null value or a constant feature."""
        if not self.stddev:
            return "0D"
        mean = sql_literal(self.mean)
        stddev = sql_literal(self.stddev)
        return f"coalesce(({self.feature} - {mean}) / {stddev}, 0D)"


@dataclass(frozen=True)
class DatasetStats:
    """The row count, fraud count and per-feature scaling statistics of a labelled dataset."""

    rows: int
    frauds: int
    scales: tuple[FeatureScale, ...]

    @property
    def has_both_labels(self) -> bool:
        """Whether the dataset contains both fraudulent and legitimate rows."""
        return 0 < self.frauds < self.rows


def compute_dataset_stats(
    labelled: DataFrame, features: Sequence[str] = ()
) -> DatasetStats:
    """Compute counts and scaling statistics in one scan. Rows must be labelled 0 or 1."""
    row_count, fraud_count, *scales = labelled.selectExpr(
        "count(*)",
        "count_if(class_label = 1)",
        *(
            f"array(coalesce(avg({name}), 0), IF(min({name}) < max({name}), stddev_pop({name}), 0))"
            for name in features
        ),
    ).first()
    return DatasetStats(
        row_count,
        fraud_count,
        tuple(FeatureScale(name, *s) for name, s in zip(features, scales)),
    )
