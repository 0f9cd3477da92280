"""A day-ahead forecast of hourly traffic, as a learned alternative to fixed row-count bounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.clock import HOURS_PER_DAY
from cardsieve.reports.traffic import gap_filled_hourly_counts

_MIN_HOURS = 3 * HOURS_PER_DAY

# An hour's peak count is an outlier if it exceeds this factor times (the other days' mean + 1).
# The check applies only when there are enough days of history.
_OUTLIER_FACTOR = 5
_MIN_DAYS_FOR_OUTLIER_DETECTION = 5


def forecast_last_day(transactions: DataFrame) -> DataFrame:
    """Return actual and forecast counts for the last 24 hours, forecast from earlier hours only.

    Each hour is forecast as the mean of the same hour on earlier days, excluding a single outlier
    spike such as a batch posting. The result is empty with less than three days of data.
    """
    hourly_counts, num_hours = gap_filled_hourly_counts(
        transactions, F.count("*").alias("actual")
    )
    is_holdout = F.col("transaction_hour") >= num_hours - HOURS_PER_DAY
    historical_count = F.when(~is_holdout, F.col("actual"))
    num_days = F.count(historical_count)
    total = F.sum(historical_count)
    peak = F.max(historical_count)
    mean_without_peak = F.try_divide(total - peak, num_days - 1)
    has_outlier = (num_days >= _MIN_DAYS_FOR_OUTLIER_DETECTION) & (
        peak > _OUTLIER_FACTOR * (mean_without_peak + 1)
    )
    return (
        hourly_counts.filter(F.lit(num_hours >= _MIN_HOURS))
        .groupBy((F.col("transaction_hour") % HOURS_PER_DAY).alias("hour_of_day"))
        .agg(
            F.max("transaction_hour").alias("transaction_hour"),
            F.max(F.when(is_holdout, F.col("actual"))).alias("actual"),
            F.when(has_outlier, mean_without_peak)
            .otherwise(F.avg(historical_count))
            .alias("forecast"),
        )
        .drop("hour_of_day")
    )
