"""Expressions to bucket and compare transaction times, measured in seconds since an origin.

All are independent of the session time zone.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from heapq import nlargest
from itertools import batched, chain, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.literals import is_one_of, sql_literal

MINUTE = 60
HOUR = 3600
DAY = 86400
HOURS_PER_DAY = 24

# UTC epoch for the feed's elapsed seconds.
DEFAULT_ORIGIN = datetime(2025, 3, 3)

_MAX_PUSHDOWN_RANGES = 50


def elapsed_periods(seconds_per_period: int, time_col: str = "time_s") -> Column:
    """Return whole periods since the origin, rounded down, so earlier times are negative."""
    return F.floor(F.col(time_col) / seconds_per_period)


def elapsed_hour(time_col: str = "time_s") -> Column:
    """Return hours since the origin, not the hour of the day: 90,000 seconds is hour 25."""
    return elapsed_periods(HOUR, time_col).cast("int").alias("transaction_hour")


def elapsed_day(time_col: str = "time_s") -> Column:
    """Return whole days since the origin."""
    return elapsed_periods(DAY, time_col).cast("int").alias("elapsed_day")


def within_periods(
    periods: Sequence[int | None], seconds: int, time_col: str = "time_s"
) -> Column:
    """Return true for a transaction in one of the elapsed periods; None matches a null time.

    Also adds a bounded number of range predicates on ``time_col`` for Parquet predicate pushdown.
    The ranges exclude the widest gaps between periods.
    """
    sorted_periods = sorted({period for period in periods if period is not None})
    gaps = [
        (prev + 1, curr) for prev, curr in pairwise(sorted_periods) if curr > prev + 1
    ]
    widest_gaps = nlargest(
        _MAX_PUSHDOWN_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]
    )
    bounds = (
        sorted(chain([sorted_periods[0], sorted_periods[-1] + 1], *widest_gaps))
        if sorted_periods
        else []
    )
    ranges = [
        f"{time_col} >= {a * seconds}D AND {time_col} < {b * seconds}D"
        for a, b in batched(bounds, 2)
    ]
    in_ranges = " OR ".join(
        [*ranges, f"{time_col} IS NULL" if None in periods else "false"]
    )
    return F.expr(
        f"({in_ranges}) AND {is_one_of(f'floor({time_col} / {seconds})', periods)}"
    )


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return a UTC timestamp literal that stays constant across a job; defaults to now."""
    return F.expr(sql_literal(timestamp or datetime.now(UTC)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two TIMESTAMP_NTZ values, exact to the microsecond."""
    return (end - start).cast("decimal(20,6)")
