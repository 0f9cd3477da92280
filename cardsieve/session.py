"""SparkSession defaults and accessors for the library's configurable limits."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_TASK_ROWS = "spark.cardsieve.maxTaskRows"
MAX_BROADCAST_ROWS = "spark.cardsieve.maxBroadcastRows"


def session_builder(app_name: str = "cardsieve") -> SparkSession.Builder:
    """Return a builder with the jobs' default config. The caller sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # A refresh or micro-batch generates more classes than the default codegen cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, for a single task. Larger groups are split."""
    return int(spark.conf.get(MAX_TASK_ROWS, "100000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a table. Larger tables are shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "500000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"
