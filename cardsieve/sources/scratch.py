"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cardsieve.session import defaults
from cardsieve.sources import files

# Once a result is materialized, its upstream shuffle files are no longer needed.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_temporary_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("temporary")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used before."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def temporary_path(spark: SparkSession, purpose: str) -> str:
    """Return a new scratch path, deleted by the enclosing :func:`temporary_results`, if any."""
    path = scratch_path(spark, purpose)
    _temporary_paths.get([]).append((spark, path))
    return path


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute the DataFrame once, write it to Parquet and return a scan of the output.

    This truncates the lineage like ``checkpoint()``, but allows column pruning downstream and
    gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    path = temporary_path(spark, "rows")
    with defaults(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete everything that :func:`materialize` wrote inside the block.

    Use it around code that writes its output elsewhere and returns no lazy DataFrame.
    """
    created_paths: list[tuple[SparkSession, str]] = []
    token = _temporary_paths.set(created_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for spark, path in created_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def stores_result[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a step to materialize its result and then delete its intermediate results."""

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_paths = _temporary_paths.get([])
        with temporary_results():
            result = materialize(step(*args, **kwargs))
            outer_paths.append(_temporary_paths.get().pop())
        return result

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsieve-"))
    return sc.getCheckpointDir()
