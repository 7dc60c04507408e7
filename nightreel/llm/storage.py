"""Materialize intermediate tables to shared storage so jobs can recover from executor loss."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from nightreel.sources.workspace import LARGE_ROW_WRITE_OPTIONS, materialize

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_lock = Lock()
_ref_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}


@contextmanager
def lean_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up shuffle files after each write.

    Multiple threads may share the session. The last to exit restores the original settings.
    """
    with _lock:
        if not _ref_counts[spark]:
            _original_settings[spark] = {
                key: spark.conf.get(key) for key in _LOW_FOOTPRINT_CONF
            }
            _configure(spark, _LOW_FOOTPRINT_CONF)
        _ref_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[spark] -= 1
            if not _ref_counts[spark]:
                del _ref_counts[spark]
                _configure(spark, _original_settings.pop(spark))


def stored(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and truncate its lineage. Supports large rows."""
    with lean_execution(df.sparkSession):
        return materialize(df, LARGE_ROW_WRITE_OPTIONS)


def store_with_sums(df: DataFrame, *columns: str) -> tuple[DataFrame, dict[str, int]]:
    """Like `stored`, but also return the sums of `columns`, observed during the write."""
    observation = Observation()
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in columns]
    return stored(df.observe(observation, *sums)), observation.get


def _configure(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
