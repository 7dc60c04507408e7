"""Materialize intermediate results in a shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from contextvars import ContextVar
from functools import cache, wraps
from typing import ParamSpec, TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from nightreel.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Writer options for megabyte-sized rows. Parquet is read one row group at a time, and by default
# the writer checks a row group's size only every 100 rows.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
    "parquet.statistics.truncate.length": "64",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialized_by_step: ContextVar[list[DataFrame]] = ContextVar("stored_by_step")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`.

    Where it names none, a local session takes a temporary folder. A cluster must set it, because
    its executors do not share a local disk.
    """
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_temp_dir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    app_dir = f"nightreel-{spark.sparkContext.applicationId}"
    return files.join_path(
        get_checkpoint_dir(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(
    table: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute the DataFrame once, write it to the checkpoint directory and truncate its lineage.

    Unlike a Spark checkpoint, Parquet gives later steps pruned reads and accurate size statistics.
    The `options` are passed to the writer. The output is deleted when the application exits.
    """
    spark = table.sparkSession
    path = new_checkpoint_path(spark, "scratch")
    table.write.options(**options or {}).parquet(path, mode="errorifexists")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(table.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _materialized_by_step.get([]).append(materialized_df)
    return materialized_df


def discard(df: DataFrame) -> None:
    """Delete the files of a DataFrame returned by `materialize`. It must not be read afterwards."""
    file_system, hadoop_path = files.resolve_hadoop_path(
        df.sparkSession, _materialized_paths.pop(df)
    )
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def tidy(step: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate a step to clean up the DataFrames it materializes, except those it returns.

    Any DataFrame it returns, alone or in a tuple, must come directly from `materialize`, so that it
    depends on no other intermediate result. The step must not leave any of them cached. If the step
    fails, all are discarded. Tasks it starts with `run_concurrently` count as part of the step.
    DataFrames materialized before the call, or in any other thread, are unaffected.
    """

    @wraps(step)
    def wrapper(*args: Arguments.args, **options: Arguments.kwargs) -> Result:
        materialized_dfs, retained_dfs = [], set()
        token = _materialized_by_step.set(materialized_dfs)
        try:
            result = step(*args, **options)
            values = result if isinstance(result, tuple) else (result,)
            returned_dfs = {value for value in values if isinstance(value, DataFrame)}
            if not all(df in _materialized_paths for df in returned_dfs):
                raise ValueError(
                    "a tidy step must materialize the tables that it returns"
                )
            retained_dfs = returned_dfs
            return result
        finally:
            _materialized_by_step.reset(token)
            for df in materialized_dfs:
                if df in retained_dfs:
                    _materialized_by_step.get([]).append(df)
                elif df in _materialized_paths:
                    discard(df)

    return wrapper


def materialize_and_measure(
    table: DataFrame, options: Mapping[str, str] | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and return it with aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(table.observe(observation, *metric_columns), options),
        observation.get,
    )


@cache
def _get_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="nightreel-")
