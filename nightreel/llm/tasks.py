"""Helpers for passing size-bounded Arrow batches to Python workers."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightreel.llm.kernels.arrays import lengths_to_offsets

BATCH_BYTES = 4 << 20
ROW_BYTES = 64

Columns = Sequence[Any]


def sanitise_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, a non-null `text` and any extra columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitise_text(), *extra_cols
    )


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string mod `num_folds` is `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def num_partitions(total_size: int | None, target_size: int) -> int:
    """Return the partition count (at least 1) that keeps the mean size within `target_size`."""
    return max(1, math.ceil((total_size or 0) / target_size))


def get_fan_out_levels(target_count: int, fan_out: int) -> list[int]:
    """Return partition counts that grow to at least `target_count`, by up to `fan_out` times each."""
    levels = [min(target_count, fan_out)]
    while levels[-1] < target_count:
        levels.append(
            levels[-1] * min(num_partitions(target_count, levels[-1]), fan_out)
        )
    return levels


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int = BATCH_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to `batch_size` bytes or list elements of column `by`, plus at most one row."""
    buffer, remaining = [], batch_size
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[by].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(
            length_func(batch[by]).to_numpy() + np.int64(ROW_BYTES)
        )
        start = 0
        while start < len(batch):
            end = min(len(batch), offsets.searchsorted(offsets[start] + remaining))
            buffer.append(batch[start:end])
            remaining -= offsets[end] - offsets[start]
            start = end
            if remaining <= 0:
                full_batch = pa.concat_batches(buffer)
                buffer = []
                remaining = batch_size
                yield full_batch
    if buffer:
        yield pa.concat_batches(buffer)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition through a function that yields the columns of its result batches."""
    arrow_schema = _to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Arrow's pool retains freed memory. Release it for NumPy to use in this worker's next task.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    batch_size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a function to batches of about `batch_size` bytes, without splitting any text."""
    return map_partitions(
        df, lambda batches: map(func, rebatch(batches, batch_size)), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply a function to each group of rows. The caller must keep group sizes bounded."""
    arrow_schema = _to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(list(func(group)), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by key."""
    arrow_schema = _to_arrow_schema(schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.table(list(func(left_group, right_group)), schema=arrow_schema)

    return left.cogroup(right).applyInArrow(process_cogroup, schema)


class WorkerLocal:
    """An object built once per Python worker and reused, with its caches, across a job's tasks.

    The `source` is broadcast, so its size must not depend on the corpus.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Any], source: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "tool" not in cache:
            cache["tool"] = self._build(cache["source"])
        return cache["tool"]


def _to_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
