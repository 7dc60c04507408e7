"""Deduplication with control over which row is kept, which `dropDuplicates` does not provide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nightreel.functions.text import ColumnOrName
from nightreel.operators.ranking import top_per_group


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key in the given order. Null keys are treated as equal.

    Each task keeps only its own first row per key before the shuffle, so at most one row per key
    is shuffled from each task, however many duplicates there are.
    """
    return top_per_group(df, keys, order_by, 1, name="_copy").drop("_copy")


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct combinations of the key columns, excluding any that contain a null."""
    return df.select(*keys).dropna().distinct()
