"""Helpers for embedding small lookup tables in a query plan as literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def typed_literal(value: dict | list, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given SQL type.

    Spark constant-folds the JSON during planning. This takes one JVM call, whereas `create_map`
    takes several per entry.
    """
    return from_json(lit(json.dumps(value)), data_type)


def sql_string(text: str) -> str:
    """Escape and quote the text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Iterable], **columns: str
) -> DataFrame:
    """Build a small DataFrame of the given SQL types, avoiding `createDataFrame`'s Python tasks."""
    fields = ", ".join(f"`{name}`: {data_type}" for name, data_type in columns.items())
    records = typed_literal(
        [dict(zip(columns, row)) for row in rows], f"array<struct<{fields}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(records))
