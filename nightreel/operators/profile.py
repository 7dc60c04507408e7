"""Exact profiling of every column of a table in a single scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, equal_null, explode, inline, lit, struct
from pyspark.sql.types import IntegralType, NumericType, StructField


def profile_columns(df: DataFrame, placeholders: Mapping[str, object]) -> DataFrame:
    """Return one row per column with null, distinct and placeholder counts, range and text length.

    `placeholders` maps a column to its sentinel value for "unknown", if it has one. Cells are first
    aggregated by distinct value, which partitions the work by value instead of by column.
    """

    def to_cell_struct(field: StructField) -> Column:
        typed_exprs = {
            "whole": "bigint(NULL)",
            "real": "double(NULL)",
            "text": "string(NULL)",
        }
        if isinstance(field.dataType, IntegralType):
            typed_exprs["whole"] = f"bigint(`{field.name}`)"
        elif isinstance(field.dataType, NumericType):
            typed_exprs["real"] = f"double(`{field.name}`)"
        else:
            typed_exprs["text"] = f"string(`{field.name}`)"
        is_placeholder = lit(False)
        if field.name in placeholders:
            is_placeholder = equal_null(field.name, lit(placeholders[field.name]))
        return struct(
            lit(field.name).alias("column_name"),
            is_placeholder.alias("is_placeholder"),
            *(F.expr(f"{expr} AS {alias}") for alias, expr in typed_exprs.items()),
        )

    cells = df.select(inline(array(*map(to_cell_struct, df.schema))))
    value_counts = cells.groupBy(cells.columns).agg(count("*").alias("copies"))
    # Add a zero-count row per column so that an empty table still gets a profile.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("copies")
    )
    has_value = "(whole IS NOT NULL OR real IS NOT NULL OR text IS NOT NULL)"
    agg_exprs = [
        f"sum(IF({has_value}, 0, copies)) AS null_count",
        f"count_if({has_value}) AS distinct_count",
        "sum(IF(is_placeholder, copies, 0)) AS placeholders",
        "min(coalesce(double(whole), real)) AS min_number",
        "max(coalesce(double(whole), real)) AS max_number",
        "min(text) AS min_text",
        "max(text) AS max_text",
        "min(length(text)) AS min_length",
        "max(length(text)) AS max_length",
    ]
    all_counts = value_counts.unionByName(zero_counts, allowMissingColumns=True)
    return all_counts.groupBy("column_name").agg(*map(F.expr, agg_exprs))
