"""Top-k lists, row numbers, ranks and exact percentiles that never sort a group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from nightreel.functions.text import ColumnOrName
from nightreel.sources.workspace import materialize


def top(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first `k` rows in the given order, numbered from 1 in a leading `place` column.

    Each task emits only its local top `k`, and the window runs over just the final `k` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    For `k` up to 1,000, Spark plans this as a group limit on both sides of the shuffle, so each
    task shuffles at most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(f"{name} <= {k:d}")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], weight: Column
) -> DataFrame:
    """Add `before`, the summed weight of the group's preceding rows, and `total`, the group's sum.

    Rows are range-partitioned into blocks of similar size and summed within each. Only one subtotal
    per block and group passes through a window over the whole group. The keys must not be null,
    and the ordering must have no ties within a group.
    """
    # Range bounds are sampled, so materialize the blocks before reading them twice.
    blocks = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    block_keys = ["_block", *keys]
    group_window = Window.partitionBy(*keys)
    offsets = (
        blocks.groupBy(block_keys)
        .agg(F.sum(weight).alias("_subtotal"))
        .select(
            *block_keys,
            (
                F.sum("_subtotal").over(group_window.orderBy("_block"))
                - col("_subtotal")
            ).alias("_start"),
            F.sum("_subtotal").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks.withColumn("before", F.sum(weight).over(running_window) - weight)
        .join(offsets, block_keys)
        .withColumn("before", expr("before + _start"))
        .drop("_block", "_start")
    )


def with_row_number(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Number all rows from 1 in a leading `place` column. The ordering must have no ties."""
    running_counts = with_running_totals(df, [], order_by, lit(1))
    return running_counts.select(expr("before + 1").alias("place"), *df.columns)


def compute_value_positions(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Count, per group and value, its rows (`copies`), the rows `before` it and the group `total`."""
    counts = df.groupBy(*keys, value_column).agg(count("*").alias("copies"))
    return with_running_totals(counts, keys, [value_column], col("copies"))


def compute_mean_ranks(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per group and distinct value with its `rank`, averaged over ties."""
    rank = expr("before + (copies + 1) / 2")
    return compute_value_positions(df, keys, value_column).select(
        *keys, value_column, rank.alias("rank")
    )


def exact_percentiles(
    value_column: str, fractions: Mapping[str, float]
) -> list[Column]:
    """Build named, linearly interpolated percentile aggregates over `compute_value_positions`."""

    def value_at(position: str) -> str:
        return f"max(IF(before <= {position}, `{value_column}`, NULL))"

    def percentile(fraction: float) -> Column:
        position = f"{fraction!r}D * (total - 1)"
        low = value_at(f"floor({position})")
        high = value_at(f"ceil({position})")
        return expr(f"{low} + ({high} - {low}) * max({position} - floor({position}))")

    return [percentile(fraction).alias(name) for name, fraction in fractions.items()]
