"""Equi-joins that keep partitions balanced when join keys are heavily skewed."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from nightreel.operators.bloom import BloomFilter
from nightreel.operators.conform import union_all
from nightreel.operators.dedup import distinct_keys
from nightreel.sources.workspace import materialize_and_measure

BROADCAST_BYTES = 64 << 20
CELL_ROWS = 1024

_KEY_OVERHEAD_BYTES = 32
_CELLS_PER_TASK, _MOST_TASKS = 16, 1_000_000


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join in a form that always lets Spark split skewed partitions.

    Adaptive query execution splits a skewed partition only if both sides come directly from the
    join's own shuffle and nothing downstream relies on its partitioning. Grouping a side by the
    keys just before the join, or a later step on the same keys, silently disables this. Adding a
    hash of the keys as a temporary join key prevents both cases. Spark still broadcasts a side
    whose runtime size turns out to be small.

    An inner join may be skewed on both sides. Other join types need few right rows per key.
    """
    # Equal numbers of different types have different hashes.
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    key_hash = xxhash64(
        *(
            (
                key
                if left_types[key] == right_types[key]
                else col(key).try_cast(right_types[key])
            )
            for key in keys
        )
    )
    joined = left.withColumn("_route", key_hash).join(
        right.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Left join on keys that may be skewed on both sides. Each side is read twice.

    Spark splits and coalesces partitions by input size, so it misses a few megabytes that join to
    a billion rows. This join first counts both sides per key. Each hot key is salted into a grid of
    cells with about `cell_rows` rows per side, and the cells are spread over many partitions.
    """
    all_keys = left.select(*keys, expr("true AS _is_left")).union(
        right.select(*keys, lit(False))
    )
    hot_keys, metrics = materialize_and_measure(
        all_keys.dropna()
        .groupBy(*keys)
        .agg(
            expr(f"ceil(count_if(_is_left) / {cell_rows:d}) AS _rows"),
            expr(f"ceil(count_if(NOT _is_left) / {cell_rows:d}) AS _columns"),
        )
        .filter("_rows * _columns > 1"),
        cells=expr("sum(_rows * _columns)"),
    )
    if not metrics["cells"]:
        return skew_join(left, right, keys, "left")
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = shuffle_partitions + min(
        metrics["cells"] // _CELLS_PER_TASK, _MOST_TASKS
    )
    salted_keys = [*keys, "_row", "_column"]

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            skew_join(df, hot_keys, keys, "inner")
            .withColumn(salt_col, pmod(xxhash64(*df.columns), col(f"{salt_col}s")))
            .withColumn(
                other_salt_col, explode(expr(f"sequence(0L, {other_salt_col}s - 1)"))
            )
            .drop("_rows", "_columns")
            .repartition(num_partitions, *salted_keys)
        )

    hot_joined = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row"), salted_keys
    )
    unskewed_dfs = [anti_join(df, hot_keys, *keys) for df in (left, right)]
    return skew_join(*unskewed_dfs, keys, "left").unionByName(
        hot_joined.drop("_row", "_column")
    )


def semi_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the left rows whose keys occur in `right`. Duplicates in `right` add no rows."""
    return skew_join(left, distinct_keys(right, *keys), keys, "left_semi").select(
        left.columns
    )


def anti_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the left rows whose keys do not occur in `right`, including rows with a null key."""
    return skew_join(left, distinct_keys(right, *keys), keys, "left_anti").select(
        left.columns
    )


@dataclass(frozen=True)
class Allowlist:
    """A materialized key set of known size, used to filter a much larger and wider DataFrame.

    A small allowlist is broadcast, so the DataFrame is not shuffled. A larger one uses a Bloom
    filter, so only the rows that pass it are shuffled for the join.
    """

    keys: DataFrame
    is_small: bool
    bloom: BloomFilter | None = None

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        broadcast_bytes: int = BROADCAST_BYTES,
        filter_bytes: int = BROADCAST_BYTES,
    ) -> "Allowlist":
        """Build an allowlist by materializing and measuring a single column of distinct keys."""
        (key,) = keys.columns
        materialized, metrics = materialize_and_measure(
            keys, keys=count(key), bytes=F.sum(octet_length(key) + _KEY_OVERHEAD_BYTES)
        )
        if (metrics["bytes"] or 0) <= broadcast_bytes:
            return cls(materialized, is_small=True)
        return cls(
            materialized,
            is_small=False,
            bloom=BloomFilter.of(materialized, metrics["keys"], filter_bytes),
        )

    def under(self, key: str) -> "Allowlist":
        """Return a copy of the allowlist with its key column renamed to `key`."""
        return replace(self, keys=self.keys.toDF(key))

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the allowlist."""
        return self.join(df, "left_semi")

    def keep_early(self, df: DataFrame) -> DataFrame:
        """Filter like `keep`, in a form that Spark can push down below the parsing steps.

        Spark does not push down a join on a computed key, but it does push down a predicate. This
        uses the Bloom filter predicate or, for a small allowlist, a subquery that is rewritten to
        a join only after pushdown.
        """
        if self.is_small:
            return df.filter(col(*self.keys.columns).isin(broadcast(self.keys)))
        return self.keep(df)

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the allowlist."""
        return self.join(df, "left_anti")

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join `df` with the allowlist keys, which carry a `listed` column set to true.

        A `left` or `left_anti` join with a large allowlist reads `df` twice to avoid shuffling
        all of it.
        """
        flagged_keys = self.keys.withColumn("listed", lit(True))
        if self.is_small:
            return df.join(broadcast(flagged_keys), self.keys.columns, how)
        if self.bloom is None:
            return skew_join(df, flagged_keys, self.keys.columns, how)
        may_match = self.bloom.may_hold(*self.keys.columns)
        joined = skew_join(df.filter(may_match), flagged_keys, self.keys.columns, how)
        if how in ("inner", "left_semi"):
            return joined
        return union_all([joined, df.filter(~may_match)])
