"""Row-level change detection between two versions of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

COUNT_DELTA = "_gain"


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with the difference in `COUNT_DELTA`.

    The delta is negative for deleted rows. Rows are compared on the columns of `new`, treating
    nulls as equal. Inserts and deletes share one shuffle, and duplicates are aggregated map-side.
    """
    deltas = new.select("*", lit(1).alias(COUNT_DELTA)).union(
        old.select(*new.columns, lit(-1))
    )
    return (
        deltas.groupBy(new.columns)
        .agg(F.sum(COUNT_DELTA).alias(COUNT_DELTA))
        .filter(col(COUNT_DELTA) != 0)
    )
