"""Bucketing and partitioning of growing tables, so an update's cost scales with the affected data."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from nightreel.functions.literals import sql_string
from nightreel.sources import files

PARTITION_COLUMN = "part"
TARGET_PARTITION_BYTES = 256 << 20
MAX_PARTITIONS = 16_384

# Film tables are append-only. They are bucketed so that a lookup by id does not shuffle them.
_BUCKET_KEYS = {
    "films_raw": "id",
    "films_clean": "id",
    "films_financial": "id",
    "film_genres": "film_id",
}

# IMDb records can also be updated, so their tables are hash-partitioned by id.
_SHARD_KEYS = {
    "imdb_basics": "imdb_id",
    "imdb_ratings": "imdb_id",
    "imdb_rejects": "imdb_id",
    "imdb_unmatched": "imdb_id",
    "fuzzy_review": "imdb_id",
    "imdb_links": "imdb_id",
    "imdb_candidates": "rating_id",
}

_DATE_PARTITION_KEYS = {"films_combined": "release_year"}

PARTITIONED_TABLES = (*_BUCKET_KEYS, *_SHARD_KEYS, *_DATE_PARTITION_KEYS)


@dataclass(frozen=True)
class Layout:
    """The number of buckets or hash partitions per table.

    When `parts` is 1, tables are neither bucketed nor hash-partitioned, and the combined view is
    partitioned by decade. Otherwise the view is partitioned by year.
    """

    parts: int = 1

    @classmethod
    def for_size(cls, table_bytes: int) -> "Layout":
        """Choose a layout based on the size of the largest table."""
        return cls(min(1 + table_bytes // TARGET_PARTITION_BYTES, MAX_PARTITIONS))

    def bucket_key(self, name: str) -> str | None:
        """Return the table's bucketing column, or None if it is not bucketed."""
        return _BUCKET_KEYS.get(name) if self.parts > 1 else None

    def partition(self, name: str) -> Column | None:
        """Return the table's partition expression, or None if it is unpartitioned."""
        if name in _DATE_PARTITION_KEYS:
            years_per_partition = 1 if self.parts > 1 else 10
            return col(_DATE_PARTITION_KEYS[name]) - pmod(
                _DATE_PARTITION_KEYS[name], lit(years_per_partition)
            )
        if name in _SHARD_KEYS and self.parts > 1:
            return pmod(xxhash64(_SHARD_KEYS[name]), lit(self.parts)).cast("int")
        return None


def register_bucketed_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str,
    num_buckets: int,
    **options: object,
) -> str:
    """Register a bucketed directory in the session catalog and return its table name.

    The table is external and its name is derived from its definition, so any session can register
    it again, with or without a metastore, and dropping it leaves the files in place. The `options`
    apply to every write through that table name.
    """
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    options = {"path": file_system.makeQualified(hadoop_path).toString(), **options}
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    options_ddl = ", ".join(
        f"{sql_string(option)} {sql_string(str(options[option]))}" for option in options
    )
    definition = (
        f"({columns_ddl}) USING parquet OPTIONS ({options_ddl})"
        f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets:d} BUCKETS"
    )
    name = f"nightreel_{hadoop_path.getName()}_{hashlib.sha256(definition.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
    spark.catalog.refreshTable(name)
    return name
