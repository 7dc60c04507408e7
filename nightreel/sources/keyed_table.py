"""A Parquet table with one row per key that supports atomic, idempotent upserts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, lit
from pyspark.sql.types import StructType

from nightreel.operators.conform import conform_to_schema, create_empty_df, union_all
from nightreel.operators.dedup import first_per_key
from nightreel.sources import files


class _Revision(NamedTuple):
    number: int
    path: str


class KeyedTable:
    """A merge-on-read table: a snapshot directory plus one directory of changed rows per upsert.

    An upsert writes only its own rows, with compaction into a new snapshot every `snapshot_every`
    upserts. A directory is visible only once Spark has committed it, so an interrupted write leaves
    either the old table or the new one. Directories older than the second-latest snapshot are never
    read again. An instance deletes those it wrote itself, which bounds a running stream's storage,
    and leaves any others in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.snapshot_every = snapshot_every
        self._written: set[_Revision] = set()

    def next_revision(self) -> int:
        """Return the latest committed revision number plus one, or 0 if there is none."""
        revisions = self._live_revisions()
        return revisions[-1].number + 1 if revisions else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given revision."""
        revisions = self._live_revisions(before)
        if not revisions:
            return create_empty_df(self.spark, self.schema)
        snapshot_df = self._load(revisions[0].path)
        changes = [
            self._load(path).withColumn("_age", lit(-number))
            for number, path in revisions[1:]
        ]
        if len(changes) > 1:
            changes = [first_per_key(union_all(changes), self.keys, ["_age"])]
        return (
            self._merged(snapshot_df, changes[0].drop("_age"))
            if changes
            else snapshot_df
        )

    def upsert(self, rows: DataFrame, revision: int) -> DataFrame:
        """Upsert the rows by key and return them as read back from storage.

        The rows are computed exactly once. Retrying the latest revision overwrites it.
        """
        prior_revision_count = len(self._live_revisions(before=revision))
        stored_df = self._write(
            rows, revision, "changes" if prior_revision_count else "snapshot"
        )
        if prior_revision_count >= self.snapshot_every:
            self.replace(self._merged(self.read(before=revision), stored_df), revision)
        return stored_df

    def replace(self, rows: DataFrame, revision: int) -> None:
        """Replace the table's contents with a new snapshot of the given rows."""
        self._write(rows, revision, "snapshot")
        oldest_retained = min(
            self._live_revisions(before=revision), default=_Revision(0, "")
        )
        for superseded in [
            rev for rev in self._written if rev.number < oldest_retained.number
        ]:
            file_system, hadoop_path = files.resolve_hadoop_path(
                self.spark, superseded.path
            )
            file_system.delete(hadoop_path, True)
            self._written.remove(superseded)

    def _write(self, rows: DataFrame, revision: int, kind: str) -> DataFrame:
        if revision < self.next_revision() - 1:
            raise ValueError(
                f"{self.path} is past revision {revision}; was a checkpoint lost?"
            )
        revision_path = files.join_path(self.path, f"{revision:010d}-{kind}")
        conform_to_schema(rows, self.schema).write.parquet(
            revision_path, mode="overwrite"
        )
        self._written.add(_Revision(revision, revision_path))
        return self._load(revision_path)

    def _load(self, revision_path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(revision_path)

    def _merged(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        update_keys_df = updates_df.select(
            [col(key).alias(f"_new_{key}") for key in self.keys]
        )
        join_condition = [equal_null(key, f"_new_{key}") for key in self.keys]
        return base_df.join(update_keys_df, join_condition, "left_anti").unionByName(
            updates_df
        )

    def _live_revisions(self, before: int | None = None) -> list[_Revision]:
        """List the latest committed snapshot and the committed changes after it, oldest first."""
        revisions = []
        for name in files.list_numbered_names_descending(self.spark, self.path):
            number, kind = name.split("-")
            revision = _Revision(int(number), files.join_path(self.path, name))
            is_in_range = before is None or revision.number < before
            if is_in_range and files.is_complete(self.spark, revision.path):
                revisions.insert(0, revision)
                if kind == "snapshot":
                    return revisions
        return []
