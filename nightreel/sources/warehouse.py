"""The output warehouse: typed Parquet tables, plus CSV exports for people and external tools."""

import logging
import secrets
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.types import StructType

from nightreel.concurrency import run_concurrently
from nightreel.operators.changes import diff_rows
from nightreel.operators.conform import union_all
from nightreel.operators.joins import Allowlist
from nightreel.sources import files
from nightreel.sources.delimited import csv_writer, read_csv
from nightreel.sources.layouts import (
    PARTITIONED_TABLES,
    PARTITION_COLUMN,
    Layout,
    register_bucketed_table,
)
from nightreel.sources.workspace import (
    discard,
    materialize,
    materialize_and_measure,
    new_checkpoint_path,
)

log = logging.getLogger(__name__)

_LOGGED_ROWS = 20
_LAYOUT_FOLDER = "_layout"

_Writer = Callable[[DataFrame], DataFrameWriter]


class Warehouse:
    """Stores tables in `<root>/<name>` and CSV exports in `<root>/csv/<name>`.

    The root defaults to a new directory under `spark.checkpoint.dir`. Every write logs its path
    and row count. Incrementally updated tables follow the warehouse's `Layout`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_checkpoint_path(spark, "warehouse")
        self._schemas: dict[str, StructType] = {}

    def path(self, *names: str) -> str:
        """Return the path of a table or any other entry under the root."""
        return files.join_path(self.root, *names)

    def csv_path(self, name: str) -> str:
        """Return the directory of a CSV export."""
        return self.path("csv", name)

    def lay_out(self, layout: Layout) -> None:
        """Initialize the layout of a new warehouse. An existing warehouse keeps its layout."""
        marker_paths = [
            self.path(name) for name in (_LAYOUT_FOLDER, *PARTITIONED_TABLES)
        ]
        if not any(files.exists(self.spark, path) for path in marker_paths):
            files.touch(self.spark, self.path(_LAYOUT_FOLDER, str(layout.parts)))

    def has(self, name: str) -> bool:
        """Return whether the table has been fully written."""
        return files.is_complete(self.spark, self.path(name))

    def is_stale(self, name: str, sources: Sequence[str]) -> bool:
        """Return whether any source table was written more recently than this table."""
        markers = (
            files.get_file_entry(self.spark, self.path(table_name, "_SUCCESS"))
            for table_name in (name, *sources)
        )
        table_mtime, *source_mtimes = (marker.modified for marker in markers)
        return table_mtime < max(source_mtimes)

    def table(self, name: str) -> DataFrame:
        """Read a table's current contents. Raise `FileNotFoundError` unless it is fully written."""
        if not self.has(name):
            raise FileNotFoundError(f"{self.root} has no finished table {name}")
        table = self._read(name)
        layout = self._layout(name)
        if key := layout.bucket_key(name):
            catalog_table = register_bucketed_table(
                self.spark, self.path(name), table.schema, key, layout.parts
            )
            return self.spark.table(catalog_table)
        return table.drop(PARTITION_COLUMN) if name in PARTITIONED_TABLES else table

    def save(self, name: str, table: DataFrame) -> DataFrame:
        """Overwrite the table and return it as read back from storage."""
        self._store(name, table, "overwrite")
        self._schemas[name] = table.schema
        return self.table(name)

    def unseen(self, name: str, table: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is not yet in the stored table.

        The stored table is not shuffled if it is bucketed or if there are few incoming keys.
        """
        existing_keys_df = (
            self.table(name).select(key).join(table.select(key), key, "left_semi")
        )
        return table.join(existing_keys_df, key, "left_anti").select(table.columns)

    def append_new(self, name: str, table: DataFrame, key: str) -> None:
        """Append only the rows whose key is not stored yet, which makes the call idempotent."""
        # All rows for a key go to one file, so an interrupted commit never leaves a key half-written.
        self.append(name, self.unseen(name, table, key), key)

    def append(
        self, name: str, table: DataFrame, repartition_key: str | None = None
    ) -> None:
        """Append all rows. Rows with the same `repartition_key` value go to the same file."""
        self._store(
            name, table, "append", repartition_key, **get_isolated_staging_options()
        )

    def replace(
        self,
        name: str,
        stale_keys: Allowlist,
        rows: DataFrame,
        located: DataFrame | None = None,
    ) -> None:
        """Replace the records matching `stale_keys` with `rows`, in the table and any CSV export.

        Every key in `rows` must be in `stale_keys`. Only the partitions for those keys are read,
        and only those with changed rows are rewritten. If the key alone does not determine the
        partition, `located` supplies the columns that do. This is not atomic: an interruption may
        leave only some partitions updated.
        """
        partition_expr = self._layout(name).partition(name)
        stored_df = self._read(name)
        has_export = files.exists(self.spark, self.csv_path(name))
        if partition_expr is None:
            merged_df = materialize(rows.unionByName(stale_keys.drop(stored_df)))
            (self.report if has_export else self.save)(name, merged_df)
            discard(merged_df)
            return

        def collect_partitions(table: DataFrame) -> set[int]:
            return {
                partition
                for (partition,) in table.select(partition_expr).distinct().collect()
            }

        candidate_partitions = collect_partitions(
            stale_keys.keys if located is None else located
        )
        changed_partitions = collect_partitions(
            diff_rows(
                stale_keys.keep(
                    stored_df.filter(col(PARTITION_COLUMN).isin(candidate_partitions))
                ),
                rows,
            )
        )
        if not changed_partitions:
            files.touch(self.spark, self.path(name, "_SUCCESS"), anew=True)
            return
        retained_df = stale_keys.drop(
            stored_df.filter(col(PARTITION_COLUMN).isin(changed_partitions))
        ).drop(PARTITION_COLUMN)
        merged_df, metrics = materialize_and_measure(
            rows.filter(partition_expr.isin(changed_partitions)).unionByName(
                retained_df
            ),
            parts=collect_set(partition_expr),
        )
        targets = [
            (self.path(name), _parquet_writer),
            (self.csv_path(name), csv_writer),
        ]
        for path, writer in targets[: 1 + has_export]:
            self._write(
                name,
                merged_df,
                path,
                writer,
                "overwrite",
                partitionOverwriteMode="dynamic",
            )
            # Dynamic partition overwrite would leave stale rows in partitions that get no new rows.
            for partition in changed_partitions.difference(metrics["parts"]):
                _write_empty_partition(merged_df, path, writer, partition)
            files.touch(self.spark, files.join_path(path, "_SUCCESS"), anew=True)
        discard(merged_df)

    def export(self, name: str, table: DataFrame) -> DataFrame:
        """Overwrite the table's CSV export and return it as read back from storage."""
        self._write(name, table, self.csv_path(name), csv_writer, "overwrite")
        exported_df = read_csv(self.spark, self.csv_path(name), table.schema)
        return (
            exported_df.drop(PARTITION_COLUMN)
            if name in PARTITIONED_TABLES
            else exported_df
        )

    def report(self, name: str, table: DataFrame) -> None:
        """Save a report as both a typed Parquet table and a CSV export."""
        self.export(name, self.save(name, table))

    def note(self, name: str, metrics_df: DataFrame) -> None:
        """Export a small DataFrame of run metrics as CSV and log its rows."""
        exported_df = self.export(name, metrics_df)
        if log.isEnabledFor(logging.INFO):
            for row in exported_df.take(_LOGGED_ROWS):
                log.info("%s: %s", name, row.asDict())

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """Return the `output_name` and `row_count` of each table, counted from storage."""
        row_count = count("*").alias("row_count")
        tables = zip(
            names,
            run_concurrently(
                self.spark, (partial(self.table, table_name) for table_name in names)
            ),
        )
        return union_all(
            [
                table.select(lit(name).alias("output_name"), row_count)
                for name, table in tables
            ]
        )

    def _layout(self, name: str) -> Layout:
        if name not in PARTITIONED_TABLES:
            return Layout()
        return Layout(
            int(
                next(
                    files.list_numbered_names_descending(
                        self.spark, self.path(_LAYOUT_FOLDER)
                    ),
                    1,
                )
            )
        )

    def _read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(self.path(name))

    def _store(
        self,
        name: str,
        table: DataFrame,
        mode: str,
        repartition_key: str | None = None,
        **options: object,
    ) -> None:
        layout, path = self._layout(name), self.path(name)
        if not (key := layout.bucket_key(name)):
            self._write(
                name, table, path, _parquet_writer, mode, repartition_key, **options
            )
            return
        catalog_table = register_bucketed_table(
            self.spark, path, table.schema, key, layout.parts, **options
        )
        with _log_row_count(table.repartition(layout.parts, key), path) as observed_df:
            observed_df.write.insertInto(catalog_table, overwrite=mode == "overwrite")
        if options:
            self.spark.sql(f"DROP TABLE {catalog_table}")

    def _write(
        self,
        name: str,
        table: DataFrame,
        path: str,
        writer: _Writer,
        mode: str,
        repartition_key: str | None = None,
        **options: object,
    ) -> None:
        partition_expr = self._layout(name).partition(name)
        has_partitions = partial(
            files.has_match, self.spark, files.join_path(path, f"{PARTITION_COLUMN}=*")
        )
        # Keep an unpartitioned table unpartitioned: partition directories would hide its existing files.
        partition_columns = (
            []
            if partition_expr is None or mode == "append" and not has_partitions()
            else [PARTITION_COLUMN]
        )
        output_df = (
            table.withColumn(PARTITION_COLUMN, partition_expr)
            if partition_columns
            else table
        )
        if repartition_key:
            output_df = output_df.repartition(repartition_key)
        elif partition_columns:
            output_df = output_df.hint("rebalance", PARTITION_COLUMN)
        with _log_row_count(output_df, path) as observed_df:
            write_options = {"partitionOverwriteMode": "static", **options}
            writer(observed_df).options(**write_options).save(
                path, mode=mode, partitionBy=partition_columns or None
            )
        if partition_columns and not has_partitions():
            _write_empty_partition(table, path, writer, 0)


def get_isolated_staging_options() -> dict[str, int]:
    """Return write options that isolate an append from files staged by a killed job.

    Appends to a directory otherwise share one staging area, so the next commit would publish the
    killed job's rows along with its own.
    """
    return {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}


def _parquet_writer(table: DataFrame) -> DataFrameWriter:
    return table.write.format("parquet")


def _write_empty_partition(
    template_df: DataFrame, path: str, writer: _Writer, partition: int
) -> None:
    """Overwrite the partition with a single file that has the template's schema and no rows."""
    writer(template_df.limit(0)).save(
        files.join_path(path, f"{PARTITION_COLUMN}={partition:d}"), mode="overwrite"
    )


@contextmanager
def _log_row_count(table: DataFrame, path: str) -> Iterator[DataFrame]:
    """Count the rows as they are written, without a second pass, and log the count."""
    observation = Observation()
    yield table.observe(observation, count("*").alias("rows"))
    if log.isEnabledFor(logging.INFO):
        log.info("wrote %d rows to %s", observation.get["rows"], path)
