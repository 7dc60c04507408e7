"""Locate, validate and read raw tables from the input folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, json_object_keys

from nightreel.concurrency import run_concurrently
from nightreel.operators.conform import conform_to_schema, require_columns
from nightreel.schemas import Source, record
from nightreel.sources import files
from nightreel.sources.delimited import read_delimited_source

SUFFIXES = (".parquet", ".jsonl", ".csv", ".csv.gz", ".tsv", ".tsv.gz")

# Repartitioning is only worth the shuffle when the bytes per task fall within this range.
_FEWEST_TASK_BYTES = 512 << 10
_MOST_TASK_BYTES = 4 << 20


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table whose files are too small to produce an input split per core."""
    spark = df.sparkSession
    size_bytes = files.get_file_entry(spark, path).size
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _FEWEST_TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= num_partitions * _MOST_TASK_BYTES
        else df
    )


class InputCatalog:
    """Resolves each input table to `<name><suffix>`, either a single file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def find(self, source: Source) -> str | None:
        """Return the table's path, or None if it is not in the input folder."""
        paths = (
            files.join_path(self.folder, source.name + suffix) for suffix in SUFFIXES
        )
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def table(self, source: Source) -> DataFrame:
        """Return the table in its declared schema, failing fast on missing required columns."""
        if source.name not in self._opened:
            df = self._read(source)
            require_columns(df, source.required, source.name)
            missing_optional = set(source.optional) - set(df.columns)
            schema = record(
                *(
                    field
                    for field in source.schema
                    if field.name not in missing_optional
                )
            )
            self._opened[source.name] = conform_to_schema(df, schema)
        return self._opened[source.name]

    def check(self, *sources: Source) -> None:
        """Raise if any table or required column is missing, before a job writes output."""
        run_concurrently(
            self.spark, (partial(self.table, source) for source in sources)
        )

    def spread_table(self, source: Source) -> DataFrame:
        """Return the table, repartitioning small inputs to parallelise expensive per-row work."""
        return repartition_small_input(self.table(source), self.find(source))

    def stream(self, source: Source, bytes_per_batch: int = 64 << 30) -> DataFrame:
        """Stream the table's Parquet files, processing any backlog in bounded micro-batches."""
        path = files.join_path(self.folder, f"{source.name}.parquet")
        if not files.exists(self.spark, path):
            raise FileNotFoundError(
                f"{self.folder} has no Parquet table {source.name} to stream"
            )
        if files.get_file_entry(self.spark, path).size:
            self.check(source)
        # By default Spark silently skips a file that is a week older than the newest it has seen.
        reader = self.spark.readStream.schema(source.schema).options(
            maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
        )
        # A plain path must be a folder, so use a glob to also support a single file.
        return reader.parquet(
            files.join_path(self.folder, f"{{{source.name}.parquet}}")
        )

    def _read(self, source: Source) -> DataFrame:
        path = self.find(source)
        if path is None:
            raise FileNotFoundError(f"{self.folder} has no table {source.name}")
        if path.endswith(".parquet"):
            return self.spark.read.parquet(path)
        if path.endswith(".jsonl"):
            return self._read_json_lines(path, source)
        return read_delimited_source(self.spark, path, source)

    def _read_json_lines(self, path: str, source: Source) -> DataFrame:
        """Read JSON Lines, selecting only the schema columns present in at least one record."""
        keys = self.spark.read.text(path).select(
            explode(json_object_keys("value")).alias("key")
        )
        present_keys = (
            keys.filter(col("key").isin(source.schema.names)).distinct().collect()
        )
        df = self.spark.read.json(path, source.schema, mode="FAILFAST")
        return df.select([row["key"] for row in present_keys])
