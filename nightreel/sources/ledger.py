"""A ledger of the files ingested into a warehouse, retained so that every rebuild includes them."""

from collections.abc import Mapping
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame

from nightreel.concurrency import run_concurrently
from nightreel.schemas import build_string_schema
from nightreel.sources import files
from nightreel.sources.warehouse import Warehouse

_FOLDER, _FILES = "deliveries", "files"
_MANIFEST_SCHEMA = build_string_schema(
    "file_name", "feed", "digest", "status", "reason"
)


class BatchLedger:
    """Numbered batches in `<root>/deliveries`, each with one table per feed and a file manifest.

    The manifest is written last and commits the batch. An uncommitted batch is ignored, and the
    next attempt overwrites it.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        batch_names = files.list_numbered_names_descending(
            warehouse.spark, warehouse.path(_FOLDER)
        )
        # Only the latest batch can be uncommitted, so older ones need no file system call.
        committed = dropwhile(
            lambda batch: not warehouse.has(f"{_FOLDER}/{batch}/{_FILES}"), batch_names
        )
        self.batches = sorted(committed)

    def table(self, feed: str) -> DataFrame:
        """Read a feed's records from all batches. Requires at least one batch."""
        return self.warehouse.spark.read.parquet(*self._paths(feed))

    def latest(self, feed: str) -> DataFrame:
        """Read a feed's records from the latest batch."""
        return self.warehouse.table(f"{_FOLDER}/{self.batches[-1]}/{feed}")

    def earlier(self, feed: str) -> DataFrame:
        """Read a feed's records from all but the latest batch. Requires at least two batches."""
        return self.warehouse.spark.read.parquet(*self._paths(feed)[:-1])

    def files(self) -> DataFrame:
        """Read the manifests of all batches. Rejected files have a `status` and a `reason`."""
        return self.warehouse.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            *self._paths(_FILES)
        )

    def stage(self, records_by_feed: Mapping[str, DataFrame]) -> None:
        """Stage each feed's records for the next batch. They are not visible until `commit`."""
        batch_dir = f"{_FOLDER}/{self._next_batch}"
        save = self.warehouse.save
        writes = (
            partial(save, f"{batch_dir}/{feed}", df)
            for feed, df in records_by_feed.items()
        )
        run_concurrently(self.warehouse.spark, writes)

    def commit(self, manifest_df: DataFrame) -> None:
        """Commit the staged records as a new batch by writing the manifest of its source files."""
        self.warehouse.save(f"{_FOLDER}/{self._next_batch}/{_FILES}", manifest_df)
        self.batches.append(self._next_batch)

    @property
    def _next_batch(self) -> str:
        return f"{len(self.batches):08d}"

    def _paths(self, name: str) -> list[str]:
        return [self.warehouse.path(_FOLDER, batch, name) for batch in self.batches]
