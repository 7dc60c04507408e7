"""A streaming query and its output table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nightreel.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that resumes from its checkpoint in `<root>/_streams/<name>` on restart.

    Attributes:
        name: the name of the output table.
        warehouse: the warehouse that stores the table and the checkpoint.
        writer: the configured stream writer, not yet started.
        result: a callable that reads the table's current contents.
    """

    name: str
    warehouse: Warehouse
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new files at the given interval."""
        return self._start(processingTime=interval)

    def _start(self, **trigger_options: object) -> StreamingQuery:
        checkpoint_path = self.warehouse.path("_streams", self.name)
        return self.writer.trigger(**trigger_options).start(
            checkpointLocation=checkpoint_path
        )
