"""SparkSession builder with settings tuned for these jobs.

The settings do not affect results, so the library also works with an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state retains a key per review or film indefinitely and would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The jobs share many expressions. The default 100-entry cache forces each job to recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes planning ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("nightreel").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
