"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

# These settings don't affect results, so the library also works with your own session.
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # String columns compress well, so file size underestimates broadcast size.
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming run has its own session, which would otherwise recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with recommended settings, leaving master and sizing to `spark-submit`."""
    return SparkSession.builder.appName("transitlake").config(map=_SETTINGS)
