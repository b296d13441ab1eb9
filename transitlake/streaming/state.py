"""State store setup for streaming queries whose keyed state may exceed executor memory."""

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_start_lock = threading.Lock()


def start_with_rocksdb_state(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start a query with RocksDB defaults for unset state store options, then restore the config."""
    with _start_lock:
        unset_keys = [key for key in _ROCKSDB_CONF if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_CONF[key])
        try:
            # The query copies the session config on start, so the keys can be unset afterwards.
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
