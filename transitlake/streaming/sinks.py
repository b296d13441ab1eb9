"""Streaming sinks that write each micro-batch to a warehouse table exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from transitlake.storage.releases import get_layer
from transitlake.storage.warehouse import TableChange, Warehouse
from transitlake.streaming.state import start_with_rocksdb_state
from transitlake.tuning import MERGE_FAN_IN

_LAST_BATCH_KEY = "last batch"


@dataclass(frozen=True)
class StreamingJob:
    """A configured, restartable streaming query whose state is stored on disk."""

    spark: SparkSession
    writer: DataStreamWriter

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with Spark trigger options, such as `processingTime="1 minute"`."""
        return start_with_rocksdb_state(self.spark, self.writer.trigger(**trigger))


def create_sink_job(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    build_change: Callable[[DataFrame], TableChange],
) -> StreamingJob:
    """Create a job that publishes `build_change(batch_df)` and compacts appended folders.

    Writes are idempotent because the batch ID is committed together with the rows. If the job
    stops before Spark checkpoints the batch, the retried batch is detected and not written again.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.describe(table).marks.get(_LAST_BATCH_KEY) == batch_id:
            # Stateful operators only save their state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            warehouse.publish(
                [build_change(batch_df)], marks={_LAST_BATCH_KEY: batch_id}
            )
        warehouse.compact_in_tiers(table, MERGE_FAN_IN.of(stream_df))

    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.checkpoint_of(table)
    )
    return StreamingJob(
        stream_df.sparkSession, writer.outputMode("update").foreachBatch(publish_batch)
    )


def create_append_job(
    stream_df: DataFrame, warehouse: Warehouse, table: str
) -> StreamingJob:
    """Create a job that appends every row of the stream to the table."""
    ensure_table_exists(warehouse, table, stream_df)
    return create_sink_job(
        stream_df, warehouse, table, lambda df: TableChange(table, df, append=True)
    )


def create_upsert_job(
    agg_df: DataFrame, warehouse: Warehouse, table: str, key: str
) -> StreamingJob:
    """Create a job that upserts the updated rows of a streaming aggregate by `key`."""
    ensure_table_exists(warehouse, table, agg_df)

    def build_upsert_change(batch_df: DataFrame) -> TableChange:
        # A union reads the batch once; a join would evaluate its stateful operator twice.
        versions_df = batch_df.withColumn("_is_new", lit(True)).unionByName(
            warehouse.table(table).withColumn("_is_new", lit(False))
        )
        latest_row = max_by(struct(*batch_df.columns), "_is_new")
        return TableChange(
            table, versions_df.groupBy(key).agg(latest_row.alias("row")).select("row.*")
        )

    return create_sink_job(agg_df, warehouse, table, build_upsert_change)


def catch_up(job: StreamingJob) -> None:
    """Process all data that has arrived since the checkpoint, then stop, as in a scheduled run."""
    job.start(availableNow=True).awaitTermination()


def ensure_table_exists(warehouse: Warehouse, table: str, df: DataFrame) -> None:
    """Create the table if needed, so it can be read before the first batch arrives."""
    warehouse.create([get_layer(table)], {table: df.schema.toNullable().toDDL()})
