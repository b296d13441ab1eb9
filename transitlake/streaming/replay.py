"""Replay a stored table through a streaming job to inspect the job's output."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from transitlake.storage.scratch import create_scratch_folder
from transitlake.storage.warehouse import Warehouse
from transitlake.streaming.sinks import StreamingJob, catch_up


def replay(
    source_df: DataFrame,
    job_factory: Callable[[DataFrame, Warehouse], StreamingJob],
    num_batches: int = 3,
) -> Warehouse:
    """Stream each row of `source_df` through a job once, writing to a new scratch warehouse.

    Rows are assigned to batches round-robin to simulate late-arriving data. The job stops after
    each batch and resumes from its checkpoint, as it would when run on a schedule.
    """
    spark = source_df.sparkSession
    warehouse = Warehouse.in_scratch(spark)
    input_dir = create_scratch_folder(spark, "inbox")
    try:
        batched_df = source_df.withColumn(
            "waiting", monotonically_increasing_id() % num_batches
        )
        batched_df.write.parquet(input_dir.uri, partitionBy="waiting")
        stream_df = spark.readStream.schema(source_df.schema).parquet(
            f"{input_dir.uri}/arrived-*"
        )
        job = job_factory(stream_df, warehouse)
        for batch_id in range(num_batches):
            if input_dir.has(f"waiting={batch_id}"):
                input_dir.move(f"waiting={batch_id}", f"arrived-{batch_id}")
                catch_up(job)
    finally:
        input_dir.discard()
    return warehouse
