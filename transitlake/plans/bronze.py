"""Bronze stage: load landed files as raw strings with lineage columns, without casting or cleaning."""

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from transitlake.plans.manifest import listed_files
from transitlake.schemas import DELAY_COLUMNS
from transitlake.sources.catalog import DELAY, FEED
from transitlake.sources.delay_logs import read_delay_logs
from transitlake.sources.delivery import Delivery
from transitlake.sources.feed import read_feed
from transitlake.sources.landing import Landing
from transitlake.storage.warehouse import TableChange, Warehouse, WrittenChange


def load_time() -> Column:
    """Return the current timestamp as a literal, so all tables and task retries in a load share it."""
    return timestamp_micros(lit(time.time_ns() // 1000))


def feed_group(archive: Delivery) -> list[TableChange]:
    """Build the changes that overwrite the four feed tables with the files in one archive."""
    ingested_at = load_time()
    return [
        TableChange(
            f"bronze.{table}",
            df.withColumn("_ingested_at", ingested_at),
            sources=archive.sources,
        )
        for table, df in read_feed(archive).items()
    ]


def delay_rows(logs: Delivery) -> DataFrame:
    """Read delay logs as bronze rows. `_year` comes from the resource, not the record dates."""
    return read_delay_logs(logs.files.drop("dataset", "url"), logs.resources).select(
        *DELAY_COLUMNS,
        col("year").alias("_year"),
        col("name").alias("_source_file"),
        col("last_modified").alias("_resource_last_modified"),
        load_time().alias("_ingested_at"),
        col("path").alias("_source_path"),
    )


def delay_changes(logs: Delivery) -> list[TableChange]:
    """Build the change that overwrites only the delivered year partitions, even with empty data."""
    return [
        TableChange(
            "bronze.delay", delay_rows(logs), "_year", logs.years, sources=logs.sources
        )
    ]


def load(warehouse: Warehouse, landing: Landing) -> dict[str, WrittenChange]:
    """Load the files in the manifest as two change groups: the feed, then all delay years."""
    archive, logs = listed_files(warehouse, landing, FEED, DELAY)
    return warehouse.publish(feed_group(archive), delay_changes(logs))
