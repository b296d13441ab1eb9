"""Read the input tables of a data folder, each stored as Parquet under `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from transitlake import schemas
from transitlake.sources.catalog import DELAY, FEED
from transitlake.storage.warehouse import Warehouse

TABLE_SCHEMAS = {
    "catalog_resources": schemas.CATALOG,
    "feed_files": schemas.FEED_FILES,
    "delay_files": schemas.DELAY_FILES,
    "ingestion_log": schemas.INGESTION_LOG,
    **{f"raw_{table}": schema for table, schema in schemas.RAW_FEED.items()},
    "raw_delay": schemas.RAW_DELAY,
}
FILE_TABLES = {FEED: "feed_files", DELAY: "delay_files"}
LANDED_TABLES = ("catalog_resources", *FILE_TABLES.values())


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def stored_name(name: str) -> str:
    """Return the qualified warehouse name of an input table."""
    return (
        f"landing.{name}"
        if name in LANDED_TABLES
        else f"bronze.{name.removeprefix('raw_')}"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables with their declared schemas to avoid a schema inference job.

    `data_dir` can also be a warehouse root, in which case raw tables come from the bronze layer.
    """
    warehouse = Warehouse(spark, data_dir)
    if warehouse.layers():
        return warehouse.tables(*map(stored_name, names))
    return [
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
        for name in names
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    (df,) = read_tables(spark, data_dir, name)
    return df


def read_inbox_stream(
    spark: SparkSession, inbox: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in `inbox`, using the named table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)
