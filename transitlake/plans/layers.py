"""DDL stage: create, reset and seed the bronze, silver and gold layers."""

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from transitlake import schemas
from transitlake.sources.tables import (
    LANDED_TABLES,
    TABLE_SCHEMAS,
    read_table,
    stored_name,
    table_path,
)
from transitlake.storage.warehouse import TableChange, Warehouse

LAYERS = ("bronze", "silver", "gold")
FEED_TABLES = tuple(schemas.FEED_COLUMNS)
BRONZE_DATA_TABLES = (*FEED_TABLES, "delay")


def create_layers(warehouse: Warehouse) -> None:
    """Create missing layers and bronze tables; existing tables keep their rows.

    The `landing` layer holds the manifest, which describes the landed files and so is not reset.
    """
    bronze_schemas = {
        f"bronze.{table}": schema for table, schema in schemas.BRONZE.items()
    }
    warehouse.create(["landing", *LAYERS], bronze_schemas)


def reset_layers(warehouse: Warehouse) -> None:
    """Drop the three layers and all their tables, then recreate them with empty bronze tables."""
    warehouse.drop(LAYERS)
    create_layers(warehouse)


def empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a scratch warehouse with all layers and no data."""
    warehouse = Warehouse.in_scratch(spark)
    create_layers(warehouse)
    return warehouse


def seeded_warehouse(
    spark: SparkSession, data_dir: str, *bronze_tables: str
) -> Warehouse:
    """Create a scratch warehouse and seed the given bronze tables from a data directory.

    Data files are immutable, so tables are referenced in place when their layout allows it.
    """
    warehouse = empty_warehouse(spark)
    source = Warehouse(spark, data_dir)
    if source.layers():
        warehouse.borrow(source, [f"bronze.{table}" for table in bronze_tables])
    else:
        _seed_bronze_tables(warehouse, data_dir, bronze_tables)
    return warehouse


def with_landed_files(spark: SparkSession, data_dir: str, landing_dir: str) -> str:
    """Return a data directory with bronze tables from `data_dir` and landed ones from `landing_dir`."""
    combined = seeded_warehouse(spark, data_dir, *schemas.BRONZE)
    combined.create(
        [], {stored_name(name): TABLE_SCHEMAS[name] for name in LANDED_TABLES}
    )
    combined.attach(
        {stored_name(name): table_path(landing_dir, name) for name in LANDED_TABLES}
    )
    return combined.root.uri


def _seed_bronze_tables(
    warehouse: Warehouse, data_dir: str, tables: Iterable[str]
) -> None:
    """Attach the source tables in place, except delays, which are rewritten to partition by year."""
    source_tables = {
        table: table if table == "ingestion_log" else f"raw_{table}" for table in tables
    }
    if source_tables.pop("delay", None):
        delays = read_table(warehouse.spark, data_dir, "raw_delay")
        delays = delays.withColumn("_source_path", lit(None).cast("string"))
        warehouse.publish([TableChange("bronze.delay", delays, year_column="_year")])
    warehouse.attach(
        {
            stored_name(name): table_path(data_dir, name)
            for name in source_tables.values()
        }
    )
