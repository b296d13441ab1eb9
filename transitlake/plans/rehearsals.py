"""Dry runs of risky operations on a scratch copy of the loaded tables and the landed files.

Each shows the effect of a restart, a reset or a potentially invalid reload before it is applied
to the real warehouse. A DataFrame is pinned to the table version it was created from, so the
metrics for each phase reflect the snapshot that a reader saw at the time.
"""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
)

from transitlake.errors import RejectedInput
from transitlake.plans import bronze, reports, runner, silver
from transitlake.plans.layers import BRONZE_DATA_TABLES, FEED_TABLES, seeded_warehouse
from transitlake.sources.catalog import ALL_YEARS
from transitlake.sources.landing import Landing
from transitlake.storage.warehouse import TableChange, Warehouse

logger = logging.getLogger(__name__)


def staged_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a pipeline run that is interrupted halfway and restarted.

    Stages run individually until the silver feed tables are published, followed by a full run from
    the stored manifest. Returns row counts for all 14 tables, which match an uninterrupted run.
    """
    warehouse = Warehouse.in_scratch(spark)
    landing = Landing.from_tables(spark, data_dir)
    for stage in ("ddl", "ingest", "bronze"):
        runner.run(warehouse, landing, stage=stage, years=ALL_YEARS)
    warehouse.publish(silver.feed_changes(warehouse))

    reopened = Warehouse(spark, warehouse.root.uri)
    runner.run(reopened, landing, local=True)
    return (
        reports.row_counts(reopened, "bronze", BRONZE_DATA_TABLES)
        .unionByName(
            reports.row_counts(reopened, "silver", reopened.table_names("silver"))
        )
        .unionByName(reports.row_counts(reopened, "gold", reopened.table_names("gold")))
    )


def reset_and_rescope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate narrowing the warehouse from all years to the default year.

    A normal run never removes a year, so this requires a reset. Returns one row per `phase`,
    summarizing the warehouse `before`, after the `reset`, and `after` the subsequent run.
    """
    warehouse = seeded_warehouse(spark, data_dir, *BRONZE_DATA_TABLES)
    runner.run(warehouse, stage="silver")
    runner.run(warehouse, stage="gold")
    before = _summarize_contents(warehouse, "before")
    runner.run(warehouse, reset=True)
    after_reset = _summarize_contents(warehouse, "reset")
    runner.run(warehouse, Landing.from_tables(spark, data_dir))
    return before.unionByName(after_reset).unionByName(
        _summarize_contents(warehouse, "after")
    )


def _summarize_contents(warehouse: Warehouse, phase: str) -> DataFrame:
    delays = warehouse.table("bronze.delay").select(
        "_year", lit(True).alias("is_delay")
    )
    stop_times = warehouse.table("bronze.stop_times").select(
        lit(False).alias("is_delay")
    )
    return delays.unionByName(stop_times, allowMissingColumns=True).agg(
        lit(phase).alias("phase"),
        count_if("is_delay").alias("delay_rows"),
        count_if(~col("is_delay")).alias("stop_time_rows"),
        sort_array(collect_set("_year")).alias("delay_years"),
        lit(bool(warehouse.table_names("gold"))).alias("has_gold"),
    )


def silver_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate switching silver from the loaded feed edition to the landed one.

    Routes, trips and stop times are published atomically. Returns each table's row count and
    distinct id count for the `old` and the `new` edition.
    """
    warehouse = seeded_warehouse(spark, data_dir, "routes", "trips", "stop_times")
    warehouse.publish(silver.feed_changes(warehouse))
    old_counts = _edition_table_sizes(warehouse, "old")
    warehouse.publish(bronze.feed_group(Landing.from_tables(spark, data_dir).archive()))
    warehouse.publish(silver.feed_changes(warehouse))
    return old_counts.unionByName(_edition_table_sizes(warehouse, "new"))


def _edition_table_sizes(warehouse: Warehouse, edition: str) -> DataFrame:
    id_columns = {"routes": "route_id", "trips": "trip_id", "stop_times": "stop_id"}
    counts = (
        warehouse.table(f"silver.{table}").agg(
            lit(edition).alias("edition"),
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(id_column).alias("distinct_ids"),
        )
        for table, id_column in id_columns.items()
    )
    return reduce(DataFrame.unionByName, counts)


def feed_reload_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate loading each listed archive in turn, including invalid ones.

    Returns one row per archive and feed table with a `committed` flag and the resulting row count.
    A rejected archive leaves all four tables unchanged, and the reason is logged.
    """
    warehouse = seeded_warehouse(spark, data_dir, *FEED_TABLES)
    attempts = spark.createDataFrame(
        [], "resource_id string, table_name string, committed boolean, row_count bigint"
    ).limit(0)
    for archive in Landing.from_tables(spark, data_dir).all_archives():
        (resource,) = archive.resources
        committed = _try_to_publish(warehouse, partial(bronze.feed_group, archive))
        outcome = {
            "resource_id": lit(resource.resource_id),
            "committed": lit(committed),
        }
        counts = reports.row_counts(warehouse, "bronze", FEED_TABLES).drop("layer")
        attempts = attempts.unionByName(counts.withColumns(outcome))
    return attempts


def silver_rebuild_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate reverting republished delay logs to their original versions.

    Bronze accepts any text, but silver is only `rebuilt` if every value parses, and otherwise
    keeps its previous version. Returns one row per year with both tables' resulting row counts.
    """
    warehouse = seeded_warehouse(spark, data_dir, "delay")
    warehouse.publish(silver.delay_group(warehouse))
    original_logs = Landing.from_tables(spark, data_dir).logs(
        ALL_YEARS, first_listed=True
    )
    warehouse.publish(bronze.delay_changes(original_logs.require_files()))
    rebuilt = _try_to_publish(warehouse, partial(silver.delay_group, warehouse))

    bronze_by_year = warehouse.table("bronze.delay").groupBy(col("_year").alias("year"))
    silver_by_year = warehouse.table("silver.delay").groupBy("year")
    return (
        bronze_by_year.agg(count("*").alias("bronze_rows"))
        .join(silver_by_year.agg(count("*").alias("silver_rows")), "year", "full")
        .fillna(0)
        .withColumn("rebuilt", lit(rebuilt))
    )


def _try_to_publish(
    warehouse: Warehouse, build_changes: Callable[[], list[TableChange]]
) -> bool:
    """Publish changes, returning False if the input is rejected. Cluster failures still raise."""
    try:
        warehouse.publish(build_changes())
    except RejectedInput as exc:
        logger.warning("nothing was published: %s", exc)
        return False
    return True
