"""Warehouse jobs, exposed as functions that take a SparkSession and a data directory.

Jobs that write tables create a new warehouse under the shared checkpoint directory and return the
stored result. For a persistent warehouse, use `runner.run` or the command line instead.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, lit

from transitlake.plans import (
    backfill,
    bronze,
    delay_mart,
    gold,
    incremental,
    reports,
    runner,
    silver,
    stop_register,
)
from transitlake.plans.layers import (
    BRONZE_DATA_TABLES,
    empty_warehouse,
    seeded_warehouse,
)
from transitlake.plans.manifest import listed_files, read_manifest, write_manifest
from transitlake.schemas import DELAY_COLUMNS, DELAY_LINEAGE, FEED_COLUMNS
from transitlake.sources import catalog, workbooks
from transitlake.sources.catalog import ALL_YEARS
from transitlake.sources.delivery import Delivery
from transitlake.sources.feed import read_feed
from transitlake.sources.landing import Landing
from transitlake.sources.tables import read_table
from transitlake.storage.warehouse import TableChange, Warehouse

_SILVER_TRANSFORMS = {
    "routes": silver.routes,
    "trips": silver.trips,
    "stop_times": silver.stop_times,
    "delay": silver.delay,
}


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from landed files and return its three summary metrics.

    Runs all stages for all years. Returns one row with the mean number of stops per route, the route
    with the most trips and the mean delay. Malformed files and unparseable values fail the run.
    """
    warehouse = Warehouse.in_scratch(spark)
    runner.run(warehouse, Landing.from_tables(spark, data_dir), years=ALL_YEARS)
    return reports.answers(warehouse)


def refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routine refresh on a populated warehouse.

    Overwrites the feed and the default year, preserves other years, and rebuilds silver and gold.
    Returns the mean delay per route number, with a `matched` flag for routes in the new feed.
    """
    warehouse = seeded_warehouse(spark, data_dir, *BRONZE_DATA_TABLES)
    runner.run(warehouse, Landing.from_tables(spark, data_dir))
    route_matches = (
        warehouse.table("silver.route_xref")
        .groupBy(col("delay_route").alias("route"))
        .agg(bool_or("matched").alias("matched"))
    )
    return warehouse.table("gold.avg_delay_by_route").join(route_matches, "route")


def load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog entries that a run over all years would load.

    `plan_pos` orders the entries: the first ZIP in the schedule listing, then the last listed log
    for each year. Unlisted years are skipped, but a missing archive is an error.
    """
    return catalog.build_load_plan(
        Landing.from_tables(spark, data_dir).resources(), ALL_YEARS
    )


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest of files to load, with a SHA-256 for each.

    Returns one row per file of a planned resource, read back from the stored JSON. Feed files also
    list their archive members. A planned resource with no landed files is an error.
    """
    warehouse = Warehouse.in_scratch(spark)
    landing = Landing.from_tables(spark, data_dir)
    runner.run(warehouse, landing, stage="ingest", years=ALL_YEARS)
    return read_manifest(warehouse)


def bronze_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically load the landed schedule into four bronze tables of raw strings.

    Returns the `table_name` and `cells` of every stored row. Fields map to columns by position, and
    unquoted empty fields become null. One malformed file rejects the whole archive.
    """
    warehouse = empty_warehouse(spark)
    warehouse.publish(bronze.feed_group(Landing.from_tables(spark, data_dir).archive()))
    bronze_dfs = (
        warehouse.table(f"bronze.{table}").select(
            lit(table).alias("table_name"), array(*columns).alias("cells")
        )
        for table, columns in FEED_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, bronze_dfs)


def bronze_delay_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV and XLSX delay logs for all years into one bronze table of raw strings.

    Files are resolved through the manifest, and their varying headers are mapped to ten columns.
    All rows are kept, including blanks and duplicates, with their resource's year, name and date.
    """
    warehouse = empty_warehouse(spark)
    landing = Landing.from_tables(spark, data_dir)
    write_manifest(warehouse, landing.logs(ALL_YEARS))
    (logs,) = listed_files(warehouse, landing, catalog.DELAY)
    warehouse.publish(bronze.delay_changes(logs))
    return warehouse.table("bronze.delay").select(*DELAY_COLUMNS, *DELAY_LINEAGE)


def delay_year_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the planned year partitions of a populated delay table with their latest logs.

    The year comes from the resource, not the record dates. A header-only log empties its partition,
    and unplanned years are left unchanged. Returns the full table after the reload.
    """
    warehouse = seeded_warehouse(spark, data_dir, "delay")
    logs = Landing.from_tables(spark, data_dir).logs(ALL_YEARS)
    warehouse.publish(bronze.delay_changes(logs.require_files()))
    return warehouse.table("bronze.delay").select(*DELAY_COLUMNS, *DELAY_LINEAGE)


def concurrent_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the historical delay years, the rolling year and the feed with three concurrent writers.

    No writer waits for another to finish, and no commit is lost. Returns one row per feed table and
    per planned or stored year, with row counts before and after and the final character count.
    """
    warehouse = seeded_warehouse(spark, data_dir, *BRONZE_DATA_TABLES)
    archive, logs = Landing.from_tables(spark, data_dir).planned(ALL_YEARS)
    before_df = backfill.bronze_volumes(warehouse).drop("chars")
    historical_logs = logs.only_years(ALL_YEARS[:-1])
    rolling_logs = logs.only_years(ALL_YEARS[-1:])
    backfill.reload_concurrently(warehouse, archive, historical_logs, rolling_logs)
    after_df = backfill.bronze_volumes(warehouse)
    join_keys = ["table_name", "scope"]
    return (
        before_df.toDF(*join_keys, "rows_before")
        .join(
            logs.resource_table()
            .selectExpr("'delay'", "string(year)")
            .toDF(*join_keys),
            join_keys,
            "full",
        )
        .join(after_df.toDF(*join_keys, "rows_after", "chars_after"), join_keys, "left")
        .fillna(0)
    )


def delay_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delay star schema, reload the delay years, then refresh it with stable surrogate keys.

    Returns one row per member of the `route`, `location` and `cause` dimensions, with its key and fact
    count before and after. New members have a null `key_before`; members with no facts are retained.
    """
    warehouse = seeded_warehouse(spark, data_dir, "delay")
    join_keys = ["dimension", "member"]
    delay_mart.refresh(warehouse)
    before_df = delay_mart.member_totals(warehouse).alias("before")
    logs = Landing.from_tables(spark, data_dir).logs(ALL_YEARS)
    warehouse.publish(bronze.delay_changes(logs.require_files()))
    delay_mart.refresh(warehouse)
    after_df = delay_mart.member_totals(warehouse).alias("after")
    return after_df.join(before_df, join_keys, "left").selectExpr(
        *join_keys,
        "before.key AS key_before",
        "after.key AS key_after",
        "ifnull(before.facts, 0) AS facts_before",
        "after.facts AS facts_after",
        "after.minutes AS minutes_after",
    )


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the active sheet of every landed workbook.

    Returns one row of `cells` per file and `row_no`, including header and blank rows. Dates and
    times are formatted as they are for the delay loader, which helps debug unexpected load results.
    """
    logs = Landing.from_tables(spark, data_dir).all_logs()
    xlsx_files = Delivery(
        [resource for resource in logs.resources if resource.format == "XLSX"],
        logs.landed,
    ).files
    sheet_rows = workbooks.rows(workbooks.blocks(xlsx_files.select("path", "content")))
    return sheet_rows.select("path", "row_no", "cells")


def resources_to_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the ingestion log to determine which planned resources need reloading.

    A resource's `action` is `load` if any file's checksum or modification date differs from its
    latest logged load, `missing` if it has no files, and otherwise `skip`.
    """
    archive, logs = Landing.from_tables(spark, data_dir).planned(ALL_YEARS)
    files = logs.files.unionByName(archive.files.drop("file_name"))
    file_changes = incremental.detect_file_changes(
        files, read_table(spark, data_dir, "ingestion_log")
    )
    planned_resources = archive.resource_table().union(logs.resource_table())
    return incremental.resource_actions(planned_resources, file_changes)


def incremental_delay_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the delay years that changed, and record the results in the ingestion log.

    Returns one row per planned or stored year with its `status` (`loaded`, `skipped` or `kept`),
    row counts before and after, and the number of ingestion log entries added.
    """
    warehouse = seeded_warehouse(spark, data_dir, "delay", "ingestion_log")
    logs = Landing.from_tables(spark, data_dir).logs(ALL_YEARS)
    return incremental.load_changed_years(warehouse, logs)


def stops_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stops from a new feed version, soft-deleting those it no longer lists.

    Returns one row per stop id in either version, marked `inserted`, `updated`, `unchanged` or
    `retired`. Renamed stops include their `previous_name`, which older delay records still use.
    """
    warehouse = empty_warehouse(spark)
    stop_register.init_register(warehouse, read_table(spark, data_dir, "raw_stops"))
    incoming_feed = read_feed(Landing.from_tables(spark, data_dir).archive(), ["stops"])
    stop_register.merge_edition(warehouse, incoming_feed["stops"])
    return warehouse.table(stop_register.REGISTER).drop("former_names")


def silver_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the routes with trimmed names and a numeric type.

    No rows are dropped. The short name is the join key to the delay logs, so its leading zeros are
    preserved. A non-integer type fails the build.
    """
    return _publish_and_read(
        spark, "silver.routes", _read_as_silver(spark, data_dir, "routes")
    )


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trips with a numeric direction.

    No rows are dropped and ids are unchanged. An empty direction becomes null; any other
    non-integer value fails the build.
    """
    return _publish_and_read(
        spark, "silver.trips", _read_as_silver(spark, data_dir, "trips")
    )


def silver_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stop times with a numeric stop sequence.

    No rows are dropped. A non-integer sequence fails the build. Arrival and departure times are
    kept only in bronze and are not validated.
    """
    return _publish_and_read(
        spark, "silver.stop_times", _read_as_silver(spark, data_dir, "stop_times")
    )


def silver_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the delay records with typed dates and integers, and extracted route numbers.

    No rows are dropped. Free text is trimmed, and empty strings become null. An unparseable date
    or integer fails the build.
    """
    return _publish_and_read(
        spark, "silver.delay", _read_as_silver(spark, data_dir, "delay")
    )


def silver_route_xref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cross-reference from delay log route numbers to routes with that short name.

    Numbers are compared as strings, with one output row per matching route row. Numbers missing
    from the schedule are kept with `matched` set to false, so that gaps are visible.
    """
    xref_df = silver.route_xref(
        _read_as_silver(spark, data_dir, "delay"),
        _read_as_silver(spark, data_dir, "routes"),
    )
    return _publish_and_read(spark, "silver.route_xref", xref_df)


def avg_stops_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the average number of distinct stops per route.

    Returns one row, where `routes_counted` is the number of known routes with stop times. Duplicate
    rows don't affect the result, and the mean is exact to two decimal places.
    """
    feed_dfs = (
        _read_as_silver(spark, data_dir, table)
        for table in ("routes", "trips", "stop_times")
    )
    return _publish_and_read(
        spark, "gold.avg_stops_per_route", gold.avg_stops_per_route(*feed_dfs)
    )


def route_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the number of trips in the feed for each route.

    Returns one row per route id and names, for routes with trips. Rows are not deduplicated, so
    duplicates inflate the count; `trip_count_inflation` shows by how much.
    """
    return _publish_and_read(
        spark, "gold.route_trip_counts", _trip_counts(spark, data_dir)
    )


def avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the overall average delay in minutes.

    Returns one row covering all non-null delays, including zeros, negatives and duplicates. It is
    published atomically with the per-route means, so the two tables stay consistent.
    """
    return _warehouse_with_mean_delays(spark, data_dir).table("gold.avg_delay")


def avg_delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the average delay per route number, including routes missing from the schedule.

    Uses the same records as `avg_delay`, limited to routes that start with a number. Means are
    exact to two decimal places.
    """
    return _warehouse_with_mean_delays(spark, data_dir).table("gold.avg_delay_by_route")


def top_routes_by_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten routes by trip count.

    Counts match `route_trip_counts`. Ties are broken by id and names, so each `rank` is unique and
    the result is deterministic.
    """
    return reports.most_scheduled_routes(_trip_counts(spark, data_dir))


def least_reliable_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten route numbers with the highest average delay.

    A route needs at least 100 records to be ranked, so a few outliers can't put it on top. Ties in
    the rounded mean are broken by route number.
    """
    return reports.least_reliable_routes(
        gold.avg_delay_by_route(_read_as_silver(spark, data_dir, "delay"))
    )


def _read_as_silver(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return _SILVER_TRANSFORMS[table](read_table(spark, data_dir, f"raw_{table}"))


def _trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    routes = _read_as_silver(spark, data_dir, "routes")
    trips = _read_as_silver(spark, data_dir, "trips")
    return gold.route_trip_counts(routes, trips)


def _publish_and_read(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    warehouse = empty_warehouse(spark)
    warehouse.publish([TableChange(table, rows)])
    return warehouse.table(table)


def _warehouse_with_mean_delays(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = empty_warehouse(spark)
    warehouse.publish(gold.delay_splits(_read_as_silver(spark, data_dir, "delay")))
    return warehouse
