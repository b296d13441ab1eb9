"""The silver stage: cleaned, strictly typed tables, fully rebuilt from bronze.

Rows are never filtered or deduplicated. A value that can't be parsed as its column's type fails
the build instead of becoming null, and the previous table versions stay published.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from transitlake.functions.parsing import read_date, read_int, parse_strict
from transitlake.functions.text import route_number, trimmed
from transitlake.operators.fields import distinct_not_null
from transitlake.operators.joins import known_to
from transitlake.storage.warehouse import TableChange, Warehouse, WrittenChange


def routes(raw_routes: DataFrame) -> DataFrame:
    return raw_routes.select(
        "route_id",
        trimmed("route_short_name").alias("route_short_name"),
        trimmed("route_long_name").alias("route_long_name"),
        parse_strict(read_int, "route_type").alias("route_type"),
    )


def trips(raw_trips: DataFrame) -> DataFrame:
    """Parse trips. Direction is optional in GTFS, so empty becomes null; spaces alone fail."""
    direction = when(col("direction_id") != "", parse_strict(read_int, "direction_id"))
    return raw_trips.select(
        "route_id", "trip_id", "service_id", direction.alias("direction_id")
    )


def stop_times(raw_stop_times: DataFrame) -> DataFrame:
    """Parse stop times. Omit arrival and departure: they may exceed 24:00:00 and gold uses neither."""
    sequence = parse_strict(read_int, "stop_sequence")
    return raw_stop_times.select("trip_id", "stop_id", sequence.alias("stop_sequence"))


def delay(raw_delay: DataFrame, *lineage_columns: str) -> DataFrame:
    """Parse delay records. Extract the route number, as logs from 2025 also include the name."""
    return raw_delay.select(
        parse_strict(read_date, "report_date").alias("report_date"),
        route_number().alias("route"),
        "time",
        "day",
        trimmed("location").alias("location"),
        trimmed("incident").alias("incident"),
        parse_strict(read_int, "min_delay").alias("min_delay"),
        parse_strict(read_int, "min_gap").alias("min_gap"),
        trimmed("direction").alias("direction"),
        parse_strict(read_int, "vehicle").alias("vehicle"),
        col("_year").alias("year"),
        *lineage_columns,
    )


def route_xref(delays: DataFrame, schedule_routes: DataFrame) -> DataFrame:
    """Left join the distinct route numbers in the delay logs to GTFS routes on short name.

    Implemented as a union of matched and unmatched rows, because Spark can't split skewed
    partitions on the right side of a left join, and any number of routes may share a name.
    """
    delay_routes = distinct_not_null(
        delays.selectExpr("route AS delay_route"), "delay_route"
    )
    gtfs_routes = schedule_routes.select(
        col("route_short_name").alias("delay_route"),
        col("route_id").alias("gtfs_route_id"),
        col("route_long_name").alias("gtfs_route_name"),
    )
    unmatched = delay_routes.join(
        gtfs_routes.select("delay_route").distinct(), "delay_route", "anti"
    )
    return (
        known_to(gtfs_routes, delay_routes, "delay_route")
        .unionByName(unmatched, allowMissingColumns=True)
        .withColumn("matched", col("gtfs_route_id").isNotNull())
    )


def feed_changes(warehouse: Warehouse) -> list[TableChange]:
    """Return the three feed table changes as an atomic group, so readers never mix editions."""
    raw_routes, raw_trips, raw_stop_times = warehouse.tables(
        "bronze.routes", "bronze.trips", "bronze.stop_times"
    )
    return [
        TableChange("silver.routes", routes(raw_routes)),
        TableChange("silver.trips", trips(raw_trips)),
        TableChange("silver.stop_times", stop_times(raw_stop_times)),
    ]


def delay_group(warehouse: Warehouse) -> list[TableChange]:
    return [TableChange("silver.delay", delay(warehouse.table("bronze.delay")))]


def xref_changes(warehouse: Warehouse) -> list[TableChange]:
    xref = route_xref(*warehouse.tables("silver.delay", "silver.routes"))
    return [TableChange("silver.route_xref", xref)]


def build(warehouse: Warehouse) -> dict[str, WrittenChange]:
    """Rebuild all five tables. The route cross-reference is last, as it depends on the others."""
    published = warehouse.publish(feed_changes(warehouse), delay_group(warehouse))
    return published | warehouse.publish(xref_changes(warehouse))
