"""Gold stage: build the published aggregates from silver tables.

Gold tables are stored unsorted. Ranking reports sort them at read time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, grouping, when

from transitlake.functions.numeric import exact_mean
from transitlake.operators.fields import distinct_not_null
from transitlake.operators.joins import join_smaller, known_to
from transitlake.storage.warehouse import (
    TableChange,
    MultiTableChange,
    Warehouse,
    WrittenChange,
)


def route_calls(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return `route_id` and `stop_id` for each stop time, once per route that lists its trip.

    Trips are deduplicated first to avoid join fan-out on stop times, by far the largest table.
    Callers filter out unknown routes after aggregating, when the route key is no longer skewed.
    """
    route_trips = distinct_not_null(trips, "route_id", "trip_id")
    return join_smaller(stop_times, route_trips, "trip_id").select(
        "route_id", "stop_id"
    )


def avg_stops_per_route(
    routes: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return one row with the mean distinct stop count across routes that have stop times."""
    stop_counts = (
        route_calls(trips, stop_times)
        .groupBy("route_id")
        .agg(count_distinct("stop_id").alias("stops"))
        .transform(known_to, routes, "route_id")
    )
    return stop_counts.agg(
        exact_mean("stops").alias("avg_stops_per_route"),
        count("*").alias("routes_counted"),
    )


def route_trip_counts(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Count the rows of the routes-to-trips join, grouped by route id and names.

    Both sides are pre-aggregated and the counts multiplied, so routes with many trips cause no skew.
    """
    group_cols = ["route_id", "route_short_name", "route_long_name"]
    route_counts = routes.groupBy(*group_cols).agg(count("*").alias("route_rows"))
    trip_counts = trips.groupBy("route_id").agg(count("*").alias("trip_rows"))
    pair_count = col("route_rows") * col("trip_rows")
    return route_counts.join(trip_counts, "route_id").select(
        *group_cols, pair_count.alias("trip_count")
    )


def delay_measures() -> list[Column]:
    """Return the mean and count of non-null `min_delay` values, including zeros and negatives."""
    return [
        exact_mean("min_delay").alias("avg_delay_minutes"),
        count("min_delay").alias("delay_records"),
    ]


def avg_delay_by_route(delays: DataFrame) -> DataFrame:
    """Return the mean delay per route number, ignoring records with a null route or delay."""
    valid_delays = delays.filter(
        col("min_delay").isNotNull() & col("route").isNotNull()
    )
    return valid_delays.groupBy("route").agg(*delay_measures())


def delay_splits(delays: DataFrame) -> list[MultiTableChange]:
    """Compute overall and per-route mean delays in one scan and rollup, so they stay consistent.

    The overall mean includes records without a route, and is null for empty input.
    """
    # A rollup of empty input has no grand total. A null row forces one without affecting the measures.
    null_row = delays.sparkSession.sql("SELECT NULL, NULL")
    rollup_df = (
        delays.select("route", "min_delay")
        .union(null_row)
        .rollup("route")
        .agg(*delay_measures(), (grouping("route") == 1).alias("is_total"))
        .filter("is_total OR route IS NOT NULL AND delay_records > 0")
    )
    overall_table = "gold.avg_delay"
    by_route_table = "gold.avg_delay_by_route"
    measures = ["avg_delay_minutes", "delay_records"]
    target_table = when(col("is_total"), overall_table).otherwise(by_route_table)
    return [
        MultiTableChange(
            rollup_df,
            target_table,
            {overall_table: measures, by_route_table: ["route", *measures]},
        )
    ]


def build(warehouse: Warehouse) -> dict[str, WrittenChange]:
    """Rebuild all four gold tables, with one change group per metric."""
    routes, trips, stop_times, delays = warehouse.tables(
        "silver.routes", "silver.trips", "silver.stop_times", "silver.delay"
    )
    return warehouse.publish(
        [
            TableChange(
                "gold.avg_stops_per_route",
                avg_stops_per_route(routes, trips, stop_times),
            )
        ],
        [TableChange("gold.route_trip_counts", route_trip_counts(routes, trips))],
        delay_splits(delays),
    )
