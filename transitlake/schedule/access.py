"""Wheelchair accessibility metrics for the schedule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, expr

from transitlake.functions.numeric import sum_where
from transitlake.functions.parsing import read_int
from transitlake.operators.fields import filter_not_null
from transitlake.operators.joins import look_up
from transitlake.schedule.timetable import trip_visits


def route_accessibility(
    trips: DataFrame, stops: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Count each route's total and accessible trips and stops, and compute its `step_free_share`.

    The share is the fraction of visits (distinct trip-stop pairs) where both are accessible.
    """
    route_trips = (
        filter_not_null(trips, "route_id", "trip_id")
        .groupBy("route_id", "trip_id")
        .agg(_aggregate_accessibility("wheelchair_accessible").alias("by_vehicle"))
    )
    step_free_visits = sum_where(col("at_stop"), "accessible_visits")
    # Hint a sort-merge join: visits are already partitioned by trip, and Spark might otherwise
    # broadcast either side based on its compressed size.
    stop_stats = (
        trip_visits(stop_times)
        .join(route_trips.hint("merge"), "trip_id")
        .groupBy("route_id", "stop_id")
        .agg(
            count("*").alias("visits"),
            count_if("by_vehicle").alias("accessible_visits"),
        )
        .transform(look_up, _stop_accessibility(stops), "stop_id", "left")
        .groupBy("route_id")
        .agg(
            count("*").alias("stops"),
            count_if("at_stop").alias("accessible_stops"),
            (step_free_visits / F.sum("visits")).alias("step_free_share"),
        )
    )
    trip_stats = route_trips.groupBy("route_id").agg(
        count("*").alias("trips"), count_if("by_vehicle").alias("accessible_trips")
    )
    return trip_stats.join(stop_stats, "route_id", "left").fillna(
        0, ["stops", "accessible_stops"]
    )


def _aggregate_accessibility(column: str) -> Column:
    """Aggregate GTFS accessibility codes: false if any is 2, else true if any is 1, else null."""
    return bool_and(expr("map(1, true, 2, false)")[read_int(column)])


def _stop_accessibility(stops: DataFrame) -> DataFrame:
    """Flag accessible stops in `at_stop`. Per GTFS, unset values inherit the parent station's."""
    stop_flags = (
        filter_not_null(stops, "stop_id")
        .groupBy("stop_id")
        .agg(
            _aggregate_accessibility("wheelchair_boarding").alias("own"),
            F.min("parent_station").alias("station"),
        )
    )
    stations = stop_flags.selectExpr("stop_id AS station", "own AS inherited")
    return look_up(stop_flags, stations, "station", "left").selectExpr(
        "stop_id", "coalesce(own, inherited) AS at_stop"
    )
