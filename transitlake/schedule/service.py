"""Scheduled service metrics: totals, headways, peak vehicles and layovers.

Large event sets are pre-aggregated per second before sorting by time. This bounds a window
partition to one row for each of the 360,000 possible feed times, regardless of key skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from transitlake.functions.numeric import sum_or_zero
from transitlake.functions.parsing import HOUR, read_int
from transitlake.operators.fields import filter_not_null, distinct_not_null
from transitlake.operators.joins import join_smaller, look_up
from transitlake.operators.skew import split_hot_keys
from transitlake.schedule.timetable import stop_time_fields, trip_spans


def service_summary(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Aggregate trips, first and last times, vehicle hours and distance per route and service."""
    route_trips = distinct_not_null(trips, "route_id", "service_id", "trip_id")
    return (
        look_up(route_trips, trip_spans(stop_times, "km"), "trip_id")
        .groupBy("route_id", "service_id")
        .agg(
            count("*").alias("trips"),
            F.min("start_s").alias("first_start_s"),
            F.max("end_s").alias("last_end_s"),
            (F.sum(col("end_s") - col("start_s")) / HOUR).alias("service_hours"),
            F.sum("km").alias("service_km"),
        )
    )


def headways(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute the gaps between departures per route, service, direction and stop.

    `expected_wait_s` is the mean wait of a rider arriving at a random time; long gaps dominate it.
    """
    route_key = ["route_id", "service_id", "direction_id"]
    group_key = [*route_key, "stop_id"]
    parsed_trips = trips.withColumn("direction_id", read_int("direction_id"))
    route_trips = distinct_not_null(parsed_trips, *route_key, "trip_id")

    def get_departures(calls: DataFrame) -> DataFrame:
        timed_calls = stop_time_fields(calls, "trip_id", "stop_id", "departure_s")
        return join_smaller(timed_calls, route_trips, "trip_id")

    non_hot, hot = split_hot_keys(stop_times, "stop_id")
    departures = get_departures(non_hot).withColumn("count", lit(1))
    if hot is not None:
        per_second = (
            get_departures(hot).distinct().groupBy(*group_key, "departure_s").count()
        )
        departures = departures.unionByName(per_second, allowMissingColumns=True)

    window = Window.partitionBy(*group_key).orderBy("departure_s", "trip_id")
    lag_columns = {
        "gap": col("departure_s") - lag("departure_s").over(window),
        "previous_trip": lag("trip_id").over(window),
    }
    gap = col("gap")
    same_second_gap = when(col("count") > 1, 0)
    return (
        departures.withColumns(lag_columns)
        .filter("(gap = 0 AND trip_id = previous_trip) IS NOT TRUE")
        .groupBy(*group_key)
        .agg(
            F.sum("count").alias("departures"),
            F.min(least(gap, same_second_gap)).alias("min_gap_s"),
            F.max(greatest(gap, same_second_gap)).alias("max_gap_s"),
            try_divide(sum_or_zero(gap), F.sum("count") - 1).alias("mean_gap_s"),
            try_divide(F.sum(gap.cast("long") * gap), 2 * F.sum(gap)).alias(
                "expected_wait_s"
            ),
        )
        .filter("departures >= 2")
    )


def peak_trips(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Find the peak number of concurrent trips and when it first occurs, per service and route.

    A null `route_id` marks the network-wide rollup, where a trip on several routes counts once.
    """
    group_key = ["service_id", "route_id"]
    route_trips = filter_not_null(trips, *group_key, "trip_id").select(
        *group_key, "trip_id"
    )
    rollup_route_id = explode(array("route_id", lit(None)))
    trips_with_rollup = route_trips.withColumn("route_id", rollup_route_id).distinct()
    deltas = expr("stack(2, start_s, 1, end_s, -1) AS (second, step)")
    concurrent_trips = F.sum("step").over(
        Window.partitionBy(*group_key).orderBy("second")
    )
    return (
        look_up(trips_with_rollup, trip_spans(stop_times), "trip_id")
        .select(*group_key, deltas)
        .groupBy(*group_key, "second")
        .agg(F.sum("step").alias("step"))
        .withColumn("under_way", concurrent_trips)
        .groupBy(*group_key)
        .agg(
            F.max("under_way").alias("peak_trips"),
            max_by("second", struct("under_way", -col("second"))).alias("peak_at_s"),
        )
    )


def layovers(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute layovers between the consecutive trips of each block; negative values are overlaps.

    Trips are ordered by start time, then end time. Among trips starting in the same second, only
    the first follows an earlier start. Each of the others overlaps its predecessor, and the
    largest such overlap is determined by the second-latest end time.
    """
    block_key = ["service_id", "block_id"]
    block_trips = distinct_not_null(trips, *block_key, "trip_id")
    has_successor = (col("end_s") < col("last_end_s")) | (col("count") > 1)
    starts = (
        look_up(block_trips, trip_spans(stop_times), "trip_id")
        .groupBy(*block_key, "start_s", "end_s")
        .count()
        .withColumn(
            "last_end_s", F.max("end_s").over(Window.partitionBy(*block_key, "start_s"))
        )
        .groupBy(*block_key, "start_s", "last_end_s")
        .agg(
            F.sum("count").alias("count"),
            F.max(when(has_successor, col("end_s"))).alias("second_last_end_s"),
        )
    )
    previous_end = lag("last_end_s").over(
        Window.partitionBy(*block_key).orderBy("start_s")
    )
    layover = col("layover")
    start = col("start_s")
    return (
        starts.withColumn("layover", start - previous_end)
        .groupBy(*block_key)
        .agg(
            F.sum("count").alias("trips"),
            F.min(least(layover, start - col("second_last_end_s"))).alias(
                "min_layover_s"
            ),
            F.sum(greatest(layover, lit(0))).alias("total_layover_s"),
            (count_if(layover < 0) + F.sum(col("count") - 1)).alias("overlap_count"),
        )
        .filter("trips >= 2")
    )
