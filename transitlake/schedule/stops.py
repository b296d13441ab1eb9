"""Stop-level analyses: activity, nearby stops and transfer wait times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    asc_nulls_first,
    avg,
    bit_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lag,
    last,
    lit,
    struct,
    when,
)

from transitlake.functions.parsing import HOUR, read_decimal
from transitlake.functions.text import trimmed
from transitlake.operators.fields import distinct_not_null
from transitlake.operators.joins import join_smaller
from transitlake.operators.skew import split_hot_keys
from transitlake.operators.spatial import pairs_within
from transitlake.plans.gold import route_calls
from transitlake.schedule.timetable import TIMES, stop_time_fields

_TRANSFER_KEY = ("stop_id", "service_id")


def activity(stops: DataFrame, stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each stop's trip count, route count and busiest hour, including unserved stops."""
    calls = stop_time_fields(stop_times, "trip_id", "stop_id", optional=["departure_s"])
    # An hourly bitmask lets a single pass over the visits count distinct trips for all 24 hours.
    hour_bit = expr(f"shiftleft(1, int(departure_s div {HOUR} % 24))")
    trips_by_hour = array(*(expr(f"sum(getbit(hours, {hour}))") for hour in range(24)))
    max_trips = array_max("by_hour")
    busiest_hour = when(max_trips > 0, array_position("by_hour", max_trips) - 1).cast(
        "int"
    )
    trip_stats = (
        calls.groupBy("stop_id", "trip_id")
        .agg(bit_or(hour_bit).alias("hours"))
        .groupBy("stop_id")
        .agg(count("*").alias("trips"), trips_by_hour.alias("by_hour"))
        .select("stop_id", "trips", busiest_hour.alias("busiest_hour"))
    )
    route_counts = (
        route_calls(trips, stop_times)
        .groupBy("stop_id")
        .agg(count_distinct("route_id").alias("routes"))
    )
    return (
        stops.filter(col("stop_id").isNotNull())
        .groupBy("stop_id")
        .agg(F.min(trimmed("stop_name")).alias("stop_name"))
        .join(trip_stats, "stop_id", "left")
        .join(route_counts, "stop_id", "left")
        .fillna(0, ["trips", "routes"])
        .select("stop_id", "stop_name", "trips", "routes", "busiest_hour")
    )


def positions(stops: DataFrame) -> DataFrame:
    """Return the distinct `stop_id`, `lat` and `lon` of stops with valid coordinates."""
    coordinates = stops.select(
        "stop_id",
        read_decimal("stop_lat").alias("lat"),
        read_decimal("stop_lon").alias("lon"),
    )
    return coordinates.filter(
        "stop_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180"
    ).distinct()


def nearby_pairs(stops: DataFrame, radius_m: float = 250.0) -> DataFrame:
    """Find stop pairs within `radius_m`, using the nearest position if a stop has several."""
    return (
        pairs_within(positions(stops).withColumnRenamed("stop_id", "id"), radius_m)
        .groupBy(col("id_a").alias("stop_a"), col("id_b").alias("stop_b"))
        .agg(F.min("distance_m").alias("distance_m"))
    )


def transfer_waits(
    trips: DataFrame,
    stop_times: DataFrame,
    min_transfer_s: int = 120,
    max_wait_s: int = 1800,
) -> DataFrame:
    """Compute arrivals, connections to another route and their mean wait per stop and service.

    Instead of joining arrivals to departures, this scans each stop's events once in reverse time
    order, tracking the next departure and the first one after it on a different route.
    """
    route_trips = distinct_not_null(trips, "trip_id", "route_id", "service_id")

    def build_events(calls: DataFrame, *extra_columns: str) -> DataFrame:
        """Unpivot calls into arrivals and departures, offsetting arrivals by `min_transfer_s`."""
        stack_expr = (
            f"stack(2, arrival_s + {min_transfer_s}, trip_id, departure_s, NULL)"
        )
        return (
            stop_time_fields(
                calls, "trip_id", "stop_id", optional=[*TIMES, *extra_columns]
            )
            .transform(join_smaller, route_trips, "trip_id")
            .selectExpr(
                *_TRANSFER_KEY,
                "route_id",
                *extra_columns,
                f"{stack_expr} AS (second, arriving_trip)",
            )
            .filter("second IS NOT NULL")
        )

    non_hot, hot = split_hot_keys(stop_times, "stop_id")
    events = build_events(non_hot).withColumn("slice", lit(0))
    if hot is not None:
        events = events.unionByName(_salt_events(build_events(hot, "slices")))

    wait = col("connection_s") - col("second") + min_transfer_s
    connection_wait = when(wait <= max_wait_s, wait)
    return (
        _find_next_connections(events)
        .groupBy(*_TRANSFER_KEY)
        .agg(
            count("*").alias("arrivals"),
            count(connection_wait).alias("connected"),
            avg(connection_wait).alias("mean_wait_s"),
        )
    )


def _salt_events(events: DataFrame) -> DataFrame:
    """Hash a hot stop's arrivals into salt buckets and replicate its departures to every bucket.

    Two routes per second are enough to find a different route for any arrival, so each replica has
    at most two rows for each of the 360,000 possible feed times, regardless of the trip count.
    """
    salt_expr = "pmod(xxhash64(route_id, arriving_trip, second), slices)"
    arrivals = events.filter("arriving_trip IS NOT NULL").distinct()
    departures = (
        events.filter("arriving_trip IS NULL")
        .groupBy(*_TRANSFER_KEY, "slices", "second", "arriving_trip")
        .agg(
            array_distinct(array(F.min("route_id"), F.max("route_id"))).alias(
                "route_id"
            )
        )
        .withColumn("route_id", explode("route_id"))
        .withColumn("slice", expr("explode(sequence(0, slices - 1))"))
    )
    return (
        arrivals.withColumn("slice", expr(salt_expr))
        .unionByName(departures)
        .drop("slices")
    )


def _find_next_connections(events: DataFrame) -> DataFrame:
    """Return each distinct arrival with `connection_s`, the next departure on a different route."""
    reverse_window = Window.partitionBy(*_TRANSFER_KEY, "slice").orderBy(
        desc("second"), asc_nulls_first("arriving_trip"), "route_id"
    )
    preceding_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_next_departure_value(column: str, condition: str = "true") -> Column:
        value = expr(
            f"CASE WHEN arriving_trip IS NULL AND {condition} THEN {column} END"
        )
        return last(value, ignorenulls=True).over(preceding_window)

    event = struct("second", "arriving_trip", "route_id")
    window_columns = {
        "next_s": get_next_departure_value("second"),
        "next_route": get_next_departure_value("route_id"),
        "is_repeat": event.eqNullSafe(lag(event).over(reverse_window)),
    }
    return (
        events.withColumns(window_columns)
        .withColumn(
            "other_route_s",
            get_next_departure_value("next_s", "route_id <> next_route"),
        )
        .filter("arriving_trip IS NOT NULL AND NOT is_repeat")
        .withColumn(
            "connection_s", expr("if(route_id = next_route, other_route_s, next_s)")
        )
    )
