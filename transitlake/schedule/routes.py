"""Route-level analyses: stop counts, stop patterns and overlaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    sort_array,
    struct,
    when,
    xxhash64,
)

from transitlake.operators.fields import distinct_not_null
from transitlake.operators.joins import join_smaller, known_to, look_up, tiled_join
from transitlake.operators.sequences import with_lag_lead
from transitlake.plans.gold import route_calls
from transitlake.schedule.timetable import trip_calls, trip_links
from transitlake.storage.scratch import materialize

# 2^14 registers give a standard error of 0.8%; low-cardinality sketches are far smaller and exact.
_SKETCH_BITS = 14


def served_stops(
    routes: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return the distinct (`route_id`, `stop_id`) pairs of known routes, including null stops."""
    return known_to(route_calls(trips, stop_times).distinct(), routes, "route_id")


def stop_counts(
    routes: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Count each route's distinct stops, and those that no other route serves."""
    route_stops = materialize(served_stops(routes, trips, stop_times))
    exclusive_stops = (
        route_stops.filter(col("stop_id").isNotNull())
        .groupBy("stop_id")
        .agg(F.min("route_id").alias("route_id"), count("*").alias("routes"))
        .filter("routes = 1")
        .select("route_id", col("stop_id").alias("sole_stop_id"))
    )
    return (
        route_stops.unionByName(exclusive_stops, allowMissingColumns=True)
        .groupBy("route_id")
        .agg(
            count("stop_id").alias("stop_count"),
            count("sole_stop_id").alias("sole_stops"),
        )
    )


def estimated_stop_counts(
    routes: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Estimate distinct stops per route with HyperLogLog, shuffling only sketches to aggregate."""
    # Hash the ids first because the sketch ignores empty strings.
    stop_hash = when(col("stop_id").isNotNull(), xxhash64("stop_id"))
    estimate = hll_sketch_estimate(hll_sketch_agg(stop_hash, _SKETCH_BITS))
    by_route = route_calls(trips, stop_times).groupBy("route_id")
    return known_to(by_route.agg(estimate.alias("approx_stops")), routes, "route_id")


def patterns(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Rank each route's distinct stop sequences by trip count, breaking ties by minimum trip id.

    Only a trip's distinct calls are collected, so no intermediate array is larger than the
    `stops` array in the output.
    """
    sorted_calls = sort_array(collect_set(struct("stop_sequence", "stop_id")))
    stops = (
        trip_calls(stop_times)
        .groupBy("trip_id")
        .agg(sorted_calls["stop_id"].alias("stops"))
    )

    def count_pattern_trips(route_trips: DataFrame) -> DataFrame:
        return (
            look_up(
                distinct_not_null(route_trips, "route_id", "trip_id"), stops, "trip_id"
            )
            .groupBy("route_id", "stops")
            .agg(count("*").alias("trips"), F.min("trip_id").alias("first_trip"))
        )

    ranked = with_lag_lead(
        trips, "route_id", count_pattern_trips, [desc("trips"), "first_trip"], "trips"
    )
    rank = col("position").cast("int")
    return ranked.select("route_id", rank.alias("pattern_rank"), "stops", "trips")


def overlaps(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return route pairs with their count of shared directed links and their Jaccard similarity.

    The join key is the link rather than the stop, so a hub served by most routes causes no fan-out.
    Every joined row is a link counted in the result; a tiled join handles hot links.
    """
    link_key = ["from_stop", "to_stop"]
    route_trips = distinct_not_null(trips, "route_id", "trip_id")
    # Links are already partitioned by trip, so broadcasting all trips to every task gains nothing.
    route_links = join_smaller(
        trip_links(stop_times), route_trips.hint("merge"), "trip_id"
    )
    links = materialize(route_links.select("route_id", *link_key).distinct())
    link_counts = links.groupBy("route_id").count()
    route_pairs = (
        tiled_join(
            links.toDF("route_a", *link_key), links.toDF("route_b", *link_key), link_key
        )
        .filter("route_a < route_b")
        .groupBy("route_a", "route_b")
        .agg(count("*").alias("shared_links"))
        .transform(look_up, link_counts.toDF("route_a", "links_a"), "route_a")
        .transform(look_up, link_counts.toDF("route_b", "links_b"), "route_b")
    )
    jaccard = expr("shared_links / (links_a + links_b - shared_links)")
    return route_pairs.select(
        "route_a", "route_b", "shared_links", jaccard.alias("jaccard")
    )
