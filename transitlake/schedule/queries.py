"""Entry points for the schedule analyses. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from transitlake.schedule import (
    access,
    network,
    routes,
    service,
    speeds,
    stops,
    timetable,
)
from transitlake.sources.tables import read_table, read_tables


def timetable_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip's stop times in seconds, interpolating missing values.

    Feeds often omit times between timing points. These are linearly interpolated and flagged as
    `filled`; those before the first or after the last timing point stay null. Times can exceed 24h.
    """
    return timetable.filled_times(read_table(spark, data_dir, "raw_stop_times"))


def stops_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each route's stops, and those that no other route serves.

    One row per known route with any stop time. `stop_count` is what `avg_stops_per_route` averages,
    and `sole_stops` counts the stops that would lose all service without the route.
    """
    feed = read_tables(spark, data_dir, "raw_routes", "raw_trips", "raw_stop_times")
    return routes.stop_counts(*feed)


def approx_stops_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's distinct stop count with HyperLogLog sketches.

    Covers the same routes as `stops_per_route`. The standard error is 0.8%, and small counts are
    practically exact.
    """
    feed = read_tables(spark, data_dir, "raw_routes", "raw_trips", "raw_stop_times")
    return routes.estimated_stop_counts(*feed)


def route_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct stop patterns of each route.

    A pattern is a trip's ordered `stops`, so branches, short turns and the reverse direction each
    have their own. `pattern_rank` 1 is the pattern with the most trips.
    """
    return routes.patterns(*_read_trips_and_stop_times(spark, data_dir))


def route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping routes.

    One row per pair with `shared_links`, where a link is a directed edge between consecutive stops.
    `jaccard` is the Jaccard similarity of their link sets. A shared stop alone doesn't count.
    """
    return routes.overlaps(*_read_trips_and_stop_times(spark, data_dir))


def route_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each route's scheduled service by day type.

    One row per route and service, with its trip count, first start and last end in seconds, and
    service hours and kilometres. Only trips with a positive duration are included.
    """
    return service.service_summary(*_read_trips_and_stop_times(spark, data_dir))


def route_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headway statistics for each route at each stop.

    One row per route, service, direction and stop with two or more departures. Besides headways,
    it reports `expected_wait_s`, the mean wait of a rider who arrives at a random time.
    """
    return service.headways(*_read_trips_and_stop_times(spark, data_dir))


def peak_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lower bound on the fleet size that the schedule requires.

    Reports the peak number of concurrent trips and the second it is first reached. One row per
    service and route, plus a rollup row with a null route for each service.
    """
    return service.peak_trips(*_read_trips_and_stop_times(spark, data_dir))


def block_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the layover time between a vehicle's consecutive trips.

    One row per service and block of two or more trips. Short layovers propagate delays to the next
    trip, and a block with a nonzero `overlap_count` can't be operated by one vehicle.
    """
    return service.layovers(*_read_trips_and_stop_times(spark, data_dir))


def scheduled_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled running times and speeds between timing points.

    One row per ordered pair of consecutive timing points. An implausible speed indicates an
    incorrect time or coordinate.
    """
    return speeds.running_times(
        *read_tables(spark, data_dir, "raw_stops", "raw_stop_times")
    )


def route_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the wheelchair accessibility of each route.

    One row per route, with accessible trip and stop counts. `step_free_share` is the fraction of
    trip-stop pairs where both the vehicle and the stop (or its parent station) are accessible.
    """
    feed = read_tables(spark, data_dir, "raw_trips", "raw_stops", "raw_stop_times")
    return access.route_accessibility(*feed)


def stop_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stop's trip count, route count and busiest hour.

    One row per listed stop, counting distinct trips and routes across all services. Unserved
    stops have zero counts, which makes them easy to find.
    """
    return stops.activity(
        *read_tables(spark, data_dir, "raw_stops", "raw_stop_times", "raw_trips")
    )


def nearby_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stops within walking distance.

    One row per pair of distinct ids within a great-circle distance of 250 metres, smaller id
    first. Stops without valid coordinates are excluded.
    """
    return stops.nearby_pairs(read_table(spark, data_dir, "raw_stops"))


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure transfer wait times between routes at each stop.

    One row per stop and service. An arrival is `connected` if another route departs 2 to 30
    minutes later, and `mean_wait_s` is the mean wait over connected arrivals.
    """
    return stops.transfer_waits(*_read_trips_and_stop_times(spark, data_dir))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the stop network.

    One row per served stop, with its `component` (the minimum stop id in it) and the component's
    size. A small component often indicates a mistyped stop id.
    """
    return network.stop_components(read_table(spark, data_dir, "raw_stop_times"))


def fewest_rides_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of rides from the busiest stop to every other, ignoring times.

    Transfers are unlimited but only allowed within the same stop. `rides` is null for
    unreachable stops.
    """
    return network.fewest_rides(read_table(spark, data_dir, "raw_stop_times"))


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival at each stop, leaving the busiest stop at 8:00 on a weekday.

    One row per reachable stop, with `arrival_s` in seconds of the service day. Transfers are
    unlimited and instantaneous, but only allowed within the same stop.
    """
    return network.earliest_arrivals(*_read_trips_and_stop_times(spark, data_dir))


def stop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stops by their centrality in the scheduled network.

    `score` is the PageRank over all links between consecutive stops, accurate to 1%. Scores sum to
    1, and the highest identify the stops whose closure would have the widest impact.
    """
    return network.stop_page_rank(read_table(spark, data_dir, "raw_stop_times"))


def _read_trips_and_stop_times(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "raw_trips", "raw_stop_times")
