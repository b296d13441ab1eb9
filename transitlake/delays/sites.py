"""Compare delays with the schedule by location. See `locations` for the definition of a site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, expr, lit, struct

from transitlake.delays.against_schedule import build_route_lookup
from transitlake.delays.locations import stop_sites, with_site
from transitlake.delays.places import resolve_spellings, stop_places
from transitlake.delays.records import delay_records
from transitlake.functions.numeric import sum_or_zero
from transitlake.functions.parsing import read_int
from transitlake.functions.text import trimmed
from transitlake.operators.joins import look_up, tiled_join
from transitlake.operators.sequences import with_running_totals
from transitlake.schedule.routes import served_stops
from transitlake.schedule.timetable import trip_visits
from transitlake.storage.scratch import materialize


def delay_rates(
    raw_delay: DataFrame, raw_stops: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Compute the delay count, total minutes and delays per 100 visits for each place with stops.

    Locations are resolved by the `places` module. A visit is a distinct (trip, stop) pair.
    """
    stops = stop_places(raw_stops)
    minutes_by_location = raw_delay.groupBy(trimmed("location").alias("location")).agg(
        F.sum(read_int("min_delay")).alias("minutes")
    )
    matched_locations = resolve_spellings(raw_delay, stops).filter(
        "stop_id IS NOT NULL"
    )
    visit_counts = trip_visits(stop_times).groupBy("stop_id").count()
    return (
        stops.select("own_id", "stop_id", "place")
        .distinct()
        .transform(look_up, visit_counts.toDF("own_id", "visits"), "own_id", "left")
        .unionByName(
            matched_locations.join(minutes_by_location, "location"),
            allowMissingColumns=True,
        )
        .groupBy("stop_id", col("place").alias("stop_name"))
        .agg(
            sum_or_zero("visits").alias("visits"),
            sum_or_zero("records").alias("delay_records"),
            sum_or_zero("minutes").alias("total_minutes"),
        )
        .withColumn(
            "records_per_100_visits", expr("try_divide(100 * delay_records, visits)")
        )
    )


def infer_unmatched_routes(
    raw_delay: DataFrame,
    raw_routes: DataFrame,
    raw_trips: DataFrame,
    raw_stops: DataFrame,
    stop_times: DataFrame,
    min_sites: int = 3,
) -> DataFrame:
    """Infer the most likely route for each logged `route` number missing from the schedule.

    The best match serves the most stop `sites` where the number's delays were logged, and must
    serve more than half of them and at least `min_sites`. Ties are broken by fewest total sites,
    then lowest route ID. Numbers with no match, such as retired routes, get nulls.
    """
    stops = materialize(stop_sites(raw_stops).select("stop_id", "site").distinct())
    known_sites = stops.selectExpr("site", "true AS has_stops").distinct()
    unmatched = materialize(
        delay_records(raw_delay, "route", optional=["location"])
        .groupBy("route", "location")
        .count()
        .transform(look_up, build_route_lookup(raw_routes), "route", "left_anti")
        .transform(with_site, "location")
        .groupBy("route", "site")
        .agg(F.sum("count").alias("records"))
        .transform(look_up, known_sites, "site", "left")
    )
    served_sites = materialize(
        served_stops(raw_routes, raw_trips, stop_times)
        .join(stops, "stop_id")
        .select("route_id", "site")
        .distinct()
    )
    delay_sites = unmatched.filter("has_stops").select("route", "site")
    best_matches = (
        _find_overlapping_routes(delay_sites, served_sites, min_sites)
        .groupBy("route")
        .agg(
            F.min(struct(-col("shared"), "route_sites", "route_id", "shared")).alias(
                "best"
            )
        )
        .selectExpr(
            "route", "best.route_id AS gtfs_route_id", "best.shared AS shared_sites"
        )
    )
    route_totals = unmatched.groupBy("route").agg(
        F.sum("records").alias("records"), count("has_stops").alias("sites")
    )
    return route_totals.join(best_matches, "route", "left")


def _find_overlapping_routes(
    delay_sites: DataFrame, served_sites: DataFrame, min_sites: int
) -> DataFrame:
    """Return (`route`, `route_id`) pairs with enough `shared` sites, along with `route_sites`.

    Uses prefix filtering: a route that serves k of a number's n sites must serve one of the
    n - k + 1 least served. Only those generate candidates, so interchanges, which would pair every
    number with every route, are only checked during verification. There are no false negatives.
    """
    routes_per_site = served_sites.groupBy("site").agg(count("*").alias("routes"))
    sites_per_route = served_sites.groupBy("route_id").agg(
        count("*").alias("route_sites")
    )
    site_frequencies = materialize(
        look_up(delay_sites, routes_per_site, "site", "left").withColumn("one", lit(1))
    )
    prefix_sites = (
        with_running_totals(
            site_frequencies, "route", [asc_nulls_first("routes"), "site"], "one"
        )
        .withColumn("needed", expr(f"greatest(in_all div 2 + 1, {min_sites})"))
        .filter("position <= in_all - needed + 1")
        .select("route", "site", "needed")
    )
    candidates = materialize(
        tiled_join(prefix_sites, served_sites, ["site"])
        .select("route", "route_id", "needed")
        .distinct()
        .transform(look_up, sites_per_route, "route_id")
        .filter("route_sites >= needed")
    )
    return (
        tiled_join(candidates, delay_sites, ["route"])
        .join(served_sites, ["route_id", "site"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .filter("shared >= needed")
    )
