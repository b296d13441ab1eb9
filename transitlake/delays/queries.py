"""Delay analysis queries, each taking a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from transitlake.delays import (
    against_schedule,
    breakdowns,
    locations,
    places,
    recurrence,
    sites,
    sketches,
    trends,
)
from transitlake.plans.layers import empty_warehouse
from transitlake.sources.tables import read_table, read_tables


def delay_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean delay for each route.

    Returns one row per route number and calendar month with records. `change_on_year` is the
    year-over-year change, which removes seasonality; `trailing_mean` is a 12-month rolling mean.
    """
    return trends.monthly_trend(read_table(spark, data_dir, "raw_delay"))


def delay_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by every combination of year, weekday and hour.

    Rolled-up dimensions are set to -1. The weekday is derived from the date because the logged
    weekday is sometimes wrong.
    """
    return trends.aggregate_by_weekday_and_hour(
        read_table(spark, data_dir, "raw_delay")
    )


def abnormal_delay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with an anomalously high number of delays across the network.

    A day is flagged if its record count exceeds the mean of the previous 28 days by more than three
    standard deviations. `top_cause` is that day's most frequent cause.
    """
    return trends.detect_anomalous_days(read_table(spark, data_dir, "raw_delay"))


def delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's causes by total delay minutes.

    Returns one row per year and cause with its `rank`, `share` of the minutes and
    `cumulative_share`. Only positive delays count. A missing cause is reported as `unknown`.
    """
    return breakdowns.rank_causes(read_table(spark, data_dir, "raw_delay"))


def delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's top three locations by total delay minutes.

    Only positive delays count. Locations are normalized for case and spacing, but other spelling
    variants stay separate; `location_canonical_names` merges those.
    """
    return breakdowns.find_hotspots(read_table(spark, data_dir, "raw_delay"))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail percentiles of each route's delays.

    Percentiles are used because the mean is sensitive to outliers. `p50`, `p90` and `p99` are exact
    nearest-rank percentiles, so they are always observed values.
    """
    return breakdowns.route_percentiles(read_table(spark, data_dir, "raw_delay"))


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each route's delay records into disruption episodes.

    An episode continues while consecutive records are at most an hour apart, even across midnight.
    Returns one row per episode with its time range, record count, total minutes and vehicle count.
    """
    return recurrence.sessionize_delays(read_table(spark, data_dir, "raw_delay"))


def vehicle_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles with recurring incidents, which may indicate a poor repair.

    Returns one row per vehicle and cause with `repeats`, the number of events within a week of the
    previous one. Records with the same timestamp count as one event. Unknown vehicles are excluded.
    """
    return recurrence.find_repeat_incidents(read_table(spark, data_dir, "raw_delay"))


def delay_vs_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's delays with its number of scheduled trips.

    Frequent routes log more delays, so `records_per_100_trips` is the fairer metric. A number
    shared by several routes maps to the lowest route ID; an unmatched number gets nulls.
    """
    tables = read_tables(spark, data_dir, "raw_delay", "raw_routes", "raw_trips")
    return against_schedule.delays_per_trip(*tables)


def delay_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in progress on a route at the time of each delay.

    Returns one row per route number and logged timestamp. The weekly schedule is assumed to apply
    to every date, and a trip that runs past midnight counts on the next day.
    """
    tables = read_tables(
        spark, data_dir, "raw_delay", "raw_routes", "raw_trips", "raw_stop_times"
    )
    return against_schedule.trips_under_way(*tables)


def delay_location_stop_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match logged locations to stops by their word tokens.

    Word order, case, punctuation and stopwords such as 'at' or 'St' are ignored. Returns one row
    per spelling, with the number of matching `stops` and the lowest matching stop ID.
    """
    return locations.match_stops_by_words(
        *read_tables(spark, data_dir, "raw_delay", "raw_stops")
    )


def delay_location_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match locations with likely typos to stop names.

    Returns one row per location with no exact match but a stop name at edit distance 1 or 2,
    compared in lowercase. The search is exact: it always returns the nearest name.
    """
    return locations.fuzzy_match_stop_names(
        *read_tables(spark, data_dir, "raw_delay", "raw_stops")
    )


def location_canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a logged location to a canonical name.

    Returns one row per spelling with its `place`, the place's stop (if any) and the match method
    in `how`. Join the result to the delay records to count delays by place.
    """
    return places.canonical_places(
        *read_tables(spark, data_dir, "raw_delay", "raw_stops")
    )


def stop_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay rates to distinguish delay-prone intersections from high-traffic ones.

    Returns one row per place with stops, with its delay count per 100 scheduled visits. Misspelled
    and abbreviated locations are included, as in `location_canonical_names`.
    """
    tables = read_tables(spark, data_dir, "raw_delay", "raw_stops", "raw_stop_times")
    return sites.delay_rates(*tables)


def unmatched_route_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a scheduled route for each unmatched route number.

    A renumbered route keeps its path, so the candidate is the route that serves the most sites
    where the number's delays were logged. It is null if no route serves a majority of them.
    """
    gtfs_tables = ("raw_routes", "raw_trips", "raw_stops", "raw_stop_times")
    return sites.infer_unmatched_routes(
        *read_tables(spark, data_dir, "raw_delay", *gtfs_tables)
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each year's delays in a single pass.

    Returns one row per year plus an `all` row. Counts are exact, and each percentile is an observed
    delay with a rank error of at most 0.05% of the record count.
    """
    return sketches.approx_quantiles(read_table(spark, data_dir, "raw_delay"))


def approx_vehicles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct delayed vehicles, per year and cumulatively.

    One small sketch is stored per year, so reloading a year refreshes only that year's sketch. The
    standard error is 0.8%.
    """
    warehouse = empty_warehouse(spark)
    sketches.write_vehicle_sketches(warehouse, read_table(spark, data_dir, "raw_delay"))
    return sketches.estimate_vehicles_by_year(warehouse)


def frequent_delay_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations that appear in at least 1 in 500 records.

    Case and surrounding spaces are ignored. A sketch finds the candidates and a second pass counts
    them, so the counts are exact.
    """
    return sketches.frequent_locations(read_table(spark, data_dir, "raw_delay"))
