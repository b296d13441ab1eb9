"""Parse stop times into ordered calls per trip. Shared by all other schedule analyses."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from transitlake.functions.numeric import floor_div
from transitlake.functions.parsing import read_decimal, read_feed_time, read_int
from transitlake.operators.fields import filter_not_null, read_fields
from transitlake.operators.sequences import with_lag_lead
from transitlake.operators.skew import split_hot_keys, repartition_by_row_count

# Regular weekly service ids and their days of week (Monday = 0). All others are special services.
WEEKDAY_SERVICE = "1"
SERVICE_DAYS = {WEEKDAY_SERVICE: (0, 1, 2, 3, 4), "2": (5,), "3": (6,)}

TIMES = ("arrival_s", "departure_s")

_READERS = {
    "stop_sequence": partial(read_int, "stop_sequence"),
    "arrival_s": partial(read_feed_time, "arrival_time"),
    "departure_s": partial(read_feed_time, "departure_time"),
    "km": partial(read_decimal, "shape_dist_traveled"),
}


def stop_time_fields(
    stop_times: DataFrame, *required: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Parse the given fields, dropping rows where a `required` field is missing or unparseable.

    The fields are `trip_id`, `stop_id`, `stop_sequence`, `arrival_s`, `departure_s` and `km`.
    """
    return read_fields(stop_times, _READERS, required, optional)


def trip_calls(stop_times: DataFrame, optional: Sequence[str] = ()) -> DataFrame:
    """Return stop times with a non-null `trip_id` and sort key (`stop_sequence`, `stop_id`)."""
    return stop_time_fields(
        stop_times, "trip_id", "stop_sequence", "stop_id", optional=optional
    )


def trip_visits(stop_times: DataFrame) -> DataFrame:
    """Return distinct (`trip_id`, `stop_id`) pairs, partitioned by trip except for hot keys."""
    row_count = stop_times.count()
    calls = filter_not_null(stop_times.select("trip_id", "stop_id"), "stop_id")
    non_hot, hot = split_hot_keys(calls, "trip_id")
    # Duplicates are rare, so map-side aggregation would fill memory and barely reduce the shuffle.
    visits = repartition_by_row_count(non_hot, row_count, "trip_id").distinct()
    if hot is None:
        return visits
    return visits.union(
        repartition_by_row_count(
            hot.select(*calls.columns), row_count, *calls.columns
        ).distinct()
    )


def trip_links(stop_times: DataFrame) -> DataFrame:
    """Return `trip_id`, `from_stop` and `to_stop` for consecutive stops, excluding self-loops."""
    calls = with_lag_lead(
        stop_times, "trip_id", trip_calls, ["stop_sequence", "stop_id"], "stop_id"
    )
    links = calls.selectExpr("trip_id", "before AS from_stop", "stop_id AS to_stop")
    return links.filter("from_stop <> to_stop")


def merged_calls(
    stop_times: DataFrame, aggregates: Sequence[Column], value_column: str
) -> DataFrame:
    """Aggregate to one row per trip and stop sequence, adding the `with_lag_lead` columns."""

    def parse_calls(rows: DataFrame) -> DataFrame:
        return stop_time_fields(
            rows, "trip_id", "stop_sequence", optional=["stop_id", *TIMES]
        )

    return with_lag_lead(
        stop_times, "trip_id", parse_calls, ["stop_sequence"], value_column, aggregates
    )


def trip_spans(stop_times: DataFrame, *max_fields: str) -> DataFrame:
    """Return the start, end and maxima of `max_fields` for each trip with a positive duration."""
    return (
        stop_time_fields(stop_times, "trip_id", optional=[*TIMES, *max_fields])
        .groupBy("trip_id")
        .agg(
            F.min("departure_s").alias("start_s"),
            F.max("arrival_s").alias("end_s"),
            *(F.max(field).alias(field) for field in max_fields),
        )
        .filter("end_s > start_s")
    )


def filled_times(stop_times: DataFrame) -> DataFrame:
    """Return each call's time in seconds, linearly interpolating nulls between timing points."""
    aggregates = [
        F.min("stop_id").alias("stop_id"),
        coalesce(F.min("departure_s"), F.min("arrival_s")).alias("known_s"),
    ]
    interpolated = col("before") + floor_div(
        expr("(after - before) * (position - before_at)"), expr("after_at - before_at")
    )
    return merged_calls(stop_times, aggregates, "known_s").select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        coalesce("known_s", interpolated.cast("int")).alias("time_s"),
        (col("known_s").isNull() & interpolated.isNotNull()).alias("filled"),
    )
