"""Compare delay records with the schedule, matching on route number."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    try_divide,
)

from transitlake.delays.records import delay_records
from transitlake.functions.parsing import DAY, HOUR, WEEK
from transitlake.functions.text import trimmed
from transitlake.operators.fields import distinct_not_null
from transitlake.operators.joins import look_up
from transitlake.plans.gold import delay_measures
from transitlake.schedule.timetable import SERVICE_DAYS, trip_spans

# 1 January 1970 was a Thursday, three days into a week that starts on Monday.
_EPOCH_WEEK_OFFSET_S = 3 * DAY


def _numbered_routes(raw_routes: DataFrame) -> DataFrame:
    routes_df = raw_routes.withColumn("route", trimmed("route_short_name"))
    return distinct_not_null(routes_df, "route", "route_id")


def build_route_lookup(raw_routes: DataFrame) -> DataFrame:
    """Map each `route` number to its minimum `gtfs_route_id` so joins don't duplicate delays."""
    by_route = _numbered_routes(raw_routes).groupBy("route")
    return by_route.agg(F.min("route_id").alias("gtfs_route_id"))


def delays_per_trip(
    raw_delay: DataFrame, raw_routes: DataFrame, raw_trips: DataFrame
) -> DataFrame:
    """Return the delay count, mean delay and delays per 100 scheduled trips by route number."""
    trip_counts_df = raw_trips.groupBy(col("route_id").alias("gtfs_route_id")).count()
    route_trips_df = look_up(
        build_route_lookup(raw_routes), trip_counts_df, "gtfs_route_id", "left"
    ).select("route", "gtfs_route_id", coalesce("count", lit(0)).alias("trip_count"))
    rate = try_divide(100 * col("delay_records"), "trip_count")
    return (
        delay_records(raw_delay, "route", "min_delay")
        .groupBy("route")
        .agg(*delay_measures())
        .join(route_trips_df, "route", "left")
        .select(
            "route", "gtfs_route_id", "delay_records", "avg_delay_minutes", "trip_count"
        )
        .withColumn("records_per_100_trips", rate)
    )


def trips_under_way(
    raw_delay: DataFrame,
    raw_routes: DataFrame,
    raw_trips: DataFrame,
    raw_stop_times: DataFrame,
) -> DataFrame:
    """Count the active scheduled trips for each route number and delay timestamp (`moment`).

    Instead of joining delays to trips, both are mapped to seconds of the week. A running sum of
    trip starts and ends within each hourly bucket gives the count at each delay timestamp.
    """
    second_of_week = pmod(col("moment_s") + _EPOCH_WEEK_OFFSET_S, lit(WEEK))
    delays_df = delay_records(raw_delay, "route", "moment_s").withColumn(
        "second", second_of_week
    )
    deltas_df = _hourly_run_deltas(_weekly_runs(raw_routes, raw_trips, raw_stop_times))
    # The range frame includes all rows in the same second: starts are inclusive, ends exclusive.
    hour_window = Window.partitionBy("route", floor(col("second") / HOUR)).orderBy(
        "second"
    )
    return (
        delays_df.unionByName(deltas_df, allowMissingColumns=True)
        .groupBy("route", "second", "moment_s")
        .agg(count("*").alias("records"), F.sum("step").alias("step"))
        .withColumn(
            "trips_under_way", coalesce(F.sum("step").over(hour_window), lit(0))
        )
        .filter(col("moment_s").isNotNull())
        .withColumn("moment", timestamp_seconds("moment_s"))
        .select("route", "moment", "records", "trips_under_way")
    )


def _weekly_runs(
    raw_routes: DataFrame, raw_trips: DataFrame, raw_stop_times: DataFrame
) -> DataFrame:
    """Expand trips into one week of runs, with `start_s` and `end_s` relative to Monday 00:00.

    A run that overlaps the same trip's next run is truncated at that start to avoid double counting.
    """
    service_day_masks = create_map(
        *(
            lit(item)
            for service_id, days in SERVICE_DAYS.items()
            for item in (service_id, sum(1 << day for day in days))
        )
    )
    trips_df = (
        raw_trips.filter(col("service_id").isin(list(SERVICE_DAYS)))
        .join(_numbered_routes(raw_routes), "route_id")
        .groupBy("route", "trip_id")
        .agg(bit_or(service_day_masks[col("service_id")]).alias("days"))
    )
    days_to_next_run = coalesce(
        *(
            expr(f"if(getbit(days, (day + {n}) % 7) = 1, {n}, NULL)")
            for n in range(1, 8)
        )
    )
    day_offset_s = col("day") * DAY
    capped_end_s = least("end_s", col("start_s") + days_to_next_run * DAY)
    return (
        look_up(trips_df, trip_spans(raw_stop_times), "trip_id")
        .withColumn("day", explode(sequence(lit(0), lit(6))))
        .filter("getbit(days, day) = 1")
        .select("route", day_offset_s + col("start_s"), day_offset_s + capped_end_s)
        .toDF("route", "start_s", "end_s")
    )


def _hourly_run_deltas(runs_df: DataFrame) -> DataFrame:
    """Emit a `step` of +1 when a run enters an hourly bucket and -1 when it ends within one."""
    hours_expr = f"sequence(start_s div {HOUR}, (end_s - 1) div {HOUR})"
    entry_time_expr = f"greatest(start_s, hour * {HOUR})"
    return (
        runs_df.selectExpr("*", f"explode({hours_expr}) AS hour")
        .selectExpr(
            "*", f"stack(2, {entry_time_expr}, 1, bigint(end_s), -1) AS (at, step)"
        )
        .filter(f"at < (hour + 1) * {HOUR}")
        .selectExpr("route", f"at % {WEEK} AS second", "step")
    )
