"""Delay sessionization by route and repeat incident detection by vehicle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lag,
    sequence,
    timestamp_seconds,
    when,
)

from transitlake.delays.records import delay_records
from transitlake.functions.numeric import sum_or_zero
from transitlake.functions.parsing import HOUR, WEEK
from transitlake.functions.text import route_number
from transitlake.operators.joins import look_up
from transitlake.operators.skew import split_hot_keys

_WINDOWS_PER_PERIOD = 4


def sessionize_delays(raw_delay: DataFrame, max_gap_s: int = HOUR) -> DataFrame:
    """Group each route's records into episodes of any length with no gap above `max_gap_s`.

    Regular routes are sessionized by sorting their records. Hot routes are bucketed into time slots
    of `max_gap_s` to avoid skew. Records in the same slot always share an episode, so episodes are
    computed from one row per slot, without shuffling all of the route's records to a single task.
    """

    def parse_records(df: DataFrame) -> DataFrame:
        return delay_records(df, "route", "moment_s", optional=["min_delay", "vehicle"])

    regular_df, hot_df = split_hot_keys(
        raw_delay.withColumn("route", route_number()), "route"
    )
    episodes = _aggregate_episodes(
        _with_episode_start(
            parse_records(regular_df), "moment_s", "moment_s", max_gap_s
        )
    )
    if hot_df is None:
        return episodes

    records = parse_records(hot_df).withColumn(
        "slot", floor(col("moment_s") / max_gap_s)
    )
    slots = records.groupBy("route", "slot").agg(
        F.min("moment_s").alias("first_s"), F.max("moment_s").alias("last_s")
    )
    slots = _with_episode_start(slots, "first_s", "last_s", max_gap_s)
    return episodes.union(
        _aggregate_episodes(look_up(records, slots, ["route", "slot"]))
    )


def _with_episode_start(
    intervals: DataFrame, start_col: str, end_col: str, max_gap_s: int
) -> DataFrame:
    """Add each interval's episode start as `start_s`. Intervals must not overlap within a route."""
    route_window = Window.partitionBy("route").orderBy(start_col)
    gap = col(start_col) - lag(end_col).over(route_window)
    with_starts = intervals.withColumn(
        "opens_s", when(gap.isNull() | (gap > max_gap_s), col(start_col))
    )
    return with_starts.withColumn("start_s", F.max("opens_s").over(route_window))


def _aggregate_episodes(records: DataFrame) -> DataFrame:
    return records.groupBy(
        "route", timestamp_seconds("start_s").alias("started_at")
    ).agg(
        timestamp_seconds(F.max("moment_s")).alias("ended_at"),
        count("*").alias("records"),
        sum_or_zero("min_delay").alias("total_minutes"),
        count_distinct("vehicle").alias("vehicles"),
    )


def find_repeat_incidents(raw_delay: DataFrame, window_s: int = WEEK) -> DataFrame:
    """Find (vehicle, cause) pairs with an event at most `window_s` after the previous one.

    Events are partitioned into periods a few windows long, to avoid skew when one vehicle number
    is logged for much of the fleet. Events near the end of a period are replicated into the next
    one, where they are visible to `lag` but aren't counted.
    """
    period_s = _WINDOWS_PER_PERIOD * window_s
    event_time, gap = col("moment_s"), col("gap")
    event_period = floor(event_time / period_s)
    last_period = floor((event_time + window_s) / period_s)
    period_window = Window.partitionBy("vehicle", "cause", "period").orderBy("moment_s")
    return (
        delay_records(raw_delay, "vehicle", "cause", "moment_s")
        .distinct()
        .withColumn("period", explode(sequence(event_period, last_period)))
        .withColumn("gap", event_time - lag(event_time).over(period_window))
        .filter(col("period") == event_period)
        .groupBy("vehicle", "cause")
        .agg(
            count("*").alias("event_count"),
            count_if(gap <= window_s).alias("repeats"),
            F.min(gap).alias("shortest_gap_s"),
        )
        .filter("repeats > 0")
    )
