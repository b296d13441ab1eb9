"""Scheduled running times and implied speeds between timing points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, struct, when

from transitlake.operators.joins import look_up
from transitlake.operators.spatial import great_circle_m
from transitlake.schedule.stops import positions
from transitlake.schedule.timetable import merged_calls


def running_times(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute the run count, running times and mean speed between consecutive timing points.

    Speeds use great-circle distance, so an implausible one indicates a wrong time or coordinate.
    Negative running times are excluded here and left to the trip audit.
    """
    coordinates = positions(stops).groupBy("stop_id").agg(F.min(struct("lat", "lon")))
    distance = great_circle_m(
        *map(col, ("start.lat", "start.lon", "end.lat", "end.lon"))
    )
    return (
        _timed_runs(stop_times)
        .filter("from_stop <> to_stop AND run_s >= 0")
        .groupBy("from_stop", "to_stop")
        .agg(
            count("*").alias("runs"),
            F.min("run_s").alias("min_run_s"),
            avg("run_s").alias("mean_run_s"),
            F.max("run_s").alias("max_run_s"),
        )
        .transform(look_up, coordinates.toDF("from_stop", "start"), "from_stop", "left")
        .transform(look_up, coordinates.toDF("to_stop", "end"), "to_stop", "left")
        .select(
            "from_stop",
            "to_stop",
            "runs",
            "min_run_s",
            "mean_run_s",
            "max_run_s",
            distance.alias("distance_m"),
        )
        .withColumn("mean_speed_kmh", expr("try_divide(3.6D * distance_m, mean_run_s)"))
    )


def _timed_runs(stop_times: DataFrame) -> DataFrame:
    """Return `from_stop`, `to_stop` and `run_s` between calls that have a stop and both times."""
    stop = F.min("stop_id")
    arrival = F.min("arrival_s")
    departure = F.max("departure_s")
    timing = when(
        stop.isNotNull() & arrival.isNotNull() & departure.isNotNull(),
        struct(
            stop.alias("stop"), arrival.alias("arrival"), departure.alias("departure")
        ),
    )
    return merged_calls(stop_times, [timing.alias("timing")], "timing").selectExpr(
        "before.stop AS from_stop",
        "timing.stop AS to_stop",
        "timing.arrival - before.departure AS run_s",
    )
