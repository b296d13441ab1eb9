"""Audits of the loaded schedule feed."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from transitlake.schedule.timetable import merged_calls


def find_integrity_violations(
    routes: DataFrame, trips: DataFrame, stops: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return each duplicate, undefined or unused id with its `problem` and affected row count.

    Primary key and foreign key occurrences are counted in one aggregation per id type. This avoids
    joins, and partial aggregation collapses hot keys such as busy stops before the shuffle.
    """
    pk_count = col("defined")
    fk_count = col("used")
    route_violations = _violation_rows(
        _id_counts(defined=routes.select("route_id"), used=trips.select("route_id")),
        repeated_route=when(pk_count > 1, pk_count),
        unknown_route=when(pk_count == 0, fk_count),
        route_without_trips=when(fk_count == 0, pk_count),
    )
    trip_violations = _violation_rows(
        _id_counts(defined=trips.select("trip_id"), used=stop_times.select("trip_id")),
        repeated_trip=when(pk_count > 1, pk_count),
        unknown_trip=when(pk_count == 0, fk_count),
        trip_without_stop_times=when(fk_count == 0, pk_count),
    )
    stop_violations = _violation_rows(
        _id_counts(
            defined=stops.select("stop_id"),
            used=stop_times.select("stop_id"),
            as_parent=stops.select("parent_station"),
        ),
        repeated_stop=when(pk_count > 1, pk_count),
        unknown_stop=when(pk_count == 0, fk_count),
        unknown_parent=when(pk_count == 0, col("as_parent")),
    )
    return route_violations.unionByName(trip_violations).unionByName(stop_violations)


def _id_counts(**ids_by_role: DataFrame) -> DataFrame:
    """Count the occurrences of each non-null `id` in each named single-column DataFrame."""
    tagged = (
        ids.toDF("id").withColumn("role", lit(role))
        for role, ids in ids_by_role.items()
    )
    counts = (count_if(col("role") == role).alias(role) for role in ids_by_role)
    return (
        reduce(DataFrame.union, tagged)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*counts)
    )


def _violation_rows(counts: DataFrame, **count_exprs: Column) -> DataFrame:
    wide = counts.select(
        "id", *(expr.alias(problem) for problem, expr in count_exprs.items())
    )
    violations = wide.unpivot("id", None, "problem", "row_count").filter(
        "row_count > 0"
    )
    return violations.select("problem", "id", "row_count")


def find_inconsistent_trips(stop_times: DataFrame) -> DataFrame:
    """Find trips with fewer than two calls, stop sequence conflicts or out-of-order times."""
    agg_exprs = [
        (F.min("stop_id") != F.max("stop_id")).alias("clash"),
        F.min("arrival_s").alias("arrival_s"),
        when(F.min("arrival_s").isNotNull(), F.max("departure_s")).alias(
            "timed_departure_s"
        ),
    ]
    is_out_of_order = F.expr("timed_departure_s IS NOT NULL AND arrival_s < before")
    return (
        merged_calls(stop_times, agg_exprs, "timed_departure_s")
        .groupBy("trip_id")
        .agg(
            count("*").alias("calls"),
            count_if("clash").alias("clashes"),
            count_if(is_out_of_order).alias("backward_steps"),
        )
        .filter("calls < 2 OR clashes > 0 OR backward_steps > 0")
    )
