"""Graph analyses of the schedule: connected components, centrality and shortest paths."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, greatest, lit

from transitlake.functions.parsing import HOUR
from transitlake.operators.fields import filter_not_null
from transitlake.operators.graphs import connected_components, page_rank
from transitlake.operators.joins import known_to, look_up
from transitlake.schedule.timetable import (
    TIMES,
    WEEKDAY_SERVICE,
    trip_calls,
    trip_links,
)
from transitlake.storage.scratch import materialize, read_saved_results, save


def stop_components(stop_times: DataFrame) -> DataFrame:
    """Label each stop with the minimum stop id and the size of its connected component."""
    calls = filter_not_null(stop_times, "trip_id", "stop_id")
    # Linking each stop to its trip's minimum stop id gives the same components as all pairs would.
    anchors = calls.groupBy("trip_id").agg(F.min("stop_id").alias("anchor"))
    edges = look_up(calls, anchors, "trip_id").select("stop_id", "anchor")
    labels = connected_components(edges).withColumnRenamed("node", "stop_id")
    sizes = labels.groupBy("component").agg(count("*").alias("component_stops"))
    return look_up(labels, sizes, "component").select(
        "stop_id", "component", "component_stops"
    )


def stop_page_rank(stop_times: DataFrame) -> DataFrame:
    """Compute each stop's PageRank, weighting edges by their number of scheduled traversals."""
    nodes = trip_calls(stop_times).select(col("stop_id").alias("node")).distinct()
    edges = trip_links(stop_times).groupBy("from_stop", "to_stop").count()
    scores = page_rank(nodes, edges.toDF("source", "target", "weight"))
    return scores.withColumnRenamed("node", "stop_id")


def fewest_rides(stop_times: DataFrame) -> DataFrame:
    """Return the minimum `rides` from the busiest stop to each stop, or null if unreachable."""
    calls = trip_calls(stop_times)
    costs = _shortest_path_costs(
        calls, _busiest_stop(calls, 0), _expand_by_ride, still_open="cost IS NULL"
    )
    return costs.withColumnRenamed("cost", "rides")


def _expand_by_ride(labeled_calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    open_calls = labeled_calls.filter("cost IS NULL").drop("cost")
    boardings = (
        labeled_calls.filter("cost IS NOT NULL")
        .groupBy("trip_id")
        .agg(expr("min(stop_sequence) AS boarded_at"), expr("min(cost) + 1 AS cost"))
    )
    return open_calls, look_up(open_calls, boardings, "trip_id").filter(
        "stop_sequence > boarded_at"
    )


def earliest_arrivals(
    trips: DataFrame,
    stop_times: DataFrame,
    start_s: int = 8 * HOUR,
    service_id: str = WEEKDAY_SERVICE,
) -> DataFrame:
    """Return the earliest `arrival_s` at each stop reachable from the busiest stop."""
    service_stop_times = known_to(
        stop_times, trips.filter(col("service_id") == service_id), "trip_id"
    )
    calls = trip_calls(service_stop_times, optional=TIMES).filter(
        greatest(*TIMES) >= start_s
    )
    origin = materialize(_busiest_stop(filter_not_null(stop_times, "stop_id"), start_s))
    still_open = "cost IS NULL OR arrival_s < cost"
    reached = _shortest_path_costs(
        calls, origin, _expand_by_timed_ride, still_open
    ).filter("cost IS NOT NULL")
    return reached.union(origin).distinct().withColumnRenamed("cost", "arrival_s")


def _expand_by_timed_ride(labeled_calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Expand from each trip's Pareto-optimal boardings, avoiding an all-pairs join of its calls.

    A boarding is dominated if another is no later in both time and stop sequence. Pruning these
    leaves one boarding per trip, unless the trip's times are out of order.
    """
    preceding_window = (
        Window.partitionBy("trip_id")
        .orderBy("left_s")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boardings = (
        labeled_calls.filter("departure_s >= cost")
        .groupBy("trip_id", col("departure_s").alias("left_s"))
        .agg(F.min("stop_sequence").alias("boarded_at"))
        .withColumn("rival", F.min("boarded_at").over(preceding_window))
        .filter("rival IS NULL OR boarded_at < rival")
    )
    # Once a stop is reached, later departures are already explored and later arrivals can't help.
    open_calls = labeled_calls.filter(
        "cost IS NULL OR least(arrival_s, departure_s) < cost"
    ).selectExpr(
        "trip_id",
        "stop_sequence",
        "stop_id",
        *(f"if({column} >= cost, NULL, {column}) AS {column}" for column in TIMES),
    )
    rides = look_up(open_calls, boardings, "trip_id").filter(
        "stop_sequence > boarded_at AND arrival_s >= left_s"
    )
    return open_calls, rides.withColumnRenamed("arrival_s", "cost")


def _busiest_stop(calls: DataFrame, cost: int) -> DataFrame:
    origin = calls.groupBy("stop_id").count().orderBy(desc("count"), "stop_id").limit(1)
    return origin.select("stop_id", lit(cost).alias("cost"))


def _shortest_path_costs(
    calls: DataFrame,
    origin: DataFrame,
    expand: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    still_open: str,
) -> DataFrame:
    """Return the minimum `cost` to reach each `stop_id` in `calls`, or null if unreachable.

    Each iteration labels the calls at frontier stops (those that just improved) with their new
    `cost`. `expand` then returns the remaining calls and the candidate costs after one more ride.
    Processed calls are pruned, so the table shrinks with each iteration. The search ends when no
    stop improves or no call matches `still_open`, the predicate for calls that could improve.
    """
    iterations, frontier = [], origin
    while True:
        labeled_calls = save(
            look_up(calls, frontier, "stop_id", "left"),
            improved=count("cost"),
            open=count_if(expr(still_open)),
        )
        iterations.append(labeled_calls)
        if not (labeled_calls.metrics["improved"] and labeled_calls.metrics["open"]):
            break
        calls, candidates = expand(labeled_calls.rows)
        frontier = _min_cost_per_stop(candidates)
    costs = materialize(_min_cost_per_stop(read_saved_results(iterations)))
    for saved in iterations:
        saved.discard()
    return costs


def _min_cost_per_stop(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("stop_id").agg(F.min("cost").alias("cost"))
