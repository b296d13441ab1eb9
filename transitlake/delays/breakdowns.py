"""Breakdowns of delay minutes by cause, route and location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, regexp_replace, row_number

from transitlake.delays.records import delay_records
from transitlake.operators.sequences import with_running_totals
from transitlake.storage.scratch import materialize


def rank_causes(raw_delay: DataFrame) -> DataFrame:
    """Rank each year's causes by total delay minutes, with cumulative shares.

    Causes are free text, so a year may have too many distinct values to sort in a single task.
    """
    delays_df = delay_records(raw_delay, "year", "min_delay", optional=["cause"])
    totals_df = materialize(
        _aggregate_delay_minutes(
            delays_df.fillna("unknown", ["cause"]), "year", "cause"
        )
    )
    ranked_df = with_running_totals(
        totals_df, "year", [desc("total_minutes"), "cause"], "total_minutes"
    )
    return ranked_df.selectExpr(
        *totals_df.columns,
        "int(position) AS rank",
        "total_minutes / in_all AS share",
        "so_far / in_all AS cumulative_share",
    )


def find_hotspots(raw_delay: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each route's top locations by total delay minutes.

    Spark also applies the rank limit before the window shuffle, so even the busiest route shuffles
    at most `top_n` rows per task.
    """
    delays_df = delay_records(raw_delay, "route", "location", "min_delay").withColumn(
        "location", regexp_replace("location", " {2,}", " ")
    )
    rank_window = Window.partitionBy("route").orderBy(desc("total_minutes"), "location")
    return (
        _aggregate_delay_minutes(delays_df, "route", "location")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select("route", "rank", "location", "delay_records", "total_minutes")
    )


def _aggregate_delay_minutes(delays_df: DataFrame, *group_cols: str) -> DataFrame:
    return (
        delays_df.filter("min_delay > 0")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("delay_records"), F.sum("min_delay").alias("total_minutes")
        )
    )


def route_percentiles(
    raw_delay: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles and the maximum delay for each route.

    Percentiles come from a histogram with one row per distinct delay value, which avoids sorting
    or collecting a route's individual records.
    """
    route_window = Window.partitionBy("route")
    histogram_df = (
        delay_records(raw_delay, "route", "min_delay")
        .groupBy("route", "min_delay")
        .count()
        .withColumns(
            {
                "so_far": F.sum("count").over(route_window.orderBy("min_delay")),
                "in_all": F.sum("count").over(route_window),
            }
        )
    )
    percentile_cols = (
        expr(f"min(min_delay) FILTER (WHERE so_far * 100 >= in_all * {p}) AS p{p}")
        for p in percentiles
    )
    return histogram_df.groupBy("route").agg(
        F.sum("count").alias("delay_records"),
        *percentile_cols,
        F.max("min_delay").alias("max_delay"),
    )
