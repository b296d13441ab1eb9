"""Read-only reports on the published tables."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from transitlake.operators.ranking import nulls_last, top_ranked
from transitlake.plans.manifest import listed_files
from transitlake.schemas import DELAY_COLUMNS, FEED_COLUMNS
from transitlake.sources.catalog import DELAY, FEED
from transitlake.sources.feed import member_name
from transitlake.sources.landing import Landing
from transitlake.sources.pieces import file_checksum, file_size, filter_first_pieces
from transitlake.storage.warehouse import Warehouse


def most_scheduled_routes(route_trip_counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the routes with the most trips, breaking ties by id and names for determinism."""
    tiebreakers = nulls_last("route_id", "route_short_name", "route_long_name")
    return top_ranked(route_trip_counts, [-col("trip_count"), *tiebreakers], limit)


def least_reliable_routes(
    avg_delay_by_route: DataFrame, limit: int = 10, min_records: int = 100
) -> DataFrame:
    """Return the routes with the highest mean delay that have at least `min_records` records."""
    eligible_routes = avg_delay_by_route.filter(col("delay_records") >= min_records)
    return top_ranked(eligible_routes, [-col("avg_delay_minutes"), col("route")], limit)


def standard_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the four gold-layer reports keyed by title, all read from the same release."""
    stops, trips, delay, delay_by_route = warehouse.tables(
        "gold.avg_stops_per_route",
        "gold.route_trip_counts",
        "gold.avg_delay",
        "gold.avg_delay_by_route",
    )
    return {
        "Stops per route": stops,
        "Most scheduled routes": most_scheduled_routes(trips),
        "Mean delay": delay,
        "Least reliable routes": least_reliable_routes(delay_by_route),
    }


def answers(warehouse: Warehouse) -> DataFrame:
    """Return a one-row summary of stops per route, the most scheduled route and mean delay."""
    stops, trips, delay = warehouse.tables(
        "gold.avg_stops_per_route", "gold.route_trip_counts", "gold.avg_delay"
    )
    top_route = most_scheduled_routes(trips, limit=1).selectExpr(
        "route_id AS top_route_id",
        "route_short_name AS top_route_short_name",
        "trip_count AS top_trip_count",
    )
    metrics = stops.unionByName(top_route, allowMissingColumns=True).unionByName(
        delay, allowMissingColumns=True
    )
    return metrics.agg(*(F.max(column).alias(column) for column in metrics.columns))


def loaded_files(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Return the size, checksum and bronze load statistics of each file in the manifest.

    The statistics are `records`, `null_cells` and `multiline_records` (records with a line feed in
    a field). Feed rows have no source path, so each part of an archive member reports the totals
    for the whole member.
    """

    def select_file_metadata(files: DataFrame, source_col: str) -> DataFrame:
        metrics = file_size(files).alias("size_bytes"), file_checksum(files).alias(
            "checksum"
        )
        return filter_first_pieces(files).select(
            col(source_col).alias("source"), "path", *metrics
        )

    def select_cells(table: str, source: Column, columns: Iterable[str]) -> DataFrame:
        return (
            warehouse.table(table)
            .select(source, array(*columns))
            .toDF("source", "cells")
        )

    feed_dfs = (
        select_cells(f"bronze.{table}", lit(member_name(table)), columns)
        for table, columns in FEED_COLUMNS.items()
    )
    load_stats = (
        reduce(
            DataFrame.union,
            feed_dfs,
            select_cells("bronze.delay", col("_source_path"), DELAY_COLUMNS),
        )
        .groupBy("source")
        .agg(
            expr("count(*) AS records"),
            expr("sum(size(cells) - size(array_compact(cells))) AS null_cells"),
            expr(
                r"count_if(contains(array_join(cells, ''), '\n')) AS multiline_records"
            ),
        )
    )
    archive, logs = listed_files(warehouse, landing, FEED, DELAY)
    metadata = select_file_metadata(archive.files, "file_name").union(
        select_file_metadata(logs.files, "path")
    )
    return metadata.join(load_stats, "source", "left").drop("source").fillna(0)


def row_counts(warehouse: Warehouse, layer: str, tables: Iterable[str]) -> DataFrame:
    """Return `layer`, `table_name` and `row_count` for each table as currently published."""
    counts = (
        warehouse.table(f"{layer}.{table}").agg(
            lit(layer).alias("layer"),
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
        )
        for table in tables
    )
    return reduce(DataFrame.unionByName, counts)
