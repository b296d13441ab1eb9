"""Physical plan tests for scalability properties that results on small tables cannot verify."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from transitlake.operators.joins import known_to, look_up
from transitlake.operators.skew import split_hot_keys
from transitlake.plans import bronze, gold, silver
from transitlake.plans.manifest import listed_files, write_manifest
from transitlake.registry import QUERIES
from transitlake.schedule.access import route_accessibility
from transitlake.schedule.routes import overlaps
from transitlake.schedule.timetable import filled_times, trip_links, trip_visits
from transitlake.sources.catalog import ALL_YEARS, DELAY
from transitlake.sources.feed import read_feed
from transitlake.sources.landing import Landing
from transitlake.sources.tables import read_table
from transitlake.tuning import MAX_GROUP_ROWS, ROWS_PER_TASK


@pytest.fixture
def explain(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def get_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_plan


def make_skewed_df(spark, num_rows: int) -> DataFrame:
    """Build a DataFrame where a third of the rows have `key` 0 and the rest have unique keys."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("least_reliable_routes", {"route", "min_delay"}),
        ("top_routes_by_trips", {"route_id", "route_short_name", "route_long_name"}),
        ("approx_stops_per_route", {"route_id", "trip_id", "stop_id"}),
        ("nearby_stops", {"stop_id", "stop_lat", "stop_lon"}),
        ("delay_hotspots", {"route", "location", "min_delay"}),
        ("feed_file_validation", {"path", "file_name", "content"}),
    ],
)
def test_queries_prune_columns_and_run_in_jvm(
    spark, sample, configure, explain, name, columns
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = explain(QUERIES[name](spark, sample))
    schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", schemas)) == columns
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


def test_feed_table_uses_single_scan_with_filter_pushdown(spark, sample, explain):
    plan = explain(
        read_feed(Landing.from_tables(spark, sample).archive())["stop_times"]
    )
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert "EqualTo(file_name,stop_times.txt)" in pushed_filters
    assert "EqualTo(resource_id," in pushed_filters


def test_stop_times_are_not_broadcast_even_if_estimated_smaller(spark, explain):
    trips = spark.range(10**9).selectExpr("id AS route_id", "id AS trip_id")
    stop_times = spark.range(10).selectExpr("id AS trip_id", "id AS stop_id")
    plan = explain(gold.route_calls(trips, stop_times))
    assert "Broadcast" not in plan and "SortMergeJoin" in plan


def test_join_with_small_trips_table_does_not_shuffle_stop_times(spark, explain):
    trips = spark.range(10).selectExpr("id AS route_id", "id % 7 AS trip_id")
    stop_times = spark.range(10**9).selectExpr("id AS trip_id", "id AS stop_id")
    plan = explain(gold.route_calls(trips, stop_times))
    assert "BuildRight" in plan and "hashpartitioning(trip_id" not in plan


def test_text_logs_and_workbooks_use_separate_scans(spark, sample, warehouse, explain):
    landing = Landing.from_tables(spark, sample)
    write_manifest(warehouse, landing.logs(ALL_YEARS))
    (logs,) = listed_files(warehouse, landing, DELAY)
    scans = re.findall(
        r"PushedFilters: \[(.*)\].*content", explain(bronze.delay_rows(logs))
    )
    id_filters_by_scan = [
        re.findall(r"\(resource_id,(.*?)\)", filters) for filters in scans
    ]
    assert len(scans) == 2
    for log in logs.resources:
        scan_count = sum(
            all(log.resource_id in ids for ids in id_filters)
            for id_filters in id_filters_by_scan
        )
        assert scan_count == (1 if log.format else 2)


def test_both_mean_delays_use_single_scan(spark, sample, explain):
    (means,) = gold.delay_splits(silver.delay(read_table(spark, sample, "raw_delay")))
    plan = explain(means.rows)
    assert plan.count("FileScan") == plan.count("Exchange") == 1


@pytest.mark.parametrize("join", [look_up, known_to])
def test_lookup_supports_aqe_skew_join(spark, configure, explain, join):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 50,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    df = make_skewed_df(spark, 90_000)
    joined_df = join(df, df.groupBy("key").count(), "key").agg(
        F.count("*"), F.max("id")
    )
    assert joined_df.collect() == [(90_000, 89_999)]
    assert "skew=true" in explain(joined_df)


def test_isolates_hot_key_without_dropping_rows(spark):
    num_rows = 6 * MAX_GROUP_ROWS.default
    regular_df, hot_df = split_hot_keys(make_skewed_df(spark, num_rows), "key")
    assert hot_df.groupBy("key").count().collect() == [(0, num_rows // 3)]
    assert regular_df.count() == num_rows - num_rows // 3


def make_small_feed(spark) -> tuple[DataFrame, DataFrame]:
    """Build 400 trips on two routes and 8,000 stop times. Each trip visits ten stops twice."""
    trips = spark.range(400).selectExpr(
        "string(id % 2) AS route_id",
        "string(id) AS trip_id",
        "'1' AS wheelchair_accessible",
    )
    return trips, spark.range(8000).selectExpr(
        "string(id div 20) AS trip_id",
        "string(id % 10) AS stop_id",
        "string(id % 20) AS stop_sequence",
        "'8:00:00' AS arrival_time",
        "'8:00:00' AS departure_time",
    )


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def test_visits_to_trips_join_has_bounded_partition_size(spark, configure, explain):
    configure({ROWS_PER_TASK.key: 500})
    trips, stop_times = make_small_feed(spark)
    stops = spark.range(5).selectExpr(
        "string(id) AS stop_id",
        "'1' AS wheelchair_boarding",
        "string(NULL) AS parent_station",
    )
    accessibility_df = route_accessibility(trips, stops, stop_times)
    assert sorted(accessibility_df.collect()) == [
        (route, 200, 200, 10, 5, 0.5) for route in "01"
    ]
    assert "BroadcastHashJoin [trip_id" not in explain(accessibility_df)
    assert max(count_rows_per_partition(trip_visits(stop_times))) <= 500


def test_skewed_trip_visits_are_spread_across_partitions(spark, configure):
    configure({ROWS_PER_TASK.key: 500, MAX_GROUP_ROWS.key: 100})
    stop_times = make_skewed_df(spark, 6000).toDF("trip_id", "stop_id")
    counts = count_rows_per_partition(trip_visits(stop_times.union(stop_times)))
    assert sum(counts) == 6000 and max(counts) <= 500


@pytest.mark.parametrize(
    ("in_order", "size"), [(trip_links, 7600), (filled_times, 8000)]
)
def test_stop_times_sort_has_bounded_partition_size(spark, configure, in_order, size):
    configure({ROWS_PER_TASK.key: 500})
    counts = count_rows_per_partition(in_order(make_small_feed(spark)[1]))
    assert sum(counts) == size and max(counts) < 1000


def test_links_to_trips_join_avoids_broadcast(spark, configure, explain, monkeypatch):
    configure({ROWS_PER_TASK.key: 500})
    monkeypatch.setattr("transitlake.schedule.routes.materialize", lambda df: df)
    overlaps_df = overlaps(*make_small_feed(spark))
    assert "BroadcastHashJoin [trip_id" not in explain(overlaps_df)
    assert overlaps_df.collect() == [("0", "1", 10, 1.0)]
