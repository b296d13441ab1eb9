"""Tests for analytics queries on small synthetic datasets with hand-calculated results."""

import math
from decimal import Decimal

import pytest

from tests.support.compare import assert_rows, parametrize_queries, rows
from tests.support.tables import records
from transitlake.operators.spatial import EARTH_RADIUS_M

STOPS = records(
    "stop_id stop_name stop_lat stop_lon wheelchair_boarding parent_station",
    ("w", "Walnut St at Quince Ave", "0", "0", "1", None),
    ("x", "Xylem Rd at Quince Ave", "0.01", "0", None, "w"),
    ("y", "Yarrow Rd at Quince Ave", "0.03", "0", "2", None),
    ("z", "Zinnia Garden Station", None, None, None, None),
)
# Route a has a trip, an exact duplicate, a copy with another ID, and a trip with no stop times.
TRIPS = records(
    "route_id trip_id service_id wheelchair_accessible",
    *[("a", "run", "1", "1")] * 2,
    ("a", "clone", "1", "2"),
    ("a", "empty", "1", None),
    ("b", "slow", "1", "1"),
)
STOP_VISITS = [("1", "w", "8:00:00"), ("2", "x", "8:02:00"), ("3", "y", "8:06:00")]
STOP_TIMES = records(
    "trip_id stop_sequence stop_id arrival_time departure_time",
    *(
        (trip_id, *visit, visit[-1])
        for trip_id in ("run", "clone")
        for visit in STOP_VISITS
    ),
    ("slow", "1", "w", "9:00:00", "9:01:00"),
    ("slow", "2", "z", None, None),
    ("slow", "3", "x", "9:06:00", "9:06:00"),
)
DELAYS = records(
    "route location min_delay",
    *[("77", "Quince and Walnut", "10")] * 2,
    ("77", "XYLEM/QUINCE", "0"),
    ("77", "Yarrow Rd at Quince Ave", "999"),
    ("1", "Walnutt and Quince", "4"),
    ("88", "Zinnia Station", "-3"),
)


@pytest.fixture(scope="module")
def data_dir(folder_of):
    routes = records("route_id route_short_name", ("a", "1"), ("b", "2"))
    return folder_of(
        raw_routes=routes,
        raw_trips=TRIPS,
        raw_stops=STOPS,
        raw_stop_times=STOP_TIMES,
        raw_delay=DELAYS,
    )


@parametrize_queries("avg_delay_sensitivity")
def test_each_cleaning_rule_changes_mean_delay(result):
    expected_means = [
        ("as published", 6, Decimal("170.00")),
        ("without repeats", 5, Decimal("202.00")),
        ("only positive", 4, Decimal("255.75")),
        ("without placeholders", 5, Decimal("4.20")),
        ("all three", 2, Decimal("7.00")),
    ]
    assert_rows(
        result, [(scope, *row) for scope in ("2024", "all") for row in expected_means]
    )


@parametrize_queries("trip_count_inflation")
def test_run_count_excludes_duplicate_cloned_and_empty_trips(result):
    assert_rows(result, [("a", 4, 1, 1, 1, 1), ("b", 1, 0, 0, 0, 1)])


@parametrize_queries("scheduled_running_times")
def test_segments_skip_untimed_stops(result):
    segment_m = math.radians(0.01) * EARTH_RADIUS_M
    expected = [
        ("w", "x", 3, 120, 180.0, 300, segment_m, 3.6 * segment_m / 180),
        ("x", "y", 2, 240, 240.0, 240, 2 * segment_m, 3.6 * segment_m / 120),
    ]
    assert_rows(result, expected)


@parametrize_queries("route_accessibility")
def test_accessible_visit_requires_accessible_vehicle_and_stop(result):
    assert_rows(result, [("a", 3, 1, 3, 2, 2 / 6), ("b", 1, 1, 3, 2, 2 / 3)])


@parametrize_queries("stop_delay_rates")
def test_rates_include_misspelled_and_partial_locations(result):
    expected_metrics = [
        (3, 3, 24, 100.0),
        (3, 1, 0, 100 / 3),
        (2, 1, 999, 50.0),
        (1, 1, -3, 100.0),
    ]
    expected = [
        (stop["stop_id"], stop["stop_name"], *row)
        for stop, row in zip(STOPS, expected_metrics)
    ]
    assert_rows(result, expected)


@parametrize_queries("unmatched_route_candidates")
def test_renumbered_route_is_matched_by_shared_stops(result):
    assert rows(result) == [("77", 4, 3, "a", 3), ("88", 1, 0, None, None)]
