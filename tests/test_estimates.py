"""Tests that approximate queries stay within their error bounds on sample and messy data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows, parametrize_queries, rows, run_sql
from tests.support.messy import make_messy_tables
from tests.support.tables import make_input_df, records
from transitlake.delays import sketches
from transitlake.specs import collect_sql_specs

SPECS = collect_sql_specs()
ESTIMATES = (
    "approx_stops_per_route",
    "approx_delay_quantiles",
    "approx_vehicles_by_year",
    "stop_importance",
)


def run_reference_sql(name: str, data_dir: str, *columns: str) -> list[tuple]:
    """Run the named SQL spec and return the given columns, dropping rows with a null in any."""
    return rows(run_sql(SPECS[name], data_dir).select(columns).drop_null())


class TestOnTheSample:
    @parametrize_queries("approx_stops_per_route")
    def test_stop_counts(self, result, data_dir):
        exact = dict(
            run_reference_sql("stops_per_route", data_dir, "route_id", "stop_count")
        )
        assert dict(rows(result)) == pytest.approx(exact, rel=0.05, abs=2)

    @parametrize_queries("approx_delay_quantiles")
    def test_quantiles(self, result, data_dir):
        delays_by_scope = defaultdict(list)
        for minutes, year in sorted(
            run_reference_sql("silver_delay", data_dir, "min_delay", "year")
        ):
            delays_by_scope["all"].append(minutes)
            delays_by_scope[str(year)].append(minutes)
        assert sorted(result["scope"].to_pylist()) == sorted(delays_by_scope)
        for scope, count, *estimates in rows(result):
            assert count == len(delays_by_scope[scope])
            for q, estimate in zip((0.5, 0.9, 0.99), estimates):
                assert estimate in delays_by_scope[scope]
                assert (
                    bisect_left(delays_by_scope[scope], estimate)
                    <= (q + 0.002) * count + 1
                )
                assert (
                    bisect_right(delays_by_scope[scope], estimate)
                    >= (q - 0.002) * count - 1
                )

    @parametrize_queries("approx_vehicles_by_year")
    def test_distinct_vehicle_counts(self, result, data_dir):
        delays = [
            row
            for row in run_reference_sql("silver_delay", data_dir, "year", "vehicle")
            if row[1] > 0
        ]
        assert_rows(
            result.select(["year", "records"]),
            Counter(year for year, _ in delays).items(),
        )
        for year, _, *estimates in rows(result):
            yearly = {vehicle for row_year, vehicle in delays if row_year == year}
            cumulative = {vehicle for row_year, vehicle in delays if row_year <= year}
            assert estimates == pytest.approx(
                [len(yearly), len(cumulative)], rel=0.05, abs=2
            )

    @parametrize_queries("stop_importance")
    def test_stop_importance_matches_reference_page_rank(self, result, data_dir):
        columns = ("trip_id", "stop_sequence", "stop_id")
        stop_times = sorted(
            set(run_reference_sql("silver_stop_times", data_dir, *columns))
        )
        edges = [
            (a[2], b[2], 1)
            for a, b in pairwise(stop_times)
            if a[0] == b[0] and a[2] != b[2]
        ]
        exact = brute_force.page_rank(
            sorted({stop_time[2] for stop_time in stop_times}), edges
        )
        assert dict(rows(result)) == pytest.approx(exact, rel=0.01)
        assert sum(result["score"].to_pylist()) == pytest.approx(1)


class TestOnMessyTables(TestOnTheSample):
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(folder_of):
        return folder_of(**make_messy_tables(seed=3))


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(folder_of):
        return folder_of()

    @parametrize_queries(*ESTIMATES)
    def test_returns_no_rows(self, result):
        assert result.num_rows == 0


def test_refreshes_one_year_sketch_without_reprocessing_others(spark, warehouse):
    def make_delays(*values: tuple):
        return make_input_df(spark, "raw_delay", records("_year vehicle", *values))

    all_years_df = make_delays((2022, "1"), (2022, " 1 "), (2023, "2"), (2024, "3"))
    sketches.write_vehicle_sketches(warehouse, all_years_df)
    sketches.write_vehicle_sketches(
        warehouse, make_delays((2023, "1"), (2023, "0")), years=[2023]
    )
    expected = [(2022, 2, 1, 1), (2023, 1, 1, 1), (2024, 1, 1, 2)]
    assert_rows(sketches.estimate_vehicles_by_year(warehouse), expected)
