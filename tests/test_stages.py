"""Tests for pipeline stages: prerequisites, persisted state and invalid input handling."""

import re
from collections import Counter

import pytest

from tests.support.compare import assert_rows, rows
from tests.support.publisher import FakePublisher
from tests.support.tables import make_input_df, records
from transitlake.concurrency import run_concurrently
from transitlake.errors import (
    MissingStage,
    RejectedInput,
    UsageError,
    rejecting_bad_input,
)
from transitlake.plans import runner, silver, stop_register
from transitlake.plans.layers import LAYERS
from transitlake.plans.manifest import MANIFEST
from transitlake.sources.landing import Landing
from transitlake.storage.warehouse import Warehouse

BOTH_YEARS = [2023, 2024]


@pytest.fixture
def publisher() -> FakePublisher:
    return FakePublisher()


@pytest.fixture
def run(spark, warehouse, publisher, tmp_path_factory):
    def run_stages(*stages: str, **options) -> None:
        landing = Landing.from_tables(
            spark, publisher.pack_into(tmp_path_factory.mktemp("landed"))
        )
        for stage in stages:
            runner.run(warehouse, landing, stage=stage, **options)

    return run_stages


def read_stored_delays(warehouse: Warehouse) -> list[tuple]:
    return rows(warehouse.table("bronze.delay").select("_year", "min_delay"))


@pytest.mark.parametrize("stage", ["silver", "gold"])
def test_downstream_stages_do_not_create_layers(spark, stage):
    empty_warehouse = Warehouse.in_scratch(spark)
    with pytest.raises(MissingStage, match="run the ddl stage first"):
        runner.run(empty_warehouse, stage=stage)
    assert empty_warehouse.layers() == []


def test_bronze_creates_layers_but_requires_manifest(spark, sample):
    empty_warehouse = Warehouse.in_scratch(spark)
    with pytest.raises(MissingStage, match="no manifest"):
        runner.run(empty_warehouse, Landing.from_tables(spark, sample), stage="bronze")
    assert empty_warehouse.has_table("bronze.ingestion_log")


def test_rejects_invalid_arguments_before_reset(warehouse):
    warehouse.create([], {"gold.kept": "n int"})
    with pytest.raises(UsageError, match="unknown stage"):
        runner.run(warehouse, stage="platinum", reset=True)
    with pytest.raises(UsageError, match="need landed files"):
        runner.run(warehouse, stage="bronze", reset=True)
    assert warehouse.has_table("gold.kept")


def test_ingest_fails_for_resource_without_files(run, publisher, warehouse):
    del publisher.files["2024/log 1+2.csv"]
    with pytest.raises(RejectedInput, match="no file has landed for resource 2024"):
        run("ingest")
    assert not warehouse.has_table(MANIFEST)


def test_manifest_pins_files_and_survives_reset(run, publisher, warehouse):
    run("ingest")
    runner.run(warehouse, reset=True)
    publisher.files["2024/late.csv"] = b"Delay\n99\n"
    run("ingest", "bronze", local=True, years=BOTH_YEARS)
    assert read_stored_delays(warehouse) == [(2024, "10"), (2024, "5")]
    feed_dfs = warehouse.tables(
        "bronze.routes", "bronze.trips", "bronze.stops", "bronze.stop_times"
    )
    assert (
        len(
            {
                timestamp
                for df in feed_dfs
                for timestamp in rows(df.select("_ingested_at"))
            }
        )
        == 1
    )

    del publisher.files["2024/log 1+2.csv"]
    with pytest.raises(RejectedInput, match="files that are gone, such as 2024/log"):
        run("bronze")


def test_invalid_log_fails_all_years_but_feed_still_loads(run, publisher, warehouse):
    # Intentionally invalid UTF-8.
    publisher.files["2024/bad.csv"] = b"Delay\n\xff\n"
    with pytest.raises(RejectedInput, match="2024/bad.csv is not valid UTF-8"):
        run("ingest", "bronze", years=BOTH_YEARS)
    assert read_stored_delays(warehouse) == []
    assert warehouse.table("bronze.stop_times").count() == 4


def test_reloads_only_changed_resources(run, publisher, warehouse):
    def list_data_files() -> tuple:
        return (
            warehouse.table("bronze.trips").inputFiles(),
            warehouse.table("bronze.delay", years=[2023]).inputFiles(),
        )

    run("ingest", "bronze", years=BOTH_YEARS, skip_unchanged=True)
    initial_files = list_data_files()
    publisher.files["2024/late.csv"] = b"Delay\n99\n"
    run("ingest", "bronze", years=BOTH_YEARS, skip_unchanged=True)

    assert list_data_files() == initial_files
    assert read_stored_delays(warehouse) == [
        (2023, "30"),
        (2024, "10"),
        (2024, "5"),
        (2024, "99"),
    ]
    log = warehouse.table("bronze.ingestion_log").collect()
    assert len({entry.id for entry in log}) == len(log)
    assert Counter(
        (entry.resource_id, entry.status, entry.rows_loaded) for entry in log
    ) == {
        ("feed", "loaded", None): 5,
        ("feed", "skipped", None): 5,
        ("2023", "loaded", 1): 1,
        ("2023", "skipped", 0): 1,
        ("2024", "loaded", 2): 2,
        ("2024", "loaded", 1): 1,
    }


def test_skip_unchanged_detects_unlogged_load_and_removed_file(
    run, publisher, warehouse
):
    publisher.files["2024/extra.csv"] = b"Delay\n99\n"
    original_files = dict(publisher.files)
    run("ingest", "bronze", skip_unchanged=True)
    publisher.files |= {"2024/extra.csv": b"Delay\n77\n", "feed/stops.txt": b"header\n"}
    run("ingest", "bronze")
    publisher.files = original_files
    run("ingest", "bronze", skip_unchanged=True)
    assert read_stored_delays(warehouse) == [(2024, "10"), (2024, "5"), (2024, "99")]
    assert warehouse.table("bronze.stops").count() == 1

    del publisher.files["2024/extra.csv"]
    run("ingest", "bronze", skip_unchanged=True)
    assert read_stored_delays(warehouse) == [(2024, "10"), (2024, "5")]


@pytest.mark.parametrize("path", ["feed/stops.txt", "2024/log 1+2.csv"])
def test_rejects_file_modified_after_ingest(run, publisher, warehouse, path):
    run("ingest")
    publisher.files[path] = b""
    with pytest.raises(
        RejectedInput, match=re.escape(f"{path} has changed since it was ingested")
    ):
        run("bronze")
    assert read_stored_delays(warehouse) == []


def test_restart_after_any_failed_commit_matches_uninterrupted_run(
    spark, publisher, tmp_path
):
    landing = Landing.from_tables(spark, publisher.pack_into(tmp_path))

    class FailingWarehouse(Warehouse):
        releases_left: int

        def _release(self, *args) -> None:
            if self.releases_left == 0:
                raise OSError("lost the cluster")
            self.releases_left -= 1
            super()._release(*args)

    def run_and_collect_tables(commits_before_failure: int | None) -> dict[str, list]:
        failing_warehouse = FailingWarehouse.in_scratch(spark)
        if commits_before_failure is not None:
            failing_warehouse.releases_left = commits_before_failure
            with pytest.raises(OSError, match="lost the cluster"):
                runner.run(failing_warehouse, landing)
        runner.run(restarted := Warehouse(spark, failing_warehouse.root.uri), landing)
        names = [
            f"{layer}.{name}"
            for layer in LAYERS
            for name in restarted.table_names(layer)
        ]
        return {
            name: rows(restarted.table(name).drop("_ingested_at")) for name in names
        }

    # A run makes nine commits: one for the manifest, then two, three and three for table groups.
    baseline, *restarted = run_concurrently(
        spark, run_and_collect_tables, [None, *range(9)]
    )
    assert len(baseline.result()) == 15
    assert all(future.result() == baseline.result() for future in restarted)


@pytest.mark.parametrize(
    ("table", "column", "value"),
    [
        ("routes", "route_type", ""),
        ("trips", "direction_id", " "),
        ("stop_times", "stop_sequence", "2.0"),
        ("delay", "report_date", "2024"),
        ("delay", "min_delay", "10.0"),
        ("delay", "min_gap", " "),
        ("delay", "vehicle", "99999999999"),
    ],
)
def test_silver_rejects_unparseable_values(spark, configure, table, column, value):
    configure({"spark.sql.ansi.enabled": False})
    typed_df = getattr(silver, table)(
        make_input_df(spark, f"raw_{table}", [{}, {column: value}])
    )
    with pytest.raises(
        RejectedInput, match=f"unreadable {column}"
    ), rejecting_bad_input():
        typed_df.collect()


def test_stop_register_tracks_history_across_snapshots(spark, warehouse):
    def make_snapshot(*stops: tuple):
        return make_input_df(spark, "raw_stops", records("stop_id stop_name", *stops))

    def read_register():
        return warehouse.table(stop_register.REGISTER).drop("stop_lat", "stop_lon")

    stop_register.init_register(
        warehouse, make_snapshot(("1", "Elm"), ("2", "Fir"), (None, "Oak"))
    )
    updated_stops = [("1", " Ash "), ("1", None), ("3", "")]
    expected = [
        ("1", "Ash", "updated", "Elm", ["Elm"]),
        ("2", "Fir", "retired", None, []),
        ("3", None, "inserted", None, []),
    ]
    assert stop_register.merge_edition(warehouse, make_snapshot(*updated_stops))
    assert not stop_register.merge_edition(
        warehouse, make_snapshot(*reversed(updated_stops))
    )
    assert_rows(read_register(), expected)

    assert stop_register.merge_edition(warehouse, make_snapshot(("1", "Yew")))
    assert_rows(
        read_register().filter("stop_id = '1'"),
        [("1", "Yew", "updated", "Ash", ["Elm", "Ash"])],
    )
