"""Tests for warehouse jobs on two datasets, against SQL and Python reference implementations."""

import re
from collections import Counter, defaultdict
from operator import itemgetter

import pytest

from tests.support import by_hand
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    parametrize_queries,
    rows,
    run_sql,
)
from tests.support.editions import make_messy_editions
from tests.support.files import landed, make_catalog_entry
from tests.support.publisher import FakePublisher
from tests.support.tables import write_tables
from transitlake.schemas import (
    DELAY_COLUMNS,
    DELAY_HEADERS,
    DELAY_LINEAGE,
    FEED_COLUMNS,
)
from transitlake.specs import collect_sql_specs

SPECS = collect_sql_specs()

with_lineage = itemgetter(*DELAY_COLUMNS, *DELAY_LINEAGE)


def run_reference_sql(name: str, data_dir: str) -> list[tuple]:
    return rows(run_sql(SPECS[name], data_dir))


def rows_by_year(delays: list[dict]) -> Counter:
    return Counter(row["_year"] for row in delays)


@pytest.fixture(scope="module", params=["sample", "messy"])
def data_dir(request, sample, folder_of):
    return (
        sample
        if request.param == "sample"
        else folder_of(**make_messy_editions(seed=5))
    )


@pytest.fixture(scope="module")
def feed(data_dir):
    return by_hand.read_feed_tables(data_dir)


@pytest.fixture(scope="module")
def logs(data_dir):
    return by_hand.logs_by_year(data_dir)


@pytest.fixture(scope="module")
def loaded(data_dir, feed, logs, tmp_path_factory):
    """Return a data directory whose raw tables hold the expected bronze layer after a full run."""
    tables = {f"raw_{name}": records for name, records in feed.items()}
    delays = by_hand.expected_bronze_delays(data_dir, logs)
    return write_tables(tmp_path_factory.mktemp("loaded"), raw_delay=delays, **tables)


@parametrize_queries(*collect_sql_specs("plans"))
def test_stages_match_sql(result, query, data_dir):
    assert_matches_sql(result, SPECS[query], data_dir)


@parametrize_queries("bronze_feed_load")
def test_feed_load(result, feed):
    expected = [
        (name, list(row.values())) for name, records in feed.items() for row in records
    ]
    assert_rows(result, expected)


@parametrize_queries("bronze_delay_load")
def test_delay_load(result, data_dir, logs):
    expected = map(with_lineage, by_hand.expected_bronze_delays(data_dir, logs))
    assert_rows(result, expected)


@parametrize_queries("delay_year_reload")
def test_year_reload(result, data_dir, logs):
    expected = map(with_lineage, by_hand.expected_reloaded_delays(data_dir, logs))
    assert_rows(result, expected)


@parametrize_queries("workbook_rows")
def test_workbook_rows(result, data_dir):
    expected = [
        (file["path"], row_no, cells)
        for resource in by_hand.list_resources(data_dir, "delay")
        if str(resource["format"]).upper() == "XLSX"
        for file in by_hand.get_resource_files(data_dir, "delay_files", resource)
        for row_no, cells in enumerate(by_hand.sheet(file["content"]), start=1)
    ]
    assert_rows(result, expected)


@parametrize_queries("full_run")
def test_full_run(result, loaded):
    _, route_id, short_name, _, trips = min(
        run_reference_sql("top_routes_by_trips", loaded)
    )
    (stops,), (delay,) = run_reference_sql(
        "avg_stops_per_route", loaded
    ), run_reference_sql("avg_delay", loaded)
    assert_rows(result, [(*stops, route_id, short_name, trips, *delay)])


@parametrize_queries("staged_run_restart")
def test_restarted_run_matches_uninterrupted_run(result, loaded):
    bronze = ("routes", "trips", "stops", "stop_times", "delay")
    silver = ("routes", "trips", "stop_times", "delay", "route_xref")
    gold = (
        "avg_stops_per_route",
        "route_trip_counts",
        "avg_delay",
        "avg_delay_by_route",
    )
    expected = [
        *(
            ("bronze", name, len(by_hand.table(loaded, f"raw_{name}")))
            for name in bronze
        ),
        *(
            ("silver", name, len(run_reference_sql(f"silver_{name}", loaded)))
            for name in silver
        ),
        *(("gold", name, len(run_reference_sql(name, loaded))) for name in gold),
    ]
    assert_rows(result, expected)


@parametrize_queries("refresh_run")
def test_refresh_run(result, data_dir, feed, logs, tmp_path):
    delays = by_hand.expected_reloaded_delays(data_dir, {2024: logs[2024]})
    refreshed_dir = write_tables(tmp_path, raw_delay=delays, raw_routes=feed["routes"])
    matched = {
        row[0]
        for row in run_reference_sql("silver_route_xref", refreshed_dir)
        if row[-1]
    }
    expected = [
        (*row, row[0] in matched)
        for row in run_reference_sql("avg_delay_by_route", refreshed_dir)
    ]
    assert_rows(result, expected)


@parametrize_queries("reset_and_rescope")
def test_reset_and_rescope(result, data_dir, feed, logs):
    old_delays = by_hand.table(data_dir, "raw_delay")
    old_stop_time_count = len(by_hand.table(data_dir, "raw_stop_times"))
    new_delays = by_hand.expected_bronze_delays(data_dir, {2024: logs[2024]})
    expected = [
        (
            "before",
            len(old_delays),
            old_stop_time_count,
            sorted(rows_by_year(old_delays)),
            True,
        ),
        ("reset", 0, 0, [], False),
        ("after", len(new_delays), len(feed["stop_times"]), [2024], True),
    ]
    assert_rows(result, expected)


@parametrize_queries("silver_feed_publish")
def test_silver_feed_versions(result, data_dir, feed):
    keys = {"routes": "route_id", "trips": "trip_id", "stop_times": "stop_id"}
    versions = {
        "old": {name: by_hand.table(data_dir, f"raw_{name}") for name in keys},
        "new": feed,
    }
    expected = [
        (
            version,
            name,
            len(tables[name]),
            len({row[column] for row in tables[name]} - {None}),
        )
        for version, tables in versions.items()
        for name, column in keys.items()
    ]
    assert_rows(result, expected)


@parametrize_queries("feed_reload_rollback")
def test_only_valid_archive_is_committed(result, data_dir, feed):
    valid_id, *invalid_ids = (
        archive["resource_id"] for archive in by_hand.list_archives(data_dir)
    )
    expected = [
        (archive, name, archive == valid_id, len(records))
        for archive in (valid_id, *invalid_ids)
        for name, records in feed.items()
    ]
    assert invalid_ids
    assert_rows(result, expected)


@parametrize_queries("silver_rebuild_rollback")
def test_silver_rebuild_from_superseded_logs_rolls_back(result, data_dir):
    silver = rows_by_year(by_hand.table(data_dir, "raw_delay"))
    superseded_logs = by_hand.logs_by_year(data_dir, which=0)
    bronze = rows_by_year(by_hand.expected_reloaded_delays(data_dir, superseded_logs))
    expected = [(year, bronze[year], silver[year], False) for year in bronze | silver]
    assert_rows(result, expected)


class TestRollbackQueriesOnValidInput:
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(folder_of):
        """Create a valid feed listed after an incomplete draft, plus one older delay record."""
        publisher = FakePublisher()
        return folder_of(
            catalog_resources=[
                make_catalog_entry("draft", "gtfs", -1, "Draft", "ZIP"),
                *publisher.catalog,
            ],
            feed_files=[
                landed("draft", "routes.txt", b"header"),
                *publisher.landed_files("gtfs"),
            ],
            delay_files=publisher.landed_files("delay"),
            raw_delay=[{"_year": 2020}],
        )

    @parametrize_queries("feed_reload_rollback")
    def test_valid_archive_is_committed_after_invalid_archive(self, result):
        counts = {"routes": 2, "trips": 3, "stops": 1, "stop_times": 4}
        rejected = [("draft", name, False, 0) for name in counts]
        assert_rows(
            result, rejected + [("feed", name, True, n) for name, n in counts.items()]
        )

    @parametrize_queries("silver_rebuild_rollback")
    def test_silver_is_rebuilt_from_valid_logs(self, result):
        assert_rows(
            result, [(2020, 1, 1, True), (2023, 1, 1, True), (2024, 2, 2, True)]
        )


@parametrize_queries("concurrent_backfill")
def test_concurrent_writes_match_serial_execution(result, data_dir, feed, logs):
    def measure_size(records: list[dict], columns: tuple[str, ...]) -> tuple[int, int]:
        return len(records), sum(
            len(row[name] or "") for row in records for name in columns
        )

    counts_before = rows_by_year(by_hand.table(data_dir, "raw_delay"))
    delays = by_hand.expected_reloaded_delays(data_dir, logs)
    expected = [
        (
            name,
            "all",
            len(by_hand.table(data_dir, f"raw_{name}")),
            *measure_size(feed[name], columns),
        )
        for name, columns in FEED_COLUMNS.items()
    ]
    for year in {*counts_before, *logs}:
        size_after = measure_size(
            [row for row in delays if row["_year"] == year], DELAY_COLUMNS
        )
        expected.append(("delay", str(year), counts_before[year], *size_after))
    assert_rows(result, expected)


@parametrize_queries("delay_mart_refresh")
def test_mart_refresh_preserves_surrogate_keys(result, data_dir, logs):
    def group_delays_by_member(delays: list[dict]) -> dict[tuple, list[int]]:
        minutes_by_member = defaultdict(list)
        for row in delays:
            route, location, cause = (
                (row[name] or "").strip(" ").lower()
                for name in ("route", "location", "incident")
            )
            members = {
                "route": re.match("[0-9]*", route)[0],
                "location": location,
                "cause": cause,
            }
            for member in members.items():
                minutes_by_member[member].append(int(row["min_delay"] or 0))
        return minutes_by_member

    old = group_delays_by_member(by_hand.table(data_dir, "raw_delay"))
    new = group_delays_by_member(by_hand.expected_reloaded_delays(data_dir, logs))
    keys = rows(result.select(["dimension", "member", "key_before", "key_after"]))
    assert len(
        {(dimension, key) for dimension, _, _, key in keys if key is not None}
    ) == len(keys)
    assert all(
        before == (key if tuple(name) in old else None) for *name, before, key in keys
    )
    expected = [
        (*name, len(old[name]), len(new[name]), sum(new[name])) for name in {*old, *new}
    ]
    assert_rows(result.drop_columns(["key_before", "key_after"]), expected)


@parametrize_queries("stream_delay_file_ingest")
def test_streaming_ingest_counts_match_batch_load(result, data_dir, logs):
    flags_by_log = defaultdict(list)
    for row in by_hand.expected_bronze_delays(data_dir, logs):
        flags = [1, row["min_delay"] is not None, row["min_gap"] is not None]
        flags_by_log[row["_year"], row["_source_file"]].append(flags)
    assert_rows(
        result, [(*log, *map(sum, zip(*flags))) for log, flags in flags_by_log.items()]
    )


@parametrize_queries("incremental_delay_load")
def test_incremental_load(result, data_dir, logs):
    reload_plan = run_reference_sql("resources_to_reload", data_dir)
    actions = {year: (action, files) for _, _, year, files, _, action in reload_plan}
    changed_logs = {
        year: log for year, log in logs.items() if actions[year][0] == "load"
    }
    counts_before = rows_by_year(by_hand.table(data_dir, "raw_delay"))
    counts_after = rows_by_year(
        by_hand.expected_reloaded_delays(data_dir, changed_logs)
    )
    expected = []
    for year in {*logs, *counts_before}:
        action, files = actions.get(year, (None, 0))
        status = {"load": "loaded", "skip": "skipped"}.get(action, "kept")
        expected.append((year, status, counts_before[year], counts_after[year], files))
    assert_rows(result, expected)


@parametrize_queries("stops_upsert")
def test_stops_upsert(result, data_dir, feed):
    def deduplicate(stops: list[dict]) -> dict[str, tuple]:
        versions = defaultdict(list)
        for stop in stops:
            attributes = itemgetter("stop_name", "stop_lat", "stop_lon")(stop)
            cleaned = tuple((text or "").strip(" ") or None for text in attributes)
            versions[stop["stop_id"]].append(cleaned)
        versions.pop(None, None)
        return {
            stop_id: min(
                candidates, key=lambda row: [(text is None, text or "") for text in row]
            )
            for stop_id, candidates in versions.items()
        }

    old = deduplicate(by_hand.table(data_dir, "raw_stops"))
    new = deduplicate(feed["stops"])
    expected = [(stop, *old[stop], "retired", None) for stop in old.keys() - new.keys()]
    expected += [
        (stop, *new[stop], "inserted", None) for stop in new.keys() - old.keys()
    ]
    for stop in old.keys() & new.keys():
        status = "unchanged" if old[stop] == new[stop] else "updated"
        previous_name = old[stop][0] if old[stop][0] != new[stop][0] else None
        expected.append((stop, *new[stop], status, previous_name))
    assert_rows(result, expected)


@parametrize_queries("feed_file_validation")
def test_feed_file_validation(result, data_dir):
    expected = [
        (file["path"], *by_hand.validate_feed_file(file))
        for file in by_hand.table(data_dir, "feed_files")
        if file["file_name"].removesuffix(".txt") in FEED_COLUMNS
    ]
    assert {row[1] for row in expected} == {
        "ok",
        "ragged",
        "open_quote",
        "bad_encoding",
    }
    assert_rows(result, expected)


@parametrize_queries("delay_header_drift")
def test_header_drift(result, data_dir):
    layouts = Counter(
        (file["resource_id"], tuple(by_hand.parse_log_header(file["content"])))
        for file in by_hand.table(data_dir, "delay_files")
    )
    expected = []
    for (resource_id, header), file_count in layouts.items():
        counts = {
            column: sum(map(header.count, names))
            for column, names in DELAY_HEADERS.items()
        }
        unknown = sorted(set(header).difference(*DELAY_HEADERS.values()))
        missing = sorted(column for column in counts if counts[column] == 0)
        duplicated = sorted(column for column in counts if counts[column] > 1)
        expected.append(
            (resource_id, "|".join(header), file_count, unknown, missing, duplicated)
        )
    assert_rows(result, expected)


@parametrize_queries("delay_quarantine")
def test_quarantine(result, data_dir, tmp_path):
    """Use the reference SQL to find unparseable values, reusing `_year` as the record index."""
    raw_records = [
        (file["path"], record_no, record)
        for file in by_hand.table(data_dir, "delay_files")
        for record_no, record in enumerate(
            by_hand.parse_log_records(file["content"]), start=1
        )
    ]
    indexed = [
        record | {"_year": index} for index, (_, _, record) in enumerate(raw_records)
    ]
    parsed_table = run_sql(
        SPECS["silver_delay"], write_tables(tmp_path, raw_delay=indexed)
    )
    expected = []
    for parsed_row in parsed_table.to_pylist():
        path, record_no, record = raw_records[parsed_row["year"]]
        for column in ("report_date", "min_delay", "min_gap", "vehicle"):
            if record[column] is not None and parsed_row[column] is None:
                expected.append((path, record_no, column, record[column]))
    assert expected
    assert_rows(result, expected)
