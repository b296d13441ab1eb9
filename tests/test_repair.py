"""Tests comparing the repaired feed export with a pure Python reference implementation."""

import random
import re

import pytest

from tests.support import by_hand
from tests.support.compare import assert_rows, parametrize_queries, rows
from tests.support.files import EDGE_CASE_CELLS
from tests.support.messy import make_messy_tables
from tests.support.tables import records
from transitlake.operators import joins
from transitlake.plans.layers import FEED_TABLES, seeded_warehouse
from transitlake.quality import repair
from transitlake.quality.queries import clean_feed_export
from transitlake.schemas import FEED_COLUMNS
from transitlake.storage.scratch import save
from transitlake.storage.warehouse import TableChange
from transitlake.tuning import MAX_GROUP_ROWS, ROWS_PER_TASK

PRIMARY_KEYS = {
    "routes": ["route_id"],
    "stops": ["stop_id"],
    "trips": ["trip_id"],
    "stop_times": ["trip_id", "stop_sequence"],
}
PARENT_TABLES = {"trips": ["routes"], "stop_times": ["trips", "stops"]}


def expected_repair_outcomes(data_dir: str) -> list[tuple]:
    def parse_key_value(row: dict, column: str) -> str | int | None:
        if column != "stop_sequence":
            return row[column] or None
        is_integer = re.fullmatch(r" *[+-]?[0-9]+ *", row[column] or "")
        return (
            int(row[column])
            if is_integer and -(2**31) <= int(row[column]) < 2**31
            else None
        )

    valid_rows, outcomes = {}, []
    for name, key_columns in PRIMARY_KEYS.items():
        valid_rows[name], columns = {}, FEED_COLUMNS[name]
        raw_rows = by_hand.table(data_dir, f"raw_{name}")
        for row in sorted(
            raw_rows, key=lambda row: [(row[c] is None, row[c]) for c in columns]
        ):
            key = tuple(parse_key_value(row, column) for column in key_columns)
            if None in key:
                outcome = "no_key"
            elif any(
                (row[PRIMARY_KEYS[p][0]],) not in valid_rows[p]
                for p in PARENT_TABLES.get(name, [])
            ):
                outcome = "orphan"
            else:
                outcome = (
                    "kept" if valid_rows[name].setdefault(key, row) is row else "repeat"
                )
            outcomes.append(
                (name, outcome, {column: row[column] for column in columns})
            )
    for _, outcome, row in outcomes:
        if outcome == "kept" and "parent_station" in row:
            if (row["parent_station"],) not in valid_rows["stops"]:
                row["parent_station"] = None
    return [(name, outcome, list(row.values())) for name, outcome, row in outcomes]


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def data_dir(request, sample, folder_of):
    synthetic = {"messy": make_messy_tables(seed=7), "empty": {}}
    return (
        folder_of(**synthetic[request.param]) if request.param in synthetic else sample
    )


@parametrize_queries("clean_feed_export")
def test_every_row_is_kept_or_quarantined(result, data_dir):
    assert_rows(result, expected_repair_outcomes(data_dir))


def test_repair_preserves_edge_case_values_and_is_idempotent(spark, folder_of):
    rng, cells = random.Random(0), [*EDGE_CASE_CELLS, "\r", "#", " padded ", "\0", "﻿"]
    routes = [
        (f"{rng.choice(cells)}{number}", *rng.choices(cells, k=8))
        for number in range(300)
    ]
    input_dir = folder_of(
        raw_routes=[dict(zip(FEED_COLUMNS["routes"], row)) for row in routes * 2]
    )
    warehouse = seeded_warehouse(spark, input_dir, *FEED_TABLES)
    repair.export_clean_feed(warehouse)
    warehouse.publish(
        [TableChange("bronze.routes", repair.read_export(warehouse, "routes"))]
    )
    repair.export_clean_feed(warehouse)
    assert_rows(repair.read_export(warehouse, "routes"), routes)
    assert_rows(warehouse.table("export.routes"), routes)
    assert rows(warehouse.table(repair.QUARANTINE)) == []
    assert len(warehouse.table("export.trips").inputFiles()) == 1


def test_validation_materializes_few_valid_rows(spark, folder_of, monkeypatch):
    valid = [(f"t{n // 100}", f"s{n % 10}", str(n % 100)) for n in range(5000)]
    invalid = [
        ("t1", "s0", " +01"),
        ("t2", "gone", "2"),
        ("gone", "s1", "1"),
        ("t3", None, "200"),
    ]
    invalid += [("t4", "s1", "n/a"), ("t5", "", "200")]
    input_dir = folder_of(
        raw_routes=records("route_id", ("r",)),
        raw_stops=records("stop_id", *((f"s{n}",) for n in range(10))),
        raw_trips=records("route_id trip_id", *(("r", f"t{n}") for n in range(50))),
        raw_stop_times=records("trip_id stop_id stop_sequence", *valid, *invalid),
    )
    saved_counts = []

    def save_and_count(df):
        saved = save(df)
        saved_counts.append(saved.metrics["count"])
        return saved

    monkeypatch.setattr(repair, "save", save_and_count)
    # A filter this small produces false positives; those valid rows must still be kept.
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 2)
    assert_rows(
        clean_feed_export(spark, input_dir), expected_repair_outcomes(input_dir)
    )
    assert sum(saved_counts) < len(valid) / 2


def test_repair_handles_hot_keys(spark, folder_of, configure):
    configure({MAX_GROUP_ROWS.key: 2, ROWS_PER_TASK.key: 50})
    ids = (
        ["hot", None, ""] * 30 + ["twice"] * 2 + [str(number) for number in range(100)]
    )
    input_dir = folder_of(
        raw_routes=records("route_id route_desc", *zip(ids, map(str, range(200))))
    )
    assert_rows(
        clean_feed_export(spark, input_dir), expected_repair_outcomes(input_dir)
    )
