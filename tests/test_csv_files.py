"""Tests for parsing feed files and CSV delay logs, using valid and malformed synthetic files."""

import csv
import io
import random

import pytest

from tests.support import by_hand
from tests.support.compare import assert_rows
from tests.support.files import EDGE_CASE_CELLS, BOM, make_csv, landed
from tests.support.tables import frame, make_input_df
from transitlake.errors import RejectedInput, rejecting_bad_input
from transitlake.quality import landed_files
from transitlake.sources.catalog import Resource
from transitlake.sources.delay_logs import read_delay_logs
from transitlake.sources.delivery import Delivery
from transitlake.sources.feed import read_feed
from transitlake.tuning import (
    REBALANCE_FILE_THRESHOLD,
    LARGE_FILE_BYTES,
    RECORDS_PER_BLOCK,
)

ARCHIVE = Resource("gtfs", None, "feed", "Schedule", "ZIP", None, None)
NINE_CELLS = b"1,2,3,4,5,6,7,8,9"


def read_routes(files_df):
    return read_feed(Delivery([ARCHIVE], files_df), ["routes"])["routes"]


def make_route_files(spark, *contents: bytes):
    files = [
        landed("feed", f"{i}/routes.txt", content) for i, content in enumerate(contents)
    ]
    return make_input_df(spark, "feed_files", files)


def logs(spark, *contents: bytes):
    files = [("log", str(i), "CSV", content) for i, content in enumerate(contents)]
    return frame(
        spark, "resource_id string, path string, format string, content binary", files
    )


@pytest.mark.parametrize("to_even_out", [0, 8], ids=["in place", "shuffled"])
def test_feed_round_trip_preserves_cell_values(spark, configure, to_even_out):
    configure({RECORDS_PER_BLOCK.key: 3, LARGE_FILE_BYTES.key: 200})
    configure({REBALANCE_FILE_THRESHOLD.key: to_even_out})
    rng = random.Random(0)
    contents = [
        [rng.choices(EDGE_CASE_CELLS, k=9) for _ in range(1 + i % 11)]
        for i in range(200)
    ]
    files_df = make_route_files(
        spark, b"", *(make_csv(rng, records) for records in contents)
    )
    assert_rows(
        read_routes(files_df),
        [record for records in contents for record in records[1:]],
    )


def test_long_cell_is_not_truncated(spark):
    long_text = 'ab"\n,' * 200_000
    content = make_csv(random.Random(0), [["header"], [long_text] * 9])
    assert_rows(read_routes(make_route_files(spark, content)), [[long_text] * 9])


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        (b"1,2", "record 1 of feed/1/routes.txt has 2 cells instead of 9"),
        (NINE_CELLS + b",10", "has 10 cells instead of 9"),
        (NINE_CELLS + b"\n\n", "record 2 of feed/1/routes.txt has 1 cells"),
        (b'1,2,3,4,5,6,7,8,"9\n', "feed/1/routes.txt ends inside a quoted cell"),
        (NINE_CELLS + b"\xff", "feed/1/routes.txt is not valid UTF-8"),
    ],
)
def test_malformed_feed_file_is_rejected_even_on_count(spark, body, reason):
    files_df = make_route_files(spark, b"header\n" + NINE_CELLS, b"header\n" + body)
    with pytest.raises(RejectedInput, match=reason), rejecting_bad_input():
        read_routes(files_df).count()


def test_feed_file_validation_statuses(spark):
    cases = {
        b"": ("ok", 0, 0),
        BOM: ("ok", 0, 0),
        b"any,header": ("ok", 0, 0),
        BOM + b'"two\nlines"\r\n' + NINE_CELLS: ("ok", 1, 0),
        b"h\n" + NINE_CELLS + b'" wide\n' + NINE_CELLS: ("ok", 2, 0),
        b"h\n" + NINE_CELLS + b"\n\n1,2\n": ("ragged", 3, 2),
        b'h\n1,2\n"a""': ("open_quote", None, None),
        b'"h\n' + NINE_CELLS: ("open_quote", None, None),
        b'h\n1,2\n"\xc3': ("bad_encoding", None, None),
    }
    expected = [
        (f"feed/{n}/routes.txt", *outcome) for n, outcome in enumerate(cases.values())
    ]
    assert_rows(
        landed_files.validate_feed_files(make_route_files(spark, *cases)), expected
    )


def test_log_parsing_matches_python_reference_for_random_layouts(spark, configure):
    configure({RECORDS_PER_BLOCK.key: 2, LARGE_FILE_BYTES.key: 60})
    rng = random.Random(0)
    headers = [
        "Date",
        "REPORT DATE",
        " Line\t",
        "route",
        "Min Delay",
        "Delay\n",
        "",
        "Run",
        "Code",
    ]
    contents = []
    for _ in range(150):
        buffer = io.StringIO()
        body = [
            rng.choices(EDGE_CASE_CELLS, k=rng.randrange(9))
            for _ in range(rng.randrange(6))
        ]
        csv.writer(buffer).writerows(
            [rng.choices(headers, k=rng.randrange(1, 7)), *body]
        )
        trailing_chars = "".join(rng.choices('a,"\r\n', k=rng.randrange(8)))
        contents.append(
            rng.choice([b"", BOM]) + (buffer.getvalue() + trailing_chars).encode()
        )
    expected = [
        ("log", str(i), record_no, *record.values())
        for i, content in enumerate(contents)
        for record_no, record in enumerate(by_hand.parse_log_records(content), start=1)
    ]
    assert_rows(read_delay_logs(logs(spark, *contents, b"", BOM)), expected)


def test_uses_last_duplicate_column_and_preserves_blank_rows(spark):
    content = b'Delay,Line,Min Delay,Run\n1, 7 ,2,x,surplus\n\n3,""\n'
    df = read_delay_logs(logs(spark, content)).select(
        "record_no", "route", "min_delay", "day"
    )
    assert_rows(
        df, [(1, " 7 ", "2", None), (2, None, None, None), (3, None, None, None)]
    )


def test_header_layouts(spark):
    header = b"Date,Line,route,Time,Day,Station,Code,Delay,,Run"
    files_df = logs(spark, header + b"\n1", BOM + header.upper(), b"")
    layout = "date|line|route|time|day|station|code|delay||run"
    expected = (
        "log",
        layout,
        2,
        ["", "run"],
        ["direction", "min_gap", "vehicle"],
        ["route"],
    )
    assert_rows(landed_files.header_layouts(files_df), [expected])


def test_splits_records_into_valid_and_quarantine_tables(spark, warehouse):
    content = (
        b"Date,Line,Delay\n1/2/2024,7 ELM, 5\n2024,7 ELM,10.0\n\n2024,7 ELM,10.0\n"
    )
    landed_files.quarantine_delays(
        warehouse, logs(spark, content).selectExpr("*", "2024 AS year")
    )
    valid_df, quarantine_df = warehouse.tables(
        landed_files.VALID_DELAYS, landed_files.QUARANTINE
    )
    assert_rows(
        valid_df.select("record_no", "route", "min_delay"),
        [(1, "7", 5), (3, None, None)],
    )
    expected = [
        (record_no, "7 ELM", ["report_date", "min_delay"]) for record_no in (2, 4)
    ]
    assert_rows(
        quarantine_df.select("record_no", "route", "reasons.column_name"), expected
    )
