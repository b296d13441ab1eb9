"""Tests for the input formats each parser accepts and for exact arithmetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_rows
from tests.support.tables import frame
from transitlake.errors import RejectedInput, rejecting_bad_input
from transitlake.functions import parsing, text
from transitlake.functions.numeric import exact_ratio, floor_div

# For each parser: valid inputs mapped to expected values, and invalid inputs that return null.
CASES = {
    parsing.read_int: (
        {
            "10": 10,
            " +7 ": 7,
            "-0": 0,
            "007": 7,
            "2147483647": 2**31 - 1,
            "-2147483648": -(2**31),
        },
        [
            "",
            " ",
            "+",
            "10.0",
            "10.",
            "1e3",
            "n/a",
            "2147483648",
            "\t1",
            "1\n",
            "1 2",
            "٣",
            "1L",
        ],
    ),
    parsing.read_decimal: (
        {"1": 1.0, " -43.50 ": -43.5, "+0.25": 0.25},
        ["", ".5", "5.", "1e3", "NaN", "Infinity", "1,5", "1d"],
    ),
    parsing.read_date: (
        {
            "2019-09-17": date(2019, 9, 17),
            " 2019-9-7 ": date(2019, 9, 7),
            "2019-09-17 23:59:59": date(2019, 9, 17),
            "2019-09-17T0:00": date(2019, 9, 17),
            "1/2/2014": date(2014, 1, 2),
            "02/29/2024": date(2024, 2, 29),
            "7-SEP-19": date(2019, 9, 7),
            "31-dec-99": date(2099, 12, 31),
        },
        [
            "",
            "2024",
            "2024-01",
            "2019-03-04 tbc",
            "2019-03-04T",
            "2019-03-04 25:00",
            "2023-02-29",
            "2/30/2019",
            "17/9/2019",
            "9/17/19",
            "31-Sep-19",
            "17-Sept-19",
        ],
    ),
    parsing.read_clock_time: (
        {"0:00": 0, " 8:05 ": 29100, "08:05:09": 29109, "23:59:59": 86399},
        ["", "24:00", "8:5", "8:60", "0830", "8:05 AM", "8:05:60"],
    ),
    parsing.read_feed_time: (
        {"0:00:00": 0, " 8:05:09 ": 29109, "25:30:00": 91800, "99:59:59": 359999},
        ["", "8:05", "100:00:00", "8:60:00", "-1:00:00", "08:00:00\n"],
    ),
    parsing.read_instant: (
        {
            "2026-03-01T10:00:00.000001": datetime(2026, 3, 1, 10, 0, 0, 1),
            "2026-03-01T10:00:00+02:00": datetime(2026, 3, 1, 8),
            "2026-03-01": datetime(2026, 3, 1),
        },
        ["", "soon"],
    ),
    text.route_number: (
        {"102": "102", " 102 ELM": "102", "102A": "102", "089": "089"},
        ["", "SPARE", "A1", "\t1", "-1"],
    ),
    text.trimmed: ({" a  b ": "a  b", "\ta\n": "\ta\n"}, ["", "   "]),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_parses_valid_inputs_and_returns_null_for_invalid(
    spark, configure, reader, ansi
):
    configure(
        {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": "Asia/Kathmandu"}
    )
    valid_cases, invalid_inputs = CASES[reader]
    expected = valid_cases | dict.fromkeys([None, *invalid_inputs])
    input_df = frame(spark, "cell string", [(cell,) for cell in expected])
    assert_rows(input_df.select("cell", reader("cell")), expected.items())


def test_parse_strict_preserves_nulls_and_reports_invalid_value(spark):
    parsed = parsing.parse_strict(parsing.read_int, "cell")
    assert_rows(
        frame(spark, "cell string", [("1",), (None,)]).select(parsed), [(1,), (None,)]
    )
    with pytest.raises(
        RejectedInput, match='unreadable cell: "10.0"'
    ), rejecting_bad_input():
        frame(spark, "cell string", [("1",), ("10.0",)]).select(parsed).collect()


def test_ratios_round_half_away_from_zero(spark):
    expected = [
        (201, 200, Decimal("1.01")),
        (-201, 200, Decimal("-1.01")),
        (57, 200, Decimal("0.29")),
        (5 * 10**12 - 1, 10**15, Decimal("0.00")),
        (2**63 - 1, 1, Decimal(2**63 - 1).quantize(Decimal("0.01"))),
        (0, 0, None),
    ]
    input_df = frame(spark, "total bigint, n bigint", expected)
    assert_rows(input_df.select("*", exact_ratio(col("total"), col("n"))), expected)


def test_floor_div_rounds_toward_negative_infinity(spark):
    expected = [(a, b, a // b) for a in (-7, -6, 0, 7, 2**60 + 1) for b in (1, 2, 3)]
    input_df = frame(spark, "a bigint, b bigint", expected)
    assert_rows(input_df.select("*", floor_div(col("a"), col("b"))), expected)
