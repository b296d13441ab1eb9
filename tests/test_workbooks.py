"""Tests for reading XLSX workbooks, using synthetic data."""

import pytest

from tests.support.compare import assert_rows
from tests.support.files import NumberCell, RawXmlCell, make_workbook
from tests.support.tables import frame
from transitlake.errors import RejectedInput, rejecting_bad_input
from transitlake.sources import workbooks
from transitlake.sources.delay_logs import read_delay_logs


def read_sheet_rows(spark, **content_by_path: bytes):
    files_df = frame(
        spark, "path string, content binary", list(content_by_path.items())
    )
    return workbooks.rows(workbooks.blocks(files_df)).select("path", "row_no", "cells")


def test_cell_values_are_converted_to_strings(spark):
    expected_by_cell = {
        " padded\t": " padded\t",
        "a & <b> é": "a & <b> é",
        NumberCell("10"): "10",
        NumberCell("10.0"): "10.0",
        NumberCell("-7.5"): "-7.5",
        NumberCell("1E-2"): "0.01",
        NumberCell("43725", "date"): "2019-09-17 00:00:00",
        NumberCell("43725.75", "custom date"): "2019-09-17 18:00:00",
        NumberCell("0.354166666666666", "time"): "08:30:00",
        NumberCell("0.9999999", "custom time"): "00:00:00",
        NumberCell("3", "with unit"): "3",
        RawXmlCell('t="b"><v>1</v>'): "True",
        RawXmlCell('t="d"><v>2019-09-17T08:30:00.000Z</v>'): "2019-09-17 08:30:00",
        RawXmlCell('t="d"><v>2019-09-17</v>'): "2019-09-17 00:00:00",
        RawXmlCell('t="d"><v>08:30</v>'): "08:30:00",
        RawXmlCell('t="e"><v>#N/A</v>'): "#N/A",
        RawXmlCell('t="str"><f>A1</f><v>cached</v>'): "cached",
        RawXmlCell(
            't="inlineStr"><is><r><t>two </t></r><r><t>runs</t></r></is>'
        ): "two runs",
    }
    content_by_path = {
        "inline": make_workbook({1: list(expected_by_cell)}),
        "shared": make_workbook(
            {1: list(expected_by_cell)}, shared=True, after_notes=True
        ),
    }
    assert_rows(
        read_sheet_rows(spark, **content_by_path),
        [(path, 1, list(expected_by_cell.values())) for path in content_by_path],
    )


def test_omitted_rows_and_cells(spark):
    blank_cell = RawXmlCell('s="1">')
    sparse_rows = {
        2: [None, "b", blank_cell],
        3: [blank_cell],
        5: [None] * 27 + ["ab"],
        6: [blank_cell],
        9: [],
    }
    expected = [[], [None, "b"], [], [], [None] * 27 + ["ab"]]
    actual_df = read_sheet_rows(
        spark, sparse=make_workbook(sparse_rows), empty=make_workbook({})
    )
    assert_rows(
        actual_df,
        [("sparse", row_no, row) for row_no, row in enumerate(expected, start=1)],
    )


def test_dates_use_workbook_epoch(spark):
    workbook = make_workbook(
        {1: [NumberCell("1", "date")]}, settings='<workbookPr date1904="1"/>'
    )
    assert_rows(
        read_sheet_rows(spark, mac=workbook), [("mac", 1, ["1904-01-02 00:00:00"])]
    )


def test_multi_block_sheet_preserves_header_and_row_numbers(spark):
    last_row_no = 2 * workbooks.ROWS_PER_BLOCK + 5
    data_rows = {
        row_no: [NumberCell(str(row_no)), ""] for row_no in range(2, last_row_no + 1)
    }
    workbook = make_workbook({1: [" Min Delay", "Line"], **data_rows})
    files_df = frame(
        spark, "path string, format string, content binary", [("log", "XLSX", workbook)]
    )
    expected = [(row_no - 1, str(row_no), None) for row_no in data_rows]
    assert_rows(
        read_delay_logs(files_df).select("record_no", "min_delay", "route"), expected
    )


def test_format_is_inferred_from_content_only_when_missing(spark):
    workbook = make_workbook({1: ["Line"], 2: ["7"]})
    csv_bytes = workbooks.ZIP_SIGNATURE + b",Line\n,8"
    file_rows = [("a", "", workbook), ("b", "CSV", csv_bytes), ("c", "", b"Line\n9")]
    files_df = frame(spark, "path string, format string, content binary", file_rows)
    assert_rows(read_delay_logs(files_df).select("path", "route"), zip("abc", "789"))


def test_corrupt_workbook_error_includes_file_name(spark):
    # Truncate the file to simulate corruption.
    truncated = make_workbook({1: ["a"]})[:200]
    with pytest.raises(
        RejectedInput, match="torn is not a readable"
    ), rejecting_bad_input():
        read_sheet_rows(spark, torn=truncated).count()
