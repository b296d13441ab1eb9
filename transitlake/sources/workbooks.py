"""Read the active sheet of each XLSX workbook as rows of strings.

A workbook is a ZIP archive of XML parts that Spark can't read natively, so parsing runs in Python.
Workbooks are distributed evenly across tasks, the format limits a sheet to 1,048,576 rows, and
each sheet is streamed back to the JVM in row blocks as it is parsed.
"""

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, time, timedelta
from functools import partial
from itertools import batched, chain
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from transitlake import errors

# Pickle these modules by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)

ROWS_PER_BLOCK = 1000
ZIP_SIGNATURE = b"PK\x03\x04"

_BLOCKS_PER_BATCH = 32
_MAX_WAVES = 64
_XML_BYTES_PER_READ = 8192
_BLOCK_COLUMNS = "header array<string>, first_row_no int, rows array<array<string>>"
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_VALUE = f"{_MAIN}v"
_INLINE = f"{_MAIN}is"
_TEXT = f"{_MAIN}t"
_RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

# Built-in ECMA-376 number format IDs for dates and times of day.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22}
_TIME_FORMAT_IDS = {18, 19, 20, 21, 45, 46, 47}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)

Cells = list[str | None]


def blocks(files_df: DataFrame, header_only: bool = False) -> DataFrame:
    """Parse each workbook's `content` into blocks of `header`, `first_row_no` and `rows`."""
    schema = f"{files_df.drop('content').schema.toNullable().toDDL()}, {_BLOCK_COLUMNS}"
    # Parsing costs far more than the compressed size suggests, so AQE's size-based coalescing would
    # create too few tasks. Use one partition per input file, rounded up to full task waves.
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    waves = min(len(files_df.inputFiles()) // cores + 1, _MAX_WAVES)
    repartitioned_df = files_df.repartition(waves * cores, "path")
    return repartitioned_df.mapInArrow(
        partial(_read_blocks, header_only=header_only), schema
    )


def rows(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into rows of `row_no` and `cells`.

    Rows run from 1 to the last non-empty row, and cells from column A to the row's last value.
    """
    return (
        blocks_df.selectExpr("* EXCEPT (rows)", "posexplode(rows) AS (place, cells)")
        .selectExpr("*", "first_row_no + place AS row_no")
        .drop("header", "first_row_no", "place")
    )


def _read_blocks(
    batches: Iterator[pa.RecordBatch], header_only: bool
) -> Iterator[pa.RecordBatch]:
    cells_type = pa.list_(pa.string())
    for batch in batches:
        for block_batch in batched(_iter_blocks(batch, header_only), _BLOCKS_PER_BATCH):
            source_indices, headers, first_row_nos, block_rows = zip(*block_batch)
            yield (
                batch.drop_columns("content")
                .take(list(source_indices))
                .append_column("header", pa.array(headers, cells_type))
                .append_column("first_row_no", pa.array(first_row_nos, pa.int32()))
                .append_column("rows", pa.array(block_rows, pa.list_(cells_type)))
            )


def _iter_blocks(batch: pa.RecordBatch, header_only: bool) -> Iterator[tuple]:
    for source_index, (path, content) in enumerate(
        zip(batch["path"], batch["content"])
    ):
        sheet_rows = _read_active_sheet(content.as_py(), path.as_py())
        header = next(sheet_rows, None)
        if header is not None:
            selected_rows = [header] if header_only else chain([header], sheet_rows)
            for block_no, block in enumerate(batched(selected_rows, ROWS_PER_BLOCK)):
                yield source_index, header, block_no * ROWS_PER_BLOCK + 1, block


def _read_active_sheet(content: bytes, path: str) -> Iterator[Cells]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            yield from _Workbook(archive).active_rows()
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise errors.RejectedInput(
            f"{path} is not a readable workbook: {error}"
        ) from error


class _Workbook:
    """Decodes a workbook's active sheet using its shared strings, styles and date system."""

    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        book = self._part("xl/workbook.xml")
        view = book.find(f".//{_MAIN}workbookView")
        settings = book.find(f"{_MAIN}workbookPr")
        active_index = 0 if view is None else int(view.get("activeTab", 0))
        sheet_id = book.findall(f".//{_MAIN}sheet")[active_index].get(_RELATION_ID)
        relationships = self._part("xl/_rels/workbook.xml.rels")
        target = {rel.get("Id"): rel.get("Target") for rel in relationships}[sheet_id]
        self._sheet = posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        self._from_1904 = settings is not None and settings.get("date1904") in (
            "1",
            "true",
        )
        self._strings = [
            _parse_string_item(item) for item in self._part("xl/sharedStrings.xml")
        ]
        self._number_styles = self._read_number_styles()

    def _part(self, name: str) -> ElementTree.Element:
        if name not in self._archive.namelist():
            return ElementTree.Element("absent")
        return ElementTree.fromstring(self._archive.read(name))

    def _read_number_styles(self) -> dict[str, Callable[[str], str]]:
        """Map the index of each date or time cell style to its formatter."""
        styles = self._part("xl/styles.xml")
        custom_formats = {
            int(entry.get("numFmtId")): _FORMAT_LITERALS.sub(
                "", entry.get("formatCode")
            ).lower()
            for entry in styles.iterfind(f"{_MAIN}numFmts/{_MAIN}numFmt")
        }
        formatters = {}
        for index, style in enumerate(styles.iterfind(f"{_MAIN}cellXfs/{_MAIN}xf")):
            format_id = int(style.get("numFmtId", 0))
            tokens = set(custom_formats.get(format_id, "")) & set("ymdhs")
            if format_id in _DATE_FORMAT_IDS or tokens & set("yd") or tokens == {"m"}:
                formatters[str(index)] = self._date_text
            elif format_id in _TIME_FORMAT_IDS or tokens:
                formatters[str(index)] = _format_time
        return formatters

    def active_rows(self) -> Iterator[Cells]:
        row_no = last_nonempty_row_no = 0
        for element in self._row_elements():
            row_no = int(element.get("r", row_no + 1))
            if cells := self._cells(element):
                yield from [[]] * (row_no - last_nonempty_row_no - 1)
                yield cells
                last_nonempty_row_no = row_no

    def _row_elements(self) -> Iterator[ElementTree.Element]:
        """Parse the sheet incrementally, removing yielded rows from the tree to limit memory."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(self._sheet) as sheet:
            while chunk := sheet.read(_XML_BYTES_PER_READ):
                parser.feed(chunk)
                for sheet_data in document.iterfind(f"*/{_MAIN}sheetData"):
                    yield from sheet_data[:-1]
                    del sheet_data[:-1]
        parser.close()
        yield from document.iterfind(f"*/{_MAIN}sheetData/*")

    def _cells(self, row: ElementTree.Element) -> Cells:
        cells: Cells = []
        column = 0
        for cell in row:
            address = cell.get("r")
            column = _column_number(address) if address else column + 1
            value = self._value(cell)
            if value is not None:
                while len(cells) < column - 1:
                    cells.append(None)
                cells.append(value)
        return cells

    def _value(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline = cell.find(_INLINE)
            return None if inline is None else _parse_string_item(inline)
        raw_value = cell.findtext(_VALUE)
        if not raw_value:
            return None
        if cell_type == "n":
            return self._number_styles.get(cell.get("s", "0"), _format_number)(
                raw_value
            )
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "d":
            return _format_iso_datetime(raw_value)
        return str(raw_value == "1") if cell_type == "b" else raw_value

    def _date_text(self, raw_value: str) -> str:
        days = float(raw_value)
        # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = datetime(1899, 12, 31 if days < 60 else 30)
        if self._from_1904:
            epoch = datetime(1904, 1, 1)
        try:
            return str(epoch + timedelta(seconds=round(days * 86400)))
        except OverflowError:
            return _format_number(raw_value)


def _parse_string_item(item: ElementTree.Element) -> str:
    """Return a string item's plain text, or its concatenated rich text runs."""
    plain_text = item.findtext(_TEXT)
    if plain_text is not None:
        return plain_text
    return "".join(run.findtext(_TEXT, "") for run in item.iterfind(f"{_MAIN}r"))


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_number(raw_value: str) -> str:
    return str(int(raw_value) if raw_value.lstrip("+-").isdigit() else float(raw_value))


def _format_iso_datetime(raw_value: str) -> str:
    """Format an ISO 8601 date or time to match the output for Excel serial values."""
    value_type = time if ":" in raw_value[:4] else datetime
    return str(value_type.fromisoformat(raw_value).replace(microsecond=0, tzinfo=None))


def _format_time(raw_value: str) -> str:
    minutes, second = divmod(round(float(raw_value) * 86400) % 86400, 60)
    return f"{minutes // 60:02d}:{minutes % 60:02d}:{second:02d}"
