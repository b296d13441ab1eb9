"""Builders for synthetic CSV files, workbooks and catalog entries."""

import io
import random
import zipfile
from dataclasses import dataclass
from xml.sax.saxutils import escape

from transitlake.schemas import FEED_COLUMNS

BOM = b"\xef\xbb\xbf"
EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    "a",
    "a,b",
    '"',
    '""',
    'a"b',
    "a\nb",
    "\r\n",
    "é😀",
    "\\",
    "\\N",
]

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

# Cell styles in every generated workbook, each a built-in format id or a custom format code.
STYLES = {
    "general": 0,
    "date": 14,
    "custom date": r"yyyy\-mm\-dd",
    "time": 20,
    "custom time": "hh:mm",
    "with unit": '[Red]0 "days"',
}


@dataclass(frozen=True)
class NumberCell:
    stored: str
    style: str = "general"


@dataclass(frozen=True)
class RawXmlCell:
    """A cell defined by the raw XML that follows its address attribute."""

    text: str


def make_workbook(
    rows: dict[int, list],
    shared: bool = False,
    after_notes: bool = False,
    settings: str = "",
) -> bytes:
    """Build a workbook whose active sheet has `rows`, keyed by row number. Omit `None` cells."""
    shared_strings: list[str] = []

    def render_cell(value, address: str) -> str:
        if isinstance(value, RawXmlCell):
            return f'<c r="{address}" {value.text}</c>'
        if isinstance(value, NumberCell):
            style_index = list(STYLES).index(value.style)
            return f'<c r="{address}" s="{style_index}"><v>{value.stored}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: list) -> str:
        non_null_values = (
            (col_index, value)
            for col_index, value in enumerate(values)
            if value is not None
        )
        cells_xml = "".join(
            render_cell(value, f"{_column_letters(col_index)}{row_number}")
            for col_index, value in non_null_values
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    sheets = {
        "sheet1": "".join(
            render_row(row_number, values) for row_number, values in rows.items()
        )
    }
    if after_notes:
        sheets = {
            "sheet1": render_row(1, ["See the next sheet"]),
            "sheet2": sheets["sheet1"],
        }
    sheets_xml = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheets)
    relationships_xml = "".join(
        f'<Relationship Id="{name}" Target="worksheets/{name}.xml"/>' for name in sheets
    )
    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{MAIN}" xmlns:r="{DOCUMENT_RELATIONSHIPS_NS}">{settings}<bookViews><workbookView '
            f'activeTab="{len(sheets) - 1}"/></bookViews><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{relationships_xml}</Relationships>',
        "xl/styles.xml": _make_styles_xml(),
    }
    for name, data in sheets.items():
        worksheet_xml = (
            f'<worksheet xmlns="{MAIN}"><sheetData>{data}</sheetData></worksheet>'
        )
        parts[f"xl/worksheets/{name}.xml"] = worksheet_xml
    if shared:
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{MAIN}">{"".join(shared_strings)}</sst>'
        )
    return make_zip(parts)


def _column_letters(col_index: int) -> str:
    return (_column_letters(col_index // 26 - 1) if col_index >= 26 else "") + chr(
        ord("A") + col_index % 26
    )


def _make_styles_xml() -> str:
    formats, styles = [], []
    for format_id, style in enumerate(STYLES.values(), start=164):
        if isinstance(style, str):
            formats.append(f"<numFmt numFmtId='{format_id}' formatCode='{style}'/>")
        styles.append(
            f'<xf numFmtId="{format_id if isinstance(style, str) else style}"/>'
        )
    return (
        f'<styleSheet xmlns="{MAIN}"><numFmts>{"".join(formats)}</numFmts>'
        f'<cellXfs>{"".join(styles)}</cellXfs></styleSheet>'
    )


def make_zip(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_csv(rng: random.Random, records: list[list]) -> bytes:
    """Serialize records as CSV, randomizing the BOM and line endings. Leave `None` cells empty."""

    def format_cell(value: str | None) -> str:
        if value is None:
            return ""
        must_quote = value == "" or any(char in value for char in ',"\r\n')
        return '"{}"'.format(value.replace('"', '""')) if must_quote else value

    line_ending = rng.choice(["\n", "\r\n"])
    text = line_ending.join(",".join(map(format_cell, record)) for record in records)
    return rng.choice([b"", BOM]) + (text + rng.choice(["", line_ending])).encode()


def member(table: str, records: list[dict]) -> bytes:
    """Build a feed file with a header and the given records. Values must not need quoting."""
    columns = FEED_COLUMNS[table]
    lines = [
        columns,
        *([record.get(column, "") for column in columns] for record in records),
    ]
    return "".join(",".join(line) + "\n" for line in lines).encode()


def make_catalog_entry(
    resource_id: str, dataset: str, pos: int, name: str | None, file_format: str | None
) -> dict:
    return {
        "resource_id": resource_id,
        "dataset": dataset,
        "pos": pos,
        "name": name,
        "format": file_format,
        "url": f"https://data.example/{resource_id}",
        "last_modified": "2026-03-01T10:00:00.000001",
    }


def landed(resource_id: str, path: str, content: bytes) -> dict:
    return {
        "resource_id": resource_id,
        "path": f"{resource_id}/{path}",
        "file_name": path.rsplit("/", 1)[-1],
        "content": content,
    }
