"""Plain Python reference parsers for a data directory's landed files, used to verify the loaders."""

import csv
import io
import re
import zipfile
from datetime import datetime, timedelta
from functools import cache
from xml.dom import minidom

import pyarrow.parquet as pq

from transitlake.schemas import DELAY_HEADERS, DELAY_LINEAGE, FEED_COLUMNS
from transitlake.sources.tables import table_path


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def get_resource_files(data_dir: str, table_name: str, resource: dict) -> list[dict]:
    resource_id = resource["resource_id"]
    return [
        file
        for file in table(data_dir, table_name)
        if file["resource_id"] == resource_id
    ]


def list_resources(data_dir: str, dataset: str) -> list[dict]:
    resources = table(data_dir, "catalog_resources")
    dataset_resources = (
        resource for resource in resources if resource["dataset"] == dataset
    )
    return sorted(dataset_resources, key=lambda resource: resource["pos"])


def list_archives(data_dir: str) -> list[dict]:
    return [
        resource
        for resource in list_resources(data_dir, "gtfs")
        if str(resource["format"]).upper() == "ZIP"
    ]


def logs_by_year(data_dir: str, which: int = -1) -> dict[int, dict]:
    candidates = {
        year: [
            resource
            for resource in list_resources(data_dir, "delay")
            if str(resource["name"]).lower() == f"bus-delay-data-{year}"
            or (year, resource["name"]) == (2025, "Bus Delay Data since 2025.csv")
        ]
        for year in range(2014, 2026)
    }
    return {year: matches[which] for year, matches in candidates.items() if matches}


def parse_feed_records(content: bytes) -> list[list[str | None]]:
    """Parse all records in a feed file, returning `None` for unquoted empty cells."""
    text = io.StringIO(content.decode("utf-8-sig"), newline="")
    return [
        record or [None]
        for record in csv.reader(text, strict=True, quoting=csv.QUOTE_NOTNULL)
    ]


def validate_feed_file(file: dict) -> tuple:
    try:
        records = parse_feed_records(file["content"])[1:]
    except UnicodeDecodeError:
        return "bad_encoding", None, None
    except csv.Error:
        return "open_quote", None, None
    num_columns = len(FEED_COLUMNS[file["file_name"].removesuffix(".txt")])
    ragged_count = sum(len(record) != num_columns for record in records)
    return "ragged" if ragged_count else "ok", len(records), ragged_count


def read_feed_tables(data_dir: str) -> dict[str, list[dict]]:
    files = get_resource_files(data_dir, "feed_files", list_archives(data_dir)[0])
    return {
        name: [
            dict(zip(columns, record, strict=True))
            for file in files
            if file["file_name"] == f"{name}.txt"
            for record in parse_feed_records(file["content"])[1:]
        ]
        for name, columns in FEED_COLUMNS.items()
    }


@cache
def sheet(content: bytes) -> list[list[str | None]]:
    """Parse a workbook's active sheet, assuming styles 1 and 2 are dates and style 3 is a time."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list[minidom.Element]:
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(node: minidom.Node) -> str:
        return node.nodeValue or "".join(map(get_text, node.childNodes))

    shared_strings = [
        get_text(item) for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    active_tab = int(
        find_elements("xl/workbook.xml", "workbookView")[0].getAttribute("activeTab")
    )
    grid: dict[int, dict[int, str]] = {}
    for cell in find_elements(f"xl/worksheets/sheet{active_tab + 1}.xml", "c"):
        value = get_text(cell)
        style = cell.getAttribute("s")
        if cell.getAttribute("t") == "s":
            value = shared_strings[int(value)]
        elif style in ("1", "2", "3"):
            timestamp = datetime(1899, 12, 30) + timedelta(
                days=float(value), seconds=0.5
            )
            value = timestamp.strftime(
                "%H:%M:%S" if style == "3" else "%Y-%m-%d %H:%M:%S"
            )
        col_letter, row_number = re.fullmatch(
            r"([A-Z])(\d+)", cell.getAttribute("r")
        ).groups()
        grid.setdefault(int(row_number), {})[ord(col_letter) - ord("A")] = value
    sparse_rows = (
        grid.get(row_number, {}) for row_number in range(1, max(grid, default=0) + 1)
    )
    return [
        [row.get(col_index) for col_index in range(max(row, default=-1) + 1)]
        for row in sparse_rows
    ]


def parse_log_rows(content: bytes) -> list[list[str | None]]:
    if zipfile.is_zipfile(io.BytesIO(content)):
        return sheet(content)
    return list(csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")))


def parse_log_header(content: bytes) -> list[str]:
    return [(cell or "").strip().lower() for cell in parse_log_rows(content)[0]]


def parse_log_records(content: bytes) -> list[dict]:
    header = parse_log_header(content)

    def get_value(row: list, aliases: tuple[str, ...]) -> str | None:
        padded_row = row + [None] * len(header)
        matches = [
            cell or None for name, cell in zip(header, padded_row) if name in aliases
        ]
        return matches[-1] if matches else None

    return [
        {column: get_value(row, aliases) for column, aliases in DELAY_HEADERS.items()}
        for row in parse_log_rows(content)[1:]
    ]


def expected_bronze_delays(data_dir: str, logs: dict[int, dict]) -> list[dict]:
    return [
        record | dict(zip(DELAY_LINEAGE, (year, log["name"], log["last_modified"])))
        for year, log in logs.items()
        for file in get_resource_files(data_dir, "delay_files", log)
        for record in parse_log_records(file["content"])
    ]


def expected_reloaded_delays(data_dir: str, logs: dict[int, dict]) -> list[dict]:
    unchanged_rows = [
        row for row in table(data_dir, "raw_delay") if row["_year"] not in logs
    ]
    return unchanged_rows + expected_bronze_delays(data_dir, logs)
