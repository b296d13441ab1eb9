"""Normalize CSV and workbook delay logs to a fixed schema of ten string columns.

Headers drift by year and by file. Each block of rows carries its file's header, which is mapped
once per block, so any number of layouts can be read in one job without a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from transitlake.schemas import DELAY_COLUMNS, DELAY_HEADERS
from transitlake.sources import csv_text, workbooks
from transitlake.sources.catalog import Resource
from transitlake.sources.pieces import filter_first_pieces, skipped_record_count

# SQL map from each normalized header alias to its canonical column name.
HEADER_TO_COLUMN = "map({})".format(
    ", ".join(
        f"'{name}', '{column}'"
        for column, names in DELAY_HEADERS.items()
        for name in names
    )
)

_WHITE_SPACE = r"[\s\x1c-\x1f]+"
_STRIPPED_CELL = (
    rf"regexp_replace(ifnull(cell, ''), r'(?U)^{_WHITE_SPACE}|{_WHITE_SPACE}\z', '')"
)
_CLEANED_HEADER = f"transform(header, cell -> lower({_STRIPPED_CELL}))"
# Use the catalog's format; if it is missing, check the signature so a ZIP isn't parsed as text.
_IS_ZIP = f"left(content, 4) = x'{workbooks.ZIP_SIGNATURE.hex()}'"
_IS_WORKBOOK = f"(format = 'XLSX' OR format = '' AND {_IS_ZIP})"
_FILE_COLUMNS = ("format", "content", "piece")


def read_delay_logs(
    files: DataFrame, resources: Sequence[Resource] | None = None
) -> DataFrame:
    """Parse files, replacing `format` and `content` with `record_no` and the ten delay columns.

    Every row after the header is a record, numbered from 1, including blank rows. Missing columns,
    missing cells and empty cells are null; unknown columns and extra cells are dropped.

    CSV files and workbooks are scanned separately. If `resources` is provided, each scan skips
    the other format, so only resources with no format are read twice.
    """
    meta_cols = files.drop(*_FILE_COLUMNS).columns
    csv_df = xlsx_df = files.select(
        *meta_cols, "format", "content", skipped_record_count(files)
    )
    if resources is not None:
        formats = {resource.resource_id: resource.format for resource in resources}
        id_in = col("resource_id").isin
        csv_df = csv_df.filter(
            id_in([rid for rid in formats if formats[rid] != "XLSX"])
        )
        xlsx_df = xlsx_df.filter(
            id_in([rid for rid in formats if formats[rid] in ("XLSX", "")])
        )
    base_cols = [*meta_cols, "skipped", "record_no"]
    cell_exprs = [
        f"get(cells, places[{i}]) AS {name}" for i, name in enumerate(DELAY_COLUMNS)
    ]
    unquote_exprs = [f"{csv_text.cell_value(name)} AS {name}" for name in DELAY_COLUMNS]

    csv_rows = csv_text.records(
        _with_column_indices(csv_text.blocks(_csv_files(csv_df)))
    )
    parsed_csv = csv_rows.selectExpr(*base_cols, *cell_exprs).selectExpr(
        *base_cols, *unquote_exprs
    )

    sheet_rows = workbooks.rows(
        _with_column_indices(workbooks.blocks(_workbook_files(xlsx_df)))
    )
    sheet_records = sheet_rows.selectExpr("*", "row_no - 1 AS record_no")
    parsed_xlsx = sheet_records.selectExpr(*base_cols, *cell_exprs)

    records = parsed_csv.union(parsed_xlsx).filter("record_no > 0")
    value_exprs = (f"nullif({name}, '') AS {name}" for name in DELAY_COLUMNS)
    return records.selectExpr(
        *meta_cols, "int(skipped + record_no) AS record_no", *value_exprs
    )


def read_headers(files: DataFrame) -> DataFrame:
    """Replace each file's `format` and `content` with its normalized `header`; skip empty files."""
    files = filter_first_pieces(files).drop("piece")
    output_cols = [*files.drop(*_FILE_COLUMNS).columns, f"{_CLEANED_HEADER} AS header"]
    sheets = workbooks.blocks(_workbook_files(files), header_only=True)
    return (
        _csv_files(files)
        .selectExpr(*output_cols)
        .union(sheets.selectExpr(*output_cols))
    )


def _workbook_files(files: DataFrame) -> DataFrame:
    return files.filter(_IS_WORKBOOK).drop("format")


def _csv_files(files: DataFrame) -> DataFrame:
    """Return the non-empty CSV files, replacing `content` with `text` and `header`."""
    header = f"transform({csv_text.raw_cells('line')}, cell -> {csv_text.cell_value('cell')})"
    return (
        files.filter(f"NOT {_IS_WORKBOOK} AND {csv_text.TEXT} <> ''")
        .selectExpr("* EXCEPT (format, content)", f"{csv_text.STRICT_TEXT} AS text")
        .selectExpr("*", f"{csv_text.first_record('text')} AS line")
        .selectExpr("* EXCEPT (line)", f"if(line = '', array(), {header}) AS header")
    )


def _with_column_indices(blocks_df: DataFrame) -> DataFrame:
    """Replace `header` with `places`, the index of each delay column's last occurrence in it."""
    mapped_header = f"transform({_CLEANED_HEADER}, cell -> {HEADER_TO_COLUMN}[cell])"
    last_indices = ", ".join(
        f"size(mapped) - nullifzero(int(array_position(reverse(mapped), '{column}')))"
        for column in DELAY_COLUMNS
    )
    return blocks_df.selectExpr(
        "* EXCEPT (header)", f"{mapped_header} AS mapped"
    ).selectExpr("* EXCEPT (mapped)", f"array({last_indices}) AS places")
