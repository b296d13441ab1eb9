"""Read the member files of a GTFS schedule feed as tables of string columns."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from transitlake.errors import RejectedInput
from transitlake.schemas import FEED_COLUMNS
from transitlake.sources import csv_text
from transitlake.sources.delivery import Delivery
from transitlake.sources.pieces import skipped_record_count


def member_name(table: str) -> str:
    return f"{table}.txt"


# SQL expression for a file's expected column count; null for files that aren't loaded.
MEMBER_COLUMN_COUNT = "map({})[file_name]".format(
    ", ".join(
        f"'{member_name(table)}', {len(names)}" for table, names in FEED_COLUMNS.items()
    )
)


def read_feed(
    archive: Delivery, tables: Collection[str] = FEED_COLUMNS
) -> dict[str, DataFrame]:
    """Read `tables` from one archive, keyed by name. Raise if a member has no landed file."""
    landed_members = {name for names in archive.members.values() for name in names}
    missing = [
        member_name(table)
        for table in tables
        if member_name(table) not in landed_members
    ]
    if missing:
        raise RejectedInput(f"the schedule archive has no {', '.join(missing)}")
    records = _read_validated_records(archive.files)
    return {table: _records_to_table(records, table) for table in tables}


def read_member(files: DataFrame, table: str) -> DataFrame:
    """Read one GTFS table from files that all belong to it."""
    member_files = files.withColumn("file_name", lit(member_name(table)))
    return _records_to_table(_read_validated_records(member_files), table)


def _records_to_table(records: DataFrame, table: str) -> DataFrame:
    return records.filter(f"file_name = '{member_name(table)}'").selectExpr(
        *(
            f"{csv_text.cell_value(f'cells[{index}]')} AS {column}"
            for index, column in enumerate(FEED_COLUMNS[table])
        )
    )


def _read_validated_records(files: DataFrame) -> DataFrame:
    """Return `file_name` and raw `cells` for non-header records; cells map to columns by position.

    Invalid UTF-8, an unclosed quote or a wrong number of cells fails the job that reads the rows.
    """
    text = expr(f"{csv_text.STRICT_TEXT} AS text")
    text_df = files.select("path", "file_name", skipped_record_count(files), text)
    has_open_quote = csv_text.has_open_quote("cells")
    validated_cells = f"""
        CASE WHEN {has_open_quote} THEN raise_error(path || ' ends inside a quoted cell')
             WHEN size(cells) <> width THEN raise_error(format_string(
                 'record %d of %s has %d cells instead of %d',
                 skipped + record_no, path, size(cells), width
             ))
             ELSE cells
        END
    """
    return (
        csv_text.records(
            csv_text.blocks(text_df).selectExpr("*", f"{MEMBER_COLUMN_COUNT} AS width")
        )
        # Validate a header only if it has an unclosed quote, which would consume the whole file.
        .filter(f"record_no > 0 OR {has_open_quote}")
        # The generator keeps later filters and projections from repeating or bypassing the check.
        .selectExpr("file_name", f"explode(array({validated_cells})) AS cells")
    )
