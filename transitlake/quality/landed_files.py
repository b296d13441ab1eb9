"""Pre-load validation of landed files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    count,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from transitlake.functions.parsing import read_date, read_int
from transitlake.plans import silver
from transitlake.schemas import DELAY_COLUMNS, FEED_COLUMNS
from transitlake.sources import csv_text
from transitlake.sources.catalog import Resource
from transitlake.sources.delay_logs import (
    HEADER_TO_COLUMN,
    read_delay_logs,
    read_headers,
)
from transitlake.sources.feed import MEMBER_COLUMN_COUNT, member_name
from transitlake.storage.scratch import save
from transitlake.storage.warehouse import TableChange, Warehouse

VALID_DELAYS = "silver.delay_sound"
QUARANTINE = "silver.delay_quarantine"

# Catalog metadata that the file readers don't need.
_METADATA_COLUMNS = ("dataset", "year", "name", "url", "last_modified")
_COLUMN_PARSERS = {
    "report_date": read_date,
    "min_delay": read_int,
    "min_gap": read_int,
    "vehicle": read_int,
}


def validate_feed_files(feed_files: DataFrame) -> DataFrame:
    """Validate each file of a supported feed member, reporting `ok` or why it would fail a load.

    `records` and `ragged_records` are null for `bad_encoding` and `open_quote`, since record
    boundaries can't be determined in such files.
    """
    decoded = feed_files.filter(
        col("file_name").isin(*map(member_name, FEED_COLUMNS))
    ).selectExpr(
        "path",
        f"{MEMBER_COLUMN_COUNT} AS width",
        f"{csv_text.IS_UTF8} AS is_utf8",
        f"if({csv_text.IS_UTF8}, {csv_text.TEXT}, NULL) AS text",
    )
    file_stats = (
        csv_text.records(csv_text.blocks(decoded))
        .groupBy("path")
        .agg(
            expr("bool_and(is_utf8) AS is_utf8"),
            expr("count_if(record_no > 0) AS records"),
            expr("count_if(record_no > 0 AND size(cells) <> width) AS ragged"),
            expr(f"count_if({csv_text.has_open_quote('cells')}) AS open_quotes"),
        )
    )
    status = (
        when(~col("is_utf8"), "bad_encoding")
        .when(col("open_quotes") > 0, "open_quote")
        .when(col("ragged") > 0, "ragged")
        .otherwise("ok")
    )
    is_parseable = status.isin("ragged", "ok")
    return file_stats.select(
        "path",
        status.alias("verdict"),
        when(is_parseable, col("records")).alias("records"),
        when(is_parseable, col("ragged")).alias("ragged_records"),
    )


def header_layouts(delay_files: DataFrame) -> DataFrame:
    """Return each resource's header layouts with their unknown, missing and duplicate columns."""
    # Layouts can collide when a field contains the separator; use the minimum to represent them.
    layouts = (
        read_headers(delay_files.drop(*_METADATA_COLUMNS))
        .withColumnRenamed("header", "cells")
        .groupBy("resource_id", array_join("cells", "|").alias("header"))
        .agg(count("*").alias("files"), F.min("cells").alias("cells"))
        .withColumn(
            "mapped", expr(f"transform(cells, cell -> {HEADER_TO_COLUMN}[cell])")
        )
    )

    def count_mappings(column: Column) -> Column:
        return size(F.filter("mapped", lambda mapped: mapped == column))

    columns = lit(sorted(DELAY_COLUMNS))
    unknown_headers = F.filter("cells", lambda _, index: get("mapped", index).isNull())
    return layouts.select(
        "resource_id",
        "header",
        "files",
        sort_array(array_distinct(unknown_headers)).alias("unknown_headers"),
        F.filter(columns, lambda column: count_mappings(column) == 0).alias(
            "missing_columns"
        ),
        F.filter(columns, lambda column: count_mappings(column) > 1).alias(
            "doubled_columns"
        ),
    )


def quarantine_delays(
    warehouse: Warehouse,
    delay_files: DataFrame,
    resources: Sequence[Resource] | None = None,
) -> None:
    """Parse delay files, publishing valid records and quarantining the rest instead of failing.

    A record that would fail the strict silver build is quarantined with all its raw values and a
    `reasons` entry for each unparseable field. The files are read once for both tables.
    """
    parse_errors = (
        when(
            col(name).isNotNull() & parser(name).isNull(),
            struct(lit(name).alias("column_name"), col(name).alias("raw_value")),
        )
        for name, parser in _COLUMN_PARSERS.items()
    )
    files = delay_files.withColumnRenamed("year", "_year").drop(*_METADATA_COLUMNS)
    records = read_delay_logs(files, resources).drop("resource_id")
    staged = save(records.withColumn("reasons", array_compact(array(*parse_errors))))
    is_valid = size("reasons") == 0
    valid_df = silver.delay(staged.rows.filter(is_valid), "path", "record_no")
    try:
        warehouse.publish(
            [
                TableChange(VALID_DELAYS, valid_df),
                TableChange(QUARANTINE, staged.rows.filter(~is_valid)),
            ]
        )
    finally:
        staged.discard()
