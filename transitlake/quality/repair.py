"""Export the schedule as a feed with unique primary keys and valid foreign keys."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
    xxhash64,
)

from transitlake.functions.parsing import read_int
from transitlake.operators.joins import look_up, split_by_bloom_filter
from transitlake.operators.skew import split_hot_keys, repartition_by_row_count
from transitlake.schemas import FEED_COLUMNS
from transitlake.sources.downloads import binary_files
from transitlake.sources.feed import read_member
from transitlake.sources.pieces import split_large_files
from transitlake.storage.scratch import SavedResult, save
from transitlake.storage.warehouse import TableChange, Warehouse

QUARANTINE = "export.quarantine"

# Each table's primary key and the parent tables it references. Parents must be listed first.
_PRIMARY_KEYS = {
    "routes": ("route_id",),
    "stops": ("stop_id",),
    "trips": ("trip_id",),
    "stop_times": ("trip_id", "stop_sequence"),
}
_REFERENCED_TABLES = {"trips": ("routes",), "stop_times": ("trips", "stops")}


def export_clean_feed(warehouse: Warehouse) -> None:
    """Publish the valid rows of the bronze feed as four CSV tables and quarantine the rest.

    A quarantined row gets the first matching `reason`: `no_key` (missing primary key), `orphan`
    (parent row missing or rejected) or `repeat` (duplicate key; the row that sorts first is kept).
    A dangling `parent_station` is set to null. Nothing else changes, so the repair is idempotent.

    Violations are first detected on the key columns alone. Only suspect rows are shuffled and
    materialized for validation; all others go straight from the bronze table to the export.
    """
    bronze_tables = warehouse.tables(*(f"bronze.{name}" for name in _PRIMARY_KEYS))
    cleaned = {}
    valid_keys = {}
    quarantined = []
    scratch = []
    try:
        for name, rows in zip(_PRIMARY_KEYS, bronze_tables):
            scratch.append(hashes := _suspect_key_hashes(rows, name, valid_keys))
            suspect, valid = _split_suspect_rows(
                rows.select(*FEED_COLUMNS[name]), name, hashes.rows
            )
            scratch.append(flagged := _flag_invalid_rows(suspect, name, valid_keys))
            scratch.append(deduplicated := _min_row_per_key(flagged.rows, name))
            cleaned[name] = valid.union(deduplicated.rows.drop("row"))
            if any(name in parents for parents in _REFERENCED_TABLES.values()):
                scratch.append(keys := save(cleaned[name].select(*_PRIMARY_KEYS[name])))
                valid_keys[name] = keys.rows
            # Anti-join on the unique row id so that heavily duplicated keys don't cause skew.
            rejected = flagged.rows.join(deduplicated.rows, "row", "left_anti")
            quarantined.append(
                as_cells(rejected, name, coalesce("fault", lit("repeat")))
            )
        cleaned["stops"] = _nullify_dangling_parent_stations(cleaned["stops"])
        changes = (
            TableChange(f"export.{name}", rows, file_format="csv")
            for name, rows in cleaned.items()
        )
        warehouse.create(["export"], {})
        warehouse.publish(
            [*changes, TableChange(QUARANTINE, reduce(DataFrame.union, quarantined))]
        )
    finally:
        for saved in scratch:
            saved.discard()


def read_export(warehouse: Warehouse, name: str) -> DataFrame:
    """Read an exported table with the same strict parsing as an ingested feed file."""
    folders = map(warehouse.root.resolve, warehouse.describe(f"export.{name}").folders)
    return read_member(
        split_large_files(binary_files(warehouse.spark, warehouse.root, *folders)), name
    )


def as_cells(rows: DataFrame, name: str, reason: Column) -> DataFrame:
    """Convert feed rows to the quarantine schema: `table_name`, `reason` and ordered `cells`."""
    cells = array(*FEED_COLUMNS[name])
    return rows.select(lit(name), reason, cells).toDF("table_name", "reason", "cells")


def _key(name: str) -> list[Column]:
    """Return the primary key columns, with missing, empty or unparseable values as null."""
    return [
        read_int(column) if column == "stop_sequence" else nullif(column, lit(""))
        for column in _PRIMARY_KEYS[name]
    ]


def _has_null_key(name: str) -> Column:
    return reduce(or_, map(isnull, _key(name)))


def _key_hash(name: str) -> Column:
    """Hash a table's primary key, or a foreign key to it; return 0 if any key column is null."""
    return when(_has_null_key(name), 0).otherwise(xxhash64(*_key(name)))


def _suspect_key_hashes(
    rows: DataFrame, name: str, valid_keys: dict[str, DataFrame]
) -> SavedResult:
    """Return the `hash` of each null or duplicate primary key and each unmatched foreign key.

    `member` names the key's table. Hash collisions count as duplicates until rows are validated.
    """
    non_hot, hot = split_hot_keys(rows.select(_key_hash(name).alias("hash")), "hash")
    counts = (
        repartition_by_row_count(non_hot, rows.count(), "hash").groupBy("hash").count()
    )
    if hot is not None:
        counts = counts.union(hot.groupBy("hash").count())
    hashes = counts.filter("hash = 0 OR count > 1").select(
        lit(name).alias("member"), "hash"
    )
    for parent in _REFERENCED_TABLES.get(name, ()):
        (join_key,) = _PRIMARY_KEYS[parent]
        unmatched = (
            rows.select(join_key)
            .distinct()
            .join(valid_keys[parent].hint("merge"), join_key, "left_anti")
        )
        hashes = hashes.union(unmatched.select(lit(parent), _key_hash(parent)))
    return save(hashes)


def _split_suspect_rows(
    rows: DataFrame, name: str, suspect_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split into suspect rows, including all rows that share their keys, and known valid rows."""
    suspect_dfs = []
    for table in (*_REFERENCED_TABLES.get(name, ()), name):
        hashes = suspect_hashes.filter(col("member") == table)
        matched, rows = split_by_bloom_filter(
            rows.withColumn("hash", _key_hash(table)), hashes, "hash"
        )
        suspect_dfs.append(matched)
    return reduce(DataFrame.union, suspect_dfs).drop("hash"), rows.drop("hash")


def _flag_invalid_rows(
    rows: DataFrame, name: str, valid_keys: dict[str, DataFrame]
) -> SavedResult:
    """Add a unique `row` id and a `fault` that flags null keys and orphans, but not duplicates."""
    violation = when(_has_null_key(name), "no_key")
    for parent in _REFERENCED_TABLES.get(name, ()):
        (join_key,) = _PRIMARY_KEYS[parent]
        rows = look_up(
            rows,
            valid_keys[parent].select(join_key, lit(True).alias(parent)),
            join_key,
            "left",
        )
        violation = violation.when(isnull(parent), "orphan")
    row_id = monotonically_increasing_id().alias("row")
    return save(rows.select(*FEED_COLUMNS[name], row_id, violation.alias("fault")))


def _min_row_per_key(flagged: DataFrame, name: str) -> SavedResult:
    columns = (*FEED_COLUMNS[name], "row")
    nulls_last = struct(
        *(field for column in columns for field in (isnull(column), column))
    )
    min_rows = (
        flagged.filter("fault IS NULL")
        .groupBy(*_key(name))
        .agg(F.min(nulls_last).alias("least"))
    )
    return save(min_rows.select("least.*").select(*columns))


def _nullify_dangling_parent_stations(stops: DataFrame) -> DataFrame:
    stations = stops.selectExpr("stop_id AS parent_station", "stop_id AS station")
    joined = look_up(stops, stations, "parent_station", "left")
    return joined.withColumn("parent_station", col("station")).select(stops.columns)
