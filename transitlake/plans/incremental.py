"""Incremental loading: skip resources that haven't changed since their last load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from transitlake.functions.parsing import read_instant
from transitlake.plans import bronze
from transitlake.plans.manifest import listed_files, read_manifest
from transitlake.schemas import FEED_COLUMNS
from transitlake.sources.catalog import DELAY, FEED
from transitlake.sources.delivery import Delivery
from transitlake.sources.landing import Landing
from transitlake.sources.pieces import file_checksum, filter_first_pieces
from transitlake.storage.scratch import save
from transitlake.storage.warehouse import TableChange, Warehouse

INGESTION_LOG_TABLE = "bronze.ingestion_log"
DELAY_TABLE = "bronze.delay"


def detect_file_changes(files: DataFrame, ingestion_log: DataFrame) -> DataFrame:
    """Replace each delivered file's `content` with its `checksum` and a `changed` flag.

    A file is unchanged only if both its checksum and its resource's `last_modified` match the
    latest logged load: publishers have been known to change either without the other.
    """
    file_state = struct("checksum", "last_modified")
    latest_loads = (
        ingestion_log.filter(col("status") == "loaded")
        .groupBy("resource_id", col("resource_name").alias("path"))
        .agg(max_by(file_state, struct("loaded_at", "id")).alias("last_load"))
    )
    state_cols = {
        "checksum": file_checksum(files),
        "last_modified": read_instant("last_modified"),
    }
    return (
        filter_first_pieces(files)
        .withColumns(state_cols)
        .drop("content", "piece")
        .join(latest_loads, ["resource_id", "path"], "left")
        .withColumn("changed", ~file_state.eqNullSafe(col("last_load")))
        .drop("last_load")
    )


def resource_actions(resources: DataFrame, file_changes: DataFrame) -> DataFrame:
    """Assign each resource an action: `load`, `skip` or `missing`."""
    file_counts = file_changes.groupBy("resource_id").agg(
        count("*").alias("files"), count_if("changed").alias("changed_files")
    )
    action = (
        when(col("files") == 0, "missing")
        .when(col("changed_files") == 0, "skip")
        .otherwise("load")
    )
    return (
        resources.select("resource_id", "dataset", "year")
        .join(file_counts, "resource_id", "left")
        .fillna(0, ["files", "changed_files"])
        .withColumn("action", action)
    )


def load(warehouse: Warehouse, landing: Landing) -> None:
    """Run the bronze stage only for the feed or years whose source files differ from the manifest.

    Each load commits its file fingerprints in the same release as its rows, and any other write
    clears them. Comparing them also detects removed files and unlogged loads, without opening files
    of skipped resources. Feed rows have no source file column, so their row counts aren't logged.
    """
    archive, logs = listed_files(warehouse, landing, FEED, DELAY)
    feed_sources = (
        warehouse.describe(f"bronze.{table}").sources for table in FEED_COLUMNS
    )
    feed_is_stale = any(sources != archive.sources for sources in feed_sources)
    loaded_sources = warehouse.describe(DELAY_TABLE).sources
    stale_years = [
        year for source, year in logs.sources.items() if source not in loaded_sources
    ]
    if feed_is_stale:
        warehouse.publish(bronze.feed_group(archive))
    if stale_years:
        warehouse.publish(bronze.delay_changes(logs.only_years(stale_years)))

    is_delay_log = col("dataset") == DELAY
    is_loaded = when(is_delay_log, col("year").isin(stale_years)).otherwise(
        feed_is_stale
    )
    audit_cols = {
        "last_modified": read_instant("last_modified"),
        "status": when(is_loaded, "loaded").otherwise("skipped"),
        "rows_loaded": when(is_delay_log, col("rows_loaded")),
    }
    load_results = _with_rows_loaded(warehouse, read_manifest(warehouse), stale_years)
    _append_to_log(warehouse, load_results.withColumns(audit_cols))


def load_changed_years(warehouse: Warehouse, logs: Delivery) -> DataFrame:
    """Overwrite the delay years with changed files, and log every file as loaded or skipped.

    The log is written after the rows are published. If a run fails between the two, the next run
    overwrites the same years. The overwrite is idempotent, so no rows are lost or duplicated.

    Returns the `status` of every planned or stored year, with its row counts before and after the
    load and the number of ingestion log entries added for it.
    """
    before_df = warehouse.table(DELAY_TABLE)
    # Both collected sets are bounded by the number of years in scope.
    file_changes = save(
        detect_file_changes(logs.files, warehouse.table(INGESTION_LOG_TABLE)),
        landed_years=collect_set("year"),
        changed_years=collect_set(when(col("changed"), col("year"))),
    )
    landed_years = list(file_changes.metrics["landed_years"])
    changed_years = list(file_changes.metrics["changed_years"])
    if changed_years:
        warehouse.publish(bronze.delay_changes(logs.only_years(changed_years)))

    year = col("year")
    status = when(year.isin(changed_years), "loaded").when(
        year.isin(landed_years), "skipped"
    )
    load_results = _with_rows_loaded(warehouse, file_changes.rows, changed_years)
    log_entries = _append_to_log(warehouse, load_results.withColumn("status", status))
    file_changes.discard()

    summary = _summarize_years(
        logs.resource_table(), before_df, warehouse.table(DELAY_TABLE), log_entries
    )
    return summary.select(
        "year", status.otherwise("kept").alias("status"), *summary.columns[1:]
    )


def _with_rows_loaded(
    warehouse: Warehouse, files: DataFrame, years: list[int]
) -> DataFrame:
    """Add `rows_loaded`, the number of delay rows from each file in the given `years`."""
    rows_by_file = (
        warehouse.table(DELAY_TABLE, years=years)
        .groupBy(col("_source_path").alias("path"))
        .agg(count("*").alias("rows_loaded"))
    )
    return files.join(rows_by_file, "path", "left").fillna(0, ["rows_loaded"])


def _append_to_log(warehouse: Warehouse, load_results: DataFrame) -> DataFrame:
    """Append and return one log entry per file, with increasing ids and non-decreasing timestamps."""
    high_water_marks = warehouse.table(INGESTION_LOG_TABLE).agg(
        coalesce(F.max("id"), lit(0)),
        unix_micros(greatest(F.max("loaded_at"), bronze.load_time())),
    )
    max_id, loaded_at_micros = high_water_marks.first()
    entries = load_results.select(
        (monotonically_increasing_id() + max_id + 1).alias("id"),
        "dataset",
        "resource_id",
        col("path").alias("resource_name"),
        col("url").alias("source_url"),
        "last_modified",
        "checksum",
        "rows_loaded",
        "status",
        timestamp_micros(lit(loaded_at_micros)).alias("loaded_at"),
    )
    warehouse.publish([TableChange(INGESTION_LOG_TABLE, entries, append=True)])
    return warehouse.table(INGESTION_LOG_TABLE).filter(col("id") > max_id)


def _summarize_years(
    planned_resources: DataFrame,
    before_df: DataFrame,
    after_df: DataFrame,
    log_entries: DataFrame,
) -> DataFrame:
    def count_by_year(delays: DataFrame, count_col: str) -> DataFrame:
        return delays.groupBy(col("_year").alias("year")).agg(
            count("*").alias(count_col)
        )

    log_counts = log_entries.groupBy("resource_id").agg(
        count("*").alias("log_rows_added")
    )
    planned_years = planned_resources.join(log_counts, "resource_id", "left").select(
        "year", "log_rows_added"
    )
    return (
        count_by_year(before_df, "rows_before")
        .join(count_by_year(after_df, "rows_after"), "year", "full")
        .join(planned_years, "year", "full")
        .fillna(0)
    )
