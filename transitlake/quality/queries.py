"""Entry points for the data quality checks, each taking a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from transitlake.plans import bronze
from transitlake.plans.layers import FEED_TABLES, empty_warehouse, seeded_warehouse
from transitlake.quality import answers, delays, feed, landed_files, repair
from transitlake.sources.catalog import ALL_YEARS
from transitlake.sources.feed import read_feed
from transitlake.sources.landing import Landing
from transitlake.sources.tables import read_table, read_tables


def feed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed feed files a load would reject, and why.

    A load stops at the first error; this finds them all. Returns one row per file of a loaded
    member, with a `verdict` of `bad_encoding`, `open_quote`, `ragged` or `ok`, and record counts.
    """
    return landed_files.validate_feed_files(read_table(spark, data_dir, "feed_files"))


def delay_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the delay log headers and its effect on a load.

    Returns one row per resource and header, listing ignored headers, missing columns that load as
    null, and duplicate columns. Resources outside the load plan are included.
    """
    return landed_files.header_layouts(
        Landing.from_tables(spark, data_dir).all_logs().files
    )


def delay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed delay records, quarantining those that fail type conversion.

    Both tables are published atomically. Returns one row per unparseable field, with its file,
    record number, column and raw value, so that it can be reported to the publisher.
    """
    warehouse = empty_warehouse(spark)
    logs = Landing.from_tables(spark, data_dir).all_logs()
    landed_files.quarantine_delays(warehouse, logs.files, logs.resources)
    quarantined = warehouse.table(landed_files.QUARANTINE)
    return quarantined.select("path", "record_no", inline("reasons"))


def feed_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's duplicate, undefined and unused ids.

    The gold tables don't clean these rows, so they can explain unexpectedly high or low metrics.
    Returns one row per `problem` and `id`, with the number of rows affected.
    """
    table_names = ("raw_routes", "raw_trips", "raw_stops", "raw_stop_times")
    return feed.find_integrity_violations(*read_tables(spark, data_dir, *table_names))


def clean_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the schedule as CSV with unique ids and valid foreign keys, quarantining other rows.

    Returns one row of `cells` per input row. The `outcome` is `kept` for rows read back from the
    export, and otherwise the rejection reason: `no_key`, `orphan` or `repeat`.
    """
    warehouse = seeded_warehouse(spark, data_dir, *FEED_TABLES)
    repair.export_clean_feed(warehouse)
    df = warehouse.table(repair.QUARANTINE)
    for table in FEED_TABLES:
        df = df.union(
            repair.as_cells(repair.read_export(warehouse, table), table, lit("kept"))
        )
    return df.withColumnRenamed("reason", "outcome")


def trip_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips with an invalid stop sequence or inconsistent times.

    A trip is listed if it has fewer than two `calls`, different stops sharing a sequence number
    (`clashes`), or an arrival before the previous timed call's departure (`backward_steps`).
    """
    return feed.find_inconsistent_trips(read_table(spark, data_dir, "raw_stop_times"))


def xref_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the delay data matches a scheduled route.

    Returns one row per year and one for `all`, counting route numbers and records. A falling
    `match_rate` means that routes were renumbered or that the log format changed.
    """
    return delays.match_rates(*read_tables(spark, data_dir, "raw_delay", "raw_routes"))


def delay_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, blanks and distinct values of each delay column per year.

    A column with an unrecognized header silently loads as null, which shows up here as a jump in
    the null count between years. Values are compared as raw strings.
    """
    return delays.column_profile(read_table(spark, data_dir, "raw_delay"))


def delay_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each loaded year for completeness and date consistency.

    Returns one row per year, counting exact duplicates, undated records, out-of-year dates,
    weekday mismatches and days with no records.
    """
    return delays.year_coverage(read_table(spark, data_dir, "raw_delay"))


def avg_delay_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the mean delay changes when suspect records are excluded.

    The published mean includes duplicates, zero and negative delays and the placeholder 999.
    Returns the mean under each cleaning `rule`, per year and for `all` years.
    """
    return answers.mean_delay_by_rule(read_table(spark, data_dir, "raw_delay"))


def trip_count_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many of each route's trip rows are distinct runs.

    The remaining rows have no calls, duplicate a trip id or duplicate a run under a different id,
    and all inflate the published count. Returns one row per route id in the trips table.
    """
    return answers.trip_counts_by_kind(
        *read_tables(spark, data_dir, "raw_trips", "raw_stop_times")
    )
