"""Stream delay files and delay records into the warehouse.

Each function takes a streaming DataFrame and returns an unstarted job. Its checkpoint is tied to
its target table, so it resumes on restart. Records may arrive years late and must still be counted,
so no job uses a watermark. State therefore grows with the number of keys and is kept in RocksDB.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    timestamp_seconds,
)

from transitlake.delays.against_schedule import build_route_lookup
from transitlake.delays.records import SEVERE_MINUTES, delay_records
from transitlake.functions.numeric import exact_mean, sum_or_zero
from transitlake.functions.parsing import read_int, read_moment
from transitlake.functions.text import route_number, trimmed
from transitlake.operators.fields import read_fields
from transitlake.operators.joins import look_up
from transitlake.plans import bronze
from transitlake.plans.layers import create_layers
from transitlake.sources.catalog import Resource
from transitlake.sources.delivery import Delivery
from transitlake.storage.scratch import materialize
from transitlake.storage.warehouse import TableChange, Warehouse
from transitlake.streaming import sinks

AVG_DELAY_BY_ROUTE = "gold.live_delay_by_route"
DAILY_TOTALS = "gold.live_daily_delays"
DISTINCT_RECORDS = "silver.distinct_delay"
ALERTS = "gold.severe_delay_alerts"

# Deduplication key: the columns that uniquely identify an incident.
_INCIDENT_COLUMNS = {
    "moment": lambda: timestamp_seconds(read_moment()),
    "route": route_number,
    "location": lambda: trimmed("location"),
    "incident": lambda: trimmed("incident"),
    "direction": lambda: trimmed("direction"),
    "min_delay": lambda: read_int("min_delay"),
    "min_gap": lambda: read_int("min_gap"),
    "vehicle": lambda: read_int("vehicle"),
}


def load_files(
    files: DataFrame, warehouse: Warehouse, logs: list[Resource]
) -> sinks.StreamingJob:
    """Append the rows of incoming files for the selected `logs` to the bronze delay table."""
    create_layers(warehouse)

    def build_bronze_change(batch_df: DataFrame) -> TableChange:
        delay_df = bronze.delay_rows(Delivery(logs, batch_df))
        return TableChange("bronze.delay", delay_df, year_column="_year", append=True)

    selected_files_df = files.filter(
        col("resource_id").isin([log.resource_id for log in logs])
    )
    return sinks.create_sink_job(
        selected_files_df, warehouse, "bronze.delay", build_bronze_change
    )


def route_means(raw_delay: DataFrame, warehouse: Warehouse) -> sinks.StreamingJob:
    """Upsert the running record count, total delay and mean delay for each route number."""
    totals_df = (
        delay_records(raw_delay, "route", "min_delay")
        .groupBy("route")
        .agg(
            count("*").alias("delay_records"),
            F.sum("min_delay").alias("total_minutes"),
            exact_mean("min_delay").alias("avg_delay_minutes"),
        )
    )
    return sinks.create_upsert_job(totals_df, warehouse, AVG_DELAY_BY_ROUTE, "route")


def daily_totals(raw_delay: DataFrame, warehouse: Warehouse) -> sinks.StreamingJob:
    """Upsert running totals by report date. Late records update their original date."""
    totals_df = (
        delay_records(raw_delay, "report_date", optional=["min_delay"])
        .groupBy("report_date")
        .agg(
            count("*").alias("records"),
            sum_or_zero("min_delay").alias("total_minutes"),
            F.max("min_delay").alias("max_delay"),
            count_if(col("min_delay") >= SEVERE_MINUTES).alias("severe_records"),
        )
    )
    return sinks.create_upsert_job(totals_df, warehouse, DAILY_TOTALS, "report_date")


def distinct_records(raw_delay: DataFrame, warehouse: Warehouse) -> sinks.StreamingJob:
    """Deduplicate incidents, normalizing records first so formatting differences are ignored.

    `dropDuplicates` would send all duplicates of a record to one task, whereas partial aggregation
    combines them before the shuffle. State holds each incident's first and last batch timestamps,
    and the incident is new if they are equal. A retried batch keeps its original timestamp.
    """
    required_col, *optional_cols = _INCIDENT_COLUMNS
    deduplicated_df = (
        read_fields(raw_delay, _INCIDENT_COLUMNS, [required_col], optional_cols)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*_INCIDENT_COLUMNS)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
        .filter("first_seen = last_seen")
        .select(*_INCIDENT_COLUMNS)
    )
    return sinks.create_append_job(deduplicated_df, warehouse, DISTINCT_RECORDS)


def severe_alerts(
    raw_delay: DataFrame,
    warehouse: Warehouse,
    raw_routes: DataFrame,
    threshold: int = 3,
) -> sinks.StreamingJob:
    """Emit one alert, with the route name, when a route reaches `threshold` severe delays in a day.

    Each micro-batch contains its new records and the running totals they updated. That is enough
    to detect whether the batch crossed the threshold, so it never reads earlier alerts.
    """
    route_names_df = raw_routes.groupBy(col("route_id").alias("gtfs_route_id")).agg(
        F.min(trimmed("route_long_name")).alias("route_name")
    )
    route_lookup_df = materialize(
        look_up(build_route_lookup(raw_routes), route_names_df, "gtfs_route_id")
    )
    key_cols = ["route", "report_date"]
    severe_df = delay_records(raw_delay, *key_cols, "min_delay").filter(
        col("min_delay") >= SEVERE_MINUTES
    )
    totals_df = severe_df.groupBy(*key_cols).agg(count("*").alias("total"))

    def build_alerts_change(batch_df: DataFrame) -> TableChange:
        breaches_df = (
            batch_df.groupBy(*key_cols)
            .agg(F.max("total").alias("total"), count("min_delay").alias("arrived"))
            .filter(f"total >= {threshold} AND total - arrived < {threshold}")
        )
        return TableChange(
            ALERTS,
            breaches_df.select(key_cols).join(route_lookup_df, "route", "left"),
            append=True,
        )

    sinks.ensure_table_exists(
        warehouse,
        ALERTS,
        totals_df.select(key_cols).join(route_lookup_df, "route", "left"),
    )
    totals_and_records_df = totals_df.unionByName(severe_df, allowMissingColumns=True)
    return sinks.create_sink_job(
        totals_and_records_df, warehouse, ALERTS, build_alerts_change
    )
