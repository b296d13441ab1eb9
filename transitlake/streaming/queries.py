"""Query entry points that replay the tables in a data directory through the streaming jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from transitlake.schemas import DELAY_COLUMNS
from transitlake.sources.catalog import ALL_YEARS
from transitlake.sources.landing import Landing
from transitlake.sources.tables import read_table, read_tables
from transitlake.streaming import delays
from transitlake.streaming.replay import replay


def stream_delay_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed delay files into bronze as a stream.

    Each file of a planned log is appended exactly once, even across restarts. Returns one row per
    year and source file, counting all records and those with non-null delays and gaps.
    """
    logs = Landing.from_tables(spark, data_dir).logs(ALL_YEARS)
    warehouse = replay(logs.landed, partial(delays.load_files, logs=logs.resources))
    return (
        warehouse.table("bronze.delay")
        .groupBy(col("_year").alias("year"), col("_source_file").alias("source_file"))
        .agg(
            count("*").alias("records"),
            count("min_delay").alias("with_delay"),
            count("min_gap").alias("with_gap"),
        )
    )


def stream_avg_delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the delay records into a live table of mean delays by route.

    Each micro-batch upserts the routes it affects. Unparseable delays are skipped; otherwise the
    final table matches `avg_delay_by_route`, with total minutes added.
    """
    delay_df = read_table(spark, data_dir, "raw_delay").select("route", "min_delay")
    return replay(delay_df, delays.route_means).table(delays.AVG_DELAY_BY_ROUTE)


def stream_daily_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the delay records into a live table of daily totals.

    Records are aggregated by report date, however late they arrive. Returns one row per day with
    the record count, total minutes, maximum delay and severe delay count.
    """
    delay_df = read_table(spark, data_dir, "raw_delay").select(
        "report_date", "min_delay"
    )
    return replay(delay_df, delays.daily_totals).table(delays.DAILY_TOTALS)


def stream_delay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the delay records into a deduplicated table.

    Records are normalized first, so duplicates that differ in date format or whitespace are also
    removed, however late they arrive. Records without a date and time are dropped.
    """
    delay_df = read_table(spark, data_dir, "raw_delay").select(*DELAY_COLUMNS)
    return replay(delay_df, delays.distinct_records).table(delays.DISTINCT_RECORDS)


def stream_severe_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the delay records into a table of severe delay alerts by route and date.

    Each alert is emitted once, by the micro-batch containing a route's third delay of 30 minutes or
    more on one date. It includes the scheduled route's name, if there is a match.
    """
    raw_delay, raw_routes = read_tables(spark, data_dir, "raw_delay", "raw_routes")
    delay_df = raw_delay.select("route", "report_date", "min_delay")
    return replay(delay_df, partial(delays.severe_alerts, raw_routes=raw_routes)).table(
        delays.ALERTS
    )
