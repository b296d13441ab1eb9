"""Audits of the loaded delay logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    get,
    length,
    lit,
    trim,
    try_divide,
    when,
)

from transitlake.functions.numeric import sum_where
from transitlake.functions.parsing import read_date
from transitlake.functions.text import normalize_text, route_number, trimmed
from transitlake.schemas import DELAY_COLUMNS

_WEEKDAYS = [
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
]


def match_rates(raw_delay: DataFrame, raw_routes: DataFrame) -> DataFrame:
    """Count route numbers, records and their schedule matches, per year and for `all` years."""
    scheduled_routes = (
        raw_routes.filter(col("route_id").isNotNull())
        .select(trimmed("route_short_name").alias("route"), lit(True).alias("matched"))
        .distinct()
    )
    scopes = explode(array(col("_year").cast("string"), lit("all")))
    route_counts = (
        raw_delay.groupBy("_year", route_number().alias("route"))
        .count()
        .select(scopes.alias("scope"), "route", "count")
        # Ensure the `all` row exists even when the input is empty.
        .union(raw_delay.sparkSession.sql("VALUES ('all', string(NULL), 0L)"))
        .groupBy("scope", "route")
        .agg(F.sum("count").alias("count"))
        .join(scheduled_routes, "route", "left")
    )
    return route_counts.groupBy("scope").agg(
        count("route").alias("delay_routes"),
        count("matched").alias("matched_routes"),
        sum_where(col("route").isNotNull(), "count").alias("records"),
        sum_where(col("matched"), "count").alias("matched_records"),
        try_divide(count("matched"), count("route")).alias("match_rate"),
    )


def column_profile(raw_delay: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length per year and source column."""
    value_counts = (
        raw_delay.unpivot("_year", list(DELAY_COLUMNS), "column_name", "value")
        .groupBy(col("_year").alias("year"), "column_name", "value")
        .count()
    )
    return value_counts.groupBy("year", "column_name").agg(
        F.sum("count").alias("records"),
        sum_where(col("value").isNull(), "count").alias("null_values"),
        sum_where(trim("value") == "", "count").alias("blank_values"),
        count("value").alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
    )


def year_coverage(raw_delay: DataFrame) -> DataFrame:
    """Count duplicates, out-of-year dates, weekday mismatches and missing days per loaded year."""
    year, date = col("year"), col("date")
    distinct_records = (
        raw_delay.groupBy(col("_year").alias("year"), *DELAY_COLUMNS)
        .count()
        .select(
            "year",
            "count",
            read_date("report_date").alias("date"),
            normalize_text("day").alias("day"),
        )
    )
    is_leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    weekday = get(lit(_WEEKDAYS), F.weekday(date))
    covered_days = count_distinct(when(F.year(date) == year, date))
    return distinct_records.groupBy("year").agg(
        F.sum("count").alias("records"),
        F.sum(col("count") - 1).alias("repeats"),
        sum_where(date.isNull(), "count").alias("undated"),
        sum_where(F.year(date) != year, "count").alias("outside_year"),
        sum_where(col("day") != weekday, "count").alias("wrong_weekday"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        (365 + is_leap.cast("int") - covered_days).cast("int").alias("missing_days"),
    )
