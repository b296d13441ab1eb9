"""Forecast the daily number of delay records across the network."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    month,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from transitlake.delays.records import delay_records
from transitlake.storage.scratch import materialize


def daily_forecast(raw_delay: DataFrame, year: int) -> DataFrame:
    """Return each day of `year` with its actual `records` and a `forecast` from earlier data only.

    The forecast is the mean of the last 365 days times a weekday and a month factor. The factors
    compare each past day with the mean of its own 365-day period, so trend isn't mistaken for
    seasonality. After the initial aggregation, all steps operate on one row per calendar day.
    """
    first_day = lit(date(year, 1, 1))
    last_day = lit(date(year, 12, 31))
    counts = materialize(
        delay_records(raw_delay, "report_date").groupBy("report_date").count()
    )
    date_range = sequence(least(F.min("report_date"), first_day), last_day)
    calendar = (
        counts.agg(date_range.alias("days"))
        .select(explode("days").alias("report_date"))
        .join(counts, "report_date", "left")
        .select("report_date", coalesce("count", lit(0)).alias("records"))
    )
    is_past = col("report_date") < first_day
    past_records = when(is_past, col("records"))
    past_level = when(is_past, col("level"))
    years_back = greatest(floor((datediff(first_day, "report_date") - 1) / 365), lit(0))

    def seasonal_factor(season: Column) -> Column:
        window = Window.partitionBy(season)
        ratio = try_divide(
            F.sum(past_records).over(window), F.sum(past_level).over(window)
        )
        return coalesce(ratio, lit(1.0))

    seasonal = seasonal_factor(weekday("report_date")) * seasonal_factor(
        month("report_date")
    )
    return (
        calendar.withColumn(
            "level", avg(past_records).over(Window.partitionBy(years_back))
        )
        .select(
            "report_date", "records", (zeroifnull("level") * seasonal).alias("forecast")
        )
        .filter(~is_past)
    )
