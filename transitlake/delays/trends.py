"""Delay trends. Window functions run over daily or monthly aggregates, never over raw records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    month,
    sqrt,
    struct,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

from transitlake.delays.records import delay_records
from transitlake.functions.numeric import exact_ratio


def monthly_trend(raw_delay: DataFrame) -> DataFrame:
    """Compute each route's monthly mean delay, year-over-year change and 12-month rolling mean."""
    month_index = year("month") * 12 + month("month")
    month_window = Window.partitionBy("route").orderBy(month_index)
    prior_year_window = month_window.rangeBetween(-12, -12)
    trailing_window = month_window.rangeBetween(-11, 0)
    trailing_mean = F.sum("minutes").over(trailing_window) / F.sum(
        "delay_records"
    ).over(trailing_window)
    return (
        delay_records(raw_delay, "route", "report_date", "min_delay")
        .groupBy("route", trunc("report_date", "month").alias("month"))
        .agg(count("*").alias("delay_records"), F.sum("min_delay").alias("minutes"))
        .withColumn("mean_delay", col("minutes") / col("delay_records"))
        .select(
            "route",
            "month",
            "delay_records",
            "mean_delay",
            (col("mean_delay") - F.max("mean_delay").over(prior_year_window)).alias(
                "change_on_year"
            ),
            trailing_mean.alias("trailing_mean"),
        )
    )


def aggregate_by_weekday_and_hour(raw_delay: DataFrame) -> DataFrame:
    """Aggregate delays by calendar year, weekday (1 is Monday) and hour; -1 marks a subtotal."""
    dimensions = ["year", "weekday", "hour"]
    # Pre-aggregate to the finest grain, because the cube expands each input row eight times.
    pre_aggregated = (
        delay_records(raw_delay, "report_date", "hour", "min_delay")
        .groupBy(
            year("report_date").alias("year"),
            (weekday("report_date") + 1).alias("weekday"),
            "hour",
        )
        .agg(count("*").alias("records"), F.sum("min_delay").alias("minutes"))
    )
    totals = pre_aggregated.cube(*dimensions).agg(
        F.sum("records").alias("delay_records"),
        F.sum("minutes").alias("total_minutes"),
        exact_ratio(F.sum("minutes"), F.sum("records")).alias("avg_delay_minutes"),
    )
    return totals.filter("delay_records > 0").fillna(-1, dimensions)


def detect_anomalous_days(
    raw_delay: DataFrame, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Return days with a record count far above the rolling baseline, each with its top cause.

    Days without records count as 0 in the baseline. The comparison uses integer arithmetic, so
    rounding errors can't flag a day that is exactly on the threshold.
    """
    cause_sort_key = when(col("cause").isNotNull(), struct(-col("count"), "cause"))
    daily_counts = (
        delay_records(raw_delay, "report_date", optional=["cause"])
        .groupBy("report_date", "cause")
        .count()
        .groupBy("report_date")
        .agg(
            F.sum("count").alias("records"),
            F.min(cause_sort_key)["cause"].alias("top_cause"),
        )
    )
    day_window = Window.orderBy(unix_date("report_date"))
    baseline_window = day_window.rangeBetween(-baseline_days, -1)
    record_count = col("records").cast("decimal(14,0)")
    total = coalesce(F.sum(record_count).over(baseline_window), lit(0))
    sum_squares = coalesce(
        F.sum(record_count * record_count).over(baseline_window), lit(0)
    )
    # The deviation from the mean is scaled by `baseline_days`, and the variance by its square.
    deviation = baseline_days * record_count - total
    variance = baseline_days * sum_squares - total * total
    has_baseline = (
        datediff("report_date", F.min("report_date").over(day_window)) >= baseline_days
    )
    is_abnormal = (
        has_baseline
        & (deviation > 0)
        & (deviation * deviation > z_threshold**2 * variance)
    )
    flagged_days = daily_counts.select(
        "report_date",
        "records",
        (total.cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(variance) / baseline_days).alias("baseline_sd"),
        "top_cause",
        is_abnormal.alias("is_abnormal"),
    )
    return flagged_days.filter("is_abnormal").drop("is_abnormal")
