"""Model entry points that take a SparkSession and a data directory.

Predictive models are evaluated on a holdout of later records.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from transitlake.delays.records import SEVERE_MINUTES
from transitlake.models import crosswalk, duration, profiles, volume
from transitlake.plans.layers import empty_warehouse
from transitlake.sources.tables import read_table

FIRST_SCORED_DAY = date(2024, 1, 1)
FORECAST_YEAR = 2025


def delay_minutes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of a delay from its cause, route and hour.

    The model is fitted to records before 2024 and stored. Returns one row per later record, with
    `predicted_minutes` and the actual delay, which is held out from the model.
    """
    return _score_holdout_records(spark, data_dir).drop("risk")


def severe_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that an incident lasts 30 minutes or more.

    Uses the same model as `delay_minutes_model`. Returns one row per record from 2024 onwards, with
    its predicted `risk` and whether it was actually `severe`.
    """
    scored = _score_holdout_records(spark, data_dir)
    is_severe = (col("min_delay") >= SEVERE_MINUTES).alias("severe")
    return scored.select(
        "report_date", "route", "hour", "cause", "min_delay", is_severe, "risk"
    )


def route_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into three clusters by the time of day of their delays.

    Returns one row per route number with at least 20 timed records. Cluster 0 peaks earliest in the
    day and cluster 2 latest.
    """
    return profiles.cluster_routes(read_table(spark, data_dir, "raw_delay"))


def delay_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how many delays will be logged on each day of 2025.

    Uses only earlier records, with weekday and month seasonality. Returns one row per day, with the
    `forecast` and the actual `records` count.
    """
    return volume.daily_forecast(
        read_table(spark, data_dir, "raw_delay"), FORECAST_YEAR
    )


def incident_code_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the incident codes of the latest log to the labels used in earlier logs.

    The publisher provides no mapping, so each code's `label` is inferred from the statistics of its
    records, with a `confidence`. Codes and labels are lowercase, like the causes in `delay_causes`,
    so the two can be joined to track a cause across all years.
    """
    return crosswalk.match_codes_to_labels(read_table(spark, data_dir, "raw_delay"))


def _score_holdout_records(spark: SparkSession, data_dir: str) -> DataFrame:
    incidents = duration.prepare_incidents(read_table(spark, data_dir, "raw_delay"))
    is_holdout = col("report_date") >= FIRST_SCORED_DAY
    warehouse = empty_warehouse(spark)
    duration.fit(warehouse, incidents.filter(~is_holdout))
    return duration.score(warehouse, incidents.filter(is_holdout))
