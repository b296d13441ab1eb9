"""Predict the delay duration of a newly reported incident and the probability that it is severe.

Delays are approximately log-normal, with multiplicative effects for cause, route and hour. The log
delay is therefore modelled as an intercept plus one effect per factor plus Gaussian noise. The
model is a table with one row per factor level: it is fitted by aggregation, stored like any other
table and applied with joins, so it scales to any number of routes.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    sqrt,
    zeroifnull,
)

from transitlake.delays.records import SEVERE_MINUTES, delay_records
from transitlake.operators.joins import look_up
from transitlake.storage.scratch import save
from transitlake.storage.warehouse import TableChange, Warehouse

MODEL = "gold.delay_duration_model"

# Factors in fitting order, each with a pseudo-count that shrinks its effects towards zero so that
# rare levels have little influence.
_SHRINKAGE = {"cause": 2, "route": 3, "hour": 30}
_BASE = "base"
_MIN_VARIANCE = 0.01
# logistic(1.702 * z) approximates the standard normal CDF to within 0.01.
_LOGISTIC_SLOPE = 1.702


def prepare_incidents(raw_delay: DataFrame) -> DataFrame:
    """Return the records that have a date and a delay, with the features known at report time."""
    records = delay_records(
        raw_delay, "report_date", "min_delay", optional=tuple(_SHRINKAGE)
    )
    return records.select("report_date", "route", "hour", "cause", "min_delay")


def fit(warehouse: Warehouse, train_df: DataFrame) -> None:
    """Fit the model to the positive delays in `train_df` and publish it.

    Each factor is fitted to the residuals of the previous factors. A row's `variance` is the
    variance explained by its level; the base row holds the total variance.
    """
    log_delay = log("min_delay")
    group_stats = save(
        train_df.filter("min_delay > 0")
        .groupBy(*_SHRINKAGE)
        .agg(
            count("*").alias("n"),
            F.sum(log_delay).alias("residual"),
            F.sum(log_delay * log_delay).alias("squares"),
        ),
        n=F.sum("n"),
        mean=F.sum("residual") / F.sum("n"),
        mean_square=F.sum("squares") / F.sum("n"),
    )
    num_records = group_stats.metrics["n"] or 1
    intercept = group_stats.metrics["mean"] or 0.0
    variance = (group_stats.metrics["mean_square"] or 0.0) - intercept**2
    terms = [
        warehouse.spark.range(1).select(
            lit(_BASE).alias("factor"),
            lit(None).cast("string").alias("level"),
            lit(intercept).alias("effect"),
            lit(variance).alias("variance"),
        )
    ]
    n = col("n")
    residual = col("residual")
    effect = col("effect")
    residuals_df = group_stats.rows.withColumn("residual", residual - n * intercept)
    for factor, shrinkage in _SHRINKAGE.items():
        levels = (
            residuals_df.filter(col(factor).isNotNull())
            .groupBy(factor)
            .agg(F.sum(n).alias("n"), F.sum(residual).alias("residual"))
            .withColumn("effect", residual / (n + shrinkage))
        )
        explained = effect * (2 * residual - n * effect) / num_records
        terms.append(
            levels.select(lit(factor), col(factor).cast("string"), effect, explained)
        )
        residuals_df = (
            look_up(residuals_df, levels.select(factor, "effect"), factor, "left")
            .withColumn("residual", residual - n * zeroifnull(effect))
            .drop("effect")
        )
    warehouse.publish([TableChange(MODEL, reduce(DataFrame.union, terms))])
    group_stats.discard()


def score(
    warehouse: Warehouse, reports: DataFrame, severe_minutes: int = SEVERE_MINUTES
) -> DataFrame:
    """Add `predicted_minutes` and the `risk` of a severe delay using the published model.

    The prediction is the median, which minimizes absolute error. A null or unseen level has no
    effect, and the variance its factor would have explained is treated as noise.
    """
    model = warehouse.table(MODEL)
    summary = model.groupBy("factor").agg(F.max("effect"), F.sum("variance")).collect()
    variances = {factor: variance for factor, _, variance in summary}
    log_mean = lit(next(effect for factor, effect, _ in summary if factor == _BASE))
    noise_variance = lit(variances[_BASE])
    scored = reports
    for factor in _SHRINKAGE:
        level = col("level").cast(reports.schema[factor].dataType)
        effects = model.filter(col("factor") == factor).select(level, "effect")
        scored = scored.join(effects.toDF(factor, f"{factor}_effect"), factor, "left")
        log_mean += zeroifnull(f"{factor}_effect")
        noise_variance -= isnotnull(f"{factor}_effect").cast("int") * variances.get(
            factor, 0.0
        )
    stddev = sqrt(greatest(noise_variance, lit(_MIN_VARIANCE)))
    # Delays are logged in whole minutes, so apply a continuity correction of half a minute.
    z = (log_mean - math.log(severe_minutes - 0.5)) / stddev
    return scored.select(
        *reports.columns,
        exp(log_mean).alias("predicted_minutes"),
        (1 / (1 + exp(-_LOGISTIC_SLOPE * z))).alias("risk"),
    )
