"""Map the incident codes of the newer logs to the labels used in earlier logs.

No record has both, but a renamed cause keeps the same features: its route-adjusted delay duration
and its seasonality. Each code's feature means are compared with each label's, accounting for
sample size. A cause also keeps its share of the records, so a code's record count should match
the label's expected count minus the records assigned to it from other codes.

Any code can match any label, however rare either is, or be treated as a new cause. Candidate pairs
are limited to those whose delay duration intervals overlap, as other pairs have negligible odds.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    month,
    nullif,
    nullifzero,
    sequence,
    sin,
    sqrt,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from transitlake.delays.records import PLACEHOLDER_MINUTES, delay_records
from transitlake.functions.numeric import sum_or_zero, sum_where
from transitlake.operators.joins import look_up, tiled_join
from transitlake.storage.scratch import SavedResult, materialize, save

_FEATURES = ("length", "winter", "spring")
_MIN_VARIANCE = 0.01
# Pseudo-count that shrinks each route's effect towards zero.
_ROUTE_SHRINKAGE = 2
# Expected relative drift in a cause's share of the records, beyond sampling noise.
_SHARE_DRIFT = 0.05
# Prior odds of a new cause versus any one label, and of a share shrinking or growing far more
# than the expected drift.
_NEW_CAUSE, _SHRUNK, _GROWN = 0.01, 0.1, 0.01
# Variance of a feature's mean across causes.
_BETWEEN_CAUSE_VARIANCE = 1.0
# Interval half-width around the mean log duration, in standard errors, and range join bin width.
_REACH, _CELL = 5, 0.25
_NUM_ITERATIONS = 3


def match_codes_to_labels(
    raw_delay: DataFrame, first_coded_year: int = 2025
) -> DataFrame:
    """Return each `code` with its `records` count, most likely `label` and match `confidence`.

    Codes are the lowercased incident values that rarely appear before `first_coded_year`. Several
    codes may map to one label. A code that resembles no label gets a low confidence, and a null
    label if it has no candidates. If there is no labelled year, label and confidence are null.
    """
    profiles = _build_cause_profiles(raw_delay, first_coded_year)
    codes = profiles.rows.filter("NOT is_label").selectExpr("cause AS code", "records")
    if profiles.metrics["labelled"] == 0 or profiles.metrics["coded"] == 0:
        return codes.selectExpr(
            "*", "string(NULL) AS label", "double(NULL) AS confidence"
        )

    pairs = _candidate_pairs(profiles).withColumn("confidence", lit(0.0))
    for _ in range(_NUM_ITERATIONS):
        pairs = _update_confidence(materialize(pairs))
    best_matches = pairs.groupBy("code").agg(
        F.max(struct("confidence", "label")).alias("best")
    )
    return codes.join(best_matches, "code", "left").selectExpr(
        "code", "records", "best.label", "ifnull(best.confidence, 0D) AS confidence"
    )


def _build_cause_profiles(raw_delay: DataFrame, first_coded_year: int) -> SavedResult:
    """Compute the `records` count, `is_label` flag and feature moments of each `cause`."""
    log_delay = log(nullif("min_delay", lit(PLACEHOLDER_MINUTES)))
    delays = delay_records(raw_delay, "cause", "route", "min_delay")
    cause_means = materialize(
        delays.groupBy("cause").agg(avg(log_delay).alias("usual"))
    )
    effect = F.sum(log_delay - col("usual")) / (count(log_delay) + _ROUTE_SHRINKAGE)
    route_effects = materialize(
        delays.join(cause_means, "cause", "left")
        .groupBy("route")
        .agg(effect.alias("effect"))
    )

    month_angle = month("report_date") * (2 * math.pi / 12)
    feature_cols = (
        log_delay - zeroifnull("effect"),
        cos(month_angle),
        sin(month_angle),
    )
    causes = save(
        delay_records(
            raw_delay, "cause", "year", optional=["route", "report_date", "min_delay"]
        )
        .join(route_effects, "route", "left")
        .groupBy("cause")
        .agg(
            count("*").alias("records"),
            count_if(col("year") < first_coded_year).alias("early"),
            *(
                _moments(column).alias(name)
                for name, column in zip(_FEATURES, feature_cols)
            ),
        ),
        early=sum_or_zero("early"),
        records=sum_or_zero("records"),
    )
    # A cause is a label if the share of its records in early logs is at least half the overall one.
    early_share = causes.metrics["early"] / max(causes.metrics["records"], 1)
    is_label = (col("early") > 0) & (col("early") >= col("records") * early_share / 2)
    pooled_variance_sql = (
        "greatest(try_divide(sum({0}.n * {0}.variance), sum({0}.n)), {1}D)"
    )
    return save(
        causes.rows.withColumn("is_label", is_label),
        labelled=sum_where(col("is_label"), "records"),
        coded=sum_where(~col("is_label"), "records"),
        shortest=zeroifnull(F.min("length.mean")),
        longest=zeroifnull(F.max("length.mean")),
        **{
            name: expr(pooled_variance_sql.format(name, _MIN_VARIANCE))
            for name in _FEATURES
        },
    )


def _moments(value: Column) -> Column:
    return struct(
        count(value).alias("n"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
    )


def _candidate_pairs(profiles: SavedResult) -> DataFrame:
    """Return the (`code`, `label`) pairs whose duration intervals overlap.

    `odds` is the feature-based odds of a match versus a new cause. `room` is the expected number of
    coded records for the label, given its share of the labelled records.
    """
    metrics = profiles.metrics
    duration = col("length")
    margin = _REACH * sqrt(metrics["length"] / nullifzero(duration["n"]))
    # A cause with no measured durations spans all bins.
    first_bin = floor(
        greatest(duration["mean"] - margin, lit(metrics["shortest"])) / _CELL
    )
    last_bin = floor(least(duration["mean"] + margin, lit(metrics["longest"])) / _CELL)
    profile = struct("cause", "records", *_FEATURES, first_bin.alias("first"))
    binned = profiles.rows.select(
        "is_label", profile, explode(sequence(first_bin, last_bin))
    )
    codes = binned.filter("NOT is_label").drop("is_label").toDF("code", "cell")
    labels = binned.filter("is_label").drop("is_label").toDF("label", "cell")

    code, label = col("code"), col("label")
    log_odds = sum(
        _match_log_odds(code[name], label[name], metrics[name]) for name in _FEATURES
    )
    expected = label["records"] * (metrics["coded"] / metrics["labelled"])
    return (
        tiled_join(codes, labels, ["cell"])
        .filter("cell = greatest(code.first, label.first)")
        .select(
            code["cause"].alias("code"),
            label["cause"].alias("label"),
            code["records"].alias("records"),
            exp(log_odds).alias("odds"),
            expected.alias("room"),
            (
                expected + expected**2 * (_SHARE_DRIFT**2 + 1 / label["records"])
            ).alias("room_variance"),
        )
    )


def _match_log_odds(code: Column, label: Column, variance: float) -> Column:
    """Return the log-odds that two feature means share a cause, or 0 if either is missing."""
    sampling_var = variance / nullifzero(code["n"]) + variance / nullifzero(label["n"])
    sq_diff = (code["mean"] - label["mean"]) ** 2
    return zeroifnull(
        (log1p(_BETWEEN_CAUSE_VARIANCE / sampling_var) - sq_diff / sampling_var) / 2
    )


def _update_confidence(pairs: DataFrame) -> DataFrame:
    """Update each `confidence` using the label's expected records not assigned to other codes."""
    records = col("records")
    confidence = col("confidence")
    assigned = records * confidence
    variance = records**2 * confidence * (1 - confidence)
    label_totals = pairs.groupBy("label").agg(
        F.sum(assigned).alias("claims"), F.sum(variance).alias("doubts")
    )
    unassigned = col("room") - (col("claims") - assigned)
    stddev = sqrt(col("room_variance") + F.abs(col("doubts") - variance))

    def likelihood(residual: Column) -> Column:
        min_likelihood = when(residual > 0, _SHRUNK).otherwise(_GROWN)
        return greatest(exp(-((residual / stddev) ** 2) / 2), min_likelihood)

    ratio = likelihood(unassigned - records) / likelihood(unassigned)
    weighted = look_up(pairs, label_totals, "label").withColumn(
        "weight", col("odds") * ratio
    )
    code_totals = weighted.groupBy("code").agg(
        (F.sum("weight") + _NEW_CAUSE).alias("weights")
    )
    updated = look_up(weighted, code_totals, "code").withColumn(
        "confidence", expr("weight / weights")
    )
    return updated.select(pairs.columns)
