"""Sensitivity of the published metrics to the duplicate and suspect rows they include."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from transitlake.delays.records import PLACEHOLDER_MINUTES
from transitlake.functions.numeric import exact_ratio
from transitlake.functions.parsing import read_int
from transitlake.operators.fields import filter_not_null
from transitlake.operators.joins import look_up
from transitlake.schedule.timetable import TIMES, trip_calls
from transitlake.schemas import DELAY_COLUMNS

# SQL expression for a record's weight under each rule, given its `min_delay` and `copies` count.
_CLEANING_RULES = {
    "as published": "copies",
    "without repeats": "1L",
    "only positive": "if(min_delay > 0, copies, 0L)",
    "without placeholders": f"if(min_delay <> {PLACEHOLDER_MINUTES}, copies, 0L)",
    "all three": f"if(min_delay > 0 AND min_delay <> {PLACEHOLDER_MINUTES}, 1L, 0L)",
}


def mean_delay_by_rule(raw_delay: DataFrame) -> DataFrame:
    """Average the parseable delays under each cleaning `rule`, per year and for `all` years.

    Duplicates are records from the same year with identical raw values in all ten source columns.
    """
    weights = ", ".join(
        f"'{rule}', {weight}" for rule, weight in _CLEANING_RULES.items()
    )
    return (
        raw_delay.groupBy("_year", *DELAY_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("_year", read_int("min_delay").alias("min_delay"), "copies")
        .count()
        .filter("min_delay IS NOT NULL")
        .selectExpr("*", f"stack({len(_CLEANING_RULES)}, {weights}) AS (rule, weight)")
        .selectExpr("*", "explode(array(string(_year), 'all')) AS scope")
        .groupBy("scope", "rule")
        .agg(
            expr("sum(count * weight) AS delay_records"),
            expr("sum(count * weight * min_delay) AS minutes"),
        )
        .withColumn(
            "avg_delay_minutes", exact_ratio(col("minutes"), col("delay_records"))
        )
        .drop("minutes")
    )


def trip_counts_by_kind(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Count each route's `trip_rows` (the basis of its published count) and `distinct_runs`.

    A run is identified by its service and set of stop calls. The remaining rows have no calls
    (`rows_without_calls`), duplicate a trip id and service (`repeated_rows`), or duplicate a run
    under a different id (`cloned_trips`).
    """
    row_count = col("rows")
    has_calls = col("calls").isNotNull()
    return (
        filter_not_null(trips, "route_id")
        .groupBy("route_id", "service_id", "trip_id")
        .count()
        .transform(look_up, _trip_fingerprints(stop_times), "trip_id", "left")
        .groupBy("route_id", "service_id", "calls")
        .agg(F.sum("count").alias("rows"), count("*").alias("ids"))
        .groupBy("route_id")
        .agg(
            F.sum(row_count).alias("trip_rows"),
            F.sum(when(has_calls, 0).otherwise(row_count)).alias("rows_without_calls"),
            F.sum(when(has_calls, row_count - col("ids")).otherwise(0)).alias(
                "repeated_rows"
            ),
            F.sum(when(has_calls, col("ids") - 1).otherwise(0)).alias("cloned_trips"),
            count_if(has_calls).alias("distinct_runs"),
        )
    )


def _trip_fingerprints(stop_times: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of each trip's set of `calls` without collecting them into an array."""
    # Hashing skips nulls, so use a sentinel to distinguish arrival-only from departure-only calls.
    calls = trip_calls(stop_times, optional=TIMES).fillna(-1, list(TIMES)).distinct()
    hash_columns = ["stop_sequence", "stop_id", *TIMES]
    salted_hashes = (bit_xor(xxhash64(lit(salt), *hash_columns)) for salt in range(2))
    return calls.groupBy("trip_id").agg(struct(*salted_hashes).alias("calls"))
