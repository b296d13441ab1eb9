"""Approximate aggregations using bounded-size sketches, for when exact ones are too expensive."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from transitlake.delays.records import delay_records
from transitlake.storage.warehouse import TableChange, Warehouse

VEHICLE_SKETCHES_TABLE = "gold.vehicle_sketches"

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def approx_quantiles(raw_delay: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of delays per year and for `all` years."""
    percentiles = percentile_approx(
        "min_delay", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    scopes = explode(array(col("year").cast("string"), lit("all")))
    return (
        delay_records(raw_delay, "year", "min_delay")
        .withColumn("scope", scopes)
        .groupBy("scope")
        .agg(count("*").alias("delay_records"), percentiles.alias("at"))
        .selectExpr(
            "scope", "delay_records", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def write_vehicle_sketches(
    warehouse: Warehouse, raw_delay: DataFrame, years: Sequence[int] | None = None
) -> None:
    """Write a HyperLogLog sketch of each year's vehicles, refreshing only `years` if given."""
    records = delay_records(raw_delay, "year", "vehicle")
    sketches = records.groupBy("year").agg(
        count("*").alias("records"),
        hll_sketch_agg("vehicle", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    if years is not None:
        should_refresh = col("year").isin(list(years))
        unchanged_sketches = warehouse.table(VEHICLE_SKETCHES_TABLE).filter(
            ~should_refresh
        )
        sketches = sketches.filter(should_refresh).unionByName(unchanged_sketches)
    warehouse.publish([TableChange(VEHICLE_SKETCHES_TABLE, sketches)])


def estimate_vehicles_by_year(warehouse: Warehouse) -> DataFrame:
    """Estimate yearly and cumulative distinct vehicles using only the stored per-year sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("year"))
    return warehouse.table(VEHICLE_SKETCHES_TABLE).select(
        "year",
        "records",
        hll_sketch_estimate("sketch").alias("vehicles"),
        hll_sketch_estimate(cumulative_sketch).alias("vehicles_to_date"),
    )


def frequent_locations(raw_delay: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return counts for locations with at least `min_share` of the records that have a location.

    The first pass finds at most 2 / `min_share` candidates, including every frequent location. The
    second counts only those, so the long tail of rare spellings is never shuffled.
    """
    records = delay_records(raw_delay, "location")
    (candidates,) = records.freqItems(["location"], min_share / 2).first()
    candidates_df = raw_delay.sparkSession.createDataFrame(
        pa.table({"candidate": pa.array(candidates, pa.string())})
    )
    counts = (
        records.join(
            broadcast(candidates_df), col("location") == col("candidate"), "left"
        )
        .groupBy("candidate")
        .count()
        .withColumn("share", col("count") / F.sum("count").over(Window.partitionBy()))
    )
    frequent = counts.filter(col("candidate").isNotNull() & (col("share") >= min_share))
    return frequent.selectExpr("candidate AS location", "count AS approx_records")
