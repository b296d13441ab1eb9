"""Delay star schema for reporting tools: a fact table and dimensions with stable surrogate keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
)

from transitlake.concurrency import run_concurrently
from transitlake.operators.joins import look_up
from transitlake.plans import silver
from transitlake.storage.scratch import SavedResult, save
from transitlake.storage.warehouse import TableChange, Warehouse

FACTS = "gold.fact_delay"
# Maps each dimension to its natural key column in the silver delay records.
DIMENSIONS = {"route": "route", "location": "location", "cause": "incident"}

_DIMENSION_SCHEMA = "key bigint, member string"


def dimension_table(dimension: str) -> str:
    return f"gold.dim_{dimension}"


def refresh(warehouse: Warehouse) -> None:
    """Rebuild the fact table from the bronze delays and append new members to the dimensions.

    The grain is one row per delay record. Members are lowercased, and nulls become ''. Surrogate
    keys are permanent, even for members with no facts. All four tables are published atomically.
    """
    warehouse.create(
        [], {dimension_table(name): _DIMENSION_SCHEMA for name in DIMENSIONS}
    )
    bronze_df, *dim_dfs = warehouse.tables(
        "bronze.delay", *map(dimension_table, DIMENSIONS)
    )
    facts = silver.delay(bronze_df)
    existing_dims = dict(zip(DIMENSIONS, dim_dfs))
    futures = run_concurrently(
        warehouse.spark,
        lambda name: _assign_surrogate_keys(facts, name, existing_dims[name]),
        existing_dims,
    )
    new_members = {
        name: future.result() for name, future in zip(existing_dims, futures)
    }

    keyed_facts = facts
    for name, column in DIMENSIONS.items():
        key_lookup = (
            existing_dims[name]
            .union(new_members[name].rows)
            .toDF(f"{name}_key", column)
        )
        keyed_facts = look_up(
            keyed_facts.withColumn(column, _normalize_member(name)),
            key_lookup,
            column,
            "left",
        ).drop(column)
    dim_changes = (
        TableChange(dimension_table(name), saved.rows, append=True)
        for name, saved in new_members.items()
    )
    try:
        warehouse.publish([TableChange(FACTS, keyed_facts), *dim_changes])
    finally:
        for saved in new_members.values():
            saved.discard()


def member_totals(warehouse: Warehouse) -> DataFrame:
    """Return the `key`, fact count (`facts`) and total `minutes` per `dimension` and `member`."""
    facts, *dim_dfs = warehouse.tables(FACTS, *map(dimension_table, DIMENSIONS))
    labelled_dims = (
        df.withColumn("dimension", lit(name)) for name, df in zip(DIMENSIONS, dim_dfs)
    )
    key_cols = [col(f"{name}_key").alias(name) for name in DIMENSIONS]
    totals = (
        facts.unpivot("min_delay", key_cols, "dimension", "key")
        .groupBy("dimension", "key")
        .agg(count("*").alias("facts"), F.sum("min_delay").alias("minutes"))
    )
    members = reduce(DataFrame.union, labelled_dims)
    return members.join(totals, ["dimension", "key"], "left").fillna(
        0, ["facts", "minutes"]
    )


def _normalize_member(dimension: str) -> Column:
    return coalesce(lower(DIMENSIONS[dimension]), lit(""))


def _assign_surrogate_keys(
    facts: DataFrame, dimension: str, existing_dim: DataFrame
) -> SavedResult:
    """Assign surrogate keys to new members, materializing the result to keep the keys stable."""
    max_key = existing_dim.agg(F.max("key")).first()[0] or 0
    members = facts.select(_normalize_member(dimension).alias("member")).distinct()
    surrogate_key = monotonically_increasing_id() + max_key + 1
    return save(
        members.join(existing_dim, "member", "left_anti").select(
            surrogate_key.alias("key"), "member"
        )
    )
