"""Join and partitioning helpers that minimize shuffling of wide rows and avoid data skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from transitlake.operators.joins import look_up, split_by_bloom_filter

_COPIES_PER_TASK = 10_000


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def attach(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join to a materialized `lookup_df`, skipping the shuffle for most unmatched rows."""
    candidates, unmatched = split_by_bloom_filter(df, lookup_df, key)
    return look_up(candidates, lookup_df, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def resolve_duplicate_keys(
    df: DataFrame, key: Column, duplicate_keys: DataFrame, keep_condition: Column
) -> DataFrame:
    """Keep at most one row matching `keep_condition` for each key in `duplicate_keys`.

    Rows with other keys pass through. `duplicate_keys` is a materialized table with one row per
    `key`. `keep_condition` may reference its other columns and the `row` struct. The columns of
    `df` are returned unchanged, regardless of their names.
    """
    wrapped = df.select(struct("*").alias("row"), key.alias("key"))
    candidates, unmatched = split_by_bloom_filter(wrapped, duplicate_keys, "key")
    deduplicated = (
        look_up(candidates, duplicate_keys, "key")
        .filter(keep_condition)
        .groupBy("key")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    non_duplicates = unmatched.unionByName(
        look_up(candidates, duplicate_keys, "key", "left_anti")
    )
    return non_duplicates.unionByName(deduplicated).select("row.*")


def replicate_rows(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repeat each row `count` times with a 0-based `copy` index. Large counts span many tasks."""
    batch_start_expr = f"explode(sequence(0, count - 1, {_COPIES_PER_TASK})) AS _first"
    copy_expr = f"explode(sequence(_first, least(_first + {_COPIES_PER_TASK}, count) - 1)) AS copy"
    batches = df.selectExpr("*", batch_start_expr).hint(
        "rebalance", *key_cols, "_first"
    )
    return batches.selectExpr("* EXCEPT (count, _first)", copy_expr)


def compute_key_offsets(
    df: DataFrame, key: str, weight: Column, *partition_cols: str
) -> DataFrame:
    """Compute each key's total `key_weight` and its `key_offset`, the weight of all smaller keys.

    The result is the input to `assign_weighted_partitions`. The key must have a small, bounded
    cardinality, such as the token ids of a vocabulary.
    """
    window = Window.partitionBy(*partition_cols).orderBy(key)
    totals = df.groupBy(*partition_cols, key).agg(F.sum(weight).alias("key_weight"))
    return totals.withColumn(
        "key_offset", F.sum("key_weight").over(window) - col("key_weight")
    )


def assign_weighted_partitions(
    df: DataFrame, key_offsets: DataFrame, capacity: int | str, salt: str
) -> DataFrame:
    """Assign rows to range partitions (`part`), each with a total weight of about `capacity`.

    Partitions follow the key order of `key_offsets`. Low-weight keys share a partition, while a
    skewed key is spread over several by hashing `salt`, which should be distinct per row.
    """
    join_keys = [name for name in key_offsets.columns if name in df.columns]
    partition_id = expr(
        f"(key_offset + pmod(xxhash64({salt}), key_weight)) div {capacity}"
    )
    assigned = df.join(broadcast(key_offsets), join_keys).withColumn(
        "part", partition_id
    )
    return assigned.drop("key_offset", "key_weight")
