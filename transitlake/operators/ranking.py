"""Ranking operators that avoid sorting a whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    isnull,
    sort_array,
    struct,
)


def top_ranked(df: DataFrame, sort_keys: Sequence[Column], limit: int) -> DataFrame:
    """Return the first `limit` rows by ascending `sort_keys`, with a leading 1-based `rank`.

    Only those rows are collected into a single task.
    """
    entries = df.select(struct(*sort_keys).alias("key"), struct("*").alias("row"))
    return (
        entries.orderBy("key")
        .limit(limit)
        .agg(sort_array(collect_list(struct("key", "row"))).alias("entries"))
        .selectExpr("posexplode(entries)")
        .selectExpr("pos + 1 AS rank", "col.row.*")
    )


def nulls_last(*columns: str) -> list[Column]:
    """Return sort keys that order by `columns` ascending, with nulls last."""
    return [key for column in columns for key in (isnull(column), col(column))]


def with_rank_by_count(df: DataFrame, count: Column, rank_col: str) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows with a greater `count`. `df` is read twice.

    Ranks are computed on the histogram of the counts. Non-negative integers that sum to n have
    fewer than sqrt(2n) + 1 distinct values, which bounds the size of the window and the broadcast.
    """
    counted = df.withColumn("_count", count)
    cumulative_count = F.sum("count").over(Window.orderBy(desc("_count")))
    ranks = counted.groupBy("_count").count()
    ranks = ranks.select(
        "_count", (cumulative_count - col("count") + 1).alias(rank_col)
    )
    return counted.join(broadcast(ranks), "_count").drop("_count")
