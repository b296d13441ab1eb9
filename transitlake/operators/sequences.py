"""Row numbers, lag/lead values and running totals within ordered groups of any size.

A window processes a whole group in one task, which is the best plan for regular-sized groups.
Groups above a size limit are range partitioned instead: each partition gets its own window, and
one summary row per partition carries the results across partition boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
)

from transitlake.operators.skew import split_hot_keys, repartition_by_row_count
from transitlake.storage.scratch import materialize

Order = Sequence[Column | str]


def with_running_totals(
    df: DataFrame, key: str, order: Order, amount_col: str
) -> DataFrame:
    """Add each row's `position` in its group, running total `so_far` and group total `in_all`.

    Both totals sum `amount_col`. `order` must be unique within each group. `df` is read twice, so
    it should be materialized.
    """
    regular_df, hot_df = split_hot_keys(df, key)
    regular_result = _window_running_totals(regular_df, [key], order, amount_col)
    if hot_df is None:
        return regular_result

    partitioned = _range_partition(hot_df.select(*df.columns), key, order)
    group_window = Window.partitionBy(key)
    ordered_window = group_window.orderBy("_piece")
    offsets = (
        partitioned.groupBy(key, "_piece")
        .agg(count("*").alias("_rows"), F.sum(amount_col).alias("_amount"))
        .select(
            key,
            "_piece",
            (F.sum("_rows").over(ordered_window) - col("_rows")).alias("_earlier_rows"),
            (F.sum("_amount").over(ordered_window) - col("_amount")).alias(
                "_earlier_amount"
            ),
            F.sum("_amount").over(group_window).alias("_group_amount"),
        )
    )
    local_df = _window_running_totals(partitioned, [key, "_piece"], order, amount_col)
    hot_result = local_df.join(offsets, [key, "_piece"], "left").select(
        *df.columns,
        expr("_earlier_rows + position AS position"),
        expr("_earlier_amount + so_far AS so_far"),
        expr("_group_amount AS in_all"),
    )
    return regular_result.unionByName(hot_result)


def with_lag_lead(
    df: DataFrame,
    key: str,
    prepare: Callable[[DataFrame], DataFrame],
    order: Order,
    value_col: str,
    merge_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Add each row's 1-based `position` in its group and its lag and lead values.

    `before` and `after` are the previous and next non-null values of `value_col`, and `before_at`
    and `after_at` are their positions. Spark prunes any unused columns.

    Args:
        df: the input DataFrame, on which group sizes are measured.
        key: the grouping column.
        prepare: transforms complete groups of `df` into the rows to order, without adding rows.
        order: the sort keys within a group.
        value_col: the column to take lag and lead values from.
        merge_aggs: aggregations that merge rows tied in `order` into one. If empty, only exact
            duplicates may tie, and they may or may not be deduplicated.
    """

    def deduplicate(input_df: DataFrame) -> DataFrame:
        return (
            input_df.groupBy(key, *order).agg(*merge_aggs)
            if merge_aggs
            else input_df.distinct()
        )

    regular_df, hot_df = split_hot_keys(df, key)
    # Regular groups are small enough to shuffle before deduplication; one sort then serves both the
    # aggregation and the window.
    shuffled = repartition_by_row_count(prepare(regular_df), df.count(), key)
    regular_result = _window_lag_lead(
        deduplicate(shuffled) if merge_aggs else shuffled, [key], order, value_col
    )
    if hot_df is None:
        return regular_result
    deduped = deduplicate(prepare(hot_df.select(*df.columns)))
    return regular_result.unionByName(
        _lag_lead_across_partitions(deduped, key, order, value_col)
    )


def _range_partition(df: DataFrame, key: str, order: Order) -> DataFrame:
    # Range bounds are resampled on every evaluation, so materialize to keep the partitions stable.
    partitioned = df.repartitionByRange(key, *order)
    return materialize(partitioned.withColumn("_piece", spark_partition_id()))


def _window_running_totals(
    df: DataFrame, keys: list[str], order: Order, amount_col: str
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(*order)
    return df.withColumns(
        {
            "position": row_number().over(ordered_window).cast("long"),
            "so_far": F.sum(amount_col).over(ordered_window),
            "in_all": F.sum(amount_col).over(group_window),
        }
    )


def _non_null_position_sql(value_col: str) -> str:
    return f"CASE WHEN {value_col} IS NOT NULL THEN position END"


def _window_lag_lead(
    df: DataFrame, keys: list[str], order: Order, value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    values = {
        "position": row_number().over(window).cast("long"),
        "before": expr(f"lag({value_col}) IGNORE NULLS").over(window),
        "after": expr(f"lead({value_col}) IGNORE NULLS").over(window),
    }
    positions = {
        "before_at": expr(
            f"lag({_non_null_position_sql(value_col)}) IGNORE NULLS"
        ).over(window),
        "after_at": expr(
            f"lead({_non_null_position_sql(value_col)}) IGNORE NULLS"
        ).over(window),
    }
    return df.withColumns(values).withColumns(positions)


def _lag_lead_across_partitions(
    df: DataFrame, key: str, order: Order, value_col: str
) -> DataFrame:
    local_df = _window_lag_lead(
        _range_partition(df, key, order), [key, "_piece"], order, value_col
    )
    window = Window.partitionBy(key).orderBy("_piece")
    non_null_position = expr(_non_null_position_sql(value_col))
    boundaries = (
        local_df.groupBy(key, "_piece")
        .agg(
            count("*").alias("_rows"),
            min_by(value_col, non_null_position).alias("_first"),
            max_by(value_col, non_null_position).alias("_last"),
            F.min(non_null_position).alias("_first_at"),
            F.max(non_null_position).alias("_last_at"),
        )
        .withColumn("_offset", F.sum("_rows").over(window) - col("_rows"))
        .select(
            key,
            "_piece",
            "_offset",
            expr("lag(_last) IGNORE NULLS").over(window).alias("_earlier"),
            expr("lead(_first) IGNORE NULLS").over(window).alias("_later"),
            expr("lag(_last_at + _offset) IGNORE NULLS")
            .over(window)
            .alias("_earlier_at"),
            expr("lead(_first_at + _offset) IGNORE NULLS")
            .over(window)
            .alias("_later_at"),
        )
    )
    return local_df.join(boundaries, [key, "_piece"], "left").selectExpr(
        *df.columns,
        "position + _offset AS position",
        "coalesce(before, _earlier) AS before",
        "coalesce(after, _later) AS after",
        "coalesce(before_at + _offset, _earlier_at) AS before_at",
        "coalesce(after_at + _offset, _later_at) AS after_at",
    )
