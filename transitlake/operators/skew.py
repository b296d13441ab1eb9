"""Separate hot keys from regular keys so that each can use a suitable query plan."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from transitlake.operators.fields import filter_not_null
from transitlake.storage.scratch import materialize
from transitlake.tuning import MAX_GROUP_ROWS, ROWS_PER_TASK

# Expected sample size for a key at the row limit, which estimates its size to within about 10%.
_HOT_KEY_SAMPLE_ROWS = 100


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into regular keys (up to about `MAX_GROUP_ROWS` rows) and hot keys, if any.

    Hot-key rows get a `slices` column: the number of splits needed to bring the key under the
    limit. Rows with a null key are dropped, and every other row is in exactly one output. Key sizes
    are estimated eagerly from a sample, but the estimates only affect the query plan.
    """
    df, limit = filter_not_null(df, key), MAX_GROUP_ROWS.of(df)
    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / limit)
    slices = F.ceil(count("*") / (fraction * limit)).alias("slices")
    hot_keys = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(slices)
        .filter("slices > 1")
    )
    if hot_keys.isEmpty():
        return df, None
    hot_keys = materialize(hot_keys)
    return df.join(hot_keys, key, "left_anti"), df.join(hot_keys, key)


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition up to `row_count` rows by non-skewed keys, at most about `ROWS_PER_TASK` each.

    Adaptive query execution (AQE) sizes tasks by compressed bytes, so a task can get millions of
    narrow rows that take ten times as much memory. AQE doesn't change an explicit partition count.
    """
    num_partitions = ceil(row_count / ROWS_PER_TASK.of(df))
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )
