"""Equi-joins for large tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from transitlake.tuning import TILE_ROWS

# The Bloom filter has at most this many rows of two longs for any input, so it can be broadcast.
_SIEVE_WORDS = 2**19


def join_smaller(rows: DataFrame, table: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner join `rows` to a smaller `table` that grows with it, such as stop times to trips.

    Spark broadcasts `table` if its measured size is small, and otherwise uses a sort-merge join,
    which can spill. In an inner join it might also broadcast `rows`, as it estimates a scan by its
    compressed size. To prevent that, this uses a left join and a filter that the optimizer can't
    rewrite as an inner join.
    """
    join_key = col(on if isinstance(on, str) else on[0])
    joined = rows.filter(join_key.isNotNull()).join(
        table.withColumn("_match", join_key), on, "left"
    )
    return joined.filter(join_key.eqNullSafe(col("_match"))).drop("_match")


def look_up(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a `table` that was just grouped by the join key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle, and a side already grouped by the key isn't shuffled again. Wrapping the key in
    an identity expression hides the partitioning of `table` from Spark to force that shuffle.
    `rows` is never broadcast; `table` is broadcast only if Spark finds it small enough.
    """
    keys = [on] if isinstance(on, str) else on
    table = table.withColumns({key: greatest(key, key) for key in keys})
    return (
        join_smaller(rows, table, on) if how == "inner" else rows.join(table, on, how)
    )


def known_to(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Semi-join `rows` to `table` on `key`, deduplicating the table's keys before the shuffle."""
    return look_up(rows, table.select(key).distinct(), key, "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose key may be in `table` and the rest.

    Uses a fixed-size Bloom filter. The false positive rate grows with the number of keys, but there
    are no false negatives.
    """
    bit = pmod(xxhash64(key), 64 * _SIEVE_WORDS).cast("int")
    word = shiftright(bit, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), bit % 64)
    bloom_filter = table.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    joined = rows.join(broadcast(bloom_filter), word == col("_word"), "left")
    may_match = coalesce(col("_bits").bitwiseAND(mask), lit(0)) != 0
    candidates = joined.filter(may_match)
    unmatched = joined.filter(~may_match)
    return candidates.select(rows.columns), unmatched.select(rows.columns)


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a salted inner join for keys with many rows on both sides. Both sides are read twice.

    Such a key is small in bytes, so AQE leaves it in one task, yet its output is the cross product
    of both sides. Each side is salted into slices of about `TILE_ROWS` rows, based on its row count
    for the key, and every pair of slices becomes a separate join key. Unmatched keys are dropped
    first, and non-skewed keys aren't replicated.
    """
    slice_size = TILE_ROWS.of(left)
    tagged_keys = left.select(*on, lit(True).alias("_left")).unionByName(
        right.select(*on, lit(False).alias("_left"))
    )
    slice_counts = (
        tagged_keys.groupBy(*on)
        .agg(
            ceil(count_if("_left") / slice_size).alias("_left_slices"),
            ceil(count_if(~col("_left")) / slice_size).alias("_right_slices"),
        )
        .filter("_left_slices > 0 AND _right_slices > 0")
    )

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), col(f"{side}_slices"))
        other_salts = sequence(lit(0), col(f"{other_side}_slices") - 1)
        return look_up(df, slice_counts, list(on)).select(
            *df.columns, salt.alias(side), explode(other_salts).alias(other_side)
        )

    # Force a sort-merge join, as a broadcast would leave each hot key in the task that reads it.
    salted_left = add_salts(left, "_left", "_right").hint("merge")
    joined = salted_left.join(
        add_salts(right, "_right", "_left"), [*on, "_left", "_right"]
    )
    return joined.drop("_left", "_right")
