"""An exact similarity join for strings within edit distance 2 that avoids a cross join.

If a string is split into three segments, two edits leave at least one intact (the pigeonhole filter
of Li et al., "Pass-Join", 2011), so strings are bucketed by each segment. A bucket that is large on
both sides, as when many names share a street, is split again on segments of the remaining text.
Any other bucket with too many pairs for one task is compared using a tiled join.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, levenshtein, lit

from transitlake.operators.joins import tiled_join
from transitlake.storage.scratch import materialize, save
from transitlake.tuning import BUCKET_SKEW_THRESHOLD

MAX_EDITS = 2

# Each tuple is (segment index, length change before it, length change after it). One side of the
# join is segmented as is. The other tries every shift that two edits could cause, except that the
# middle segment is only needed when there is an edit on each side of it.
_EXACT_SEGMENTS = [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
_SHIFTED_SEGMENTS = [
    *((0, 0, after) for after in range(-2, 3)),
    *((1, before, after) for before in range(-1, 2) for after in range(-1, 2)),
    *((2, before, 0) for before in range(-2, 3)),
]


def fuzzy_join(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return all (`text`, `name`) pairs within Levenshtein `distance` 2 from two one-column tables.

    The result may contain duplicate pairs. `names` gets six times as many buckets, so it should be
    the smaller table. Both inputs are read twice.
    """
    texts = _init_buckets(texts)
    names = _init_buckets(names)
    matches = []
    while True:
        texts = _refine_buckets(texts, _EXACT_SEGMENTS)
        names = _refine_buckets(names, _SHIFTED_SEGMENTS)
        hot = save(_find_hot_buckets(texts, names), crowded=count_if("is_crowded"))
        regular_df = (
            texts.join(hot.rows, "bucket", "left_anti")
            if hot.metrics["count"]
            else texts
        )
        matches.append(_compare_candidates(regular_df, names))
        if hot.metrics["count"] > hot.metrics["crowded"]:
            skewed_dfs = _filter_to_buckets(
                hot.rows.filter("NOT is_crowded"), texts, names
            )
            matches.append(_compare_candidates(*skewed_dfs, in_tiles=True))
        if hot.metrics["crowded"] == 0:
            return reduce(DataFrame.union, matches)
        texts, names = _filter_to_buckets(hot.rows.filter("is_crowded"), texts, names)


def _filter_to_buckets(buckets: DataFrame, *dfs: DataFrame) -> list[DataFrame]:
    return [materialize(df.join(buckets, "bucket", "left_semi")) for df in dfs]


def _init_buckets(df: DataFrame) -> DataFrame:
    return df.toDF("whole").select(
        "whole",
        _bigram_bits("whole").alias("bigrams"),
        col("whole").alias("rest"),
        lit(0).alias("bucket"),
    )


def _bigram_bits(column: str) -> Column:
    """Hash a string's character bigrams into a 64-bit bitset."""
    return expr(f"""
        aggregate(
            regexp_extract_all({column}, '(?s)(?=(..)).'),
            0L,
            (bits, bigram) -> bits | shiftleft(1L, hash(bigram) & 63)
        )
    """)


def _refine_buckets(df: DataFrame, segments: list[tuple[int, int, int]]) -> DataFrame:
    """Emit one row per segment, hashed into a finer `bucket`, with the remaining text as `rest`."""
    segments_sql = ", ".join(f"struct{segment}" for segment in segments)
    return (
        df.selectExpr("*", "length(rest) AS length")
        .selectExpr(
            "*", f"inline(array({segments_sql})) AS (third, grew_before, grew_after)"
        )
        .selectExpr("*", "length - grew_before - grew_after AS n")
        .selectExpr(
            "*",
            "int(third * n div 3) + grew_before AS kept_from",
            "int((third + 1) * n div 3) + grew_before AS kept_to",
        )
        .filter("n >= 0 AND kept_from >= 0 AND kept_to <= length")
        .selectExpr("*", "substring(rest, kept_from + 1, kept_to - kept_from) AS kept")
        .selectExpr(
            "whole",
            "bigrams",
            "left(rest, kept_from) || substring(rest, kept_to + 1) AS rest",
            "xxhash64(bucket, n, third, kept) AS bucket",
        )
    )


def _find_hot_buckets(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return the buckets with too many candidate pairs, with `is_crowded` set if worth splitting.

    Splitting only helps if both sides are large and the remaining text is longer than `MAX_EDITS`.
    """
    limit = BUCKET_SKEW_THRESHOLD.of(texts)
    combined = texts.selectExpr("bucket", "length(rest) AS text_rest").union(
        names.selectExpr("bucket", "NULL")
    )
    return (
        combined.groupBy("bucket")
        .agg(
            count("text_rest").alias("texts"),
            count_if(isnull("text_rest")).alias("names"),
            F.max("text_rest").alias("rest"),
        )
        .filter(f"texts * names > {limit**2}")
        .selectExpr(
            "bucket",
            f"least(texts, names) > {limit} AND rest > {MAX_EDITS} AS is_crowded",
        )
    )


def _compare_candidates(
    texts: DataFrame, names: DataFrame, in_tiles: bool = False
) -> DataFrame:
    """Return the pairs that share a bucket and are at most `MAX_EDITS` edits apart.

    An edit changes at most two bigrams, which prunes most pairs before their distance is computed.
    """
    bigram_diff = (
        "greatest(bit_count(text_bits & ~name_bits), bit_count(name_bits & ~text_bits))"
    )
    left = texts.selectExpr("bucket", "whole AS text", "bigrams AS text_bits")
    right = names.selectExpr("bucket", "whole AS name", "bigrams AS name_bits")
    # Cost scales with the number of pairs, so shuffle even if a side is small enough to broadcast.
    join = partial(tiled_join, left) if in_tiles else left.hint("merge").join
    return (
        join(right, ["bucket"])
        .filter(f"{bigram_diff} <= {2 * MAX_EDITS}")
        .select(
            "text", "name", levenshtein("text", "name", MAX_EDITS).alias("distance")
        )
        .filter("distance >= 0")
    )
