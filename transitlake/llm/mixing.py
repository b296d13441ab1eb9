"""Curriculum-based data mixing, where source weights change over the course of training.

A source's schedule defines its weight at evenly spaced knots from the start to the end of training,
with linear interpolation between them. The total area under the schedule determines how many words
the source contributes, and the area up to a given time is its cumulative demand. Each source's
documents are shuffled, and inverting the cumulative demand at a document's word offset gives the
time at which it is needed. Its position is the cumulative word count of all sources at that time.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from transitlake.errors import UsageError
from transitlake.llm.routing import (
    replicate_rows,
    get_shuffle_partitions,
    resolve_duplicate_keys,
)
from transitlake.llm.text import count_words
from transitlake.storage.scratch import materialize, save

# Large sources are split into slices for parallelism. Slices grow as needed to limit their number.
_MIN_SLICE_ROWS, _MAX_SLICES = 1000, 65_536
_FILL_PASSES = 3


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `key`, `copy`, `size`, `source_size`, `target` and `positions`.

    `schedules` has one row per `source`, with `schedule` arrays of equal length. `budget` times the
    total word count is allocated to the sources by mean weight. Each `target` is capped at
    `max_epochs` times the source size, and the excess is redistributed by weight to the other
    sources, up to their own caps. A document gets one position each time it is sampled and is never
    truncated. The result depends on `seed`, but not on input order or partitioning.

    Null is treated as a regular source, and a source without a schedule has zero weight. Null or
    blank text has size 0 and is never sampled. Duplicate rows and rows with null ids are separate
    documents, and `copy` is the zero-based index among rows with the same key. Other columns only
    affect the key, and empty input yields an empty result.
    """
    if budget < 0 or max_epochs < 0:
        raise UsageError("neither the budget nor the epochs can be negative")
    sliced_df = _with_sampling_order(docs, seed)
    slices = save(
        sliced_df.groupBy("origin", "slice").agg(F.sum("size").alias("slice_size")),
        words=F.sum("slice_size"),
    )
    sources_df = _compute_source_targets(
        slices.rows, schedules, budget * (slices.metrics["words"] or 0), max_epochs
    )
    source_window = Window.partitionBy("origin").orderBy("slice")
    slice_offset = F.sum("slice_size").over(source_window) - col("slice_size")
    quotas_df = slices.rows.withColumn("ahead", slice_offset).join(sources_df, "origin")
    sampled_df = _sample_rows(sliced_df.join(quotas_df, ["origin", "slice"], "left"))
    positions = _compute_positions(_total_demand(sources_df)).alias("positions")
    return sampled_df.select(
        "key.doc_id", "key", "copy", "size", "source_size", "target", positions
    )


def sort_in_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the planned documents with all columns, once per position and sorted by position."""
    plan = materialize(plan.select("key", "copy", "positions"))
    deduplicated_df = resolve_duplicate_keys(
        docs, _key(), plan.filter("copy = 1").select("key"), lit(True)
    )
    # Neither side is grouped by the join key, so AQE can split keys skewed by heavy duplication.
    keyed_df = deduplicated_df.select(_key(), struct("*").alias("row"))
    exploded_df = plan.select("key", explode("positions").alias("position")).join(
        keyed_df, "key", "left"
    )
    partitioned_df = exploded_df.repartitionByRange(
        get_shuffle_partitions(plan), "position"
    )
    return partitioned_df.sortWithinPartitions("position", "key").select("row.*")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules to sources round-robin, ordered by source name with nulls last."""
    sources_df = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed_df = materialize(
        sources_df.selectExpr(
            "source", "spark_partition_id() part", "monotonically_increasing_id() id"
        )
    )
    offsets_df = indexed_df.groupBy("part").agg(
        F.min("id").alias("first"), count("*").alias("rows")
    )
    offsets_df = offsets_df.selectExpr(
        "part", "sum(rows) OVER (ORDER BY part) - rows - first AS shift"
    )
    schedules_array = lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    schedule_idx = ((col("id") + col("shift")) % len(schedules)).cast("int")
    return indexed_df.join(offsets_df, "part").select(
        "source", schedules_array[schedule_idx].alias("schedule")
    )


def _null_safe_source_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("+"), "source"), lit("")).alias("origin")


def _key() -> Column:
    """Build the key that identifies a row without its text in the plan. Only duplicates share it."""
    metadata_json = expr("to_json(struct(* EXCEPT (text)))")
    return struct("doc_id", xxhash64("text", metadata_json).alias("hash")).alias("key")


def _with_sampling_order(docs: DataFrame, seed: int) -> DataFrame:
    """Return each row's `size`, random sort key (`lot`), and `slice` of its source's sort order."""
    size = count_words(col("text"))
    random_hash = xxhash64(lit(seed), "doc_id", "text")
    sizes_df = docs.select(
        _key(), _null_safe_source_key(), size.alias("size"), random_hash.alias("draw")
    )
    # Rehash each duplicate, or all copies would land in the same slice and the same part of training.
    sort_key_expr = (
        "shiftrightunsigned(if(copy = 0, draw, xxhash64(draw, copy)), 1) AS lot"
    )
    copies_df = replicate_rows(sizes_df.groupBy(sizes_df.columns).count(), "key")
    staged = save(copies_df.selectExpr("key", "copy", "origin", "size", sort_key_expr))
    rows_per_slice = max(staged.metrics["count"] / _MAX_SLICES, _MIN_SLICE_ROWS)
    # Fewer than `_MAX_SLICES` sources can span multiple slices, which bounds the broadcast size.
    slice_counts_df = staged.rows.groupBy("origin").agg(
        ceil(count("*") / rows_per_slice).alias("slices")
    )
    slice_idx = floor(col("lot") / 2.0**63 * coalesce("slices", lit(1)))
    joined_df = staged.rows.join(
        broadcast(slice_counts_df.filter("slices > 1")), "origin", "left"
    )
    return joined_df.withColumn("slice", slice_idx)


def _compute_source_targets(
    slices_df: DataFrame, schedules: DataFrame, word_budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, `target` word count, and `demand` at each schedule knot.

    Demand is measured in words per interval between knots, and `due` is its cumulative integral.
    """
    saved_schedules = save(
        schedules.select(
            _null_safe_source_key(), col("schedule").cast("array<double>")
        ),
        shortest=F.min(F.size("schedule")),
        longest=F.max(F.size("schedule")),
        faulty=expr(
            "count_if(NOT forall(schedule, w -> w BETWEEN 0 AND 1e300) <=> true)"
        ),
    )
    metrics = saved_schedules.metrics
    num_knots = metrics["longest"] if metrics["count"] else 2
    if metrics["faulty"] or metrics["shortest"] != metrics["longest"] or num_knots < 2:
        raise UsageError(
            "schedules need the same number of weights, two or more and none negative"
        )
    if saved_schedules.rows.select("origin").distinct().count() < metrics["count"]:
        raise UsageError("a source has several schedules")

    cumulative_areas = [lit(0.0)]
    for step in range(num_knots - 1):
        cumulative_areas.append(
            cumulative_areas[-1]
            + (col("schedule")[step] + col("schedule")[step + 1]) / 2
        )
    sources_df = materialize(
        slices_df.groupBy("origin")
        .agg(F.sum("slice_size").alias("source_size"))
        .join(saved_schedules.rows, "origin", "left")
        .withColumn("schedule", coalesce("schedule", lit([0.0] * num_knots)))
        .withColumns(
            {"areas": array(*cumulative_areas), "weight": cumulative_areas[-1]}
        )
        .withColumn("limit", col("source_size") * float(max_epochs))
    )
    scale = coalesce(try_divide("target", "weight"), lit(0.0))
    return sources_df.withColumn(
        "target",
        least(
            "limit", col("weight") * _solve_words_per_weight(sources_df, word_budget)
        ),
    ).select(
        "origin",
        "source_size",
        "target",
        transform("schedule", lambda weight: weight * scale).alias("demand"),
        transform("areas", lambda area: area * scale).alias("due"),
    )


def _solve_words_per_weight(sources_df: DataFrame, word_budget: float) -> float:
    """Raise the rate until uncapped sources absorb the excess from capped ones (water-filling)."""
    rate, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * rate > col("limit")
        num_capped, capped_words, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("limit"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return rate
        rate = max(rate, (word_budget - (capped_words or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _sample_rows(df: DataFrame) -> DataFrame:
    """Add `places`: the source's cumulative word count at the midpoint of each copy of a row.

    Every full epoch includes all rows. The final partial epoch is filled greedily: first rows so
    long that the target can't be met without them, then rows in sampling order while they fit, then
    later rows that fit the remaining gap. Finally, the smallest unselected row is added if that
    brings the total closer to the target.
    """
    slice_window = Window.partitionBy("origin", "slice").orderBy("lot", "key", "copy")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size, is_extra = col("size"), col("is_extra")
    extra_size = when(is_extra, size).otherwise(0)
    df = (
        df.withColumn(
            "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("quota", expr("floor(target) - epochs * source_size - ahead"))
        .withColumn("reach", F.sum(size).over(running_window))
        .withColumns({"is_extra": lit(False), "gap": col("quota")})
    )
    is_required = expr("size > slice_size - quota")
    for is_eligible in (is_required, *[~is_extra] * _FILL_PASSES):
        fits_gap = is_eligible & (size <= col("gap"))
        running_total_fits = F.sum(when(fits_gap, size)).over(running_window) <= col(
            "gap"
        )
        df = df.withColumn("is_extra", is_extra | (fits_gap & running_total_fits))
        df = df.withColumn("gap", col("quota") - F.sum(extra_size).over(full_window))
    sort_key = when(~is_extra & (size > 0), struct("size", "reach"))
    reduces_error = (size < 2 * col("gap")) & sort_key.eqNullSafe(
        F.min(sort_key).over(full_window)
    )
    df = df.withColumn("is_extra", is_extra | reduces_error)
    df = df.withColumn("extra_reach", F.sum(extra_size).over(running_window))

    def compute_word_offset(_: Column, epoch: Column) -> Column:
        running_total = when(epoch < col("epochs"), col("reach")).otherwise(
            col("extra_reach")
        )
        return epoch * col("source_size") + col("ahead") + running_total - size / 2

    num_copies = when(size > 0, col("epochs") + is_extra.cast("int")).otherwise(0)
    return df.withColumn(
        "places",
        transform(array_repeat(size, num_copies.cast("int")), compute_word_offset),
    )


def _total_demand(sources_df: DataFrame) -> np.ndarray:
    """Sum demand across sources at each knot, using decimals so the sum is order-independent."""
    demand_df = sources_df.select(posexplode("demand").alias("moment", "demand"))
    totals_df = demand_df.groupBy("moment").agg(
        F.sum(col("demand").cast("decimal(28, 6)"))
    )
    return np.array(
        [float(total) for _, total in sorted(totals_df.collect())] or [0.0, 0.0]
    )


def _compute_positions(total_demand: np.ndarray) -> Column:
    """Map each word offset in `places` to a global position by inverting cumulative demand."""
    global_demand = lit(total_demand.tolist())
    global_cumulative_demand = lit(
        [0.0, *np.cumsum((total_demand[:-1] + total_demand[1:]) / 2).tolist()]
    )
    demand = col("demand")
    cumulative_demand = col("due")

    def compute_position(word_offset: Column) -> Column:
        step = F.size(
            F.filter(
                F.slice(cumulative_demand, 2, len(total_demand) - 2),
                lambda words: words < word_offset,
            )
        )
        remaining = word_offset - cumulative_demand[step]
        rate = demand[step]
        slope = demand[step + 1] - demand[step]
        # Solve rate * x + slope * x**2 / 2 = remaining, in a form that also holds for zero slope.
        x = (
            2
            * remaining
            / (rate + sqrt(greatest(rate * rate + 2 * slope * remaining, lit(0.0))))
        )
        global_rate = global_demand[step]
        global_slope = global_demand[step + 1] - global_demand[step]
        return floor(
            global_cumulative_demand[step] + x * (global_rate + global_slope * x / 2)
        )

    return transform("places", compute_position)
