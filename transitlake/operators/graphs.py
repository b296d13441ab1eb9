"""Graph algorithms built on joins and aggregations, with state checkpointed to shared storage."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from transitlake.operators.joins import join_smaller, look_up
from transitlake.storage.scratch import SavedResult, materialize, save
from transitlake.tuning import MAX_GROUP_ROWS

_CHECKPOINT_INTERVAL = 6
# Fraction of its previous score a node retains, to damp oscillation between mutually linked nodes.
_INERTIA = 0.1


def _iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_unconverged: Column,
    **metrics: Column,
) -> SavedResult:
    """Apply `step` until no row matches `is_unconverged`, keeping only the latest checkpoint."""
    previous = None
    while True:
        checkpoint = save(step(state), unsettled=count_if(is_unconverged), **metrics)
        if previous:
            previous.discard()
        if checkpoint.metrics["unsettled"] == 0:
            return checkpoint
        previous, state = checkpoint, checkpoint.rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected two-column edge list with its `component`'s minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Long chains halve on every iteration, and the edge list never
    grows. Pass an isolated node as a self-loop.
    """
    ordered = edges.select(greatest(*edges.columns), least(*edges.columns)).toDF(
        "node", "to"
    )
    deduped = materialize(ordered.distinct())
    stars = _iterate_until_converged(
        deduped.filter("node <> to"),
        lambda state: _small_star(_large_star(state)),
        col("moved"),
    )
    endpoints = deduped.select(explode(array("node", "to")).alias("node"))
    labels = stars.rows.select("node", "to").union(endpoints.select("node", "node"))
    return labels.groupBy("node").agg(F.min("to").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("to")).toDF("to", "least")
    return look_up(edges, min_neighbours, "to", "left").select(
        "node",
        coalesce("least", "to").alias("to"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("to").alias("least"))
    is_not_min = col("to") != col("least")
    return (
        look_up(edges, min_neighbours, "node")
        .groupBy(
            when(is_not_min, col("to")).otherwise(col("node")).alias("node"),
            col("least").alias("to"),
        )
        .agg(bool_or(col("moved") | is_not_min).alias("moved"))
    )


def find_roots(forest: DataFrame) -> DataFrame:
    """Return each child in a two-column (child, parent) table with the `root` of its tree.

    Uses pointer jumping: each iteration points every node at its grandparent, halving tree depth.
    """
    child_col = forest.columns[0]

    def jump(pointers: DataFrame) -> DataFrame:
        grandparents = pointers.selectExpr(f"{child_col} AS root", "root AS further")
        return pointers.join(grandparents, "root", "left").selectExpr(
            child_col, "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )

    return _iterate_until_converged(
        forest.toDF(child_col, "root"), jump, col("moved")
    ).rows.drop("moved")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`, to a relative error of `tolerance`.

    `edges` has one (`source`, `target`, `weight`) row per pair of distinct nodes. A dangling node
    (no outgoing edges) distributes its score uniformly, which only rescales the solution, so this
    iterates x = 1 + damping * inflow(x) and normalizes the final scores to sum to 1.
    """
    totals = edges.groupBy("source").agg(
        F.sum("weight").alias("total"), count("*").alias("fan")
    )
    normalized_edges = look_up(edges, totals, "source").select(
        "source",
        "target",
        (damping * col("weight") / col("total")).alias("share"),
        "fan",
    )
    # Zero-weight self-loops keep every node in each iteration and carry its previous score forward.
    transitions = save(
        normalized_edges.union(nodes.select("node", "node", lit(0.0), lit(0))),
        nodes=count_if(col("source") == col("target")),
        has_hub=F.max("fan") > MAX_GROUP_ROWS.of(edges),
    )

    # If every node's last change is at most c * (1 + x / hops), the relative error is at most 2c,
    # where `hops` bounds the mean number of steps any score has propagated. Normalizing to a sum
    # of 1 can double that.
    hops = math.log(
        max(transitions.metrics["nodes"], 1) / (1 - damping), 1 / damping
    ) + 2 / (1 - damping)
    is_unconverged = 4 * F.abs("change") > tolerance * (1 + col("score") / hops)

    def run_steps(scores: DataFrame) -> DataFrame:
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = _propagate_scores(
                transitions.rows, scores, transitions.metrics["has_hub"]
            )
        return scores

    initial = transitions.rows.filter("source = target").select(
        col("target").alias("node"), lit(1 / (1 - damping)).alias("score")
    )
    converged = _iterate_until_converged(
        initial, run_steps, is_unconverged, total=F.sum("score")
    )
    transitions.discard()
    normalized_score = col("score") / lit(converged.metrics["total"])
    return converged.rows.select("node", normalized_score.alias("score"))


def _propagate_scores(
    transitions: DataFrame, scores: DataFrame, has_hub: bool
) -> DataFrame:
    """Run one PageRank step. Takes one shuffle, or two if a hub node requires a skew join."""
    join = look_up if has_hub else join_smaller
    return (
        join(transitions, scores.selectExpr("node AS source", "score"), "source")
        .groupBy(col("target").alias("node"))
        .agg(
            expr("1 + sum(score * share) AS earned"),
            expr("max(CASE WHEN source = target THEN score END) AS last"),
        )
        .selectExpr(
            "node",
            f"earned + {_INERTIA} * (last - earned) AS score",
            "earned - last AS change",
        )
    )
