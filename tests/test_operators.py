"""Tests for generic operators against brute-force results on skewed and edge-case data."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import brute_force
from tests.support.compare import assert_rows, rows
from tests.support.tables import frame
from transitlake.operators import graphs, similarity
from transitlake.operators.joins import tiled_join
from transitlake.operators.sequences import with_running_totals, with_lag_lead
from transitlake.tuning import BUCKET_SKEW_THRESHOLD, MAX_GROUP_ROWS, TILE_ROWS


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = [f"c{i:03d}" for i in random.Random(0).sample(range(200), 200)]
    star = [(f"s{i}", "star") for i in range(20)]
    edges_df = frame(
        spark, "a string, b string", [*pairwise(chain), *star, *star, ("", "")]
    )
    expected = [(node, "c000") for node in chain] + [(node, "s0") for node, _ in star]
    assert_rows(
        graphs.connected_components(edges_df), [*expected, ("star", "s0"), ("", "")]
    )


def test_finds_roots_of_deep_trees(spark):
    edges_df = frame(
        spark, "child int, parent int", [*pairwise(range(9)), (20, 3), (30, 31)]
    )
    assert_rows(
        graphs.find_roots(edges_df),
        [*((node, 8) for node in (*range(8), 20)), (30, 31)],
    )


def test_page_rank_with_hub_chain_cycle_and_dangling_nodes(spark, configure):
    configure({MAX_GROUP_ROWS.key: 1})
    spokes = [f"s{n}" for n in range(300)]
    chain = ["hub", *(f"c{n}" for n in range(40))]
    edges = [
        *((spoke, "hub", 1) for spoke in spokes),
        *((*edge, 5) for edge in pairwise(chain)),
        ("hub", "x", 2),
        ("x", "y", 1),
        ("y", "x", 9),
    ]
    nodes = [*spokes, *chain, "x", "y", "alone"]
    scores_df = graphs.page_rank(
        frame(spark, "node string", [(node,) for node in nodes]),
        frame(spark, "source string, target string, weight bigint", edges),
    )
    assert dict(rows(scores_df)) == pytest.approx(
        brute_force.page_rank(nodes, edges), rel=0.01
    )


@pytest.mark.parametrize("crowded", [1000, 6])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, configure, crowded):
    configure({BUCKET_SKEW_THRESHOLD.key: crowded})
    rng = random.Random(0)

    def make_random_strings() -> list[tuple]:
        suffixes = (
            "".join(rng.choices("ab😀\n", k=rng.randrange(6))) for _ in range(150)
        )
        return sorted({(rng.choice(["", "main st "]) + suffix,) for suffix in suffixes})

    left = make_random_strings()
    right = make_random_strings()
    pairs = ((a, b, brute_force.edit_distance(a, b)) for (a,) in left for (b,) in right)
    joined_df = similarity.fuzzy_join(
        frame(spark, "a string", left), frame(spark, "b string", right)
    )
    assert_rows(joined_df.distinct(), [pair for pair in pairs if pair[2] <= 2])


def test_fuzzy_join_distributes_skewed_bucket_across_partitions(spark, configure):
    configure({BUCKET_SKEW_THRESHOLD.key: 20, TILE_ROWS.key: 20})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    # These strings share their first third and differ in each of the other two.
    left = [(f"abcde{chr(0x4E00 + i)}gh{chr(0x5E00 + i)}",) for i in range(600)]
    right = [(f"abcdefgh{i}",) for i in range(3)]
    joined_df = similarity.fuzzy_join(
        frame(spark, "a string", left), frame(spark, "b string", right)
    )
    actual = rows(joined_df.select(spark_partition_id(), "*"))
    expected = [
        (a, b, brute_force.edit_distance(a, b)) for (a,) in left for (b,) in right
    ]
    assert sorted(row[1:] for row in actual) == expected
    assert max(Counter(row[0] for row in actual).values()) < len(actual) / 3


def test_tiled_join_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {"spark.sql.adaptive.coalescePartitions.enabled": False, TILE_ROWS.key: 8}
    )
    left = [("hot", n) for n in range(60)] + [
        ("hot", 0),
        ("cold", 1),
        ("left", 1),
        (None, 1),
    ]
    right = [("hot", n) for n in range(40)] + [("cold", 2), ("right", 1), (None, 1)]
    input_dfs = frame(spark, "key string, a int", left), frame(
        spark, "key string, b int", right
    )
    joined_df = tiled_join(*input_dfs, ["key"])
    actual = rows(joined_df.select(spark_partition_id(), "key", "a", "b"))
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key and key == right_key
    ]
    assert sorted(row[1:] for row in actual) == sorted(expected)
    partition_ids = [row[0] for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


@pytest.mark.parametrize("limit", [1000, 5])
def test_lag_lead_skips_all_null_chunks(spark, configure, limit):
    configure({MAX_GROUP_ROWS.key: limit})
    groups = {
        "long": [None] * 9 + [1] + [None] * 80 + [2, 3, None],
        "short": [None, 4],
        "one": [5],
    }
    data = [
        (key, n, value)
        for key, values in groups.items()
        for n, value in enumerate(values, 1)
    ]

    def find_nearest(key: str, start: int, step: int) -> tuple:
        non_null = [
            (n, value) for n, value in enumerate(groups[key], 1) if value is not None
        ]
        return next(
            (row for row in non_null[::step] if (row[0] - start) * step > 0),
            (None, None),
        )

    expected = [
        (key, n, *find_nearest(key, n, -1), *find_nearest(key, n, 1))
        for key, n, _ in data
    ]
    input_df = frame(spark, "key string, n int, value int", data[::-1])
    result_df = with_lag_lead(input_df, "key", lambda group: group, ["n"], "value")
    lag_lead_df = result_df.select(
        "key", "position", "before_at", "before", "after_at", "after"
    )
    assert_rows(lag_lead_df, expected)


@pytest.mark.parametrize("limit", [1000, 5])
def test_running_totals_accumulate_across_chunks(spark, configure, limit):
    configure({MAX_GROUP_ROWS.key: limit})
    group_sizes = {"long": 50, "short": 2}
    expected = [
        (key, n, size - n, sum(range(n, size)), sum(range(size)))
        for key, size in group_sizes.items()
        for n in range(size)
    ]
    input_df = frame(spark, "key string, n int", expected)
    assert_rows(with_running_totals(input_df, "key", [desc("n")], "n"), expected)
