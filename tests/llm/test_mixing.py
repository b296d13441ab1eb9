import random
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    physical_plan,
    random_text,
    split_words,
)
from transitlake.errors import UsageError
from transitlake.llm import mixing, queries
from transitlake.llm.mixing import sort_in_training_order, plan_mix

SCHEDULES_SCHEMA = "source string, schedule array<double>"


def expected_production_targets(docs: list[tuple]) -> dict[str | None, float]:
    source_sizes = Counter()
    for _, text, _, source in docs:
        source_sizes[source] += len(split_words(text))
    sources = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        rate = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name for name in weights if weights[name] * rate > 2 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | {name: weight * rate for name, weight in weights.items()}
        for name in capped_sources:
            targets[name] = 2 * source_sizes[name]
            del weights[name]


def test_sampled_size_per_source_is_close_to_target(spark, sample, documents):
    rows_by_id = {
        row.doc_id: row for row in queries.curriculum_mix(spark, sample).collect()
    }
    targets = expected_production_targets(documents)
    sampled_sizes = Counter()
    source_sizes = Counter()
    assert len(rows_by_id) == len(documents)
    for doc_id, text, _, source in documents:
        row = rows_by_id[doc_id]
        assert row.size == len(split_words(text))
        assert row.target == pytest.approx(targets[source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source] += row.taken
        source_sizes[source] += row.size
    assert all(
        rows_by_id[doc[0]].source_size == source_sizes[doc[3]] for doc in documents
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.01)


def test_mix_with_edge_cases_and_source_skew_is_independent_of_partitioning(
    spark, configure
):
    rng = random.Random(4)
    sources = rng.choices(["é", "Z", "a", "", None], [6, 1, 1, 1, 1], k=5000)
    docs = [
        (i, random_text(rng, rng.randrange(1, 30)), None, name)
        for i, name in enumerate(sources)
    ]
    docs += [(*row, None, "odd") for row in make_edge_case_rows()] + [
        (-1, None, None, "blank")
    ]

    def collect_plan(rows: list[tuple]) -> list:
        return sorted(queries.curriculum_plan(frame(spark, rows)).collect(), key=repr)

    plan = collect_plan(docs)
    targets = expected_production_targets(docs)
    sampled_sizes = Counter()
    source_by_id = {doc_id: source for doc_id, *_, source in docs}
    for entry in plan:
        assert entry.target == pytest.approx(targets[source_by_id[entry.doc_id]])
        assert len(entry.positions) <= 2 * (entry.size > 0)
        sampled_sizes[source_by_id[entry.doc_id]] += entry.size * len(entry.positions)
    assert len(plan) == len(docs)
    assert all(abs(sampled_sizes[name] - targets[name]) < 5 for name in set(sources))
    configure({"spark.sql.shuffle.partitions": 2})
    assert collect_plan(docs[::-1]) == plan


def test_heavily_duplicated_row_is_spread_across_slices_and_training_order(spark):
    duplicate_row = (None, "the same row", None, "web")
    docs = frame(
        spark,
        [(i, f"row number {i}", None, "web") for i in range(6000)]
        + [duplicate_row] * 3000,
    )
    assert (
        max(
            count
            for _, count in mixing._with_sampling_order(docs, 0)
            .groupBy("slice")
            .count()
            .collect()
        )
        < 1200
    )

    ordered = sort_in_training_order(docs, queries.curriculum_plan(docs)).collect()
    fractions = np.reshape([row.doc_id is None for row in ordered], (10, 1350)).mean(
        axis=1
    )
    assert fractions == pytest.approx(1 / 3, abs=0.05)


def test_source_proportions_follow_schedules(spark):
    rng = random.Random(5)
    sources = ["fading", "rising", "unwanted"]
    docs = frame(
        spark, [(i, random_text(rng, 10), None, sources[i % 3]) for i in range(1500)]
    )
    schedules = [("fading", [4.0, 2.0, 0.0]), ("rising", [0.0, 2.0, 4.0])]
    plan = plan_mix(docs, spark.createDataFrame(schedules, SCHEDULES_SCHEMA), budget=1)
    ordered = sort_in_training_order(docs, plan)
    assert ordered.columns == docs.columns
    assert "rangepartitioning" in physical_plan(ordered)

    rows = ordered.collect()
    fractions = np.reshape([row.source == "rising" for row in rows], (10, 150)).mean(
        axis=1
    )
    assert fractions == pytest.approx(np.arange(0.05, 1, 0.1), abs=0.01)
    word_offsets = defaultdict(list)
    for index, row in enumerate(rows):
        word_offsets[row.doc_id].append(10 * index)
    for entry in plan.collect():
        assert entry.positions == pytest.approx(word_offsets[entry.doc_id], abs=20)


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    rows = [(None, "a", None, "x")] * 2 + [(2, "c", "en", "y"), (2, "c", "fr", "y")]
    docs = frame(spark, rows)
    schedules = spark.createDataFrame(
        [("x", [1.0, 1.0]), ("y", [9.0, 9.0])], SCHEDULES_SCHEMA
    )
    plan = plan_mix(docs, schedules, budget=10, max_epochs=3)
    assert [(row.target, len(row.positions)) for row in plan.collect()] == [(6, 3)] * 4
    assert Counter(sort_in_training_order(docs, plan).collect()) == Counter(
        docs.collect() * 3
    )


@pytest.mark.parametrize(
    "schedules",
    [
        [("x", [1.0])],
        [("x", [1.0, -1.0])],
        [("x", [1.0, None])],
        [("x", [1.0, 1.0]), ("y", [1.0, 1.0, 1.0])],
        [("x", [1.0, 1.0])] * 2,
    ],
)
def test_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(UsageError):
        plan_mix(frame(spark, []), spark.createDataFrame(schedules, SCHEDULES_SCHEMA))


def test_empty_input_returns_empty_mix(spark):
    docs = frame(spark, [])
    assert sort_in_training_order(docs, queries.curriculum_plan(docs)).count() == 0
