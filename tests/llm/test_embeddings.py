import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.corpus import run_and_check_query, find_connected_components, frame
from tests.support.compare import assert_rows
from transitlake.llm import queries
from transitlake.llm.embeddings import (
    AXIS_ENTRIES,
    BLOCK_VECTORS,
    embedding_near_duplicates,
)

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def brute_force(rows: list[tuple], threshold: float = 0.9) -> list[tuple]:
    def normalize(vector: list | None) -> np.ndarray | None:
        values = np.array(vector or [], float)
        return (
            values / math.hypot(*values)
            if values.any() and np.isfinite(values).all()
            else None
        )

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]
    valid_indices = [
        index for index, vector in enumerate(unit_vectors) if vector is not None
    ]
    edges = (
        (i, j)
        for i, j in combinations(valid_indices, 2)
        if len(unit_vectors[i]) == len(unit_vectors[j])
        and unit_vectors[i] @ unit_vectors[j] >= threshold
    )
    return [
        (i, degree, min_id, i == min_id)
        for i, (min_id, degree) in zip(ids, find_connected_components(ids, edges))
    ]


def test_sample_matches_brute_force(spark, sample):
    columns = pq.read_table(f"{sample}/embeddings.parquet").to_pydict()
    expected = brute_force(list(zip(columns["vec_id"], columns["embedding"])))
    assert_rows(
        run_and_check_query(spark, queries.near_duplicate_vectors, sample), expected
    )


def test_finds_each_pair_exactly_once_with_small_blocks(spark, configure):
    configure({BLOCK_VECTORS.key: 70})
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(60, 50)) * np.geomspace(3, 0.5, 50)
    clustered = centroids[rng.integers(60, size=400)] + rng.normal(size=(400, 50)) * 0.5
    dense_cluster = centroids[0] + rng.normal(size=(200, 50)) * 0.01
    chain = [[math.cos(angle), math.sin(angle)] for angle in np.arange(0, 5, 0.4)]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    extreme = [[1e300, 1e300, 0.0], [1e-300, 1e-300, 0.0], [1.0, 1.0, 0.0, 0.0]]
    vectors = [
        *clustered.tolist(),
        *dense_cluster.tolist(),
        *[dense_cluster[0].tolist()] * 50,
        *chain,
    ]
    rows = list(enumerate([*vectors, *invalid, *extreme]))
    rows += [rows[5], (None, rows[6][1]), (None, [1.0]), (None, None)]
    assert_rows(
        embedding_near_duplicates(frame(spark, rows, VECTORS_SCHEMA)), brute_force(rows)
    )


def test_finds_all_pairs_when_dimensions_exceed_axis_budget(spark, configure):
    configure({AXIS_ENTRIES.key: 2000, BLOCK_VECTORS.key: 1000})
    rng, vectors = np.random.default_rng(4), []
    for dim in (20, 30, 40, 100_000):
        centroids = rng.normal(size=(3, dim)).repeat(4, axis=0)
        vectors += (centroids + rng.normal(size=centroids.shape) / 3).tolist()
    rows = list(enumerate(vectors))
    assert_rows(
        embedding_near_duplicates(frame(spark, rows, VECTORS_SCHEMA)), brute_force(rows)
    )


def test_cosine_similarity_matches_at_threshold_but_not_below(spark):
    rows = [(1, [1.0, 0, 0, 0]), (2, [9.0, 3, 3, 1]), (3, [9.0, -3, -3, -1.0000000001])]
    actual = embedding_near_duplicates(frame(spark, rows, VECTORS_SCHEMA))
    assert_rows(actual, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_input_returns_no_clusters(spark):
    assert_rows(embedding_near_duplicates(frame(spark, [], VECTORS_SCHEMA)), [])
